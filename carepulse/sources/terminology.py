"""Clinical terminology: value-set expansions and the FHIR system to OID map.

Both seeds are read with an explicit all-text schema, so a code such as
``0042`` keeps its leading zeros and a trailing space is kept as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALUE_SET_COLUMNS = [
    "value_set_oid",
    "value_set_name",
    "code",
    "code_system_oid",
    "code_system_name",
    "code_description",
    "expansion_version",
]
CODE_SYSTEM_COLUMNS = ["fhir_uri", "vsac_oid", "code_system_name"]

# Value-set OIDs used by the two quality measures.
DIABETES_OID = "2.16.840.1.113883.3.464.1003.103.12.1001"
HBA1C_LAB_TEST_OID = "2.16.840.1.113883.3.464.1003.198.12.1013"
ED_VISIT_OID = "2.16.840.1.113883.3.464.1003.101.12.1010"
HYPERTENSION_OID = "2.16.840.1.113883.3.464.1003.103.12.1102"


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_seed_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A seed CSV with a header, every column read as text and nothing trimmed.

    Fields may hold commas, line breaks and doubled quotes inside quotes.  An
    empty field is NULL.
    """
    rows = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(text_schema(columns))
        .csv(path)
    )
    return rows.select([F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns])


def as_text_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` restricted to ``columns``, each cast to string (absent ones NULL)."""
    present = set(df.columns)
    return df.select(
        [(F.col(c) if c in present else F.lit(None)).cast("string").alias(c) for c in columns]
    )


def write_terminology(value_sets: DataFrame, code_systems: DataFrame, folder: str) -> dict[str, str]:
    """Replace the stored terminology tables with these inputs, all columns text."""
    paths = {"value_sets": f"{folder}/value_sets", "code_systems": f"{folder}/code_systems"}
    as_text_table(value_sets, VALUE_SET_COLUMNS).write.mode("overwrite").parquet(paths["value_sets"])
    as_text_table(code_systems, CODE_SYSTEM_COLUMNS).write.mode("overwrite").parquet(paths["code_systems"])
    return paths


def load_seeds(spark: SparkSession, value_sets_csv: str, code_systems_csv: str, folder: str) -> dict[str, str]:
    """Replace both terminology tables below ``folder`` with a release delivered as CSV files."""
    return write_terminology(
        read_seed_csv(spark, value_sets_csv, VALUE_SET_COLUMNS),
        read_seed_csv(spark, code_systems_csv, CODE_SYSTEM_COLUMNS),
        folder,
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count, distinct_rows)`` for each table, one aggregate each."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .crossJoin(df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows")))
        .select(F.lit(name).alias("table_name"), "row_count", "distinct_rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_set_codes(value_sets: DataFrame, code_systems: DataFrame, value_set_oid: str) -> DataFrame:
    """Distinct ``(fhir_uri, code)`` pairs that belong to one value set.

    Codes are matched as exact text; codes of a system missing from the map
    give no row.  The result is small (one value set), so callers may
    broadcast it after a size check.
    """
    vs = value_sets.where(F.col("value_set_oid") == value_set_oid).select("code", "code_system_oid")
    systems = code_systems.select("fhir_uri", F.col("vsac_oid").alias("code_system_oid"))
    return vs.join(systems, "code_system_oid").select("fhir_uri", "code").distinct()

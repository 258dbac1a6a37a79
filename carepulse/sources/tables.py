"""Reading the warehouse tables and resolving where jobs keep their own tables.

The raw layer is three append-only tables of one shape (patient, facility and
practitioner bundles), the load manifest and two terminology seeds.  Jobs read
them from a folder that holds one Parquet dataset per table, named after it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_KEYS = {
    "raw_bundles": "raw_bundle_id",
    "raw_organizations": "raw_organization_id",
    "raw_practitioners": "raw_practitioner_id",
}


def raw_schema(key: str) -> T.StructType:
    """Schema of a raw table: the document plus key, lineage and audit columns."""
    return T.StructType(
        [
            T.StructField(key, T.StringType()),
            T.StructField("raw_bundle", T.StringType()),
            T.StructField("load_id", T.StringType()),
            T.StructField("source_filename", T.StringType()),
            T.StructField("file_row_number", T.LongType()),
            T.StructField("source_system", T.StringType()),
            T.StructField("is_superseded", T.BooleanType()),
            T.StructField("datetime_loaded", T.TimestampType()),
            T.StructField("loaded_by", T.StringType()),
            T.StructField("loaded_role", T.StringType()),
        ]
    )


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("stage_name", T.StringType()),
        T.StructField("file_count", T.LongType()),
        T.StructField("total_bytes", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("load_status", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("datetime_loaded", T.TimestampType()),
        T.StructField("loaded_by", T.StringType()),
        T.StructField("loaded_role", T.StringType()),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _with_row_id(df: DataFrame, columns: list) -> DataFrame:
    """Select ``columns`` plus ``_row_id``, the row's file and position.

    Copies of one raw row share a key; ``_row_id`` tells them apart so that
    deduplication can keep one without shuffling the documents.
    """
    row_id = F.concat_ws(
        "#", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string")
    ).alias("_row_id")
    return df.select(*columns, row_id)


def read_raw(spark: SparkSession, folder: str, name: str = "raw_bundles") -> DataFrame:
    """A raw table with its columns in the declared order, plus ``_row_id``."""
    df = read_table(spark, folder, name)
    cols = [F.col(f.name).cast(f.dataType) for f in raw_schema(RAW_KEYS[name]).fields]
    return _with_row_id(df, cols)


def read_appended_raw(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Rows appended by this library's loads: Parquet partitioned by ``load_id``."""
    schema = raw_schema(key)
    df = spark.read.schema(schema).parquet(path)
    return _with_row_id(df, [F.col(c) for c in schema.fieldNames()])


def drop_row_id(df: DataFrame) -> DataFrame:
    return df.drop("_row_id") if "_row_id" in df.columns else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on whatever file system the cluster uses."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back.

    Cuts the lineage at files that every executor can reach, so that a lost
    executor costs no recomputation of earlier steps, and tells Spark the
    table's size when it plans later joins.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def workspace(spark: SparkSession, job: str) -> str:
    """A new folder for one job run, under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``) so that every executor can reach it and
    files outlive a lost executor.  Each run takes a fresh sub-folder, so runs
    never see each other's side tables.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: jobs that write tables need a shared folder"
        )
    return f"{root.rstrip('/')}/carepulse/{job}-{uuid.uuid4().hex}"

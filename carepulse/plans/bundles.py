"""From raw patient bundles to one row per FHIR resource.

Bundles are parsed once into Spark variants and exploded once into entries.
The entries are stored partitioned by resource type, so each staging model
reads only its own type's files (partition pruning) and never re-parses the
whole bundle.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions import fhir
from carepulse.operators.joins import dedupe_copies, sized_broadcast
from carepulse.operators.supersede import (
    entity_rows,
    superseded_keys,
    supersession_flags,
)
from carepulse.sources.tables import drop_row_id

RAW_COLUMNS = [
    "raw_bundle_id",
    "raw_bundle",
    "load_id",
    "source_filename",
    "file_row_number",
    "source_system",
    "is_superseded",
    "datetime_loaded",
    "loaded_by",
    "loaded_role",
]

ENTRY_COLUMNS = [
    "raw_bundle_id",
    "entry_index",
    "resource_type",
    "resource_id",
    "resource",
    "source_filename",
    "loaded_at",
]


def patient_supersession(raw: DataFrame) -> DataFrame:
    """Supersession flags of patient bundles: one row per ``raw_bundle_id``."""
    return supersession_flags(raw, "raw_bundle_id", "Patient")


def all_bundles(raw: DataFrame) -> DataFrame:
    """One copy per id of every raw patient bundle, superseded ones included."""
    return drop_row_id(dedupe_copies(raw, "raw_bundle_id")).select(*RAW_COLUMNS)


def current_bundles(raw: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    """Raw patient bundles that the models read: one copy per id, none superseded.

    ``flags`` are supersession flags as computed by :func:`patient_supersession`
    (or read back from where they were persisted); when omitted they are
    computed.  Only the ids of superseded rows are joined to the documents,
    broadcast when their count allows it.
    """
    if flags is None:
        flags = patient_supersession(raw)
    gone = sized_broadcast(superseded_keys(flags, "raw_bundle_id"))
    kept = dedupe_copies(raw, "raw_bundle_id").where(~F.col("is_superseded"))
    kept = kept.join(gone, "raw_bundle_id", "left_anti")
    return drop_row_id(kept).select(*RAW_COLUMNS).withColumn("is_superseded", F.lit(False))


def document_entries(text: Column) -> Column:
    """The top-level ``entry`` array, each element a variant of its own.

    A variant holds at most 128 MiB; a document may be larger as long as its entries are not.
    """
    return F.from_json(text, "entry array<variant>")["entry"]


def explode_entries(bundles: DataFrame) -> DataFrame:
    """One row per element of each document's top-level ``entry`` array.

    The resource stays a variant column (``resource``) so later steps read
    paths from it without parsing text again.  Documents without an entry
    array, or that are not JSON, give no rows.
    """
    exploded = bundles.select(
        "raw_bundle_id",
        "source_filename",
        F.col("datetime_loaded").alias("loaded_at"),
        F.posexplode(document_entries(F.col("raw_bundle"))).alias("entry_index", "entry"),
    )
    # Type and id are read from the entry itself: taking the resource out copies it, which only the kept types need.
    return exploded.select(
        "raw_bundle_id",
        F.col("entry_index").cast("bigint").alias("entry_index"),
        fhir.text(F.col("entry"), "$.resource.resourceType").alias("resource_type"),
        fhir.text(F.col("entry"), "$.resource.id").alias("resource_id"),
        F.try_variant_get(F.col("entry"), "$.resource", "variant").alias("resource"),
        "source_filename",
        "loaded_at",
    )


# Variants in typed columns: each file of one resource type gets the layout that its own values suggest.
_TYPED_CONF = ("spark.sql.variant.writeShredding.enabled", "spark.sql.variant.inferShreddingSchema")

STORED_ENTRY = (
    "raw_bundle_id string, entry_index bigint, resource_id string, resource variant, source_filename string, "
    "loaded_at timestamp, type_folder string"
)


@contextmanager
def _session_conf(spark, values: dict[str, str]):
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_entries(entries: DataFrame, path: str, typed: bool = True) -> None:
    """Store entries in one folder per resource type, written by the tasks that parse the documents.

    ``typed`` keeps the fields of each type in columns of their own, so that a
    model reads only those it uses; for readers of whole resources, plain
    variants are faster.
    """
    # A folder name is never empty, so that an empty type stays apart from a missing one.
    stored = entries.withColumn("type_folder", F.concat(F.lit("-"), "resource_type")).drop("resource_type")
    with _session_conf(entries.sparkSession, dict.fromkeys(_TYPED_CONF, str(typed).lower())):
        stored.write.mode("overwrite").partitionBy("type_folder").parquet(path)


def read_entries(spark, path: str) -> DataFrame:
    """Stored entries; without any, a table of no rows."""
    stored = spark.read.schema(STORED_ENTRY).parquet(path)
    return stored.withColumn("resource_type", F.substring("type_folder", 2, 1 << 30)).select(*ENTRY_COLUMNS)


def entries_view(entries: DataFrame) -> DataFrame:
    """Entries with the resource rendered as JSON text, for people and other tools."""
    return entries.select(
        "raw_bundle_id",
        "entry_index",
        "resource_type",
        "resource_id",
        F.to_json(F.col("resource")).alias("resource_json"),
        "source_filename",
        "loaded_at",
    )


def resources_of(entries: DataFrame, resource_type: str) -> DataFrame:
    """Entries of one type; a partition filter when entries are stored by type."""
    return entries.where(F.col("resource_type") == resource_type)


def resource_type_census(entries: DataFrame) -> DataFrame:
    """Resources per FHIR type: entries, distinct ids and bundles containing the type."""
    return entries.groupBy("resource_type").agg(
        F.count(F.lit(1)).alias("resource_count"),
        F.count_distinct("resource_id").alias("distinct_resource_ids"),
        F.count_distinct("raw_bundle_id").alias("bundle_count"),
    )


def duplicate_resources(entries: DataFrame) -> DataFrame:
    """Resources occurring in more than one entry, and how many distinct versions exist.

    Versions compare as parsed JSON: the variant is rendered with sorted keys
    and no spacing, then hashed, so only fixed-size digests are counted.
    """
    digest = F.sha2(F.to_json(F.col("resource")), 256)
    keyed = entries.where(F.col("resource_type").isNotNull() & F.col("resource_id").isNotNull())
    out = keyed.groupBy("resource_type", "resource_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("raw_bundle_id").alias("bundle_count"),
        F.count_distinct(digest).alias("version_count"),
    )
    return out.where(F.col("occurrences") > 1).withColumn(
        "all_identical", F.col("version_count") == 1
    )


def reloaded_patients(raw: DataFrame, flags: DataFrame) -> DataFrame:
    """Patients delivered in two or more distinct raw rows, with load span and current copies."""
    ids = entity_rows(raw, "raw_bundle_id", "Patient")
    times = raw.groupBy("raw_bundle_id").agg(F.min("datetime_loaded").alias("loaded"))
    state = flags.select("raw_bundle_id", F.col("is_superseded").cast("int").alias("_sup"))
    rows = ids.join(times, "raw_bundle_id").join(state, "raw_bundle_id", "left")
    out = rows.groupBy(F.col("entity_id").alias("patient_id")).agg(
        F.count_distinct("raw_bundle_id").alias("bundle_count"),
        F.count_distinct("load_id").alias("load_count"),
        F.min("loaded").alias("first_loaded_at"),
        F.max("loaded").alias("last_loaded_at"),
        F.sum(1 - F.coalesce(F.col("_sup"), F.lit(0))).cast("bigint").alias("current_count"),
    )
    return out.where(F.col("bundle_count") >= 2)


def has_no_entries(raw_bundle: Column) -> Column:
    """Whether a document lacks a non-empty ``entry`` array."""
    return F.coalesce(F.size(document_entries(raw_bundle)), F.lit(0)) <= 0


def empty_bundle_rows(raw: DataFrame) -> DataFrame:
    """Raw rows (repeats included) whose document has no non-empty ``entry`` array."""
    return raw.where(has_no_entries(F.col("raw_bundle")))


def empty_bundle_check(raw: DataFrame) -> DataFrame:
    """One row per raw id whose bundle has a missing, non-array or empty ``entry``."""
    return (
        empty_bundle_rows(raw)
        .select("raw_bundle_id", "load_id", "source_filename")
        .dropDuplicates(["raw_bundle_id"])
    )

"""Supersession of reloaded entities across loads.

A source system corrects data by delivering an entity again in a later load,
inside a new document that holds its whole, extended record.  The older
documents must then stop feeding the models.  The rule works on whole
documents: a raw row is superseded when a row of a strictly later load shares
one entity id of the given resource type with it.  Rows of one load never
supersede each other, and a stored flag is never cleared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.operators.joins import sized_broadcast


def parsed_document(raw: DataFrame) -> Column:
    """The raw document as a variant; NULL when it is not valid JSON."""
    return F.try_parse_json(F.col("raw_bundle"))


# Only the fields supersession needs; the JSON reader skips everything else
# without building the rest of the document.
_ENTRY_IDS_SCHEMA = "struct<entry: array<struct<resource: struct<resourceType: string, id: string>>>>"


def entity_ids(raw_bundle: Column, resource_type: str) -> Column:
    """Distinct ids of the top-level entries whose ``resourceType`` is exactly ``resource_type``."""
    doc = F.from_json(raw_bundle, _ENTRY_IDS_SCHEMA)
    chosen = F.filter(doc["entry"], lambda e: e["resource"]["resourceType"] == resource_type)
    ids = F.transform(chosen, lambda e: e["resource"]["id"])
    return F.array_distinct(F.filter(ids, lambda i: i.isNotNull()))


def load_times(raw: DataFrame) -> DataFrame:
    """A load's time is the earliest ``datetime_loaded`` among its rows (one row per load)."""
    return raw.groupBy("load_id").agg(F.min("datetime_loaded").alias("load_time"))


def entity_rows(raw: DataFrame, key: str, resource_type: str) -> DataFrame:
    """Distinct ``(key, load_id, entity_id)`` over all raw rows.

    Documents are parsed once here and reduced to narrow rows immediately;
    repeated copies collapse in the distinct, which shuffles only ids.
    """
    ids = raw.select(
        key, "load_id", F.explode(entity_ids(F.col("raw_bundle"), resource_type)).alias("entity_id")
    )
    return ids.distinct()


def supersession_flags(raw: DataFrame, key: str, resource_type: str) -> DataFrame:
    """``(key, load_id, source_filename, is_superseded)``, one row per ``key``.

    The latest load time of each entity id is a grouped ``max`` (partial
    aggregation absorbs a hot id); rows are flagged by comparing their own
    load time with it.  Only narrow id rows take part in the shuffles.
    """
    # One row per load: without the broadcast, all rows of a large first load would meet in one task.
    times = sized_broadcast(load_times(raw))
    # The narrow id table feeds both the per-entity maximum and the join back;
    # a reliable checkpoint (in spark.checkpoint.dir) parses documents once
    # and cuts the lineage back to the raw scan.
    ents = entity_rows(raw, key, resource_type).join(times, "load_id").checkpoint()
    latest = ents.groupBy("entity_id").agg(F.max("load_time").alias("latest_load_time"))
    flagged = (
        ents.join(latest, "entity_id")
        .where(F.col("latest_load_time") > F.col("load_time"))
        .select(key)
        .distinct()
        .withColumn("_later_copy", F.lit(True))
    )
    base = raw.groupBy(key).agg(
        F.first("load_id").alias("load_id"),
        F.first("source_filename").alias("source_filename"),
        F.max(F.col("is_superseded").cast("int")).alias("_stored"),
    )
    return base.join(flagged, key, "left").select(
        key,
        "load_id",
        "source_filename",
        ((F.col("_stored") == 1) | F.coalesce(F.col("_later_copy"), F.lit(False))).alias(
            "is_superseded"
        ),
    )


def superseded_keys(flags: DataFrame, key: str) -> DataFrame:
    return flags.where(F.col("is_superseded")).select(key)

"""Master patient index: one global id for the records of a person in several source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import fhir
from carepulse.operators.components import connected_components
from carepulse.plans.bundles import resources_of


def patient_identifier_rows(entries: DataFrame) -> DataFrame:
    """``(patient_id, type_code, system, value)`` per identifier; one row of NULLs for a patient without any."""
    found = resources_of(entries, "Patient").where(F.col("resource_id").isNotNull())
    item = F.explode_outer(fhir.items(F.col("resource"), "$.identifier")).alias("item")
    return found.select(F.col("resource_id").alias("patient_id"), item).select(
        "patient_id",
        fhir.text(F.col("item"), "$.type.coding[0].code").alias("type_code"),
        fhir.text(F.col("item"), "$.system").alias("system"),
        fhir.text(F.col("item"), "$.value").alias("value"),
    )


def master_index(identifiers: DataFrame, folder: str) -> DataFrame:
    """Global id and record count for every record in ``identifiers``.

    ``identifiers`` has ``source, patient_id, system, value``, with at least
    one row per record.  Records that share a system and value, compared
    exactly, are one person, and so are records linked through others.  NULL
    or blank systems and values link nothing.  ``global_patient_id`` is the
    least ``patient_id`` among the person's records.

    Every record is linked to the first record of each of its identifiers, so
    an identifier shared by very many records gives one link each, not pairs.
    """
    record = F.struct("patient_id", "source")
    records = identifiers.select("source", "patient_id", record.alias("node")).distinct()
    usable = identifiers.where(F.col("system").rlike(r"\S") & F.col("value").rlike(r"\S"))
    held = usable.select("system", "value", record.alias("node")).distinct()
    shared = held.groupBy("system", "value").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    links = held.join(shared, ["system", "value"]).select("node", "first")
    people = connected_components(links, f"{folder}/links")
    placed = records.join(people, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("component").agg(F.count(F.lit(1)).alias("record_count"))
    # The least record of a person has the least patient id.
    return placed.join(sizes, "component").select(
        "source", "patient_id", F.col("component.patient_id").alias("global_patient_id"), "record_count"
    )

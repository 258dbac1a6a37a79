"""What a new terminology release changes, before it goes live."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.operators.joins import sized_broadcast


def coded_records(conditions: DataFrame, encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """``(patient_id, system, code)`` of active confirmed conditions, encounter types and observations."""
    parts = [
        conditions.where("is_active_confirmed").select("patient_id", F.col("condition_code_system").alias("system"), F.col("condition_code").alias("code")),
        encounters.select("patient_id", F.col("type_system").alias("system"), F.col("type_code").alias("code")),
        observations.select("patient_id", F.col("observation_code_system").alias("system"), F.col("observation_code").alias("code")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).where("patient_id != ''")


def _in_releases(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new"))


def release_impact(old: DataFrame, new: DataFrame, code_systems: DataFrame, records: DataFrame) -> DataFrame:
    """Codes and patients that enter or leave each value set from release ``old`` to ``new``.

    One row per value set of either release.  ``records`` are those of
    :func:`coded_records`.  Both releases are matched in one pass over the
    records: a code carries the releases that hold it, and patients are reduced
    per value set before anything is counted.
    """
    keys = ["value_set_oid", "code_system_oid", "code"]
    listed = old.select(*keys, F.lit(True).alias("in_old"), F.lit(False).alias("in_new")).unionByName(
        new.select(*keys, F.lit(False).alias("in_old"), F.lit(True).alias("in_new"))
    )
    codes = _in_releases(listed, keys)
    systems = code_systems.select(F.col("fhir_uri").alias("system"), F.col("vsac_oid").alias("code_system_oid"))
    known = _in_releases(codes.join(systems, "code_system_oid"), ["value_set_oid", "system", "code"])
    members = _in_releases(records.join(sized_broadcast(known), ["system", "code"]), ["value_set_oid", "patient_id"])

    only_old, only_new = F.expr("in_old and not in_new"), F.expr("in_new and not in_old")
    changes = codes.groupBy("value_set_oid").agg(
        F.count_if(only_new).alias("codes_added"), F.count_if(only_old).alias("codes_removed")
    )
    patients = members.groupBy("value_set_oid").agg(
        F.count_if("in_old").alias("patients_old"),
        F.count_if("in_new").alias("patients_new"),
        F.count_if(only_new).alias("patients_gained"),
        F.count_if(only_old).alias("patients_lost"),
    )
    return changes.join(patients, "value_set_oid", "left").na.fill(0)

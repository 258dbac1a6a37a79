"""Hospital stays and readmissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

READMISSION_HOURS = 720


def hospital_stays(encounters: DataFrame) -> DataFrame:
    """Inpatient encounters of one patient that overlap or touch, merged into stays.

    Transfers between wards or hospitals thus stay one stay.  The facility is
    that of the encounter that ends last.  Encounters without a patient, or
    without both times in order, take no part.
    """
    inpatient = encounters.where(
        F.col("is_inpatient_encounter") & (F.col("patient_id") != "") & (F.col("encounter_end") >= F.col("encounter_start"))
    )
    by_start = Window.partitionBy("patient_id").orderBy("encounter_start", "encounter_end")
    earlier = by_start.rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("encounter_start") > F.max("encounter_end").over(earlier), F.lit(True))
    numbered = inpatient.withColumn("_begins", begins).withColumn(
        "_stay", F.sum(F.col("_begins").cast("int")).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    )
    last = F.max(F.struct("encounter_end", "encounter_id", "service_provider_id"))
    return numbered.groupBy("patient_id", "_stay").agg(
        F.min("encounter_start").alias("stay_start"),
        F.max("encounter_end").alias("stay_end"),
        F.count_distinct("encounter_id").alias("encounter_count"),
        last["service_provider_id"].alias("service_provider_id"),
    ).drop("_stay")


def readmissions(encounters: DataFrame, within_hours: int = READMISSION_HOURS) -> DataFrame:
    """Every stay with the start of the patient's next one, at any facility, and whether it came within the hours."""
    following = F.lead("stay_start").over(Window.partitionBy("patient_id").orderBy("stay_start"))
    gap = F.unix_micros("next_stay_start") - F.unix_micros("stay_end")
    return hospital_stays(encounters).withColumn("next_stay_start", following).withColumn(
        "is_readmitted", F.coalesce(gap <= within_hours * 3_600_000_000, F.lit(False))
    )

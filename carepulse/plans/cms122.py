"""CMS122: diabetes with poor HbA1c control (above 9.0%).

The denominator is living diabetic patients aged 18 to 75 at the end of the
measurement period with a qualifying encounter in it.  Each is classified by
their latest in-period HbA1c result; a patient with no result counts as poor
control.  Periods are judged on the calendar date written in the source,
never on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.time import in_period, years_between
from carepulse.operators.joins import latest_per_key
from carepulse.operators.terminology import in_value_set

PERIOD_START = dt.date(2024, 1, 1)
PERIOD_END = dt.date(2024, 12, 31)
# A period that holds every date, for results over all years.
ALL_TIME = ("0001-01-01", "9999-12-31")

# Encounter classes that make an encounter qualifying.
QUALIFYING_CLASSES = ["AMB", "EMER", "IMP", "OBSENC"]
MIN_AGE, MAX_AGE = 18, 75
POOR_CONTROL_THRESHOLD = 9.0

DENOMINATOR_COLUMNS = ["patient_id", "birth_date", "gender", "race", "ethnicity"]


def qualifying_encounters(encounters: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Finished encounters of a qualifying class that start within the period."""
    return encounters.where(
        (F.col("status") == "finished")
        & in_period(F.col("encounter_start_date"), start, end)
        & F.col("encounter_class_code").isin(QUALIFYING_CLASSES)
    )


def eligible_patients(dim: DataFrame, end=PERIOD_END) -> DataFrame:
    """Dimension rows that are diabetic, alive and aged 18 to 75 by calendar years at period end."""
    age = years_between(F.col("birth_date"), F.lit(end).cast("date"))
    return dim.where(
        F.col("is_diabetic") & ~F.col("is_deceased") & age.between(MIN_AGE, MAX_AGE)
    )


def cms122_denominator(
    dim: DataFrame, encounters: DataFrame, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """Distinct eligible patients with a qualifying encounter (a semi join, no fan-out).

    Encounters are reduced to distinct patient ids before the join, so the
    shuffle carries one row per patient and partition instead of one per
    encounter.
    """
    qualifying = qualifying_encounters(encounters, start, end).select("patient_id").distinct()
    return (
        eligible_patients(dim, end)
        .join(qualifying, "patient_id", "left_semi")
        .select(*DENOMINATOR_COLUMNS)
        .distinct()
    )


def cms122_hba1c_candidates(
    observations: DataFrame,
    hba1c_codes: DataFrame,
    start=PERIOD_START,
    end=PERIOD_END,
    size_checked: bool = False,
) -> DataFrame:
    """Final HbA1c results (by value set, not by the staging flag) dated in the period."""
    rows = observations.where(
        (F.col("status") == "final") & in_period(F.col("effective_date"), start, end)
    )
    rows = in_value_set(rows, "observation_code_system", "observation_code", hba1c_codes, size_checked)
    return rows.select(
        "observation_id",
        "patient_id",
        "effective_datetime",
        "effective_date",
        "value_quantity",
        "data_absent_reason_code",
    )


def latest_results(candidates: DataFrame) -> DataFrame:
    """Each patient's latest candidate: greatest time, then greatest observation id."""
    return latest_per_key(
        candidates,
        ["patient_id"],
        ["effective_datetime", "observation_id"],
        ["value_quantity", "data_absent_reason_code"],
    )


def numerator_reason(has_result: Column, value: Column, absent_reason: Column) -> Column:
    """Why a patient counts as poor control, judged by the latest result; NULL when controlled.

    NO_RESULT when there is none; POOR_CONTROL above 9.0; ABSENT_RESULT for a
    NULL value with an absent reason.  9.0 itself, and a NULL value without a
    reason, are controlled.
    """
    return (
        F.when(has_result.isNull(), F.lit("NO_RESULT"))
        .when(value > POOR_CONTROL_THRESHOLD, F.lit("POOR_CONTROL"))
        .when(value.isNull() & absent_reason.isNotNull(), F.lit("ABSENT_RESULT"))
    )


def cms122_measure(
    denominator: DataFrame, candidates: DataFrame, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """One row per denominator row, classified by the latest result (see :func:`numerator_reason`)."""
    latest = latest_results(candidates).select(
        F.col("patient_id").alias("_lr_patient_id"),
        F.lit(True).alias("_has_result"),
        F.col("value_quantity").alias("hba1c_value"),
        F.col("effective_datetime").alias("hba1c_date"),
        "data_absent_reason_code",
    )
    joined = denominator.join(latest, denominator["patient_id"] == latest["_lr_patient_id"], "left")
    reason = numerator_reason(F.col("_has_result"), F.col("hba1c_value"), F.col("data_absent_reason_code"))
    return joined.select(
        *DENOMINATOR_COLUMNS,
        F.lit(start).cast("date").alias("measurement_period_start"),
        F.lit(end).cast("date").alias("measurement_period_end"),
        F.lit(True).alias("in_denominator"),
        reason.isNotNull().alias("in_numerator"),
        reason.alias("numerator_reason"),
        "hba1c_value",
        "hba1c_date",
        "data_absent_reason_code",
        F.when(reason.isNotNull(), F.lit("POOR_CONTROL"))
        .otherwise(F.lit("CONTROLLED"))
        .alias("measure_result"),
    )


def cms122_measure_by_facility(
    measure: DataFrame, encounters: DataFrame, start=PERIOD_START, end=PERIOD_END
) -> DataFrame:
    """The measure per facility where its patients had a qualifying encounter in the period.

    A patient counts once at each such facility, wherever the latest result
    was taken, so the denominators may add up to more than the measure's rows.
    Encounters without a facility form one group.
    """
    seen_at = qualifying_encounters(encounters, start, end).groupBy("patient_id", "service_provider_id").agg(
        F.max("service_provider_display").alias("_display")
    )
    counts = measure.join(seen_at, "patient_id").groupBy("service_provider_id").agg(
        F.max("_display").alias("service_provider_display"),
        F.count(F.lit(1)).alias("denominator"),
        F.count_if(F.col("numerator_reason") == "NO_RESULT").alias("no_result"),
        F.count_if("in_numerator").alias("numerator"),
    )
    return counts.withColumn("rate", F.col("numerator") * F.lit(100.0) / F.col("denominator"))


def care_gap_list(dim: DataFrame, candidates: DataFrame, encounters: DataFrame) -> DataFrame:
    """Living diabetic patients without an HbA1c value in the period, with where they were seen last.

    A result without a value leaves the gap open.  Age and encounters do not
    matter.  Contact data come from the patient's latest delivered row.
    """
    contact = F.max(F.struct("loaded_at", "last_name", "first_name", "phone")).alias("_contact")
    patients = dim.where("patient_id is not null").groupBy("patient_id").agg(
        contact, F.bool_or("is_diabetic").alias("_diabetic"), F.bool_or("is_deceased").alias("_deceased")
    )
    tested = candidates.where("value_quantity is not null").select("patient_id")
    due = patients.where("_diabetic and not coalesce(_deceased, false)").join(tested, "patient_id", "left_anti")
    order = ["encounter_start", "encounter_id", "service_provider_id", "service_provider_display", "encounter_start_date"]
    last = latest_per_key(encounters, ["patient_id"], order, [])
    return due.join(last, "patient_id", "left").select(
        "patient_id", "_contact.last_name", "_contact.first_name", "_contact.phone",
        F.col("encounter_start_date").alias("last_encounter_date"), "service_provider_id", "service_provider_display",
    )

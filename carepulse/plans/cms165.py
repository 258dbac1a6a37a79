"""CMS165: patients with hypertension whose latest blood pressure in the period is controlled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.time import in_period, years_between
from carepulse.operators.joins import latest_per_key
from carepulse.operators.terminology import in_value_set
from carepulse.plans.cms122 import PERIOD_END, PERIOD_START, qualifying_encounters

MIN_AGE, MAX_AGE = 18, 85
# Components of a blood pressure panel.
SYSTOLIC_CODE, DIASTOLIC_CODE = "90032-8", "90033-6"
# Readings at or above either bound are not controlled.
SYSTOLIC_BOUND, DIASTOLIC_BOUND = 140, 90


def latest_readings(
    components: DataFrame, start=PERIOD_START, end=PERIOD_END, systolic_code: str = SYSTOLIC_CODE, diastolic_code: str = DIASTOLIC_CODE
) -> DataFrame:
    """Each patient's latest day in the period with both values, and the least of each on that day."""
    final = components.where(
        (F.col("status") == "final") & in_period(F.col("effective_date"), start, end)
        & F.col("component_code").isin(systolic_code, diastolic_code)
    )

    def least(code: str):
        return F.min(F.when(F.col("component_code") == code, F.col("value_quantity")))

    days = final.groupBy("patient_id", F.col("effective_date").alias("reading_date")).agg(
        least(systolic_code).alias("systolic"), least(diastolic_code).alias("diastolic")
    )
    both = days.where("systolic is not null and diastolic is not null")
    return latest_per_key(both, ["patient_id"], ["reading_date"], ["systolic", "diastolic"])


def cms165_measure(
    dim: DataFrame, conditions: DataFrame, hypertension_codes: DataFrame, encounters: DataFrame, components: DataFrame,
    start=PERIOD_START, end=PERIOD_END, systolic_code: str = SYSTOLIC_CODE, diastolic_code: str = DIASTOLIC_CODE,
    size_checked: bool = False,
) -> DataFrame:
    """Living patients of 18 to 85 years with active hypertension and a qualifying encounter, and their latest reading.

    Without a reading in the period a patient is not controlled.
    """
    age = years_between(F.col("birth_date"), F.lit(end).cast("date"))
    patients = dim.where(~F.col("is_deceased") & age.between(MIN_AGE, MAX_AGE)).select("patient_id").distinct()
    active = conditions.where("is_active_confirmed")
    diagnosed = in_value_set(active, "condition_code_system", "condition_code", hypertension_codes, size_checked)
    seen = qualifying_encounters(encounters, start, end)
    population = patients.join(diagnosed.select("patient_id").distinct(), "patient_id", "left_semi").join(
        seen.select("patient_id").distinct(), "patient_id", "left_semi"
    )
    readings = latest_readings(components, start, end, systolic_code, diastolic_code)
    controlled = (F.col("systolic") < SYSTOLIC_BOUND) & (F.col("diastolic") < DIASTOLIC_BOUND)
    return population.join(readings, "patient_id", "left").select(
        "patient_id", "reading_date", "systolic", "diastolic", F.coalesce(controlled, F.lit(False)).alias("in_numerator")
    )

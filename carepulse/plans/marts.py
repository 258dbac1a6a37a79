"""The patient dimension and the four fact tables.

Facts carry copies of patient attributes so that measures and analysts filter
them without joining back.  Each fact is a left join of its staging model to
the dimension: orphan records (unknown patients, ``''`` ids from
``Patient/<id>`` references) survive with NULL patient columns.  ``dim`` is
best a stored table: Spark then knows its size and broadcasts a small one, and
adaptive execution splits a patient with a very long history across tasks
where both sides are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.time import years_between
from carepulse.operators.joins import mark_present
from carepulse.operators.terminology import in_value_set


def diabetes_conditions(
    conditions: DataFrame, diabetes_codes: DataFrame, size_checked: bool = False
) -> DataFrame:
    """Active, confirmed conditions whose first coding is in the Diabetes value set."""
    active = conditions.where(F.col("is_active_confirmed"))
    matched = in_value_set(active, "condition_code_system", "condition_code", diabetes_codes, size_checked)
    return matched.select(
        "condition_id",
        "patient_id",
        "condition_code",
        "condition_code_system",
        "clinical_status",
        "verification_status",
        "onset_datetime",
    )


def dim_patient(patients: DataFrame, diabetic_conditions: DataFrame) -> DataFrame:
    """Every staged patient row plus ``is_diabetic`` (never NULL).

    No date is compared with the diagnosis: any active, confirmed diabetes
    condition marks the patient.
    """
    cols = patients.columns
    flagged = mark_present(patients, diabetic_conditions, ["patient_id"], "is_diabetic")
    return flagged.select(*cols, "is_diabetic")


# What facts and measures read of the dimension.
PATIENT_CONTEXT = ["patient_id", "birth_date", "gender", "race", "ethnicity", "is_diabetic", "is_deceased"]


def _enrich(fact: DataFrame, dim: DataFrame, attrs: list[str]) -> DataFrame:
    ctx = dim.select(F.col("patient_id").alias("_dim_patient_id"), *attrs)
    joined = fact.join(ctx, fact["patient_id"] == ctx["_dim_patient_id"], "left")
    return joined.select(*fact.columns, *attrs)


def fact_encounter(encounters: DataFrame, dim: DataFrame) -> DataFrame:
    """Encounters with patient context and age at encounter (calendar years)."""
    out = _enrich(
        encounters, dim, ["birth_date", "gender", "race", "ethnicity", "is_diabetic", "is_deceased"]
    )
    return out.withColumn(
        "age_at_encounter", years_between(F.col("birth_date"), F.col("encounter_start_date"))
    )


def fact_condition(conditions: DataFrame, dim: DataFrame) -> DataFrame:
    return _enrich(conditions, dim, ["birth_date", "gender", "race", "ethnicity", "is_diabetic"])


def fact_observation(observations: DataFrame, dim: DataFrame) -> DataFrame:
    """Observations without the staging HbA1c flag, with patient context."""
    return _enrich(observations.drop("is_hba1c"), dim, ["birth_date", "gender", "is_diabetic"])


def fact_medication_request(requests: DataFrame, dim: DataFrame) -> DataFrame:
    return _enrich(requests, dim, ["birth_date", "gender", "is_diabetic"])


def fact_procedure(procedures: DataFrame, dim: DataFrame) -> DataFrame:
    return _enrich(procedures, dim, ["birth_date", "gender", "is_diabetic"])

"""Extracts for research, without data that identifies a patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.pseudonyms import keyed_digest

# Earlier birth years are given as this one, since great age identifies.
EARLIEST_BIRTH_YEAR = 1935
# Dates move back by 1 to this many days.
MOST_DAYS = 365
DAY_MICROS = 86_400_000_000

COPIED = ("status", "observation_code", "observation_code_system", "value_quantity", "value_unit", "value_concept_code")


def deidentified_observations(
    observations: DataFrame, secret: str, earliest_birth_year: int = EARLIEST_BIRTH_YEAR
) -> DataFrame:
    """One row per row of the observation fact, with a pseudonym for the patient and moved dates.

    All dates of a patient move back by the same number of 24-hour days, so the
    time between results stays exact.  Pseudonym and days depend on ``secret``
    and do not reveal each other.  Without a patient id both the pseudonym and
    the date are NULL.
    """
    patient = F.when(F.col("patient_id") != "", F.col("patient_id"))
    # Fifteen hex digits fit a long.
    number = F.conv(F.substring(keyed_digest(patient, secret, "days"), 1, 15), 16, 10).cast("long")
    moved = F.unix_micros("effective_datetime") - (number % MOST_DAYS + 1) * DAY_MICROS
    born = F.year("birth_date")
    return observations.select(
        keyed_digest(patient, secret, "person").alias("person_key"),
        F.timestamp_micros(moved).alias("observed_at"),
        F.when(born < earliest_birth_year, earliest_birth_year).otherwise(born).alias("birth_year"),
        "gender",
        *COPIED,
    )

"""CMS111: median time in the emergency department for admitted patients.

An ED visit counts when an inpatient stay of the same patient starts within
24 hours after the visit ends.  The pairing is a range join; it is run as an
equi-join on ``(patient_id, day bucket)`` so that a patient with a very long
history is compared only with stays near each visit, never with all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.time import add_hours, in_period, seconds_between
from carepulse.operators.stats import with_group_median, with_overall_median
from carepulse.operators.terminology import mark_in_value_set
from carepulse.plans.cms122 import PERIOD_END, PERIOD_START

ADMISSION_WINDOW_HOURS = 24
_BUCKET_SECONDS = ADMISSION_WINDOW_HOURS * 3600

ED_VISIT_COLUMNS = [
    "ed_encounter_id",
    "patient_id",
    "ed_arrival",
    "ed_departure",
    "ed_time_minutes",
    "service_provider_id",
    "service_provider_display",
    "discharge_disposition_code",
]


def ed_encounters(
    encounters: DataFrame,
    ed_codes: DataFrame,
    start=PERIOD_START,
    end=PERIOD_END,
    size_checked: bool = False,
) -> DataFrame:
    """Finished ED encounters in the period lasting more than 0 minutes, with all their columns.

    An encounter is an ED visit when its type is in the ED value set or its
    class is EMER; either suffices.
    """
    rows = encounters.where(
        (F.col("status") == "finished")
        & in_period(F.col("encounter_start_date"), start, end)
        & (F.col("encounter_duration_minutes") > 0)
    )
    rows = mark_in_value_set(rows, "type_system", "type_code", ed_codes, "_ed_type", size_checked)
    return rows.where(F.col("_ed_type") | F.col("is_ed_encounter")).drop("_ed_type")


def cms111_ed_visits(ed_rows: DataFrame) -> DataFrame:
    """Distinct ED visits from the rows of :func:`ed_encounters`."""
    return ed_rows.select(
        F.col("encounter_id").alias("ed_encounter_id"),
        "patient_id",
        F.col("encounter_start").alias("ed_arrival"),
        F.col("encounter_end").alias("ed_departure"),
        F.col("encounter_duration_minutes").alias("ed_time_minutes"),
        "service_provider_id",
        "service_provider_display",
        "discharge_disposition_code",
    ).distinct()


def _bucket(ts) -> "F.Column":
    return F.floor(F.unix_seconds(ts) / _BUCKET_SECONDS).cast("bigint")


def ed_admission_pairs(ed_visits: DataFrame, encounters: DataFrame) -> DataFrame:
    """Every inpatient stay of the same patient starting in [departure, departure + 24 h].

    The window spans at most two day buckets, so each visit is copied to its
    departure bucket and the next one, and stays are keyed by their start
    bucket.  Candidate pairs are therefore bounded by the stays within two
    days of a visit, whatever the size of the patient's history.
    """
    visits = ed_visits.where(F.col("ed_departure").isNotNull()).select(
        "ed_encounter_id",
        "patient_id",
        "ed_departure",
        F.explode(
            F.array(_bucket(F.col("ed_departure")), _bucket(F.col("ed_departure")) + 1)
        ).alias("_bucket"),
    )
    stays = encounters.where(
        F.col("is_inpatient_encounter") & F.col("encounter_start").isNotNull()
    ).select(
        F.col("encounter_id").alias("admission_encounter_id"),
        F.col("patient_id").alias("_stay_patient_id"),
        F.col("encounter_start").alias("admission_start"),
        _bucket(F.col("encounter_start")).alias("_stay_bucket"),
    )
    cond = (
        (visits["patient_id"] == stays["_stay_patient_id"])
        & (visits["_bucket"] == stays["_stay_bucket"])
        & (stays["admission_start"] >= visits["ed_departure"])
        & (stays["admission_start"] <= add_hours(visits["ed_departure"], ADMISSION_WINDOW_HOURS))
    )
    pairs = visits.join(stays, cond, "inner").select(
        "ed_encounter_id", "admission_encounter_id", "patient_id", "ed_departure", "admission_start"
    )
    return pairs.distinct().withColumn(
        "gap_seconds", seconds_between(F.col("ed_departure"), F.col("admission_start"))
    )


def admitted(visits: DataFrame, encounters: DataFrame, departure: str = "ed_departure") -> DataFrame:
    """Visits followed by an inpatient stay of the same patient within 24 hours of ``departure``.

    A left semi join on patient and day bucket: each stay is copied to its own
    day and the one before, so a visit is looked up in one bucket and never
    multiplied.
    """
    stays = encounters.where("is_inpatient_encounter").select(
        F.col("patient_id").alias("_stay_patient_id"),
        F.col("encounter_start").alias("_admission"),
        F.explode(F.array(_bucket(F.col("encounter_start")), _bucket(F.col("encounter_start")) - 1)).alias("_stay_bucket"),
    )
    dated = visits.withColumn("_bucket", _bucket(F.col(departure)))
    cond = (
        (dated["patient_id"] == stays["_stay_patient_id"])
        & (dated["_bucket"] == stays["_stay_bucket"])
        & (stays["_admission"] >= dated[departure])
        & (stays["_admission"] <= add_hours(dated[departure], ADMISSION_WINDOW_HOURS))
    )
    return dated.join(stays, cond, "left_semi").drop("_bucket")


def cms111_measure(admitted_visits: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Admitted ED visits with the overall and per-facility exact median ED time.

    Both medians read ``admitted_visits`` again, so pass a stored table.
    """
    rows = admitted_visits.select(
        "ed_encounter_id",
        "patient_id",
        "ed_arrival",
        "ed_departure",
        "ed_time_minutes",
        "service_provider_id",
        "service_provider_display",
        F.lit(start).cast("date").alias("measurement_period_start"),
        F.lit(end).cast("date").alias("measurement_period_end"),
    )
    out = with_overall_median(rows, "ed_time_minutes", "median_ed_time_minutes_overall")
    return with_group_median(
        out, "service_provider_id", "ed_time_minutes", "median_ed_time_minutes_by_facility"
    )


def ed_visit_daily_volume(ed_rows: DataFrame, encounters: DataFrame) -> DataFrame:
    """ED visits and the admitted share per facility and day of arrival.

    ``ed_rows`` are those of :func:`ed_encounters`.  Repeated rows of a visit
    count once, and so do several admissions after it.
    """
    visit = ["encounter_id", "patient_id", "encounter_start_date", "encounter_start", "encounter_end", "service_provider_id"]
    visits = ed_rows.groupBy(*visit).agg(F.max("service_provider_display").alias("_display"))
    followed = admitted(visits, encounters, "encounter_end")
    both = visits.withColumn("_visit", F.lit(1)).unionByName(followed.withColumn("_visit", F.lit(0)))
    out = both.groupBy("service_provider_id", F.col("encounter_start_date").alias("visit_date")).agg(
        F.max("_display").alias("service_provider_display"),
        F.sum("_visit").alias("ed_visits"),
        F.sum(1 - F.col("_visit")).alias("admitted_visits"),
    )
    return out.withColumn("admitted_share", F.col("admitted_visits") * F.lit(100.0) / F.col("ed_visits"))


def cms111_facility_medians(measure: DataFrame) -> DataFrame:
    """Per facility (NULL is one group): admitted visits and exact median ED time."""
    return measure.groupBy("service_provider_id").agg(
        F.max("service_provider_display").alias("service_provider_display"),
        F.count(F.lit(1)).alias("admitted_visits"),
        F.median("ed_time_minutes").cast("double").alias("median_ed_time_minutes"),
    )

"""Diagnostics of the CMS122 measure: how the cohort narrows, what drives the
numerator, what the HbA1c values look like, and audits that recount the
measure independently.  All results are small tables built from aggregates;
no detail rows reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.time import years_between
from carepulse.operators.joins import latest_per_key, mark_present
from carepulse.plans.cms122 import (
    MAX_AGE,
    MIN_AGE,
    PERIOD_END,
    POOR_CONTROL_THRESHOLD,
    qualifying_encounters,
)

CONTROLLED_LABEL = "CONTROLLED (not in numerator)"
BENCHMARK_RATE = 27.3
# Poor-control shares among tested patients to compare the actual rate with.
DEFAULT_SCENARIOS = [("realistic_simulation", 0.30)]

HISTOGRAM_LO, HISTOGRAM_HI, HISTOGRAM_WIDTH = 2.0, 15.75, 0.25


def _pct(n: Column, total: Column) -> Column:
    return F.try_divide(n.cast("double") * 100.0, total.cast("double"))


def _sum_of_groups(count: str) -> Column:
    """Total over the few rows of an aggregate, so that the rows behind it are read once."""
    return F.sum(count).over(Window.partitionBy())


def _age_ok(end: dt.date) -> Column:
    age = years_between(F.col("birth_date"), F.lit(end).cast("date"))
    return F.coalesce(age.between(MIN_AGE, MAX_AGE), F.lit(False))


def cohort_funnel(
    dim: DataFrame, encounters: DataFrame, measure: DataFrame, start=None, end=PERIOD_END
) -> DataFrame:
    """Six cumulative counts from all dimension rows down to the final denominator."""
    start = start or dt.date(end.year, 1, 1)
    qual = qualifying_encounters(encounters, start, end).select("patient_id")
    flagged = mark_present(dim, qual, ["patient_id"], "_qualifying")
    diab = F.coalesce(F.col("is_diabetic"), F.lit(False))
    alive = diab & ~F.coalesce(F.col("is_deceased"), F.lit(True))
    aged = alive & _age_ok(end)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("s1"),
        F.count_if(diab).alias("s2"),
        F.count_if(alive).alias("s3"),
        F.count_if(aged).alias("s4"),
        F.count_distinct(F.when(aged & F.col("_qualifying"), F.col("patient_id"))).alias("s5"),
    ).crossJoin(measure.agg(F.count(F.lit(1)).alias("s6")))
    labels = [
        "All patients",
        "Diabetic diagnosis",
        "Alive",
        f"Age {MIN_AGE}-{MAX_AGE}",
        f"Qualifying encounter in {end.year}",
        "Final denominator",
    ]
    steps = F.array(
        *[
            F.struct(F.lit(i + 1).alias("step_order"), F.lit(lbl).alias("step"), F.col(f"s{i + 1}").alias("n"))
            for i, lbl in enumerate(labels)
        ]
    )
    return counts.select(F.inline(steps)).select(
        F.col("step_order").cast("int"), "step", F.col("n").cast("bigint").alias("patient_count")
    )


def numerator_breakdown(measure: DataFrame) -> DataFrame:
    """Rows per numerator reason with a one-decimal share, largest first."""
    counts = measure.groupBy(
        F.coalesce(F.col("numerator_reason"), F.lit(CONTROLLED_LABEL)).alias("category")
    ).agg(F.count(F.lit(1)).alias("patient_count"))
    share = F.round(
        (F.col("patient_count").cast("decimal(38,6)") * 100) / F.col("_total").cast("decimal(38,6)"), 1
    ).cast("double")
    return (
        counts.withColumn("_total", _sum_of_groups("patient_count"))
        .select("category", "patient_count", share.alias("pct"))
        .orderBy(F.desc("patient_count"), F.asc("category"))
    )


def hba1c_distribution(measure: DataFrame) -> DataFrame:
    """Count, mean, exact median, range and share above 9.0 of tested patients' latest values."""
    v = F.col("hba1c_value")
    tested = measure.where(v.isNotNull())
    return tested.agg(
        F.count(F.lit(1)).alias("tested_patients"),
        F.avg(v).alias("mean_hba1c"),
        F.median(v).cast("double").alias("median_hba1c"),
        F.min(v).alias("min_hba1c"),
        F.max(v).alias("max_hba1c"),
        _pct(F.count_if(v > POOR_CONTROL_THRESHOLD), F.count(F.lit(1))).alias("pct_above_9"),
    )


def hba1c_histogram(
    spark: SparkSession,
    measure: DataFrame,
    lo: float = HISTOGRAM_LO,
    hi: float = HISTOGRAM_HI,
    width: float = HISTOGRAM_WIDTH,
) -> DataFrame:
    """Density histogram with every bin present; the top edge falls in the last bin."""
    n_bins = int(round((hi - lo) / width))
    v = F.col("hba1c_value")
    in_range = measure.where(v.isNotNull() & (v >= lo) & (v <= hi))
    bin_no = F.least(F.floor((v - F.lit(lo)) / F.lit(width)) + 1, F.lit(n_bins)).cast("int")
    counts = in_range.groupBy(bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    bins = spark.range(1, n_bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = bins.join(counts, "bin", "left").withColumn("_in_range", F.coalesce(_sum_of_groups("_n"), F.lit(0)))
    count = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    density = F.coalesce(F.try_divide(count.cast("double"), F.col("_in_range") * F.lit(width)), F.lit(0.0))
    return out.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).cast("double").alias("bin_start"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).cast("double").alias("bin_end"),
        count.alias("count"),
        F.when(F.col("_in_range") > 0, density).otherwise(F.lit(0.0)).alias("density"),
    ).orderBy("bin")


def measure_rate(measure: DataFrame) -> DataFrame:
    """Denominator, untested, poor among tested, absent results, numerator and rate (percent)."""
    reason = F.col("numerator_reason")
    return measure.agg(
        F.count(F.lit(1)).alias("denominator"),
        F.count_if(reason == "NO_RESULT").alias("no_result"),
        F.count_if(F.col("hba1c_value") > POOR_CONTROL_THRESHOLD).alias("poor_tested"),
        F.count_if(reason == "ABSENT_RESULT").alias("absent_result"),
        F.count_if(F.col("in_numerator")).alias("numerator"),
    ).withColumn("rate", _pct(F.col("numerator"), F.col("denominator")))


def scenario_rates(
    spark: SparkSession,
    rate: DataFrame,
    scenarios: list[tuple[str, float]] = DEFAULT_SCENARIOS,
    benchmark_rate: float = BENCHMARK_RATE,
) -> DataFrame:
    """The actual rate beside rates implied by given poor-control shares, and a benchmark."""
    tested = F.col("denominator") - F.col("no_result")

    def row(scenario: str, poor: Column, total: Column, percent: Column) -> Column:
        return F.struct(
            F.lit(scenario).alias("scenario"), F.col("denominator"), F.col("no_result"),
            poor.alias("poor_control_tested"), total.alias("total_numerator"), percent.alias("rate"),
        )

    rows = [row("actual", F.col("poor_tested"), F.col("numerator"), F.col("rate"))]
    for name, share in scenarios:
        poor = F.floor(tested.cast("double") * F.lit(share)).cast("bigint")
        total = poor + F.col("no_result")
        rows.append(row(name, poor, total, _pct(total, F.col("denominator"))))
    none = F.lit(None).cast("bigint")
    benchmark = F.struct(
        F.lit("benchmark").alias("scenario"), none.alias("denominator"), none.alias("no_result"),
        none.alias("poor_control_tested"), none.alias("total_numerator"), F.lit(float(benchmark_rate)).alias("rate"),
    )
    return rate.select(F.inline(F.array(*rows, benchmark)))


def denominator_audit(
    dim: DataFrame, encounters: DataFrame, measure: DataFrame, start=None, end=PERIOD_END
) -> DataFrame:
    """Recount the denominator straight from the dimension and compare with the measure."""
    start = start or dt.date(end.year, 1, 1)
    enc = encounters.where(
        (F.col("status") == "finished")
        & F.col("encounter_class_code").isin("AMB", "EMER", "IMP", "OBSENC")
        & F.col("encounter_start_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    ).select("patient_id").distinct()
    eligible = dim.where(F.col("is_diabetic") & ~F.col("is_deceased") & _age_ok(end))
    independent = eligible.join(enc, "patient_id", "left_semi").agg(
        F.count_distinct("patient_id").alias("independent_count")
    )
    rows = measure.agg(F.count(F.lit(1)).alias("measure_rows"))
    return independent.crossJoin(rows).withColumn(
        "matches", F.col("independent_count") == F.col("measure_rows")
    )


def numerator_audit(measure: DataFrame, candidates: DataFrame) -> DataFrame:
    """Patients whose classification contradicts their HbA1c results."""
    per_patient = candidates.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_n_candidates"))
    latest = latest_per_key(
        candidates, ["patient_id"], ["effective_datetime", "observation_id"], ["value_quantity"]
    ).select("patient_id", F.col("value_quantity").alias("_latest_value"))
    m = (
        measure.select("patient_id", "numerator_reason", "hba1c_value", "measure_result")
        .join(per_patient, "patient_id", "left")
        .join(latest, "patient_id", "left")
    )
    no_result = m.where(
        (F.col("numerator_reason") == "NO_RESULT") & F.col("_n_candidates").isNotNull()
    ).select("patient_id", F.lit("no_result_has_candidates").alias("violation_type"),
             F.col("_n_candidates").cast("bigint").alias("detail_count"))
    not_above = m.where(
        (F.col("numerator_reason") == "POOR_CONTROL")
        & (F.col("hba1c_value").isNull() | (F.col("hba1c_value") <= POOR_CONTROL_THRESHOLD))
    ).select("patient_id", F.lit("poor_control_not_above_9").alias("violation_type"),
             F.lit(None).cast("bigint").alias("detail_count"))
    missed = m.where(
        (F.col("measure_result") == "CONTROLLED")
        & ((F.col("_latest_value") > POOR_CONTROL_THRESHOLD) | F.col("_n_candidates").isNull())
    ).select("patient_id", F.lit("missed_poor_control").alias("violation_type"),
             F.lit(None).cast("bigint").alias("detail_count"))
    return no_result.unionByName(not_above).unionByName(missed).dropDuplicates(
        ["patient_id", "violation_type"]
    )


def diagnostics_report(
    funnel: DataFrame,
    breakdown: DataFrame,
    distribution: DataFrame,
    rate: DataFrame,
    denominator_check: DataFrame,
    numerator_check: DataFrame,
) -> DataFrame:
    """Every diagnostic as ``(section, metric, value)`` rows in one long table."""

    def long(df: DataFrame, section: str, metrics: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        return df.select(F.lit(section).alias("section"), F.inline(pairs))

    parts = [
        funnel.select(F.lit("funnel").alias("section"), F.col("step").alias("metric"),
                      F.col("patient_count").cast("double").alias("value")),
        breakdown.select(F.lit("breakdown").alias("section"), F.col("category").alias("metric"),
                         F.col("patient_count").cast("double").alias("value")),
        long(distribution, "distribution",
             ["tested_patients", "mean_hba1c", "median_hba1c", "min_hba1c", "max_hba1c", "pct_above_9"]),
        long(rate, "rate", ["denominator", "no_result", "poor_tested", "absent_result", "numerator", "rate"]),
        denominator_check.select(F.lit("audit").alias("section"), F.lit("denominator_matches").alias("metric"),
                                 F.col("matches").cast("int").cast("double").alias("value")),
        numerator_check.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit("audit").alias("section"), F.lit("numerator_violations").alias("metric"), "value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Declared quality tests of the staging models and marts, plus the run gates.

The lists of accepted codes below are the FHIR value domains the models are
tested against; comparisons are exact, so ``'EMER '`` and ``'Female'`` fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.operators.checks import (
    ERROR,
    WARN,
    Failures,
    TableTests,
    check_row,
    gate,
    orphan_rows,
    outside,
    run_suite,
    unique_failures,
)
from carepulse.plans.bundles import has_no_entries

# Accepted values of the coded staging columns.
GENDERS = ["male", "female", "other", "unknown"]
ENCOUNTER_STATUSES = [
    "finished", "in-progress", "cancelled", "entered-in-error", "planned", "arrived", "triaged", "onleave", "unknown",
]
ENCOUNTER_CLASSES = ["AMB", "EMER", "IMP", "OBSENC", "VR", "HH", "PRENC"]
CLINICAL_STATUSES = ["active", "recurrence", "relapse", "inactive", "remission", "resolved"]
VERIFICATION_STATUSES = ["unconfirmed", "provisional", "differential", "confirmed", "refuted", "entered-in-error"]
OBSERVATION_STATUSES = [
    "registered", "preliminary", "final", "amended", "corrected", "cancelled", "entered-in-error", "unknown",
]
MEDICATION_STATUSES = [
    "active", "on-hold", "cancelled", "completed", "entered-in-error", "stopped", "draft", "unknown",
]
MEASURE_RESULTS = ["CONTROLLED", "POOR_CONTROL"]
BOOLEANS = [True, False]

STAGING_KEYS = {
    "stg_patient": "patient_id",
    "stg_encounter": "encounter_id",
    "stg_condition": "condition_id",
    "stg_observation": "observation_id",
    "stg_medication_request": "medication_request_id",
}
CHILD_MODELS = ["stg_encounter", "stg_condition", "stg_observation", "stg_medication_request"]

ACCEPTED_VALUE_TESTS = [
    ("stg_patient", "gender", GENDERS),
    ("stg_encounter", "status", ENCOUNTER_STATUSES),
    ("stg_encounter", "encounter_class_code", ENCOUNTER_CLASSES),
    ("stg_condition", "clinical_status", CLINICAL_STATUSES),
    ("stg_condition", "verification_status", VERIFICATION_STATUSES),
    ("stg_observation", "status", OBSERVATION_STATUSES),
    ("stg_medication_request", "status", MEDICATION_STATUSES),
]

NOT_NULL_TESTS = [
    ("stg_patient", "patient_id", ERROR),
    ("stg_patient", "source_filename", ERROR),
    ("stg_patient", "birth_date", WARN),
    ("stg_encounter", "encounter_id", ERROR),
    ("stg_encounter", "patient_id", ERROR),
    ("stg_encounter", "status", ERROR),
    ("stg_encounter", "encounter_class_code", WARN),
    ("stg_encounter", "encounter_start", WARN),
    ("stg_condition", "condition_id", ERROR),
    ("stg_condition", "patient_id", ERROR),
    ("stg_observation", "observation_id", ERROR),
    ("stg_observation", "patient_id", ERROR),
    ("stg_medication_request", "medication_request_id", ERROR),
    ("stg_medication_request", "patient_id", ERROR),
]


def staging_suite() -> list[TableTests]:
    """The thirty declared tests of the staging models."""
    suite = []
    for model, key in STAGING_KEYS.items():
        t = TableTests(model, unique=[(key, ERROR)])
        t.not_null = [(c, s) for m, c, s in NOT_NULL_TESTS if m == model]
        t.accepted = [(c, v, WARN) for m, c, v in ACCEPTED_VALUE_TESTS if m == model]
        if model in CHILD_MODELS:
            t.relationships = [("patient_id", "stg_patient", "patient_id", WARN)]
        suite.append(t)
    return suite


def tested_columns(suite: list[TableTests]) -> dict[str, list[str]]:
    """The columns of each model that the suite reads."""
    columns: dict[str, set[str]] = {}
    for t in suite:
        own = columns.setdefault(t.model, set())
        own.update(test[0] for tests in (t.unique, t.not_null, t.accepted, t.relationships) for test in tests)
        for _, parent, parent_column, _ in t.relationships:
            columns.setdefault(parent, set()).add(parent_column)
    return {model: sorted(names) for model, names in columns.items()}


def mart_suite() -> list[TableTests]:
    """The forty declared tests of the dimension, facts and measures."""
    rel = [("patient_id", "dim_patient", "patient_id", WARN)]

    def flag(col: str) -> tuple:
        return (col, BOOLEANS, ERROR)

    return [
        TableTests(
            "dim_patient",
            unique=[("patient_id", ERROR)],
            not_null=[("patient_id", ERROR), ("is_diabetic", ERROR), ("birth_date", WARN)],
            accepted=[flag("is_diabetic")],
        ),
        TableTests(
            "fact_encounter",
            unique=[("encounter_id", ERROR)],
            not_null=[
                ("encounter_id", ERROR), ("patient_id", ERROR), ("is_ed_encounter", ERROR),
                ("is_inpatient_encounter", ERROR), ("encounter_start", WARN),
            ],
            accepted=[flag("is_ed_encounter"), flag("is_inpatient_encounter")],
            relationships=rel,
        ),
        TableTests(
            "fact_condition",
            unique=[("condition_id", ERROR)],
            not_null=[("condition_id", ERROR), ("patient_id", ERROR), ("is_active_confirmed", ERROR)],
            accepted=[flag("is_active_confirmed")],
            relationships=rel,
        ),
        TableTests(
            "fact_observation",
            unique=[("observation_id", ERROR)],
            not_null=[("observation_id", ERROR), ("patient_id", ERROR)],
            relationships=rel,
        ),
        TableTests(
            "fact_medication_request",
            unique=[("medication_request_id", ERROR)],
            not_null=[("medication_request_id", ERROR), ("patient_id", ERROR)],
            relationships=rel,
        ),
        TableTests(
            "cms122_measure",
            unique=[("patient_id", ERROR)],
            not_null=[
                ("patient_id", ERROR), ("in_numerator", ERROR), ("in_denominator", ERROR), ("measure_result", ERROR),
            ],
            accepted=[flag("in_numerator"), ("in_denominator", [True], ERROR), ("measure_result", MEASURE_RESULTS, ERROR)],
        ),
        TableTests(
            "cms111_measure",
            unique=[("ed_encounter_id", ERROR)],
            not_null=[("ed_encounter_id", ERROR), ("patient_id", ERROR), ("ed_time_minutes", WARN)],
        ),
    ]


def staging_schema_tests(models: dict[str, DataFrame], counted: Failures | None = None) -> DataFrame:
    return run_suite(models, staging_suite(), counted)


def mart_schema_tests(marts: dict[str, DataFrame], counted: Failures | None = None) -> DataFrame:
    return run_suite(marts, mart_suite(), counted)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_report(models: dict[str, DataFrame]) -> DataFrame:
    """Key values that occur in more than one row of a staging model.

    ``identical_rows`` compares whole rows through a digest of their JSON
    rendering; JSON columns are already canonical (sorted keys), so copies
    that differ only in key order still count as identical.
    """
    parts = []
    for model, key in STAGING_KEYS.items():
        df = models[model]
        digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)
        grouped = (
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct(digest).alias("_versions"))
            .where(F.col("occurrences") > 1)
        )
        parts.append(
            grouped.select(
                F.lit(model).alias("model"), "key_value", "occurrences", (F.col("_versions") == 1).alias("identical_rows")
            )
        )
    return _union(parts)


def not_null_report(models: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every declared not-null staging column, one aggregate per model."""
    parts = []
    for model in STAGING_KEYS:
        tests = [(c, s) for m, c, s in NOT_NULL_TESTS if m == model]
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, (c, _) in enumerate(tests)])
        rows = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(s).alias("severity"), F.col(f"_n{i}").cast("bigint").alias("null_count"))
                for i, (c, s) in enumerate(tests)
            ]
        )
        parts.append(counts.select(F.lit(model).alias("model"), F.inline(rows)))
    return _union(parts)


def accepted_values_report(models: dict[str, DataFrame]) -> DataFrame:
    """Values outside the accepted lists, with their row counts; NULL passes."""
    parts = []
    for model, col, values in ACCEPTED_VALUE_TESTS:
        bad = models[model].where(outside(F.col(col), values))
        parts.append(
            bad.groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), "value", "row_count")
        )
    return _union(parts)


def orphan_reference_report(models: dict[str, DataFrame]) -> DataFrame:
    """Clinical rows whose patient id matches no staged patient ('' ids included)."""
    parents = models["stg_patient"]
    parts = []
    for model in CHILD_MODELS:
        key = STAGING_KEYS[model]
        orphans = orphan_rows(models[model], "patient_id", parents, "patient_id")
        parts.append(orphans.select(F.lit(model).alias("model"), F.col(key).alias("record_id"), "patient_id"))
    return _union(parts)


def value_set_one_to_one(value_sets: DataFrame) -> DataFrame:
    """Value-set names with several OIDs and OIDs with several names."""
    vs = value_sets.where(F.col("value_set_name").isNotNull() & F.col("value_set_oid").isNotNull())
    names = (
        vs.groupBy(F.col("value_set_name").alias("value"))
        .agg(F.count_distinct("value_set_oid").alias("cardinality"))
        .where(F.col("cardinality") > 1)
        .select(F.lit("name_maps_to_multiple_oids").alias("violation_type"), "value", "cardinality")
    )
    oids = (
        vs.groupBy(F.col("value_set_oid").alias("value"))
        .agg(F.count_distinct("value_set_name").alias("cardinality"))
        .where(F.col("cardinality") > 1)
        .select(F.lit("oid_maps_to_multiple_names").alias("violation_type"), "value", "cardinality")
    )
    return names.unionByName(oids)


# HbA1c plausibility range used by the staging gate (percent, inclusive).
HBA1C_PLAUSIBLE_LOW, HBA1C_PLAUSIBLE_HIGH = 3.0, 20.0
HBA1C_CHECK_CODE = "4548-4"


def implausible_hba1c_check(
    observations: DataFrame, low: float = HBA1C_PLAUSIBLE_LOW, high: float = HBA1C_PLAUSIBLE_HIGH
) -> DataFrame:
    """HbA1c results (code 4548-4, any status or system) with a value outside [low, high]."""
    v = F.col("value_quantity")
    return observations.where(
        (F.col("observation_code") == HBA1C_CHECK_CODE) & v.isNotNull() & ~v.between(low, high)
    ).select("observation_id", "patient_id", "status", "value_quantity", "effective_datetime")


RAW_MIN_ROWS, RAW_MAX_ROWS = 1_000, 40_000
OBS_MIN_ROWS, OBS_MAX_ROWS = 10_000, 500_000


def load_checkpoint(raw: DataFrame, min_rows: int = RAW_MIN_ROWS, max_rows: int = RAW_MAX_ROWS) -> DataFrame:
    """Four error checks over the rows of each load alone: one row per ``load_id`` and check, with ``loaded_at``.

    A load is judged by what it delivered: an old bad row fails its own load only.
    """
    counts = raw.groupBy("load_id").agg(
        F.min("datetime_loaded").alias("loaded_at"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("raw_bundle").isNull()).alias("_null_docs"),
        F.count_if(has_no_entries(F.col("raw_bundle"))).alias("_empty"),
    )
    ids = raw.where("raw_bundle_id is not null").groupBy("load_id", "raw_bundle_id").agg(F.count(F.lit(1)).alias("_n"))
    repeated = ids.where("_n > 1").groupBy(F.col("load_id").alias("_load")).agg(F.sum("_n").alias("_dups"))
    per_load = counts.join(repeated, F.col("load_id").eqNullSafe(F.col("_load")), "left")
    return per_load.select("load_id", "loaded_at", F.inline(_raw_checks(min_rows, max_rows))).select(
        "load_id", "check_name", "loaded_at", "severity", "success", "unexpected_count"
    )


def gate_latest_load(results: DataFrame) -> DataFrame:
    """Raise with the failed checks of the latest load; failures of earlier loads pass."""
    latest = results.agg(F.max(F.struct("loaded_at", "load_id")).alias("latest")).first()["latest"]
    own = results.where(F.col("load_id").eqNullSafe(F.lit(latest["load_id"] if latest else None)))
    return gate(own, "latest_load")


def raw_checkpoint(
    raw: DataFrame, min_rows: int = RAW_MIN_ROWS, max_rows: int = RAW_MAX_ROWS, load_id: str | None = None
) -> DataFrame:
    """Four error checks over the raw patient table as stored, or over one load of it; one row each."""
    if load_id is not None:
        raw = raw.where(F.col("load_id") == load_id)
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("raw_bundle").isNull()).alias("_null_docs"),
        F.count_if(has_no_entries(F.col("raw_bundle"))).alias("_empty"),
    )
    dup = unique_failures(raw, "raw_bundle_id").withColumnRenamed("failures", "_dups")
    return counts.crossJoin(dup).select(F.inline(_raw_checks(min_rows, max_rows)))


def _raw_checks(min_rows: int, max_rows: int) -> Column:
    return F.array(
        check_row("row_count_between", ERROR, F.when(F.col("_rows").between(min_rows, max_rows), 0).otherwise(1)),
        check_row("raw_bundle_not_null", ERROR, F.col("_null_docs")),
        check_row("raw_bundle_id_unique", ERROR, F.coalesce("_dups", F.lit(0))),
        check_row("entry_not_empty", ERROR, F.col("_empty")),
    )


def staging_clinical_checkpoint(
    observations: DataFrame, min_rows: int = OBS_MIN_ROWS, max_rows: int = OBS_MAX_ROWS
) -> DataFrame:
    """Three error checks over staged observations, one row each."""
    implausible = implausible_hba1c_check(observations).agg(F.count(F.lit(1)).alias("_bad"))
    counts = observations.agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("patient_id").isNull()).alias("_null_patient")
    )
    rows = F.array(
        check_row("hba1c_in_range", "error", F.col("_bad")),
        check_row("patient_id_not_null", "error", F.col("_null_patient")),
        check_row("row_count_between", "error", F.when(F.col("_rows").between(min_rows, max_rows), 0).otherwise(1)),
    )
    return implausible.crossJoin(counts).select(F.inline(rows))

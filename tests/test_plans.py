"""Physical plans: no Python UDFs, no cartesian products, no shuffle in flattening."""

from __future__ import annotations

from builders import base_resources, warehouse

from carepulse.plans import diagnostics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_models_stay_in_the_jvm(spark, scratch):
    wh = warehouse(spark, scratch, base_resources())
    for df in (wh.stg_patient, wh.stg_encounter, wh.cms122_measure, wh.cms111_measure, wh.ed_admission_pairs):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_only_the_one_row_median_is_joined_without_keys(spark, scratch):
    wh = warehouse(spark, scratch, base_resources())
    for df in (wh.stg_patient, wh.cms122_measure, wh.ed_admission_pairs):
        assert "NestedLoopJoin" not in _plan(df)


def test_flattening_needs_no_shuffle(spark, scratch):
    wh = warehouse(spark, scratch, base_resources())
    for name in ("stg_encounter", "stg_condition", "stg_observation", "stg_medication_request"):
        assert "Exchange" not in _plan(getattr(wh, name)), name


def test_staging_reads_only_its_resource_type_partition(spark, scratch):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    wh = warehouse(spark, scratch, base_resources())
    for name, rtype in (("stg_patient", "Patient"), ("stg_observation", "Observation")):
        plan = _plan(getattr(wh, name))
        scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
        filters = [line.split("PartitionFilters: [")[1].split("]")[0] for line in scan]
        assert filters and all("substring(type_folder" in f and f"= {rtype})" in f for f in filters), name
        # Fields of the resource are columns of the scan, not read out of whole resources.
        assert all("resource:struct<0:" in line for line in scan), name
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_shares_and_scenarios_read_the_measure_once(spark):
    measure = spark.range(1).selectExpr("'a' patient_id", "'NO_RESULT' numerator_reason", "double(id) hba1c_value", "true in_numerator")
    rates = diagnostics.scenario_rates(spark, diagnostics.measure_rate(measure))
    for df in (diagnostics.numerator_breakdown(measure), rates):
        assert _plan(df).count("Range (0, 1") == 1
    # The second range holds the bins.
    assert _plan(diagnostics.hba1c_histogram(spark, measure)).count("Range (") == 2

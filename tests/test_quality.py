"""Checks and gates on planted defects."""

from __future__ import annotations

import pytest
from builders import base_resources, encounter, hba1c, warehouse

from carepulse.operators.checks import CheckFailed, gate
from carepulse.plans import quality


def test_implausible_hba1c_bounds(spark, scratch):
    res = base_resources()[:4] + [hba1c(f"o{i}", value=v) for i, v in enumerate((2.9, 3.0, 20.0, 20.1, None))]
    wh = warehouse(spark, scratch, res)
    bad = sorted(r["value_quantity"] for r in quality.implausible_hba1c_check(wh.stg_observation).collect())
    assert bad == [2.9, 20.1]
    checks = {r["check_name"]: r["unexpected_count"] for r in
              quality.staging_clinical_checkpoint(wh.stg_observation, 1, 100).collect()}
    assert checks == {"hba1c_in_range": 2, "patient_id_not_null": 0, "row_count_between": 0}
    with pytest.raises(CheckFailed) as err:
        gate(quality.staging_clinical_checkpoint(wh.stg_observation, 1, 100), "staging_clinical")
    assert err.value.failed == ["hba1c_in_range"]


def test_schema_tests_report_planted_defects(spark, scratch):
    res = base_resources() + [encounter("e1", cls="EMER "), encounter("e5", pid="")]
    wh = warehouse(spark, scratch, res)
    models = {n: getattr(wh, n) for n in quality.STAGING_KEYS}
    results = {(r["model"], r["column_name"], r["test"]): r for r in quality.staging_schema_tests(models).collect()}
    assert len(results) == 30
    assert results[("stg_encounter", "encounter_id", "unique")]["failures"] == 2
    assert results[("stg_encounter", "encounter_class_code", "accepted_values")]["failures"] == 1
    assert results[("stg_encounter", "patient_id", "relationships")]["failures"] == 1
    assert results[("stg_encounter", "patient_id", "relationships")]["severity"] == "warn"
    odd = {(r["model"], r["value"]) for r in quality.accepted_values_report(models).collect()}
    assert ("stg_encounter", "EMER ") in odd
    orphans = [(r["model"], r["patient_id"]) for r in quality.orphan_reference_report(models).collect()]
    assert orphans == [("stg_encounter", "")]
    dups = {r["key_value"]: r["identical_rows"] for r in quality.duplicate_key_report(models).collect()}
    assert dups == {"e1": False}

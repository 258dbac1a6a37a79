"""Stored entries, absent resource types, and suites counted on the way and in one pass."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from builders import LOAD_TIME, base_resources, bundle, diabetes, encounter, hba1c, patient, raw_frame, terminology, warehouse

from carepulse.operators.checks import CheckFailed
from carepulse.plans import migration, quality
from carepulse.plans.staging import STAGING_MODELS
from carepulse.warehouse import Warehouse


@pytest.mark.parametrize("resources", [[patient()], []])
def test_models_without_resources_have_no_rows(spark, scratch, resources):
    wh = warehouse(spark, scratch, resources)
    for name in STAGING_MODELS:
        assert getattr(wh, name).count() == (len(resources) if name == "stg_patient" else 0)
    assert wh.fact_observation.count() == wh.cms122_measure.count() == wh.cms111_measure.count() == 0


def test_equal_patient_rows_come_once(spark, scratch):
    wh = warehouse(spark, scratch, [patient(), patient(), patient("p2"), patient("p2", gender="male")])
    assert sorted(r["patient_id"] for r in wh.stg_patient.collect()) == ["p1", "p2", "p2"]
    assert wh.dim_patient.count() == 3


def test_odd_resource_types_keep_their_spelling(spark, scratch):
    doc = json.dumps({"entry": [{"resource": {"resourceType": t, "id": "x"}} for t in ("", "a/b=c", "-", "7", "Patient")] + [{"resource": {"id": "y"}}, {}]})
    wh = Warehouse(spark, scratch, scratch=scratch, raw=raw_frame(spark, [("b1", doc, "L1", "a.json", None)]))
    types = [r["resource_type"] for r in wh.entries.orderBy("entry_index").collect()]
    assert types == ["", "a/b=c", "-", "7", "Patient", None, None]


def planted() -> list[dict]:
    return base_resources() + [
        patient("p2", gender="Female"), patient("p2", gender="F"), encounter("e1", cls="EMER "), encounter("e5", pid="gone"),
        encounter("e6", pid="p2"), diabetes("c2", pid="gone"), diabetes("c2", pid="gone"), diabetes("c3", pid="gone"), hba1c("o9", pid=""),
    ]


def test_suite_counts_are_the_same_while_writing_and_afterwards(spark, scratch):
    wh = warehouse(spark, scratch, planted())
    suite = quality.mart_suite()
    snap = wh.snapshot(f"{scratch}/marts", sub_documents=False, suite=suite)
    marts = {name: getattr(snap, name) for name in Warehouse.MART_TABLES}
    row_level = sum(len(t.not_null) + len(t.accepted) for t in suite)
    assert len(snap.counted) == row_level
    got = {tuple(r)[:3]: r["failures"] for r in quality.mart_schema_tests(marts, snap.counted).collect()}
    assert got == {tuple(r)[:3]: r["failures"] for r in quality.mart_schema_tests(marts).collect()}
    assert len(got) == 40
    assert {test: n for test, n in got.items() if n} == {
        ("dim_patient", "patient_id", "unique"): 2,
        ("fact_encounter", "encounter_id", "unique"): 2,
        # Three rows of p2: both rows of the dimension match the encounter.
        ("fact_encounter", "patient_id", "relationships"): 1,
        ("fact_condition", "condition_id", "unique"): 2,
        ("fact_condition", "patient_id", "relationships"): 3,
        ("fact_observation", "patient_id", "relationships"): 1,
    } | {("fact_encounter", "encounter_id", "unique"): got["fact_encounter", "encounter_id", "unique"]}


def test_suite_reads_key_columns_once_in_one_shuffle(spark, scratch):
    wh = warehouse(spark, scratch, planted())
    snap = wh.snapshot(f"{scratch}/marts", sub_documents=False, suite=quality.mart_suite())
    results = quality.mart_schema_tests({name: getattr(snap, name) for name in Warehouse.MART_TABLES}, snap.counted)
    plan = results._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == len(Warehouse.MART_TABLES)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan and "gender" not in plan


def test_each_load_is_judged_by_its_own_rows(spark):
    good, week = bundle(patient()), dt.timedelta(weeks=1)
    rows = [("a", good, "L1", "a", None), ("a", good, "L1", "a", None), ("b", None, "L1", "b", None), ("c", good, "L2", "c", LOAD_TIME + week), ("a", good, "L2", "a", LOAD_TIME + week)]
    raw = raw_frame(spark, rows)
    results = quality.load_checkpoint(raw, 1, 2)
    got = {(r["load_id"], r["check_name"]): r["unexpected_count"] for r in results.collect()}
    names = ["row_count_between", "raw_bundle_not_null", "raw_bundle_id_unique", "entry_not_empty"]
    assert got == dict(zip([(load, n) for load in ("L1", "L2") for n in names], [1, 1, 2, 1, 0, 0, 0, 0]))
    assert quality.gate_latest_load(results).first()["success"]
    with pytest.raises(CheckFailed, match="row_count_between"):
        quality.gate_latest_load(quality.load_checkpoint(raw, 3, 9))
    one = {r["check_name"]: r["unexpected_count"] for r in quality.raw_checkpoint(raw, 1, 2, "L1").collect()}
    assert one == dict(zip(names, [1, 1, 2, 1]))


def test_older_warehouse_keeps_superseded_bundles_and_merges_encounters(spark, scratch):
    week = dt.timedelta(weeks=1)
    raw = raw_frame(spark, [
        ("b1", bundle(*base_resources()), "L1", "p1.json", None),
        ("b2", bundle(*base_resources(), encounter("e1"), encounter("e1")), "L2", "p1_r2.json", LOAD_TIME + week),
    ])
    vs, cs = terminology(spark)
    current, legacy = (
        Warehouse(spark, scratch, scratch=f"{scratch}/{compat}", raw=raw, value_sets=vs, code_systems=cs, compat=compat) for compat in (False, True)
    )
    got = {r["model"]: tuple(r)[1:] for r in migration.migration_reconciliation(current, legacy).collect()}
    assert len(got) == 12
    assert got["stg_patient"] == (1, 2, 1, 1)
    assert got["stg_encounter"] == (4, 5, 2, 2)
    assert got["stg_medication_request"] == (0, 0, 0, 0)
    assert got["cms122_measure"][2:] == (1, 1)

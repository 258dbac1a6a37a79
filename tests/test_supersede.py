"""Supersession of reloaded patients across loads."""

from __future__ import annotations

import datetime as dt

from builders import bundle, patient, raw_frame

from carepulse.plans.bundles import current_bundles, empty_bundle_check, patient_supersession

T1, T2 = dt.datetime(2025, 1, 6, 2), dt.datetime(2025, 1, 13, 2)


def test_later_load_supersedes_and_same_load_copies_stay(spark):
    raw = raw_frame(spark, [
        ("r1", bundle(patient("p1")), "L1", "p1.json", T1),
        ("r2", bundle(patient("p1")), "L2", "p1_r2.json", T2),
        ("r3", bundle(patient("p2")), "L1", "p2.json", T1),
        ("r4", bundle(patient("p2")), "L1", "p2_copy.json", T1),
        ("r5", '{"resourceType": "OperationOutcome"}', "L1", "x.json", T1),
        ("r2", bundle(patient("p1")), "L2", "p1_r2.json", T2),
    ])
    flags = {r["raw_bundle_id"]: r["is_superseded"] for r in patient_supersession(raw).collect()}
    assert flags == {"r1": True, "r2": False, "r3": False, "r4": False, "r5": False}
    current = sorted(r["raw_bundle_id"] for r in current_bundles(raw).collect())
    assert current == ["r2", "r3", "r4", "r5"]
    assert sorted(r["raw_bundle_id"] for r in empty_bundle_check(raw).collect()) == ["r5"]


def test_stored_flag_is_never_cleared(spark):
    raw = raw_frame(spark, [("r1", bundle(patient("p1")), "L1", "p1.json", T1)])
    raw = raw.withColumn("is_superseded", raw["raw_bundle_id"] == "r1")
    assert patient_supersession(raw).first()["is_superseded"] is True

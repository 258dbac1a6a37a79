"""Care gaps, blood pressure control and readmissions on hand-built histories made up for the tests."""

from __future__ import annotations

import datetime as dt

from builders import SNOMED, base_resources, diabetes, encounter, hba1c, patient, warehouse

from carepulse.plans import cms122, cms165, readmissions


def panel(oid, pid, when, systolic=None, diastolic=None, status="final") -> dict:
    values = {cms165.SYSTOLIC_CODE: systolic, cms165.DIASTOLIC_CODE: diastolic}
    parts = [{"code": {"coding": [{"code": c}]}, "valueQuantity": {"value": v, "unit": "mmHg"}} for c, v in values.items() if v]
    return {"resourceType": "Observation", "id": oid, "status": status, "subject": {"reference": f"urn:uuid:{pid}"},
            "effectiveDateTime": when, "component": parts}


def test_gaps_are_living_diabetics_without_a_value(spark, scratch):
    res = base_resources()
    for pid in ("p2", "p3", "p4", "p5"):
        res += [patient(pid, **({"deceasedBoolean": True} if pid == "p4" else {})), diabetes(f"c-{pid}", pid)]
    res += [patient("p6"), hba1c("o2", "p2", value=None, absent="unknown"), hba1c("o5", "p5", when="2023-12-31T10:00:00Z")]
    res += [encounter("a", "p2", start="2020-01-01T10:00:00Z"), encounter("b", "p2", start="2022-01-01T10:00:00Z", provider="f9")]
    wh = warehouse(spark, scratch, res)
    rows = {r["patient_id"]: tuple(r)[1:] for r in cms122.care_gap_list(wh.dim_patient, wh.cms122_candidates, wh.encounters).collect()}
    contact, nowhere = ("Doe", "Ann", "555-0100"), (None, None, None)
    assert rows == {"p2": (*contact, dt.date(2022, 1, 1), "f9", "f9"), "p3": contact + nowhere, "p5": contact + nowhere}


def test_latest_day_with_both_values_decides_blood_pressure_control(spark, scratch):
    res = []
    for pid in ("p1", "p2", "p3", "p4"):
        res += [patient(pid), encounter(f"e-{pid}", pid), diabetes(f"c-{pid}", pid, code="HT" if pid != "p4" else "DM-1")]
    res += [
        panel("a", "p1", "2024-02-01T10:00:00Z", 150, 95), panel("b", "p1", "2024-03-01T10:00:00Z", 139.9, 95), panel("c", "p1", "2024-03-01T12:00:00Z", 145, 89),
        panel("d", "p1", "2024-04-01T10:00:00Z", systolic=170), panel("e", "p1", "2024-05-01T10:00:00Z", 180, 99, status="amended"),
        panel("f", "p2", "2024-02-01T10:00:00Z", 140, 80), panel("g", "p3", "2023-02-01T10:00:00Z", 120, 80),
    ]
    wh = warehouse(spark, scratch, res)
    codes = spark.createDataFrame([(SNOMED, "HT")], "fhir_uri string, code string")
    found = cms165.cms165_measure(wh.stg_patient, wh.stg_condition, codes, wh.stg_encounter, wh.stg_observation_component)
    assert {r["patient_id"]: tuple(r)[1:] for r in found.collect()} == {
        "p1": (dt.date(2024, 3, 1), 139.9, 89.0, True), "p2": (dt.date(2024, 2, 1), 140.0, 80.0, False), "p3": (None, None, None, False),
    }
    parts = wh.stg_observation_component.where("observation_id = 'a'").orderBy("component_index").collect()
    assert [(r["component_index"], r["component_code"], r["value_quantity"], r["value_unit"]) for r in parts] == [
        (0, cms165.SYSTOLIC_CODE, 150.0, "mmHg"), (1, cms165.DIASTOLIC_CODE, 95.0, "mmHg")]


def test_transfers_are_one_stay_and_thirty_days_count_to_the_hour(spark, scratch):
    def stay(eid, start, end, pid="p1", provider="f1"):
        return encounter(eid, pid, cls="IMP", start=f"2024-{start}:00:00Z", end=f"2024-{end}:00:00Z", provider=provider)

    res = [
        stay("a", "01-01T10", "01-05T10"), stay("b", "01-02T10", "01-03T10"), stay("c", "01-05T10", "01-06T10", provider="f2"),
        stay("c", "01-05T10", "01-06T10", provider="f2"), stay("d", "02-05T10", "02-06T10"), stay("e", "03-07T11", "03-08T10"),
        stay("f", "03-09T10", "03-08T10"), stay("g", "03-09T10", "03-10T10", pid=""), stay("h", "03-09T10", "03-10T10", pid="p2"),
    ]
    found = readmissions.readmissions(warehouse(spark, scratch, res).stg_encounter).collect()
    got = sorted((r["patient_id"], r["stay_start"].day, r["stay_end"].day, r["encounter_count"], r["service_provider_id"], r["is_readmitted"]) for r in found)
    assert got == [("p1", 1, 6, 3, "f2", True), ("p1", 5, 6, 1, "f1", False), ("p1", 7, 8, 1, "f1", False), ("p2", 9, 10, 1, "f1", False)]

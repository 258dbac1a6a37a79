"""Diagnostics, audits and staging fields with expected values written by hand.

All patients and codes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from builders import base_resources, encounter, hba1c, patient, raw_frame, bundle, warehouse, LOAD_TIME

from carepulse import jobs
from carepulse.operators.supersede import supersession_flags
from carepulse.plans import diagnostics, quality

MEASURE = "patient_id string, numerator_reason string, hba1c_value double, measure_result string, in_numerator boolean"


@pytest.fixture()
def measure(spark):
    rows = [
        ("a", "NO_RESULT", None, "POOR_CONTROL", True), ("b", "POOR_CONTROL", 9.5, "POOR_CONTROL", True),
        ("c", None, 9.0, "CONTROLLED", False), ("d", None, 6.0, "CONTROLLED", False),
        ("e", "ABSENT_RESULT", None, "POOR_CONTROL", True), ("f", "NO_RESULT", None, "POOR_CONTROL", True),
    ]
    return spark.createDataFrame(rows, MEASURE)


def test_rates_shares_and_scenarios(spark, measure):
    assert tuple(diagnostics.measure_rate(measure).first()) == (6, 2, 1, 1, 4, pytest.approx(400 / 6))
    shares = [tuple(r) for r in diagnostics.numerator_breakdown(measure).collect()]
    assert shares == [("CONTROLLED (not in numerator)", 2, 33.3), ("NO_RESULT", 2, 33.3), ("ABSENT_RESULT", 1, 16.7), ("POOR_CONTROL", 1, 16.7)]
    values = diagnostics.hba1c_distribution(measure).first()
    assert tuple(values) == (3, pytest.approx(24.5 / 3), 9.0, 6.0, 9.5, pytest.approx(100 / 3))
    rates = diagnostics.scenario_rates(spark, diagnostics.measure_rate(measure), [("half", 0.5), ("none", 0.0)], 20.0)
    assert {r["scenario"]: tuple(r)[3:] for r in rates.collect()} == {
        "actual": (1, 4, pytest.approx(400 / 6)), "half": (2, 4, pytest.approx(400 / 6)),
        "none": (0, 2, pytest.approx(200 / 6)), "benchmark": (None, None, 20.0),
    }


def test_histogram_edges(spark, measure):
    rows = diagnostics.hba1c_histogram(spark, measure, 6.0, 9.5, 0.5).collect()
    assert [r["count"] for r in rows] == [1, 0, 0, 0, 0, 0, 2]
    assert sum(r["density"] for r in rows) * 0.5 == pytest.approx(1)


def test_audit_catches_planted_errors(spark, measure):
    rows = [("a", 7.0), ("b", 9.5), ("c", 9.0), ("d", 9.9), ("e", None)]
    columns = "patient_id string, value_quantity double, observation_id string, effective_datetime timestamp"
    candidates = spark.createDataFrame([(p, v, f"o-{p}", LOAD_TIME) for p, v in rows], columns)
    wrong = measure.unionByName(spark.createDataFrame([("g", "POOR_CONTROL", 9.0, "POOR_CONTROL", True), ("h", None, 5.0, "CONTROLLED", False)], MEASURE))
    found = {tuple(r) for r in diagnostics.numerator_audit(wrong, candidates).collect()}
    assert found == {("a", "no_result_has_candidates", 1), ("g", "poor_control_not_above_9", None),
                     ("d", "missed_poor_control", None), ("h", "missed_poor_control", None)}


def test_funnel_and_denominator_audit(spark, scratch):
    res = base_resources() + [patient("p2"), patient("p3", birth="1920-01-01")]
    wh = warehouse(spark, scratch, res)
    counts = diagnostics.cohort_funnel(wh.patient_context, wh.encounters, wh.cms122_measure).collect()
    assert [r["patient_count"] for r in counts] == [3, 1, 1, 1, 1, 1]
    doubled = wh.cms122_measure.unionByName(wh.cms122_measure)
    assert tuple(diagnostics.denominator_audit(wh.patient_context, wh.encounters, doubled).first()) == (1, 2, False)


def test_staged_fields(spark, scratch):
    two = [{"type": {"coding": [{"code": "MR"}]}, "value": v, "system": "urn:mrn"} for v in ("m1", "m2", "m1")]
    res = base_resources() + [patient("p2", identifier=two), encounter("e9", start=None), {
        "resourceType": "MedicationRequest", "id": "m", "status": "active", "subject": {"reference": "Patient/p1"},
        "medicationCodeableConcept": {"coding": [{"code": "860975", "display": "Pill"}], "text": "Pill 500"},
        "requester": {"reference": "Practitioner?identifier=npi|999"}, "authoredOn": "2024-01-01T00:00:00-08:00",
        "dosageInstruction": [{"timing": {"repeat": {"frequency": 2, "period": 1.0, "periodUnit": "d"}}}],
        "dispenseRequest": {"numberOfRepeatsAllowed": 3},
    }]
    wh = warehouse(spark, scratch, res)
    assert sorted(r["medical_record_number"] for r in wh.stg_patient.where("patient_id = 'p2'").collect()) == ["m1", "m2"]
    request = wh.stg_medication_request.first()
    assert (request["patient_id"], request["medication_code"], request["requester_npi"], request["dosage_frequency"], request["refills_allowed"]) == ("", "860975", "999", 2, 3)
    assert request["authored_on"] == dt.datetime(2024, 1, 1, 8)
    condition = wh.stg_condition.first()
    assert (condition["patient_id"], condition["condition_code"], condition["clinical_status"], condition["is_active_confirmed"]) == ("p1", "DM-1", "active", True)
    assert condition["onset_datetime"] == dt.datetime(2015, 1, 10, 17)
    ages = {r["encounter_id"]: r["age_at_encounter"] for r in wh.fact_encounter.collect()}
    assert ages == {"e1": 54, "e2": 54, "e9": None}
    models = {name: getattr(wh, name) for name in quality.STAGING_KEYS}
    nulls = {(r["model"], r["column_name"]): r["null_count"] for r in quality.not_null_report(models).collect()}
    assert nulls["stg_encounter", "encounter_start"] == 1 and sum(nulls.values()) == 1


def test_facilities_supersede_earlier_loads_only(spark):
    place = {"resourceType": "Organization", "id": "f1"}
    docs = [("r1", bundle(place), "L1", "a", None), ("r2", bundle(place), "L1", "b", None),
            ("r3", bundle(place), "L2", "c", LOAD_TIME + dt.timedelta(days=7)), ("r4", bundle(hba1c("f1")), "L1", "d", None)]
    flags = supersession_flags(raw_frame(spark, docs, "raw_organization_id"), "raw_organization_id", "Organization").collect()
    assert {r["raw_organization_id"]: r["is_superseded"] for r in flags} == {"r1": True, "r2": True, "r3": False, "r4": False}


def test_jobs_use_the_period_they_are_given(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    period = (dt.date(2022, 1, 1), dt.date(2022, 12, 31))
    rows = jobs.cms122_measure(spark, folder, *period).collect()
    assert rows and {(r["measurement_period_start"], r["measurement_period_end"]) for r in rows} == {period}
    audit = jobs.cms122_denominator_audit(spark, folder, *period).first()
    assert (audit["measure_rows"], audit["matches"]) == (len(rows), True)

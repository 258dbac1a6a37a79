"""Small FHIR documents and terminology built by the tests.

All patients, codes and identifiers here are made up for the tests.
"""

from __future__ import annotations

import copy
import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from carepulse.sources.tables import raw_schema
from carepulse.sources.terminology import DIABETES_OID, ED_VISIT_OID, HBA1C_LAB_TEST_OID

SNOMED = "http://snomed.example.org/sct"
LOINC = "http://loinc.example.org"
LOAD_TIME = dt.datetime(2025, 1, 6, 2, 0)


def patient(pid="p1", birth="1970-06-15", **extra) -> dict:
    res = {
        "resourceType": "Patient", "id": pid, "gender": "female", "birthDate": birth,
        "identifier": [{"type": {"coding": [{"code": "MR"}]}, "value": f"mrn-{pid}", "system": "urn:mrn"}],
        "name": [{"family": "Doe", "given": ["Ann"]}],
        "telecom": [{"system": "phone", "value": "555-0100"}],
        "extension": [
            {"url": "http://example.org/us-core-birthsex", "valueCode": "F"},
            {"url": "http://example.org/us-core-race", "extension": [{"url": "text", "valueString": "White"}]},
            {"url": "http://example.org/us-core-ethnicity",
             "extension": [{"url": "text", "valueString": "Not Hispanic or Latino"}]},
        ],
        "address": [{"line": ["1 Main St"], "city": "Salem", "state": "OR", "postalCode": "97301", "country": "US",
                     "extension": [{"url": "http://example.org/geolocation", "extension": [
                         {"url": "latitude", "valueDecimal": 44.9}, {"url": "longitude", "valueDecimal": -123.0}]}]}],
    }
    res.update(extra)
    return res


def encounter(eid, pid="p1", cls="AMB", start="2024-03-01T10:00:00-08:00", end="2024-03-01T12:30:00-08:00",
              type_code=None, provider="f1", status="finished", participant=True) -> dict:
    res = {
        "resourceType": "Encounter", "id": eid, "status": status, "class": {"code": cls},
        "subject": {"reference": f"urn:uuid:{pid}"}, "period": {"start": start, "end": end},
        "serviceProvider": {"reference": f"Organization?identifier=org|{provider}", "display": provider},
    }
    if type_code:
        res["type"] = [{"coding": [{"system": SNOMED, "code": type_code}]}]
    if participant:
        res["participant"] = [{"type": [{"coding": [{"code": "PPRF"}]}],
                               "individual": {"reference": "Practitioner?identifier=npi|999", "display": "Dr Roe"}}]
    return res


def diabetes(cid="c1", pid="p1", clinical="active", verification="confirmed", system=SNOMED, code="DM-1") -> dict:
    return {
        "resourceType": "Condition", "id": cid, "subject": {"reference": f"urn:uuid:{pid}"},
        "clinicalStatus": {"coding": [{"code": clinical}]},
        "verificationStatus": {"coding": [{"code": verification}]},
        "code": {"coding": [{"system": system, "code": code}]},
        "onsetPeriod": {"start": "2015-01-10T09:00:00-08:00"},
    }


def hba1c(oid, pid="p1", value=9.4, when="2024-03-01T11:00:00-08:00", status="final", absent=None) -> dict:
    res = {
        "resourceType": "Observation", "id": oid, "status": status, "subject": {"reference": f"urn:uuid:{pid}"},
        "code": {"coding": [{"system": LOINC, "code": "4548-4"}]}, "effectiveDateTime": when,
    }
    if value is not None:
        res["valueQuantity"] = {"value": value, "unit": "%"}
    if absent:
        res["dataAbsentReason"] = {"coding": [{"code": absent}]}
    return res


def bundle(*resources) -> str:
    return json.dumps({"resourceType": "Bundle", "entry": [{"resource": r} for r in resources]})


def base_resources() -> list[dict]:
    """One diabetic patient with an ED visit followed by admission and one HbA1c of 9.4."""
    return [
        patient(),
        encounter("e1", cls="EMER", type_code="ED-1", start="2024-03-01T10:00:00-08:00",
                  end="2024-03-01T12:30:00-08:00"),
        encounter("e2", cls="IMP", start="2024-03-01T12:30:00-08:00", end="2024-03-03T09:00:00-08:00"),
        diabetes(),
        hba1c("o1"),
    ]


def raw_frame(spark: SparkSession, docs: list[tuple], key: str = "raw_bundle_id") -> DataFrame:
    """Raw rows from ``(row_id, document, load_id, file_name, load_time)`` tuples."""
    rows = [
        (rid, doc, load, name, 1, "synthea", False, when or LOAD_TIME, "tester", "LOADER_ROLE")
        for rid, doc, load, name, when in docs
    ]
    return spark.createDataFrame(rows, raw_schema(key))


def terminology(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    value_sets = spark.createDataFrame(
        [
            (DIABETES_OID, "Diabetes", "DM-1", "2.16.840.1.113883.6.96"),
            (DIABETES_OID, "Diabetes", "DM-1", "2.16.840.1.113883.6.96"),
            (HBA1C_LAB_TEST_OID, "HbA1c Laboratory Test", "4548-4", "2.16.840.1.113883.6.1"),
            (ED_VISIT_OID, "Emergency Department E&M Visit", "ED-1", "2.16.840.1.113883.6.96"),
        ],
        "value_set_oid string, value_set_name string, code string, code_system_oid string",
    )
    code_systems = spark.createDataFrame(
        [(SNOMED, "2.16.840.1.113883.6.96", "SNOMEDCT"), (LOINC, "2.16.840.1.113883.6.1", "LOINC")],
        "fhir_uri string, vsac_oid string, code_system_name string",
    )
    return value_sets, code_systems


def warehouse(spark: SparkSession, scratch: str, resources: list[dict]):
    from carepulse.warehouse import Warehouse

    raw = raw_frame(spark, [("b1", bundle(*resources), "L1", "p1.json", None)])
    vs, cs = terminology(spark)
    return Warehouse(spark, scratch, scratch=scratch, raw=raw, value_sets=vs, code_systems=cs)


def variant(resources: list[dict], index: int, **changes) -> list[dict]:
    out = copy.deepcopy(resources)
    out[index].update(changes)
    return out

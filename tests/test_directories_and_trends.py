"""Directories, history, master index, incremental staging, trend and alerts on hand-built input.

All people, facilities and identifiers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from builders import LOAD_TIME, bundle, diabetes, encounter, hba1c, patient, raw_frame, terminology, warehouse

from carepulse.plans import cms111, directory
from carepulse.plans.master_index import master_index
from carepulse.plans.staging import STAGING_MODELS
from carepulse.sources.tables import  raw_schema
from carepulse.sources.terminology import HBA1C_LAB_TEST_OID, VALUE_SET_COLUMNS, read_seed_csv, value_set_codes
from carepulse.streaming.alerts import run_poor_control_alerts
from carepulse.streaming.ingest_stream import table_stream

WEEK = dt.timedelta(days=7)


def test_latest_version_of_each_facility_and_practitioner(spark):
    def place(oid, name, **more):
        return {"resourceType": "Organization", "id": oid, "name": name, "identifier": [{"value": f"v-{oid}"}], **more}

    docs = [
        ("r1", bundle(place("a", "Old"), place("b", "Stays", active=True), {"resourceType": "Location", "id": "x"}), "L1", "f1", None),
        ("r2", bundle(place("a", "First"), place("a", "Last", telecom=[{"system": "phone", "value": "1"}, {"system": "phone", "value": "2"}])), "L2", "f2", LOAD_TIME + WEEK),
        ("r3", '{"entry": []}', "L2", "f3", LOAD_TIME + WEEK),
    ]
    got = {r["organization_id"]: r for r in directory.dim_facility(raw_frame(spark, docs, "raw_organization_id")).collect()}
    assert {k: (r["name"], r["phone"], r["is_active"], r["service_provider_id"]) for k, r in got.items()} == {
        "a": ("Last", "2", None, "v-a"), "b": ("Stays", None, True, "v-b"),
    }
    doctor = {"resourceType": "Practitioner", "id": "d", "identifier": [{"value": "999"}], "name": [{"family": "Roe", "prefix": ["Dr."]}],
              "telecom": [{"system": "email", "value": "roe@example.org"}], "qualification": [{"code": {"coding": [{"code": "MD"}]}}]}
    (row,) = directory.dim_practitioner(raw_frame(spark, [("p1", bundle(doctor), "L1", "f", None)], "raw_practitioner_id")).collect()
    assert (row["practitioner_npi"], row["first_name"], row["last_name"], row["email"], row["qualification_code"]) == ("999", None, "Roe", "roe@example.org", "MD")


def test_patient_history_keeps_returns_to_earlier_values(spark):
    cities = ["Salem", "Salem", "Bend", "Salem"]
    docs = []
    for week, city in enumerate(cities):
        docs.append((f"b{week}", bundle(patient(address=[{"city": city}])), f"L{week}", f"{week}.json", LOAD_TIME + week * WEEK))
    docs.append(docs[0])
    rows = sorted(directory.dim_patient_history(raw_frame(spark, docs)).collect(), key=lambda r: r["valid_from"])
    assert [(r["city"], r["is_current"]) for r in rows] == [("Salem", False), ("Bend", False), ("Salem", True)]
    assert [r["valid_from"] for r in rows] == [LOAD_TIME, LOAD_TIME + 2 * WEEK, LOAD_TIME + 3 * WEEK]
    assert [r["valid_to"] for r in rows] == [rows[1]["valid_from"], rows[2]["valid_from"], None]


def test_people_are_linked_through_chains_of_identifiers(spark, scratch):
    rows = [
        ("x", "c", "ssn", "1"), ("y", "b", "ssn", "1"), ("y", "b", "lic", "7"), ("x", "d", "lic", "7"),
        ("x", "e", "ssn", "7"), ("x", "f", " ", "7"), ("y", "f", " ", "7"), ("x", "g", None, None), ("x", "c", "ssn", "1"),
    ]
    found = master_index(spark.createDataFrame(rows, "source string, patient_id string, system string, value string"), scratch).collect()
    got = {(r["source"], r["patient_id"]): (r["global_patient_id"], r["record_count"]) for r in found}
    assert len(found) == len(got) == 7
    assert got == {("x", "c"): ("b", 3), ("y", "b"): ("b", 3), ("x", "d"): ("b", 3), ("x", "e"): ("e", 1),
                   ("x", "f"): ("f", 1), ("y", "f"): ("f", 1), ("x", "g"): ("g", 1)}


def test_daily_ed_volume_counts_each_visit_once(spark, scratch):
    res = [patient(), patient(), diabetes()]
    res += [encounter(f"v{i}", cls="EMER", start="2024-03-01T23:00:00Z", end=f"2024-03-02T0{i}:00:00Z") for i in (1, 2)]
    res += [res[-1], encounter("a1", cls="IMP", start="2024-03-02T02:00:00Z"), encounter("a2", cls="IMP", start="2024-03-03T01:30:00Z")]
    wh = warehouse(spark, scratch, res)
    rows = cms111.ed_visit_daily_volume(wh.ed_encounters, wh.encounters).collect()
    assert [tuple(r) for r in rows] == [("f1", dt.date(2024, 3, 1), "f1", 2, 2, 100.0)]


def test_seed_values_come_back_exactly(spark, scratch):
    values = ['Type "2", severe', "0042", "E11 ", " lead", "back\\slash", 'end\\"', "two\nlines", "cr\r\nlf", "Ünï", "a,b"]
    quoted = ['"' + v.replace('"', '""') + '"' for v in values]
    with open(f"{scratch}/seed.csv", "w", newline="", encoding="utf-8") as out:
        out.write(",".join(VALUE_SET_COLUMNS) + "\n")
        for field in quoted:
            out.write(f'oid,{field},"",,x,y,z\n')
    rows = read_seed_csv(spark, f"{scratch}/seed.csv", VALUE_SET_COLUMNS).collect()
    assert [r["value_set_name"] for r in rows] == values
    assert all(r["code"] is None and r["code_system_oid"] is None and r["expansion_version"] == "z" for r in rows)


def test_alerts_are_sent_once_across_reloads_and_restarts(spark, scratch):
    codes = value_set_codes(*terminology(spark), HBA1C_LAB_TEST_OID)

    def arrive(week, *results):
        doc = json.dumps({"entry": [{"resource": r} for r in results]})
        rows = [(f"b{week}", doc, f"L{week}", f"{week}.json", LOAD_TIME + week * WEEK)]
        raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/raw")

    def notices():
        stream = table_stream(spark, f"{scratch}/raw", raw_schema("raw_bundle_id"))
        found = run_poor_control_alerts(spark, stream, codes, f"{scratch}/notices", f"{scratch}/progress").collect()
        return sorted((r["observation_id"], r["hba1c_value"], r["notified_at"]) for r in found)

    arrive(0, hba1c("o1", value=9.4), hba1c("o1", value=9.6), hba1c("o2", value=8.0), hba1c("o3", value=9.0), hba1c("o4", status="amended"))
    assert notices() == [("o1", 9.6, LOAD_TIME)]
    arrive(1, hba1c("o1", value=11.0), hba1c("o2", value=9.5))
    assert notices() == [("o1", 9.6, LOAD_TIME), ("o2", 9.5, LOAD_TIME + WEEK)]
    assert len(notices()) == 2

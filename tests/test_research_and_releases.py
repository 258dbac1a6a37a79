"""De-identified extracts and terminology releases on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

from builders import SNOMED, base_resources, encounter, hba1c, patient, warehouse

from carepulse.functions.pseudonyms import keyed_digest
from carepulse.plans.release_impact import coded_records, release_impact
from carepulse.plans.research import deidentified_observations

# Made up for the test.
SECRET = "invented for this test"


def test_digests_are_those_of_the_standard_library(spark):
    values = ["p1", "", "Zoë", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    found = [r[0] for r in rows.select(keyed_digest(rows["v"], SECRET, "person")).collect()]
    key = hashlib.sha256(f"person:{SECRET}".encode()).digest()
    assert found == [None if v is None else hmac.new(key, v.encode(), "sha256").hexdigest() for v in values]


def test_extract_hides_patients_and_keeps_intervals(spark, scratch):
    res = [patient("p1", "1920-02-03"), patient("p2"), hba1c("a", "p1", when="2024-03-01T10:00:00Z"), hba1c("b", "p1", 7.5, "2024-04-15T11:30:00Z"),
           hba1c("b", "p1", 7.5, "2024-04-15T11:30:00Z"), hba1c("c", "p2", 6.0, "2024-03-01T10:00:00Z"), hba1c("d", "", 5.0)]
    facts = warehouse(spark, scratch, res).fact_observation.persist()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        found = deidentified_observations(facts, SECRET)
        # As microseconds, since Python shows timestamps in its own zone.
        rows = found.selectExpr("value_quantity v", "person_key", "unix_micros(observed_at) at", "birth_year").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    by_value = {r["v"]: r for r in rows}
    assert len(rows) == 5
    assert by_value[9.4]["person_key"] == by_value[7.5]["person_key"] != by_value[6.0]["person_key"]
    assert by_value[5.0]["person_key"] is None and by_value[5.0]["at"] is None
    assert by_value[7.5]["at"] - by_value[9.4]["at"] == dt.timedelta(days=45, hours=1, minutes=30) // dt.timedelta(microseconds=1)
    first = int(dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    days, rest = divmod(first - by_value[9.4]["at"], 86_400_000_000)
    assert 1 <= days <= 365 and rest == 0
    assert (by_value[9.4]["birth_year"], by_value[6.0]["birth_year"]) == (1935, 1970)
    other = {r["person_key"] for r in deidentified_observations(facts, SECRET + "!").collect()}
    assert other & {r["person_key"] for r in rows} == {None}


def test_release_impact_counts_codes_and_patients(spark, scratch):
    res = [*base_resources(), patient("p2"), encounter("x", "p2", type_code="NEW"), encounter("y", "", type_code="NEW"), encounter("z", type_code="NEW")]
    wh = warehouse(spark, scratch, res)
    system = "2.16.840.1.113883.6.96"
    schema = "value_set_oid string, code_system_oid string, code string"
    old = spark.createDataFrame([("A", system, "DM-1"), ("A", system, "DM-1"), ("B", system, "ED-1"), ("C", "unmapped", "ED-1")], schema)
    new = spark.createDataFrame([("A", system, "DM-1"), ("A", system, "NEW"), ("D", system, "NEW"), ("C", "unmapped", "ED-1")], schema)
    records = coded_records(wh.stg_condition, wh.stg_encounter, wh.stg_observation)
    assert SNOMED in {r["system"] for r in records.collect()}
    found = {r["value_set_oid"]: tuple(r)[1:] for r in release_impact(old, new, wh.code_systems, records).collect()}
    assert found == {"A": (1, 0, 1, 2, 1, 0), "B": (0, 1, 1, 0, 0, 1), "C": (0, 0, 0, 0, 0, 0), "D": (1, 0, 0, 2, 2, 0)}

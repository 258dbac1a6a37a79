"""Scalar helpers: minutes, dates, references and lenient casts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carepulse.functions import fhir
from carepulse.functions.time import minutes_between, years_between


def test_minutes_count_boundaries_crossed(spark):
    df = spark.createDataFrame(
        [("2024-01-01T10:00:59Z", "2024-01-01T10:01:01Z"), ("2024-01-01T10:00:01Z", "2024-01-01T10:00:59Z"),
         ("2024-01-01T10:00:00-08:00", "2024-01-01T18:30:00Z")],
        "a string, b string",
    )
    out = [r[0] for r in df.select(minutes_between(F.col("a").cast("timestamp"), F.col("b").cast("timestamp"))).collect()]
    assert out == [1, 0, 30]


def test_written_date_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-12-31T20:00:00-08:00",)], "s string")
    assert df.select(fhir.written_date(F.col("s"))).first()[0] == dt.date(2024, 12, 31)


def test_strict_birth_dates(spark):
    df = spark.createDataFrame([("1970-06-15",), ("1970",), ("junk",), ("2023-02-30",), (None,)], "s string")
    out = [r[0] for r in df.select(fhir.strict_date(F.col("s"))).collect()]
    assert out == [dt.date(1970, 6, 15), None, None, None, None]


def test_age_is_difference_of_year_numbers(spark):
    df = spark.createDataFrame([(dt.date(2000, 12, 31), dt.date(2024, 1, 1))], "b date, a date")
    assert df.select(years_between(F.col("b"), F.col("a"))).first()[0] == 24


def test_references_split_like_split_part(spark):
    df = spark.createDataFrame(
        [('{"subject": {"reference": "urn:uuid:p1"}}',), ('{"subject": {"reference": "Patient/p1"}}',), ("{}",)],
        "j string",
    )
    v = F.parse_json(F.col("j"))
    out = [r[0] for r in df.select(fhir.uuid_ref(v, "$.subject")).collect()]
    assert out == ["p1", "", None]


def test_json_null_is_sql_null_and_rounding(spark):
    df = spark.createDataFrame([('{"d": null, "n": 1.5, "b": true}',)], "j string")
    v = F.parse_json(F.col("j"))
    row = df.select(fhir.text(v, "$.d"), fhir.whole_number(v, "$.n"), fhir.flag(v, "$.b"), fhir.text(v, "$.missing[3].x")).first()
    assert tuple(row) == (None, 2, True, None)

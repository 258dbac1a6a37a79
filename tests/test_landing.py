"""Landing files: routing, validation, load-once ingestion, manifest and the stream."""

from __future__ import annotations

import datetime as dt
import os
from carepulse.sources.tables import LANDING_SCHEMA
from carepulse.streaming.ingest_stream import run_patient_stream, table_stream

GOOD = '{"resourceType": "Bundle", "entry": []}'
T0 = dt.datetime(2025, 2, 11, 8, 0)


def listing(spark, files):
    rows = [(f"/landing/{name}", name, T0, len(text.encode()), text) for name, text in files]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_seed_text_keeps_quotes_zeros_and_spaces(spark, scratch):
    from carepulse.sources.terminology import read_seed_csv

    path = os.path.join(scratch, "seed.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write('code,description\n0042,"Type ""2"", severe"\n"7 ",plain\n')
    assert [tuple(r) for r in read_seed_csv(spark, path, ["code", "description"]).collect()] == [
        ("0042", 'Type "2", severe'), ("7 ", "plain")]

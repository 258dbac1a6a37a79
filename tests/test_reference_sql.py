"""Spark jobs against the independent DuckDB reference SQL, on the sf0.01 tables."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import os

import duckdb
import pytest

from carepulse import jobs
from carepulse.plans.reference_sql import reference_queries

QUERIES = sorted(reference_queries(include_json=True))


def _norm_json(v):
    """JSON text compared as parsed JSON: key order ignored, 1 and 1.0 equal."""
    return None if v is None else json.dumps(json.loads(v, parse_int=float), sort_keys=True)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return folder, con


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(spark, duck, name):
    folder, con = duck
    df = getattr(jobs, name)(spark, folder)
    res = con.execute(reference_queries(include_json=True)[name])
    assert df.columns == [d[0] for d in res.description]
    parse = [c.endswith("_json") for c in df.columns]

    def row(values):
        return tuple(_norm_json(v) if p else _norm(v) for v, p in zip(values, parse))

    got = collections.Counter(row(r) for r in df.collect())
    want = collections.Counter(row(r) for r in res.fetchall())
    assert got == want

"""The command-line runner."""

from __future__ import annotations

import ast
import os

from carepulse import jobs
from carepulse.__main__ import job_names, main


def test_every_job_is_listed():
    with open(jobs.__file__, encoding="utf-8") as source:
        functions = [f for f in ast.parse(source.read()).body if isinstance(f, ast.FunctionDef)]
    public = {f.name for f in functions if not f.name.startswith("_")}
    assert {"stg_patient", "cms122_measure", "run_ingestion"} <= public
    assert set(job_names()) == public


def test_runs_a_job_and_writes_parquet(spark, data_dir, scratch):
    out = os.path.join(scratch, "stage_metadata")
    main(["stage_metadata", os.path.join(data_dir, "sf0.001"), out])
    rows = {r["feed"]: r["file_count"] for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"patient", "organization", "practitioner"}

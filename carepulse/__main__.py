"""Run one job over a folder of tables: ``python -m carepulse JOB FOLDER [OUTPUT]``.

With OUTPUT the result is written there as Parquet (replacing what was
there); without it the first rows are shown.  Jobs that write side tables use
the session's ``spark.checkpoint.dir``, which ``--checkpoint-dir`` sets when
the cluster configuration does not.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from carepulse import jobs


def job_names() -> list[str]:
    """Public functions of :mod:`carepulse.jobs` that take ``(spark, folder)``."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


# Jobs that report failures as rows, and what marks such a row.
FAILURES = {"run_ingestion": "load_status = 'FAILED' and error_message is not null", "orchestrated_refresh": "status = 'failed'"}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carepulse", description="Run one carepulse job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--checkpoint-dir", help="shared folder for side tables, if the session has none")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"carepulse-{args.job}").getOrCreate()
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(truncate=False)
    if args.job in FAILURES and not result.where(FAILURES[args.job]).isEmpty():
        sys.exit(f"{args.job} did not finish; the log and the result name the failure")


if __name__ == "__main__":
    main()

"""End-to-end runs: rebuilding the marts, and the scheduled refresh with its gates.

The refresh is the straight-line sequence ingest → raw gate → supersede →
staging → staging gate → marts.  A step that raises or whose gate fails marks
itself failed and every later step skipped; only error-severity checks
block.  Mart tables are overwritten only after both gates pass.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.checks import gate
from carepulse.operators.entity_index import EntityIndex
from carepulse.plans import quality, staging
from carepulse.plans.cms122 import PERIOD_END, PERIOD_START
from carepulse.sources import landing as lf
from carepulse.sources.ingest import LoadContext, RawStore, run_ingestion
from carepulse.warehouse import Warehouse

logger = logging.getLogger(__name__)

STEPS = ["ingest", "raw_checkpoint", "supersede", "staging", "staging_checkpoint", "marts"]
ENTITY_TYPES = {"patient": "Patient", "organization": "Organization", "practitioner": "Practitioner"}


def rebuild_marts(spark: SparkSession, wh: Warehouse, output: str) -> DataFrame:
    """Register the staging views, then overwrite the seven mart tables in dependency order.

    Returns ``(table_name, row_count)`` read back from the written tables.
    """
    for name in staging.STAGING_MODELS:
        getattr(wh, name).createOrReplaceTempView(name)
    snap = wh.snapshot(output)
    parts = [
        getattr(snap, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in Warehouse.MART_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def persist_supersession(spark: SparkSession, stores: dict[str, RawStore], folder: str) -> dict[str, DataFrame]:
    """Bring the supersession flags of every feed up to date; only documents of new loads are parsed, none rewritten."""
    flags = {}
    for feed, store in stores.items():
        index = EntityIndex(spark, os.path.join(folder, lf.RAW_TABLES[feed][0]), store.key, ENTITY_TYPES[feed])
        index.apply(store.table(spark))
        flags[feed] = index.flags()
    return flags


def orchestrated_refresh(
    spark: SparkSession,
    landing: DataFrame,
    stores: dict[str, RawStore],
    ctx: LoadContext,
    value_sets: DataFrame,
    code_systems: DataFrame,
    folder: str,
    period_start=None,
    period_end=None,
    raw_bounds: tuple[int, int] = (quality.RAW_MIN_ROWS, quality.RAW_MAX_ROWS),
    observation_bounds: tuple[int, int] = (quality.OBS_MIN_ROWS, quality.OBS_MAX_ROWS),
) -> list[tuple[str, str]]:
    """Run the refresh and return ``(step, status)`` for every step."""
    status: dict[str, str] = {}
    state: dict = {}

    def ingest():
        run = run_ingestion(
            spark, landing, stores, ctx, os.path.join(folder, "load_manifest"), os.path.join(folder, "quarantine")
        )
        if not run.succeeded:
            raise RuntimeError(f"feed {run.failed_feed} failed: {run.error}")

    def raw_gate():
        gate(quality.raw_checkpoint(stores["patient"].table(spark), *raw_bounds), "raw")

    def supersede():
        state["flags"] = persist_supersession(spark, stores, os.path.join(folder, "supersession"))

    def stage():
        wh = Warehouse(
            spark,
            folder,
            period_start or PERIOD_START,
            period_end or PERIOD_END,
            scratch=os.path.join(folder, "work"),
            raw=stores["patient"].table(spark),
            value_sets=value_sets,
            code_systems=code_systems,
            flags=state["flags"]["patient"],
        )
        for name in staging.STAGING_MODELS:
            getattr(wh, name).createOrReplaceTempView(name)
        state["wh"] = wh

    def staging_gate():
        gate(quality.staging_clinical_checkpoint(state["wh"].stg_observation, *observation_bounds), "staging_clinical")

    def marts():
        rebuild_marts(spark, state["wh"], os.path.join(folder, "marts")).collect()

    actions = dict(
        zip(STEPS, [ingest, raw_gate, supersede, stage, staging_gate, marts])
    )
    failed = False
    for step in STEPS:
        if failed:
            status[step] = "skipped"
            continue
        try:
            actions[step]()
            status[step] = "succeeded"
        except Exception:
            logger.exception("the refresh stopped at step %s", step)
            status[step] = "failed"
            failed = True
    return [(s, status[s]) for s in STEPS]

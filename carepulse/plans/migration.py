"""Comparing the models with those of the warehouse that they replace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.plans.quality import STAGING_KEYS
from carepulse.warehouse import Warehouse

MODEL_KEYS = {
    **STAGING_KEYS,
    "dim_patient": "patient_id",
    "fact_encounter": "encounter_id",
    "fact_condition": "condition_id",
    "fact_observation": "observation_id",
    "fact_medication_request": "medication_request_id",
    "cms122_measure": "patient_id",
    "cms111_measure": "ed_encounter_id",
}


def model_sizes(warehouse: Warehouse, prefix: str) -> DataFrame:
    """``model`` with its rows and distinct non-NULL keys, as ``<prefix>_rows`` and ``<prefix>_keys``."""
    # Written once: measures read the dimension and facts again.
    written = warehouse.snapshot(f"{warehouse.scratch}/marts", sub_documents=False)
    out = None
    for model, key in MODEL_KEYS.items():
        size = getattr(written, model).agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"), F.count_distinct(key).alias(f"{prefix}_keys")
        )
        part = size.select(F.lit(model).alias("model"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def migration_reconciliation(current: Warehouse, legacy: Warehouse) -> DataFrame:
    """Rows and keys of every model beside those that the older warehouse has.

    ``legacy`` is built with ``compat``: it models superseded bundles as well
    and returns equal encounters once.
    """
    return model_sizes(current, "current").join(model_sizes(legacy, "legacy"), "model").select(
        "model", "current_rows", "legacy_rows", "current_keys", "legacy_keys"
    )

"""Matching resource codings against value sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.operators.joins import sized_broadcast


def in_value_set(
    df: DataFrame, system_col: str, code_col: str, codes: DataFrame, size_checked: bool = False
) -> DataFrame:
    """Rows of ``df`` whose ``(system, code)`` equals a ``(fhir_uri, code)`` of ``codes``.

    A left semi join: a repeated value-set row never duplicates output.  The
    value set is broadcast after its size is checked (``size_checked`` says
    the caller already did so and hinted the broadcast).
    """
    keys = codes.select(F.col("fhir_uri").alias("_vs_system"), F.col("code").alias("_vs_code"))
    if not size_checked:
        keys = sized_broadcast(keys)
    cond = (df[system_col] == keys["_vs_system"]) & (df[code_col] == keys["_vs_code"])
    return df.join(keys, cond, "left_semi")


def mark_in_value_set(
    df: DataFrame, system_col: str, code_col: str, codes: DataFrame, name: str, size_checked: bool = False
) -> DataFrame:
    """Add boolean ``name``: the row's ``(system, code)`` is in the value set (never NULL)."""
    keys = codes.select(
        F.col("fhir_uri").alias("_vs_system"), F.col("code").alias("_vs_code")
    ).withColumn(name, F.lit(True))
    if not size_checked:
        keys = sized_broadcast(keys)
    cond = (df[system_col] == keys["_vs_system"]) & (df[code_col] == keys["_vs_code"])
    out = df.join(keys, cond, "left").drop("_vs_system", "_vs_code")
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(False)))

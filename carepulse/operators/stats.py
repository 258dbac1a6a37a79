"""Exact medians that never move a whole table into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_overall_median(df: DataFrame, col: str, name: str) -> DataFrame:
    """Add the exact, interpolated median of ``col`` over all rows.

    ``median`` aggregates partially (a value-to-count map per task), so the
    final merge handles one map per partition, not every row.  The single
    result row is attached with a broadcast cross join, whose size is one row
    by construction.
    """
    med = df.agg(F.median(F.col(col)).cast("double").alias(name))
    return df.crossJoin(F.broadcast(med))


def with_group_median(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Add the exact median of ``col`` among rows with equal ``key`` (NULL is one group)."""
    med = df.groupBy(key).agg(F.median(F.col(col)).cast("double").alias(name))
    med = med.withColumnRenamed(key, "_group_key")
    joined = df.join(med, df[key].eqNullSafe(med["_group_key"]), "left")
    return joined.drop("_group_key")

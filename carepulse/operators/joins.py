"""Join and selection operators shared by the models.

Broadcasts happen only behind a measured size; past the limit the join falls
back to a shuffle join that Spark's adaptive execution can still split for
skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes, that a join broadcasts after measuring it.  Terminology
# and duplicate-key sets sit far below it; anything larger is shuffled.
BROADCAST_BYTES = 64 * 1024 * 1024


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` if its values take at most ``max_bytes`` as text, else ``df`` unchanged.

    Measuring runs one aggregate over ``df``.  Call it only on sides that are
    expected to be small (terminology, duplicate keys, superseded ids).
    """
    row = F.lit(8)
    for name in df.columns:
        row = row + F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
    size = df.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def latest_per_key(
    df: DataFrame, keys: list[str], order: list[str], carry: list[str]
) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (left to right), with ``carry``.

    Written as ``max(struct(order..., carry...))`` grouped by key rather than
    a ``row_number`` window, so it aggregates partially on the map side: a key
    holding a third of all rows costs no more than any other key, and no sort
    is needed.  NULL order values lose to any non-NULL value.
    """
    packed = F.struct(*[F.col(c) for c in order + carry]).alias("_best")
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + carry])


def dedupe_copies(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` where rows sharing a key are exact copies.

    Raw tables read by :func:`carepulse.sources.tables.read_raw` carry a
    ``_row_id`` (file and row position).  Only the narrow ``(key, _row_id)``
    pairs are aggregated to find repeated keys; the wide rows are then kept or
    dropped by a join to that small set, so whole documents are never
    shuffled.  Without ``_row_id`` the rows are deduplicated by a shuffle.
    """
    if "_row_id" not in df.columns:
        return df.dropDuplicates([key])
    keep = (
        df.select(key, "_row_id")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_keep"))
        .where(F.col("_n") > 1)
        .select(key, "_keep")
    )
    return (
        df.join(sized_broadcast(keep), key, "left")
        .where(F.col("_keep").isNull() | (F.col("_row_id") == F.col("_keep")))
        .drop("_keep")
    )


def mark_present(df: DataFrame, keys: DataFrame, on: list[str], name: str) -> DataFrame:
    """Add boolean ``name``: true when ``df``'s ``on`` columns occur in ``keys``.

    A left join to the distinct keys with a marker; never NULL and never
    multiplies rows.
    """
    marker = keys.select(*on).distinct().withColumn(name, F.lit(True))
    return df.join(marker, on, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))

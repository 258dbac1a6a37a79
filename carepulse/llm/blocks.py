"""Bounded groups for comparing rows that share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def comparison_blocks(rows: DataFrame, key: str, row_id: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal rows into blocks so that every two rows of one ``key`` meet in exactly one cell.

    Rows whose key occurs once are left out.  The rows of a key are cut into
    chunks of about ``block_rows`` by a hash of ``row_id``; each pair of
    chunks, and each chunk with itself, is one cell.  A key with a third of
    all rows thus becomes many cells of bounded size.  Small cells share a
    block, so that a block holds a few thousand rows however many keys there are.

    Adds ``cell`` (long), ``chunk`` (int: the row's own chunk), ``crossed``
    (true when the cell pairs two different chunks, where only rows of
    different chunks are to be compared) and ``block`` (long, to group by).
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    sizes = sizes.withColumn("_chunks", F.ceil(F.col("_rows") / block_rows).cast("int"))
    dealt = sizes.agg(F.sum(F.col("_rows") * F.col("_chunks"))).first()[0] or 0
    blocks = max(1, -(-int(dealt) // block_rows))
    return (
        rows.join(sizes.drop("_rows"), key)
        .withColumn("chunk", F.pmod(F.xxhash64(row_id), F.col("_chunks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
        .withColumn("cell", F.xxhash64(key, F.least("chunk", "_other"), F.greatest("chunk", "_other")))
        .withColumn("crossed", F.col("chunk") != F.col("_other"))
        .withColumn("block", F.pmod("cell", F.lit(blocks)))
        .drop("_chunks", "_other")
    )

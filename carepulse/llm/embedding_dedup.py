"""Near-duplicate vectors by counting collisions on one-dimensional projections.

Vectors are projected on many random directions.  Two vectors at a small
distance land close together on nearly every direction; unrelated ones only on
some.  A pair therefore collides on a direction when one value lies in a window
centred on the other, and only pairs with enough collisions are verified by
their exact cosine.

To avoid counting every pair, the projections are also cut into strips and
grouped into tables of several directions; a pair is counted when it shares a
cell of strips in at least one table.  The number of directions per table
follows the size of the data, so that cells stay small, and the number of
tables follows from the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.blocks import comparison_blocks
from carepulse.operators.components import connected_components
from carepulse.sources.tables import saved

# Directions on which collisions are counted, and half the window in units of
# the largest distance that is still linked.
COUNTED = 32
WINDOW = 2.5
# Strip width, in standard deviations of a projected unit vector.
STRIP = 1.5
# Probability that a pair exactly at the threshold is missed, by each of the two filters.
MISS = 0.0005
SEED = 7


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; first by their largest value, so that squares neither vanish nor overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _normal_cdf(x: float) -> float:
    return 0.5 * (1 + math.erf(x / math.sqrt(2)))


def least_collisions(counted: int = COUNTED, window: float = WINDOW, miss: float = MISS) -> int:
    """The largest count that pairs at the threshold reach with probability ``1 - miss``."""
    p = 2 * _normal_cdf(window) - 1
    below = 0.0
    for k in range(counted + 1):
        below += math.comb(counted, k) * p**k * (1 - p) ** (counted - k)
        if below > miss:
            return k
    return counted


def table_plan(rows: int, distance: float, miss: float = MISS) -> tuple[int, int]:
    """Directions per table and number of tables for ``rows`` vectors of one label.

    ``distance`` is the largest linked distance between unit vectors.  A
    table gets as many directions as leave about four unrelated vectors in a cell.
    """
    apart = 1 / STRIP * distance * math.sqrt(2 / math.pi)
    together = 1 - apart
    # Share of unrelated pairs that fall into one strip of a standard normal.
    spread = _normal_cdf(STRIP / 2 / math.sqrt(2)) * 2 - 1
    directions = max(1, math.ceil(math.log(max(rows / 4, 1.01)) / -math.log(spread)))
    tables = max(1, math.ceil(math.log(miss) / math.log(1 - together**directions)))
    return directions, tables


def _comparable(embeddings: DataFrame) -> DataFrame:
    """Rows that can be linked: a label, and a finite vector that is neither null, empty nor zero."""
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(
        F.col("label").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def near_duplicates(embeddings: DataFrame, folder: str, min_cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``.

    Returns per input row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest ``vec_id`` reachable by links) and
    ``kept`` (true for that smallest one).  Rows without a label, and vectors
    that are null, empty, zero or not finite, link with nothing and are kept;
    vectors of different length never link.  Rows that share a ``vec_id`` get
    the most links and the smallest group of any of them; rows without one count
    as links of others but report none.  Every returned link is exact; a
    pair right at the threshold is missed with a probability of about 0.001,
    closer pairs far less often.  Intermediate tables go below ``folder``.
    """
    members = saved(_comparable(embeddings), f"{folder}/vectors")
    same = members.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("weight"))
    # Numbered as they are written: ids of vectors may be missing or repeated.
    same = saved(same.withColumn("rep", F.monotonically_increasing_id()), f"{folder}/distinct")
    largest = same.groupBy("label", F.size("vector").alias("d")).count().agg(F.max("count")).first()[0] or 0
    linked = saved(_links(same, largest, min_cosine, folder), f"{folder}/linked")
    weights = linked.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(linked.select("rep", "root"), f"{folder}/components")
    grouped = same.select("rep", "first_id").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "rep"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = (
        same.join(grouped.join(smallest, "component").select("rep", "component_id"), "rep")
        .join(weights, "rep", "left")
        .select(
            "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id"
        )
    )
    found = (
        members.join(named.where("n_links > 0"), ["label", "vector"])
        .groupBy("vec_id")
        .agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    )
    ids = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"))
    component = F.coalesce("component_id", "vec_id")
    return ids.join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def _links(same: DataFrame, largest: int, min_cosine: float, folder: str) -> DataFrame:
    """Per distinct vector and cell: ``rep``, ``links`` (weight of vectors linked there first) and ``root``."""
    distance = math.sqrt(max(0.0, 2 - 2 * min_cosine))
    directions, tables = table_plan(largest, distance)
    least = least_collisions()

    def random_directions(d: int, n: int, seed: int) -> np.ndarray:
        return np.random.default_rng([SEED, seed, d]).standard_normal((d, n))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weave = np.random.default_rng(SEED).integers(1, 1 << 62, size=directions, dtype=np.int64) | 1
        shift = np.random.default_rng(SEED + 1).random(directions * tables) * STRIP
        for batch in batches:
            vectors = batch.column(1).to_pylist()
            codes = np.zeros((len(vectors), tables), dtype=np.int64)
            lengths = np.array([len(v) for v in vectors])
            for d in np.unique(lengths):
                own = np.flatnonzero(lengths == d)
                unit = _unit(np.array([vectors[i] for i in own], dtype=np.float64))
                strips = np.floor((unit @ random_directions(d, directions * tables, 0) + shift) / STRIP).astype(np.int64)
                codes[own] = (strips.reshape(len(own), tables, directions) * weave).sum(axis=2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(codes), type=pa.list_(pa.int64()))], names=["rep", "codes"]
            )

    coded = same.select("rep", "vector").mapInArrow(cells, "rep long, codes array<long>")
    same = saved(
        same.select("rep", "label", "weight", "vector").join(coded, "rep"), f"{folder}/coded"
    )
    keys = same.select("rep", "label", F.size("vector").alias("d"), F.posexplode("codes").alias("table", "code"))
    keys = keys.select("rep", "table", F.xxhash64("label", "d", "table", "code").alias("key"))
    dealt = comparison_blocks(keys, "key", "rep").join(same, "rep")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        out = []
        lengths = block["vector"].map(len).to_numpy()
        for d in np.unique(lengths):
            own = block[lengths == d].sort_values("cell", kind="stable")
            unit = _unit(np.stack(own["vector"].to_numpy()))
            spots = (unit @ random_directions(d, COUNTED, 1)).astype(np.float32)
            codes = np.stack(own["codes"].to_numpy())
            rep, chunk, weight, cell, table, crossed = (
                own[k].to_numpy() for k in ("rep", "chunk", "weight", "cell", "table", "crossed")
            )
            bounds = [0, *(np.flatnonzero(np.diff(cell)) + 1), len(cell)]
            for lo, hi in zip(bounds, bounds[1:]):
                if hi - lo > 1:
                    at = slice(lo, hi)
                    parts = chunk[at] if crossed[lo] else None
                    links, root = compare_cell(unit[at], spots[at], codes[at], weight[at], table[lo], parts)
                    found = (links > 0) | (root != np.arange(hi - lo))
                    out.append((rep[at][found], links[found], rep[at][root[found]]))
        columns = zip(*out) if out else ([np.array([], dtype=np.int64)] for _ in range(3))
        return pd.DataFrame({k: np.concatenate(list(v)) for k, v in zip(("rep", "links", "root"), columns)})

    def compare_cell(unit, spots, codes, weight, table, parts) -> tuple[np.ndarray, np.ndarray]:
        n = len(unit)
        links = np.zeros(n, dtype=np.int64)
        root = np.arange(n)
        step = max(1, (1 << 21) // (n * COUNTED))
        for at in range(0, n, step):
            windows = np.abs(spots[at : at + step, None, :] - spots[None, at:, :]) <= WINDOW * distance
            a, b = np.nonzero(windows.sum(axis=2, dtype=np.uint8) >= least)
            a, b = a + at, b + at
            fit = (a < b) if parts is None else (a < b) & (parts[a] != parts[b])
            a, b = a[fit], b[fit]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine
            a, b = a[near], b[near]
            _join(root, a, b)
            # A pair that already met in an earlier table was counted there.
            new = ~(codes[a, :table] == codes[b, :table]).any(axis=1)
            np.add.at(links, a[new], weight[b[new]])
            np.add.at(links, b[new], weight[a[new]])
        return links, root

    return dealt.groupBy("block").applyInPandas(compare, "rep long, links long, root long")


def _join(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Merge the groups of linked rows; ``root`` holds the smallest row of each group."""
    while len(x):
        rx, ry = root[x], root[y]
        apart = rx != ry
        x, y, rx, ry = x[apart], y[apart], rx[apart], ry[apart]
        np.minimum.at(root, np.maximum(rx, ry), np.minimum(rx, ry))
        while (root[root] != root).any():
            root[:] = root[root]

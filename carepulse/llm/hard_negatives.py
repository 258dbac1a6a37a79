"""Mining hard negatives: rows of another label that score close to a positive.

Scores are inner products of integer vectors.  With one more component that
gives all rows the same length, a higher score is a smaller distance, so a
window of scores is a ring around the anchor.

Rows are dealt into chunks, and each chunk is indexed by a tree.  A node has
several split points; every row below it belongs to its nearest one.  The node
also stores, for each split point, the range of its distances to the rows of
every sibling subtree.  A search measures an anchor's distance to the split
points and leaves out each subtree whose range from any of them cannot meet the
anchor's ring.  Rows in the leaves that remain are scored exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.sources.tables import saved

# Rows of a chunk, and of a leaf.
CHUNK_ROWS = 8192
LEAF_ROWS = 256
SPLITS = 8
# Anchors that are sent to all executors at once, and queries that a task searches together.
BATCH_ANCHORS = 16384
SEARCH_ROWS = 4096
SEED = 11


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point serves while it is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class SplitTree:
    """Rows of one chunk: ``ids`` ascending, integer ``vectors`` and ``labels``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.labels = ids[order], vectors[order], labels[order]
        lengths = np.einsum("ij,ij->i", vectors[order].astype(np.float64), vectors[order].astype(np.float64))
        self.reach = float(lengths.max(initial=0))
        # The extra component makes all rows equally long.
        self.points = np.column_stack([self.vectors, np.sqrt(self.reach - lengths)])
        self.root = self._node(np.arange(len(ids)), np.random.default_rng(SEED))
        del self.points

    def _node(self, rows: np.ndarray, rng: np.random.Generator):
        if len(rows) <= LEAF_ROWS:
            return rows
        pool = rng.choice(rows, min(len(rows), 4 * SPLITS), replace=False)
        chosen = [pool[0]]
        nearest = np.full(len(pool), np.inf)
        while len(chosen) < SPLITS:
            nearest = np.minimum(nearest, np.linalg.norm(self.points[pool] - self.points[chosen[-1]], axis=1))
            if nearest.max() == 0:
                break
            chosen.append(pool[np.argmax(nearest)])
        splits = self.points[chosen]
        away = distances(self.points[rows], splits)
        home = np.argmin(away, axis=1)
        parts = [np.flatnonzero(home == j) for j in range(len(chosen))]
        parts = [p for p in parts if len(p)]
        if len(parts) == 1:
            return rows
        near = np.array([away[p].min(axis=0) for p in parts]).T
        far = np.array([away[p].max(axis=0) for p in parts]).T
        return splits, near, far, [self._node(rows[p], rng) for p in parts]

    def search(self, found: "Best") -> None:
        """Offer every row that can still be among the best of each query."""
        lengths = np.einsum("ij,ij->i", found.vectors.astype(np.float64), found.vectors.astype(np.float64))
        points = np.column_stack([found.vectors, np.zeros(len(found.vectors))])
        # Margin for rounding of distances.
        slack = 1e-6 * (1 + np.sqrt(self.reach + lengths))

        def ring(score: np.ndarray, own: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(self.reach + lengths[own] - 2 * score, 0))

        def visit(node, own: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                for at in range(0, len(node), LEAF_ROWS):
                    rows = node[at : at + LEAF_ROWS]
                    found.offer(own, self.ids[rows], self.labels[rows], _scores(found.vectors[own], self.vectors[rows]))
                return
            splits, near, far, children = node
            away = distances(points[own], splits)
            # Subtrees that lie closest to most queries come first, so that later ones fall away.
            for j in np.argsort((away[:, :, None] + near[None]).min(axis=1).mean(axis=0)):
                outer = ring(found.least[own], own) + slack[own]
                inner = ring(found.most[own], own) - slack[own]
                least = np.maximum(away - far[:, j], near[:, j] - away).max(axis=1)
                most = (away + far[:, j]).min(axis=1)
                open_ = (least <= outer) & (most >= inner)
                if open_.any():
                    visit(children[j], own[open_])

        if len(self.ids) and len(found.vectors):
            visit(self.root, np.arange(len(found.vectors)))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of ``a`` to every row of ``b``, of which there are few."""
    return np.stack([np.linalg.norm(a - row, axis=1) for row in b], axis=1)


class Best:
    """The ``k`` highest-scoring rows per query within its window of scores; ties go to the smaller id.

    ``same_label`` tells whether rows of the query's own label are wanted, or all others.
    """

    def __init__(self, queries: pd.DataFrame, vectors: np.ndarray, k: int, same_label: bool) -> None:
        self.k, self.same = k, same_label
        self.own_ids, self.labels = queries["anchor_id"].to_numpy(), queries["label"].to_numpy()
        self.vectors = vectors
        self.low = queries["low"].to_numpy(dtype=np.float64)
        self.most = queries["high"].to_numpy(dtype=np.float64)
        self.least = self.low.copy()
        self.query, self.id, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def offer(self, own: np.ndarray, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.least[own, None]) & (scores <= self.most[own, None])
        fits &= (labels == self.labels[own, None]) == self.same
        fits &= ids != self.own_ids[own, None]
        query, row = np.nonzero(fits)
        if not len(query):
            return
        touched = np.zeros(len(self.least), dtype=bool)
        touched[own[query]] = True
        again = touched[self.query]
        q = np.concatenate([self.query[again], own[query]])
        i = np.concatenate([self.id[again], ids[row]])
        s = np.concatenate([self.score[again], scores[query, row]])
        order = np.lexsort((i, -s, q))
        q, i, s = q[order], i[order], s[order]
        first = np.flatnonzero(np.r_[True, q[1:] != q[:-1]])
        rank = np.arange(len(q)) - np.repeat(first, np.diff(np.r_[first, len(q)]))
        kept = rank < self.k
        self.least[q[rank == self.k - 1]] = s[rank == self.k - 1]
        self.query = np.concatenate([self.query[~again], q[kept]])
        self.id = np.concatenate([self.id[~again], i[kept]])
        self.score = np.concatenate([self.score[~again], s[kept]])


def build_index(items: DataFrame, folder: str) -> DataFrame:
    """One row per chunk of rows with its ``tree``, stored below ``folder``."""
    size = items.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("d")).first()
    chunks, width = max(1, -(-size["n"] // CHUNK_ROWS)), size["d"] or 0

    def build(chunk: pd.DataFrame) -> pd.DataFrame:
        tree = SplitTree(chunk["vec_id"].to_numpy(), _matrix(chunk["vector"], width), chunk["label"].to_numpy())
        return pd.DataFrame({"width": [width], "tree": [pickle.dumps(tree)]})

    dealt = items.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)))
    return saved(dealt.groupBy("chunk").applyInPandas(build, "width int, tree binary"), f"{folder}/index")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _search(index: DataFrame, queries: DataFrame, keys: list[str], k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows for each query; one bounded batch of queries at a time goes to all executors.

    ``queries`` has ``keys``, ``anchor_id``, ``label``, ``vector``, ``low``, ``high`` and ``batch``.
    """
    batches = queries.agg(F.max("batch")).first()[0]
    spark, parts = index.sparkSession, []
    schema = "".join(f"{key} long, " for key in keys) + "id long, score long"
    for number in range((batches if batches is not None else -1) + 1):
        own = spark.sparkContext.broadcast(queries.where(F.col("batch") == number).toPandas())

        def run(trees: Iterator[pd.DataFrame], own=own) -> Iterator[pd.DataFrame]:
            searches: list[tuple[pd.DataFrame, Best]] = []
            for part in trees:
                for width, tree in zip(part["width"], part["tree"]):
                    if not searches:
                        slices = (own.value[at : at + SEARCH_ROWS] for at in range(0, len(own.value), SEARCH_ROWS))
                        searches = [(asked, Best(asked, _matrix(asked["vector"], width), k, same_label)) for asked in slices]
                    tree = pickle.loads(tree)
                    for _, found in searches:
                        tree.search(found)
            for asked, found in searches:
                named = {key: asked[key].to_numpy()[found.query] for key in keys}
                yield pd.DataFrame({**named, "id": found.id, "score": found.score})

        parts.append(index.mapInPandas(run, schema))
    out = parts[0] if parts else spark.createDataFrame([], schema)
    for part in parts[1:]:
        out = out.unionByName(part)
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame, folder: str, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """Hard negatives for each anchor and each of its best positives.

    ``vectors`` has ``vec_id``, ``label``, ``vector`` (array of integers) and the
    boolean ``is_anchor``.  An anchor's positives are the other rows of its
    label with the highest scores; negatives are the best rows of other labels
    whose score lies between ``low`` and ``high`` percent of the positive's.
    Ties go to the smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without negatives has
    no rows.  Rows without id, label, vector or any component take no part.  Of
    rows that share a ``vec_id``, the one with the smallest label, then vector,
    counts.  Shorter vectors are read as if they ended in zeros.  Intermediate
    tables go below ``folder``.
    """
    whole = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    own = F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"), F.coalesce("is_anchor", F.lit(False)).alias("is_anchor"))
    items = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
    items = items.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(own).alias("own")).select("vec_id", "own.*")
    items = saved(items, f"{folder}/items")
    index = build_index(items, folder)
    anchors = items.where("is_anchor").withColumnRenamed("vec_id", "anchor_id")
    batches = max(1, -(-anchors.count() // BATCH_ANCHORS))
    anchors = anchors.withColumn("batch", F.pmod(F.xxhash64("anchor_id"), F.lit(batches)).cast("int"))
    asked = anchors.select("anchor_id", "label", "vector", "batch", F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    pairs = _search(index, asked, ["anchor_id"], positives, same_label=True)
    pairs = saved(pairs.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), f"{folder}/positives")
    score = F.col("positive_score")
    windows = pairs.join(anchors, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", "label", "vector", "batch",
        F.ceil(score * F.lit(low) / 100).alias("low"), F.floor(score * F.lit(high) / 100).alias("high"),
    )
    found = _search(index, windows.where("low <= high"), ["anchor_id", "positive_id", "positive_score"], negatives, same_label=False)
    return found.select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )

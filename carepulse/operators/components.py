"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.sources.tables import saved


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Component of every node that occurs in ``links``.

    ``links`` has two columns of node ids, both of one orderable type.  The result has ``node`` and
    ``component``, the smallest node id reachable.  Loops, repeated links and
    null ends are ignored; an empty table gives an empty result.

    Each step points every node at the first node of its neighbourhood in a
    random order (a hash that changes per step) and replaces links by links
    between those parents.  The table shrinks by a constant factor, so the
    number of steps is logarithmic in the longest path, and a node with very
    many links is only ever aggregated or joined.  Tables of each step are
    written below ``folder``.
    """
    a, b = links.columns[:2]
    left = links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    left = saved(left.where("a <> b").distinct(), f"{folder}/links-0")
    levels: list[DataFrame] = []
    while not left.isEmpty():
        step = len(levels)

        def order(name: str) -> Column:
            return F.struct(F.xxhash64(F.col(name), F.lit(step)).alias("o"), F.col(name).alias("n"))

        ends = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = (
            ends.groupBy("a")
            .agg(F.min(order("b")).alias("first"))
            .select(F.col("a").alias("node"), F.least(F.col("first"), order("a"))["n"].alias("parent"))
        )
        parents = saved(parents, f"{folder}/parents-{step}")
        to_a = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        to_b = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        left = (
            left.join(to_a, "a")
            .join(to_b, "b")
            .where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct()
        )
        left = saved(left, f"{folder}/links-{step + 1}")
        levels.append(parents)
    if not levels:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = levels[-1].select("node", F.col("parent").alias("root"))
    for parents in reversed(levels[:-1]):
        above = roots.select(F.col("node").alias("parent"), F.col("root"))
        roots = parents.join(above, "parent", "left").select(
            "node", F.coalesce("root", "parent").alias("root")
        )
    roots = saved(roots, f"{folder}/roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")

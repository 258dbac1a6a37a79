"""Benchmark items that occur inside documents, by size-partitioned MinHash containment.

Test items are short and documents long, so their resemblance is tiny even
when a document holds a whole item.  The search therefore asks for
containment: which share of an item's word shingles occurs in the document.

Each item is represented by its MinHash sketch, its shingles with the smallest
hashes.  Items are partitioned by size: small ones are sketched whole, larger
ones by a fixed number of shingles, and each partition has its own number of
matches that an item contained to the wanted degree reaches almost surely.
Documents stream past the sketches; the pairs that pass are verified by the
exact containment of all shingles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.sources.tables import saved

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Shingles in the sketch of an item; smaller items are sketched whole.
SKETCH_SIZE = 32
# Standard deviations that a contained item's matches may fall short of their mean.
SLACK = 4.0
# Items per pass over the documents: bounds the broadcast sketches to about 50 MB.
ITEMS_PER_PASS = 20_000


# Letters of scripts that do not put spaces between words; each counts as a word of its own.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}&&\p{L}]"


def words(text: Column) -> Column:
    """Lower-cased runs of letters, marks and digits; letters of unspaced scripts with their marks stand alone."""
    spaced = r"[^\p{L}\p{M}\p{N}]+"
    single = rf"{spaced}|(?={UNSPACED})|(?<={UNSPACED})(?=[\p{{L}}\p{{N}}])"
    # Looking around every character is slow, and few texts need it.
    split = F.when(text.rlike(UNSPACED), F.split(F.lower(text), single)).otherwise(F.split(F.lower(text), spaced))
    return F.array_remove(split, "")


def shingles(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Replace ``text`` by ``name``: its distinct shingles of ``size`` words, none if there are fewer words.

    The words are a column of their own, so that a text is split once and not for each shingle.
    """
    split = rows.withColumn("w", words(F.col("text")))
    starts = F.when(F.size("w") >= size, F.sequence(F.lit(1), F.size("w") - size + 1))
    joined = F.transform(starts, lambda i: F.concat_ws(" ", F.slice("w", i, size)))
    return split.withColumn(name, F.array_distinct(F.coalesce(joined, F.array().cast("array<string>")))).drop("w", "text")


def item_sketches(items: DataFrame, size: int, min_containment: float) -> DataFrame:
    """Sketch of every item: ``item_id``, ``shingle`` hash and ``needed`` matches."""
    own = F.transform(F.col("all"), lambda s: F.xxhash64(*[F.split(s, " ")[i] for i in range(size)]))
    kept = F.least(F.size("all"), F.lit(SKETCH_SIZE))
    # A whole sketch of n shingles has at least ceil(n * containment) matches; a
    # sample of them varies around that share.
    spread = F.when(F.size("all") > SKETCH_SIZE, SLACK * F.sqrt(kept * min_containment * (1 - min_containment)))
    needed = F.ceil(kept * min_containment - F.coalesce(spread, F.lit(0.0)) - 1e-9)
    return items.where(F.size("all") > 0).select(
        "item_id",
        F.greatest(needed, F.lit(1)).cast("int").alias("needed"),
        F.explode(F.slice(F.array_sort(own), 1, SKETCH_SIZE)).alias("shingle"),
    )


def _sketched_matches(documents: DataFrame, sketches: DataFrame, size: int) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` whose sketch has enough matches in the document."""
    tokens = documents.select("doc_id", words(F.col("text")).alias("w"))
    # An outer explode keeps the optimizer from splitting each text a second time for a size filter.
    placed = tokens.select("doc_id", "w", F.explode_outer(F.sequence(F.lit(0), F.greatest(F.size("w") - size, F.lit(0)))).alias("i"))
    hashed = placed.select("doc_id", F.xxhash64(*[F.get("w", F.col("i") + k) for k in range(size)]).alias("shingle"))
    return (
        hashed.join(F.broadcast(sketches), "shingle")
        .groupBy("doc_id", "item_id", "needed", "shingle")
        .agg(F.lit(1).alias("one"))
        .groupBy("doc_id", "item_id", "needed")
        .agg(F.count("one").alias("matches"))
        .where("matches >= needed")
        .select("doc_id", "item_id")
    )


def contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    folder: str,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Documents that contain at least ``min_containment`` of a benchmark item's shingles.

    Returns one row per document and item: ``doc_id``, ``item_id``,
    ``item_shingles``, ``found_shingles`` and ``containment``.  Rows without an
    id or a text are skipped.  An item of fewer than ``shingle_words`` words is
    one shingle: it is found where all its words follow each other; an item
    without any word is never found.  Repeated rows of an id count as one text
    if equal, and are judged by the best of them otherwise.  Intermediate
    tables go below ``folder``.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id is not null and text is not null"
    )
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null").distinct()
    sized = saved(items.withColumn("size", F.least(F.size(words(F.col("text"))), F.lit(shingle_words))), f"{folder}/benchmark")
    # One search per shingle size; most benchmarks have long items only.
    sizes = sorted(row["size"] for row in sized.where("size > 0").select("size").distinct().collect())
    found = [
        _containing(documents, sized.where(F.col("size") == size).drop("size"), f"{folder}/words-{size}", size, min_containment)
        for size in sizes or [shingle_words]
    ]
    return reduce(DataFrame.unionByName, found)


def _containing(documents: DataFrame, items: DataFrame, folder: str, shingle_words: int, min_containment: float) -> DataFrame:
    """The search for items that are cut into shingles of one size."""
    items = saved(shingles(items, shingle_words, "all"), f"{folder}/items")
    sketches = saved(item_sketches(items, shingle_words, min_containment), f"{folder}/sketches")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = [
        _sketched_matches(documents, sketches.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k), shingle_words)
        for k in range(passes)
    ]
    pairs = saved(reduce(DataFrame.unionByName, found), f"{folder}/pairs")
    own = shingles(documents.join(pairs.select("doc_id").distinct(), "doc_id"), shingle_words, "own")
    contained = F.size(F.array_intersect("all", "own"))
    return (
        own.join(pairs, "doc_id")
        .join(items, "item_id")
        .select("doc_id", "item_id", F.size("all").alias("item_shingles"), contained.alias("found_shingles"))
        .withColumn("containment", F.col("found_shingles") / F.col("item_shingles"))
        .where(F.col("containment") >= min_containment)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("containment", "item_shingles", "found_shingles")).alias("best"))
        .select("doc_id", "item_id", "best.item_shingles", "best.found_shingles", "best.containment")
    )

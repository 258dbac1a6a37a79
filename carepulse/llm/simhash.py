"""Near-duplicate documents by SimHash, compared on bit planes.

A fingerprint has 64 bits; bit *i* is set when more than half of the
document's shingle hashes have it set.  Documents whose fingerprints differ in
at most ``max_distance`` bits are linked, and links form groups.

Finding the links: the 64 bits are cut into ``max_distance + 2`` bands.  Two
fingerprints within the distance agree on at least two whole bands, so sharing
the values of some two bands selects candidates without losing any link.
Candidates meet in bounded blocks, where :func:`links_within` compares all of
them 64 at a time on bit planes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.blocks import comparison_blocks
from carepulse.operators.components import connected_components
from carepulse.sources.tables import saved
from carepulse.llm.text import ascii_words, utf8_texts

HASH_SEED = 42
BITS = 64
# Rows of a comparison that are held at once, in fingerprints.
QUERY_ROWS = 512
# Planes added between two looks for words whose 64 lanes are all too far.
PLANES_PER_LOOK = 8


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one text; zero when it has no words."""
    words = ascii_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashed = xxhash.xxh64_intdigest
    last = max(1, len(words) - shingle_words + 1)
    width = min(shingle_words, len(words)) - 1
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, last, 1 << 16):
        upto = min(last, at + (1 << 16))
        hashes = np.fromiter(
            (hashed(joined[a : b - 1], HASH_SEED) for a, b in zip(starts[at:upto], ends[at + width : upto + width])),
            dtype="<u8",
            count=upto - at,
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) per row of ``documents``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in utf8_texts(batch.column(1))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def links_within(prints: np.ndarray, radius: int) -> np.ndarray:
    """Packed link matrix: bit *j* of row *i* is set when prints *i* and *j* differ in at most ``radius`` bits.

    The prints are stored as 64 bit planes, each holding one bit of 64 prints
    per word.  For every print, its difference to 64 others is one XOR per
    plane, added to bit-sliced counters by carry-save steps.  The counters
    start so that the top bit marks a distance above the radius and stays set.
    Words in which all 64 lanes carry that mark are abandoned.
    """
    n = len(prints)
    words = -(-n // 64)
    bits = np.zeros((64, words * 64), dtype=np.uint8)
    bits[:, :n] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    width = int(radius).bit_length() or 1
    start = (1 << width) - 1 - radius
    valid = np.packbits(np.arange(words * 64) < n, bitorder="little").view(np.uint64)
    out = np.zeros((n, words), dtype=np.uint64)
    for at in range(0, n, QUERY_ROWS):
        own = prints[at : at + QUERY_ROWS]
        row, word = (x.ravel() for x in np.indices((len(own), words)))
        counters = [np.full(len(row), full if start >> k & 1 else 0, dtype=np.uint64) for k in range(width)]
        over = np.zeros(len(row), dtype=np.uint64)
        for p in range(BITS):
            set_here = np.where(own >> np.uint64(p) & np.uint64(1), full, np.uint64(0))
            carry = planes[p][word] ^ set_here[row]
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over |= carry
            if p % PLANES_PER_LOOK == PLANES_PER_LOOK - 1:
                alive = np.flatnonzero(over != full)
                if len(alive) < len(over):
                    row, word, over = row[alive], word[alive], over[alive]
                    counters = [c[alive] for c in counters]
                if not len(alive):
                    break
        out[at + row, word] = ~over & valid[word]
    return out


def first_reachable(matrix: np.ndarray) -> np.ndarray:
    """Index of the first row in each row's group, from a packed symmetric link matrix."""
    n, words = matrix.shape
    group = np.arange(n)
    unseen = np.full(words, 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    linked = np.bitwise_count(matrix).sum(axis=1) > 1
    for seed in np.flatnonzero(linked):
        if not unseen[seed >> 6] >> np.uint64(seed & 63) & np.uint64(1):
            continue
        front = np.array([seed])
        while len(front):
            group[front] = seed
            np.bitwise_and.at(unseen, front >> 6, ~(np.uint64(1) << (front & 63).astype(np.uint64)))
            reach = np.bitwise_or.reduce(matrix[front], axis=0) & unseen
            front = np.flatnonzero(np.unpackbits(reach.view(np.uint8), bitorder="little"))
    return group


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has one row per distinct ``fingerprint``.  Not every close pair
    is returned: within a block, each member of a group is linked to the
    group's first member, which keeps the output linear in the input.
    """
    bands = max_distance + 2
    cuts = [round(BITS * k / bands) for k in range(bands + 1)]
    value = [
        F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1).cast("long"))
        for lo, hi in zip(cuts, cuts[1:])
    ]
    keys = [F.xxhash64(F.lit(i), F.lit(j), value[i], value[j]) for i, j in combinations(range(bands), 2)]
    rows = prints.select("fingerprint", F.explode(F.array(*keys)).alias("band_key"))
    dealt = comparison_blocks(rows, "band_key", "fingerprint")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        own = np.unique(block["fingerprint"].to_numpy())
        first = first_reachable(links_within(own.view(np.uint64), max_distance))
        apart = first != np.arange(len(own))
        return pd.DataFrame({"a": own[first[apart]], "b": own[apart]})

    return dealt.select("block", "fingerprint").groupBy("block").applyInPandas(compare, "a long, b long")


def near_duplicates(documents: DataFrame, folder: str, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lower-case
    hex digits) and ``component_id``, the smallest ``doc_id`` of its group.  A
    null or wordless text has fingerprint zero, which links like any other.  A
    row without ``doc_id`` keeps its fingerprint and takes its group's id.
    Intermediate tables go below ``folder``.
    """
    prints = saved(fingerprints(documents, shingle_words), f"{folder}/fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), f"{folder}/distinct")
    links = fingerprint_links(nodes.select("fingerprint"), max_distance)
    groups = connected_components(links, f"{folder}/components")
    grouped = nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = saved(grouped.join(smallest, "component").select("fingerprint", "component_id"), f"{folder}/groups")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

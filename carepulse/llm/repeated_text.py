"""Removing long passages that occur more than once in a corpus.

A byte goes when it lies in a string of ``length`` bytes that also starts
anywhere else, in the same text or another one.  Three steps find these strings:

1. Every string of ``length`` bytes is assigned to the smallest of its shorter
   grams, by hash.  Equal strings have the same smallest gram at the same place,
   so strings can only repeat where their grams do.  Neighbouring strings with
   one gram form a piece; most pieces of a text are alone with their gram and
   need no further look.
2. Pieces that occur again as a whole repeat with all their strings.  Within a
   task, such copies are told by one row, so that a passage shared by very many
   texts reaches no single task as often as it occurs.
3. What remains are different pieces around one gram, mostly where a shared
   passage begins or ends.  They are compared with a suffix array per block of
   pieces: neighbours in it that agree on all whole symbols of a string, and on
   the bytes at its two ends, are the same string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.blocks import comparison_blocks
from carepulse.llm.suffix_order import suffix_order
from carepulse.llm.text import utf8_texts
from carepulse.sources.tables import saved

# Bytes of a symbol of the suffix arrays.
SYMBOL = 16
# Bytes of text whose copied pieces are told by one row.
BUFFER_BYTES = 32_000_000
# Start positions handled at once; the place within such a part fits the low bits of a gram's rank.
PART_BITS = 20
MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
PIECE = "text_key long, start long, starts int, gram_at int, gram long, digest long, copies int"


def _mixed(a: np.ndarray) -> np.ndarray:
    a = a * MIX[0]
    return a ^ a >> np.uint64(31)


def _words(text: bytes) -> np.ndarray:
    """The eight bytes from every position on, as one number each."""
    return np.ndarray((len(text) - 7,), dtype="<u8", buffer=text, strides=(1,))


def _grams(text: bytes, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every position on."""
    hashes, have = _mixed(_words(text)), 8
    while have < size:
        step = min(have, size - have)
        hashes = _mixed(hashes[:-step] * MIX[1] + hashes[step:] * MIX[2])
        have += step
    return hashes


def _least(a: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        a = np.minimum(a[:-step], a[step:])
        have += step
    return a


def text_pieces(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Pieces of a text: first start, number of starts, place of the gram and its hash.

    The strings of a piece start at consecutive positions and share their smallest gram.
    """
    size = length // 2
    out = []
    low = np.uint64((1 << PART_BITS) - 1)
    part = (1 << PART_BITS) - length
    for first in range(0, len(text) - length + 1, part):
        own = text[first : first + part + length - 1]
        hashes = _grams(own, size)
        ranks = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
        place = (_least(ranks, length - size + 1) & low).astype(np.int64)
        at = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        out.append((first + at, np.diff(np.r_[at, len(place)]), first + place[at], hashes[place[at]].view(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, dtype=np.int64),) * 4


def pieces(texts: DataFrame, length: int) -> DataFrame:
    """All pieces of ``text_key`` and ``text``, with a ``digest`` of their bytes.

    ``copies`` is one for a piece of its own.  Of pieces with equal bytes in one
    buffer of texts, the first has their number and the others have zero.
    """

    def table(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*rows)]
        gram, digest = columns[-2:]
        order = np.lexsort((digest, gram))
        first = np.flatnonzero(np.r_[True, (np.diff(gram[order]) != 0) | (np.diff(digest[order]) != 0)])
        copies = np.zeros(len(gram), dtype=np.int64)
        copies[order[first]] = np.diff(np.r_[first, len(gram)])
        names = [field.split()[0] for field in PIECE.split(", ")]
        types = [pa.int32() if field.endswith("int") else pa.int64() for field in PIECE.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip([*columns, copies], types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
                if len(text) < length:
                    continue
                start, starts, gram_at, gram = text_pieces(text, length)
                ends = (start + starts + length - 1).tolist()
                digest = np.fromiter(map(xxhash.xxh64_intdigest, map(text.__getitem__, map(slice, start.tolist(), ends))), np.uint64, len(start))
                rows.append((np.full(len(start), key), start, starts, gram_at - start, gram, digest.view(np.int64)))
                size += len(text)
            if size > BUFFER_BYTES:
                yield table(rows)
                rows, size = [], 0
        if rows:
            yield table(rows)

    return texts.select("text_key", "text").mapInArrow(run, PIECE)


def repeated_strings(own: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of repeated strings in the pieces of one block: ``text_key``, ``first`` and ``last`` start.

    ``own`` has ``text_key``, ``start``, ``starts``, ``gram_at`` and the bytes of each piece (``piece``).
    """
    starts = own["starts"].to_numpy(dtype=np.int64)
    # Symbols are cut at fixed places before and after the gram, so equal strings are cut alike.
    lead = -own["gram_at"].to_numpy(dtype=np.int64) % SYMBOL
    held = [b"\0" * a + piece + b"\0" * (-(a + len(piece)) % SYMBOL) for a, piece in zip(lead, own["piece"])]
    base = np.cumsum([0, *map(len, held[:-1])]) + lead
    text = b"".join(held) + b"\0" * 8
    whole = (length - SYMBOL + 1) // SYMBOL

    halves = np.frombuffer(text, dtype=">u8", count=len(text) // 8 - 1).reshape(-1, 2).astype(np.uint64)
    order = np.lexsort((halves[:, 1], halves[:, 0]))
    symbols = np.empty(len(order), dtype=np.int64)
    symbols[order] = np.cumsum(np.r_[False, (np.diff(halves[order], axis=0) != 0).any(axis=1)])

    # All strings: their piece, first byte, and the first symbol that begins inside them.
    piece = np.repeat(np.arange(len(own)), starts)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(starts) - starts, starts)
    byte = base[piece] + offset
    first = -(-byte // SYMBOL)
    used = np.zeros(len(symbols), dtype=bool)
    used[first] = True
    sorted_ = suffix_order(symbols)
    sorted_ = sorted_[used[sorted_]]
    same = np.ones(len(sorted_) - 1, dtype=bool)
    for k in range(whole):
        same &= symbols[sorted_[1:] + k] == symbols[sorted_[:-1] + k]
    cluster = np.zeros(len(symbols), dtype=np.int64)
    cluster[sorted_] = np.cumsum(np.r_[True, ~same])
    shared = np.zeros(len(symbols), dtype=bool)
    shared[sorted_[1:][same]] = shared[sorted_[:-1][same]] = True

    open_ = np.flatnonzero(shared[first])
    words = _words(text)
    rest = length - whole * SYMBOL
    ends = [0, 8, *range(length - rest, length - 8, 8), length - 8]
    values = [cluster[first[open_]].astype(np.uint64), *(words[byte[open_] + e] for e in ends)]
    mixed = np.zeros(len(open_), dtype=np.uint64)
    for v in values:
        mixed = _mixed(mixed + v)
    order = np.argsort(mixed, kind="stable")
    equal = np.ones(max(0, len(order) - 1), dtype=bool)
    for v in values:
        equal &= v[order[1:]] == v[order[:-1]]
    repeated = np.zeros(len(piece), dtype=bool)
    repeated[open_[order[1:][equal]]] = repeated[open_[order[:-1][equal]]] = True

    at = np.flatnonzero(repeated)
    begins = np.r_[True, (np.diff(at) != 1) | (np.diff(piece[at]) != 0)][: len(at)]
    head, tail = at[begins], at[np.r_[begins[1:], True][: len(at)]]
    start = own["start"].to_numpy(dtype=np.int64)
    return pd.DataFrame(
        {"text_key": own["text_key"].to_numpy()[piece[head]], "first": start[piece[head]] + offset[head], "last": start[piece[head]] + offset[tail]}
    )


def repeated_starts(texts: DataFrame, folder: str, length: int) -> DataFrame:
    """``text_key``, ``first`` and ``last``: runs of positions where a repeated string starts."""
    found = saved(pieces(texts, length), f"{folder}/pieces")
    by_gram, alike = Window.partitionBy("gram"), Window.partitionBy("gram", "digest")
    told = (
        found.where("copies > 0")
        .withColumn("varied", F.min("digest").over(by_gram) != F.max("digest").over(by_gram))
        .withColumn("copies", F.sum("copies").over(alike))
        .withColumn("number", F.row_number().over(alike.orderBy("text_key", "start")))
    )
    told = saved(told.where("varied or copies > 1"), f"{folder}/repeated-grams")
    span = ["text_key", F.col("start").alias("first"), (F.col("start") + F.col("starts") - 1).alias("last")]
    copied = found.where("copies = 0").select(*span).unionByName(told.where("copies > 1").select(*span))

    compared = comparison_blocks(told.where("varied and number = 1").drop("copies"), "gram", "digest")
    places = compared.groupBy("text_key").agg(F.collect_list(F.struct("start", "starts", "gram_at", "block")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, wanted in zip(batch["text_key"].to_pylist(), utf8_texts(batch["text"]), batch["places"].to_pylist()):
                for p in wanted:
                    piece = text[p["start"] : p["start"] + p["starts"] + length - 1]
                    rows.append((p["block"], key, p["start"], p["starts"], p["gram_at"], piece))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=columns), schema=schema, preserve_index=False)

    columns = ["block", "text_key", "start", "starts", "gram_at", "piece"]
    schema = pa.schema([*((c, pa.int64()) for c in columns[:-1]), ("piece", pa.binary())])
    cut_out = texts.join(places, "text_key").mapInArrow(cut, "block long, text_key long, start long, starts long, gram_at long, piece binary")
    compared = cut_out.groupBy("block").applyInPandas(
        lambda own: repeated_strings(own.drop_duplicates(["text_key", "start"]), length), "text_key long, first long, last long"
    )
    return copied.unionByName(compared)


def _spans(runs: list[dict], length: int) -> list[tuple[int, int]]:
    """Maximal covered stretches of bytes, from runs of start positions."""
    out: list[tuple[int, int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in runs):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last + length))
        else:
            out.append((first, last + length))
    return out


def without_repeats(documents: DataFrame, folder: str, length: int = 200) -> DataFrame:
    """Cut every byte out of ``text`` that a repeated string of ``length`` bytes covers.

    Texts are read as UTF-8 bytes and judged as they come in, not by what other
    cuts leave.  Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal stretches cut), ``kept`` (the remaining
    bytes) and ``kept_sha256``.  A null text is empty; shorter texts than
    ``length`` stay whole; repeated rows are texts of their own and lose what
    they share.  ``length`` is at least 40.  Intermediate tables go below ``folder``.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Rows equal in both columns share their key, and all that is found for it.
    texts = rows.withColumn("text_key", F.xxhash64("doc_id", "text"))
    runs = saved(repeated_starts(texts, folder, length), f"{folder}/runs")
    runs = runs.groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, found in zip(batch["doc_id"].to_pylist(), utf8_texts(batch["text"]), batch["runs"].to_pylist()):
                spans = _spans(found or [], length)
                ends = [0, *(place for span in spans for place in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))
                out.append((doc_id, len(text), len(text) - len(kept), len(spans), kept, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
    types = [*[pa.int64()] * 4, pa.binary(), pa.string()]
    joined = texts.join(runs, "text_key", "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")

"""Scoring texts with a probabilistic suffix tree.

The model predicts each byte of a text from the bytes before it.  Its states
are contexts of different lengths: a longer context is kept only when its
next-byte distribution diverges from that of the longest state among its
suffixes.  A byte is scored by the longest state that ends there, with smoothed
probabilities.

Texts are read as words joined by single spaces and closed by a line end, so
that the score covers the same words as a word-frequency baseline does.

Counts cover the whole training set and the divergence test alone decides which
contexts stay, so the number of states grows with the corpus.  The tree is
therefore never gathered: counts are rows of a table, one for each pair of last
context bytes, from which a task builds that subtree.  Blocks of texts ask the
subtrees for the probabilities of their distinct runs of bytes and sum them up
per text.

Words are counted the same way.  A block sends its distinct words, sorted and
compressed, in a few shares dealt by hash, and gets back bare counts in the same
order, so that no word crosses the network more than once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.sources.tables import saved

# Longest context in bytes; with the next byte it fits one 64-bit code.
DEPTH = 6
# Evidence, in nats, that a context must give over its suffix to be kept.
LEAST_EVIDENCE = 10.0
# Weight of the suffix's distribution in that of a context, in observations per distinct next byte.
SMOOTHING = 1.0
# Bytes of text in a block, and positions of a block that are coded at once; only very long texts need several turns.
BLOCK_BYTES = 6_000_000
CHUNK = 8_000_000
# Most blocks whose counts, or questions, for one subtree meet in one group.
FAN = 256
# Blocks of texts for each share of the vocabulary; a task holds about as many distinct words as these blocks do.
SHARE_BLOCKS = 8

LOW_BYTE = np.uint64(255)
CONTEXT = np.uint64(0x00FFFFFFFFFFFF00)
ASKED = "block int, tail int, share int, codes binary, counts binary"
KNOWN = "block int, share int, counts binary, n long, v long"


def split_words(texts: pa.Array) -> pa.ListArray:
    """Lower-case A-Z and split at spaces, tabs and line ends; a text without words gives one empty string."""
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))


def vocabulary(distinct: pa.Array, shares: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words in ``distinct``, by share and then in byte order, and the share of each; the empty string is no word."""
    order = pc.sort_indices(distinct).to_numpy()
    order = order[pc.binary_length(distinct).to_numpy()[order] > 0]
    share = hash_array(distinct.to_numpy(zero_copy_only=False)[order], categorize=False) % np.uint64(shares)
    dealt = np.argsort(share, kind="stable")
    return order[dealt], share[dealt]


def symbols(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes that the model reads, all texts in one run, and the number of bytes to predict in each text.

    A text is zeros, a line end as first context, its words and a line end.
    Zero bytes inside words are read as ones.
    """
    joined = pc.replace_substring(pc.binary_join(words, " "), "\0", "\1")
    whole = pc.binary_join_element_wise("\0" * (DEPTH + 1) + "\n", joined, "\n", "")
    return np.frombuffer(b"".join(whole.cast(pa.binary()).to_pylist()), dtype=np.uint8), pc.binary_length(joined).to_numpy() + 1


def codes_in_turns(read: np.ndarray) -> Iterator[np.ndarray]:
    """Codes of all bytes to predict, in order, at most ``CHUNK`` at once.

    A code holds the context, its nearest byte highest, and then the byte itself.
    """
    for at in range(DEPTH + 1, len(read), CHUNK):
        size = min(CHUNK, len(read) - at)
        # Eight bytes up to each place as one number, the byte itself highest.
        window = np.ndarray(size, dtype="<u8", buffer=read, offset=at - DEPTH - 1, strides=(1,))
        codes = window >> np.uint64(56)
        codes |= window & CONTEXT
        yield codes[(read[at : at + size] != 0) & (read[at - 1 : at - 1 + size] != 0)]


def squeeze(numbers: np.ndarray) -> bytes:
    """Compress numbers byte by byte of equal weight."""
    return zstandard.ZstdCompressor(level=1).compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def unsqueeze(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack(rising: np.ndarray) -> bytes:
    """Steps between rising whole numbers, compressed."""
    return squeeze(np.diff(rising.astype(np.uint64), prepend=np.uint64(0)))


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(unsqueeze(data, np.uint64), dtype=np.uint64)


def pack_words(words: pa.Array) -> bytes:
    """Words, which hold no spaces, compressed."""
    return zstandard.ZstdCompressor(level=3).compress(b" ".join(words.to_pylist()))


def unpack_words(data: bytes) -> pa.Array:
    return pa.array(zstandard.ZstdDecompressor().decompress(data).split(b" "), pa.binary())


def starts_of_runs(rising: np.ndarray) -> np.ndarray:
    """True where a sorted array takes a new value."""
    new = np.ones(len(rising), dtype=bool)
    np.not_equal(rising[1:], rising[:-1], out=new[1:])
    return new


def distinct_numbers(numbers: np.ndarray) -> np.ndarray:
    """Distinct values in rising order; sorts ``numbers`` in place, which is many times faster than hashing them."""
    numbers.sort()
    return numbers[starts_of_runs(numbers)]


def add_up(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in rising order with the sums of their counts."""
    # A stable sort merges what is sorted in parts already.
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(starts_of_runs(codes))
    return codes[first], np.add.reduceat(counts[order], first) if len(first) else counts


def add_up_rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the packed counts of several rows."""
    codes = [unpack(c) for c in table["codes"].to_pylist()]
    counts = [np.diff(unpack(c), prepend=np.uint64(0)).astype(np.int64) for c in table["counts"].to_pylist()]
    if len(codes) == 1:
        return codes[0], counts[0]
    return add_up(np.concatenate(codes), np.concatenate(counts))


def refine(codes: np.ndarray, counts: np.ndarray, chance: np.ndarray, length: int) -> np.ndarray:
    """Probability of each code's last byte once contexts of ``length`` bytes may be states.

    ``chance`` has the probabilities by the longest shorter state.  All codes of
    a context must be given.
    """
    context = codes >> np.uint64(8 * (DEPTH + 1 - length))
    keys = context << np.uint64(8) | codes & LOW_BYTE
    order = np.argsort(keys, kind="stable")
    new = starts_of_runs(keys[order])
    first, pair = order[new], np.empty(len(keys), dtype=np.int64)
    pair[order] = np.cumsum(new) - 1
    seen = np.bincount(pair, weights=counts)
    group = np.cumsum(starts_of_runs(context[first])) - 1
    total = np.bincount(group, weights=seen)
    weight = SMOOTHING * np.bincount(group, weights=seen > 0)
    below = chance[first]
    own = (seen + weight[group] * below) / np.maximum(total + weight, 1)[group]
    evidence = np.bincount(group, weights=seen * np.log(np.where(seen > 0, own / below, 1)))
    state = (total > 0) & ((evidence >= LEAST_EVIDENCE) | (length == 0))
    return np.where(state[group], own, below)[pair]


def ask(table: pa.Table, shares: int) -> pa.Table:
    """Word counts by share and byte counts by tail of a block of texts; what only held-out texts hold has count zero."""
    block, held = table["block"][0].as_py(), table["held_out"].to_numpy()
    words = split_words(table["text"].combine_chunks())
    each = words.flatten().dictionary_encode()
    learned = np.repeat(~held, words.value_lengths().to_numpy())
    n = np.bincount(each.indices.to_numpy(), weights=learned, minlength=len(each.dictionary)).astype(np.int64)
    distinct = each.dictionary.cast(pa.binary())
    order, share = vocabulary(distinct, shares)
    first = np.flatnonzero(starts_of_runs(share))
    dealt, parts = share[first], [order[i:j] for i, j in zip(first, [*first[1:], len(order)])]

    read, sizes = symbols(words)
    learned, at, turns = np.repeat(~held, sizes), 0, []
    for found in codes_in_turns(read):
        # The lowest bit tells whether the place is learned from.
        found = found << np.uint64(1) | learned[at : at + len(found)]
        at += len(found)
        found.sort()
        first = np.flatnonzero(starts_of_runs(found >> np.uint64(1)))
        if len(first):
            turns.append((found[first] >> np.uint64(1), np.add.reduceat(found & np.uint64(1), first).astype(np.int64)))
    codes, counts = turns[0] if len(turns) == 1 else add_up(*(np.concatenate(x) for x in zip(*turns)))
    tails = codes >> np.uint64(8 * (DEPTH - 1))
    first = np.flatnonzero(starts_of_runs(tails))
    tails, cuts = tails[first], list(zip(first, [*first[1:], len(codes)]))
    a, b = len(parts), len(tails)
    return pa.table({
        "block": pa.array(np.full(a + b, block, dtype=np.int32)),
        "tail": pa.concat_arrays([pa.nulls(a, pa.int32()), pa.array(tails.astype(np.int32))]),
        "share": pa.concat_arrays([pa.array(dealt.astype(np.int32)), pa.nulls(b, pa.int32())]),
        "codes": pa.array([pack_words(distinct.take(pa.array(p))) for p in parts] + [pack(codes[i:j]) for i, j in cuts], pa.binary()),
        "counts": pa.array([squeeze(n[p]) for p in parts] + [pack(np.cumsum(counts[i:j])) for i, j in cuts], pa.binary()),
    })


def count_words(table: pa.Table) -> pa.Table:
    """Counts over all blocks of one share of the vocabulary, given to each block in the order of its words.

    The first row also has the sum of the counts, ``n``, and the number of words learned, ``v``.
    """
    asked = [unpack_words(c) for c in table["codes"].to_pylist()]
    ends = np.cumsum([len(a) for a in asked])
    each = pa.concat_arrays(asked).dictionary_encode()
    place = each.indices.to_numpy()
    counts = np.concatenate([unsqueeze(c, np.int64) for c in table["counts"].to_pylist()])
    total = np.bincount(place, weights=counts).astype(np.int64)
    rest = [0] * (len(asked) - 1)
    return pa.table({
        "block": table["block"], "share": table["share"],
        "counts": pa.array([squeeze(total[p]) for p in np.split(place, ends[:-1])], pa.binary()),
        "n": pa.array([int(total.sum()), *rest], pa.int64()), "v": pa.array([int((total > 0).sum()), *rest], pa.int64()),
    })


def count_runs(asked: DataFrame, blocks: int, folder: str) -> DataFrame:
    """Counts of all blocks by ``tail``, the last two context bytes.

    They are added up in rounds of at most ``FAN`` rows a group, so that a
    frequent tail does not bring all blocks into one task.  ``bytes`` and
    ``sums`` count the bytes that follow the tail.
    """

    def merge(table: pa.Table) -> pa.Table:
        codes, counts = add_up_rows(table)
        row = {"tail": [table["tail"][0].as_py()], "part": [table["part"][0].as_py()], "codes": [pack(codes)], "counts": [pack(np.cumsum(counts))]}
        heads, sums = add_up(codes & LOW_BYTE, counts)
        row |= {"bytes": [heads.astype(np.int64)], "sums": [sums]}
        types = [("tail", pa.int32()), ("part", pa.int32()), ("codes", pa.binary()), ("counts", pa.binary())]
        return pa.table(row, pa.schema([*types, ("bytes", pa.list_(pa.int64())), ("sums", pa.list_(pa.int64()))]))

    merged, parts, step = asked.withColumnRenamed("block", "part"), blocks, 0
    while parts > 1 or not step:
        parts, step = -(-parts // FAN), step + 1
        merged = merged.select("tail", F.floor(F.col("part") / FAN).cast("int").alias("part"), "codes", "counts")
        merged = merged.groupBy("tail", "part").applyInArrow(
            merge, "tail int, part int, codes binary, counts binary, bytes array<bigint>, sums array<bigint>"
        )
        merged = saved(merged, f"{folder}/counts-{step}")

    return merged


def upper_levels(merged: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities by contexts of up to two bytes, from at most 256 * 256 * 256 counts."""
    short = merged.select("tail", F.explode(F.arrays_zip("bytes", "sums")).alias("x")).select("tail", "x.*").toPandas()
    heads = short["tail"].to_numpy(dtype=np.uint64) << np.uint64(8 * (DEPTH - 1)) | short["bytes"].to_numpy(dtype=np.uint64)
    order = np.argsort(heads)
    heads, counts = heads[order], short["sums"].to_numpy(dtype=np.int64)[order]
    chance = np.full(len(heads), 1 / 256)
    for length in range(3):
        chance = refine(heads, counts, chance, length)
    return heads, chance


def answer(questions: pa.Table, counted: pa.Table, upper: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """Build one subtree and give each block the logarithms of the probabilities that it asks for, in the order of its codes."""
    codes, counts = add_up_rows(counted)
    heads, chance = upper
    above = np.uint64(0xFFFF << 8 * (DEPTH - 1) | 0xFF)
    chance = chance[np.searchsorted(heads, codes & above)]
    for length in range(3, DEPTH + 1):
        chance = refine(codes, counts, chance, length)
    chance = np.log10(chance).astype(np.float32)
    found = [squeeze(chance[np.searchsorted(codes, unpack(c))]) for c in questions["codes"].to_pylist()]
    return pa.table({"block": questions["block"], "tail": questions["tail"], "chances": pa.array(found, pa.binary())})


def score(documents: DataFrame, folder: str, held_out: str = "held_out") -> DataFrame:
    """Score every text with the tree and with word frequencies, both learned where ``held_out`` is false.

    ``documents`` has ``doc_id``, ``text`` and the boolean column named by
    ``held_out``.  Returns per row ``doc_id``, ``held_out``, ``n_tokens`` (words
    and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (sum of log10 word frequencies with half a count added) and
    ``score`` (log10 probability of the text by the tree).  A null text is
    empty; a row whose ``held_out`` is null is learned from.  Repeated rows are
    each learned from and scored; a table of no rows gives none.

    Word counts and probabilities are looked up in blocks of texts: each block
    asks for what it holds itself, so that neither the vocabulary nor the tree
    is gathered.
    """
    rows = documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(F.col(held_out), F.lit(False)).alias("held_out")
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    # The hash of the text deals out rows without an id as well.
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))

    shares = -(-blocks // SHARE_BLOCKS)
    asked = saved(rows.groupBy("block").applyInArrow(lambda texts: ask(texts, shares), ASKED), f"{folder}/asked")
    ends = rows.where(~F.col("held_out")).count()
    words = asked.where("share is not null").select("block", "share", "codes", "counts")
    word_counts = saved(words.groupBy("share").applyInArrow(count_words, KNOWN), f"{folder}/words")
    seen = word_counts.agg(F.sum("n").alias("n"), F.sum("v").alias("v")).first()
    n, v = (seen["n"] or 0) + ends, (seen["v"] or 0) + (ends > 0)

    runs = asked.where("tail is not null").select("block", "tail", "codes", "counts")
    merged = count_runs(runs, blocks, folder)
    upper = documents.sparkSession.sparkContext.broadcast(upper_levels(merged))
    # A tail that very many blocks ask for is answered in several groups.
    part, parts = F.floor(F.col("block") / FAN).cast("int"), -(-blocks // FAN)
    questions = runs.select("block", "tail", "codes", part.alias("part")).groupBy("tail", "part")
    counts = merged.select("tail", "codes", "counts", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")).groupBy("tail", "part")
    chances = questions.cogroup(counts).applyInArrow(lambda asking, counted: answer(asking, counted, upper.value), "block int, tail int, chances binary")
    answers = word_counts.select("block", "share", "counts").unionByName(chances, allowMissingColumns=True)

    def logarithm(count: np.ndarray | int) -> np.ndarray:
        return np.log10((count + 0.5) / (n + 0.5 * (v + 1)))

    def score_block(texts: pa.Table, found: pa.Table) -> pa.Table:
        words = split_words(texts["text"].combine_chunks())
        each, text = words.flatten(), np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
        real = pc.greater(pc.binary_length(each), 0).to_numpy(zero_copy_only=False)
        each = each.dictionary_encode()
        known = found.filter(pc.is_valid(found["share"])).sort_by("share")
        learned = np.zeros(len(each.dictionary), dtype=np.int64)
        order, _ = vocabulary(each.dictionary.cast(pa.binary()), shares)
        if len(order):
            learned[order] = np.concatenate([unsqueeze(c, np.int64) for c in known["counts"].to_pylist()])
        count = learned[each.indices.to_numpy()]
        n_words = np.bincount(text, weights=real, minlength=len(words)).astype(np.int64)
        n_known = np.bincount(text, weights=count > 0, minlength=len(words)).astype(np.int64)
        base = np.bincount(text, weights=logarithm(count) * real, minlength=len(words))

        tree = found.filter(pc.is_valid(found["tail"])).sort_by("tail")
        codes = distinct_numbers(np.concatenate([distinct_numbers(c) for c in codes_in_turns(symbols(words)[0])]))
        chances = np.concatenate([unsqueeze(c, np.float32) for c in tree["chances"].to_pylist()])
        total = np.zeros(len(words))
        for first in range(0, len(words), 256):
            # The number of the text fits the byte that codes leave free, so that plain sorting brings equal codes together.
            read, sizes = symbols(words[first : first + 256])
            owner, at = np.repeat(np.arange(len(sizes), dtype=np.uint8), sizes), 0
            for here in codes_in_turns(read):
                here = here << np.uint64(8) | owner[at : at + len(here)]
                at += len(here)
                here.sort()
                new = starts_of_runs(here >> np.uint64(8))
                chance = chances[np.searchsorted(codes, here[new] >> np.uint64(8))][np.cumsum(new) - 1]
                total[first : first + 256] += np.bincount(here.astype(np.uint8), weights=chance, minlength=len(sizes))
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": n_words + 1, "n_known": n_known + (ends > 0),
            "train_tokens": np.full(len(words), n, dtype=np.int64), "base_score": base + logarithm(ends), "score": total,
        })

    return (
        rows.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            score_block,
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )

"""Grouping spelling variants of words.

Two words are near when one inserted, deleted or replaced character turns one
into the other.  A word's form is its most frequent near word, if that is
clearly more frequent; following forms from word to word leads to its root.

Near words are found on a bit-sliced position index: for each position and
letter, one bit per word of the vocabulary says whether the word has that
letter there.  A query reads its letters from left to right and keeps four sets
of words, each updated for 64 words by one machine operation: those that match
so far without an error, and those that match with one replaced letter, with
one letter too many in the query, or with one too few.  The last two compare
letters at positions shifted by one.

To keep an index small, words meet only in blocks of words that share the
first or the last half of their letters: one error leaves one half intact.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.blocks import comparison_blocks
from carepulse.llm.text import LOWER_ASCII
from carepulse.sources.tables import saved

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {i: LOWER_ASCII[i] for i in range(65, 91)}
# Distinct words that a task holds before it passes their counts on.
BUFFER_WORDS = 500_000
# Queries whose sets are held at once.
QUERY_ROWS = 1024


def drop_letters(every: int) -> Callable[[str, str], str]:
    """A rule that misspells about one in ``every`` words of a document, always the same ones.

    The checksum of ``<document>:<word>`` decides whether a letter goes, and which.
    """

    def spell(document: str, word: str) -> str:
        check = zlib.crc32(word.encode("utf-8"), zlib.crc32(f"{document}:".encode("utf-8")))
        at = check % len(word)
        return word if check % every else word[:at] + word[at + 1 :]

    return spell


def word_counts(documents: DataFrame, spell: Callable[[str, str], str] | None = None, min_letters: int = 5) -> DataFrame:
    """``word`` and ``n``: lower-cased runs of Latin letters with at least ``min_letters`` letters, over whole texts.

    ``spell(document id, word)`` may rewrite each word first.  Only A-Z are
    lower-cased.  A null text has no words; a null id counts as an empty one.
    """

    def table(words: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for document, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = text or ""
                text = text.lower() if text.isascii() else text.translate(LOWER)
                for word, n in Counter(LETTERS.findall(text)).items():
                    word = spell(document or "", word) if spell else word
                    if len(word) >= min_letters:
                        words[word] += n
                if len(words) > BUFFER_WORDS:
                    yield table(words)
                    words = Counter()
        yield table(words)

    texts = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """One bit per word for each position and letter that occurs in ``words``."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        self.lengths = np.array([len(w) for w in words])
        self.width = -(-len(words) // 64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(words)), self.lengths)
        place = np.arange(len(letters)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        self.keys, row = np.unique(place << 21 | letters, return_inverse=True)
        # The last row stays empty: no word has a letter that is not indexed.
        self.bits = np.zeros((len(self.keys) + 1, self.width), dtype=np.uint64)
        np.bitwise_or.at(self.bits, (row, owner >> 6), np.uint64(1) << (owner & 63).astype(np.uint64))

    def having(self, place: int, letters: np.ndarray) -> np.ndarray:
        """Words with each of ``letters`` at ``place``: one row of bits per letter."""
        keys = place << 21 | letters
        at = np.searchsorted(self.keys, keys)
        known = (at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] == keys) & (place >= 0)
        return self.bits[np.where(known, at, len(self.keys))]

    def longer_than(self, lengths: np.ndarray) -> np.ndarray:
        """Words longer than each of ``lengths``, as rows of bits."""
        own, row = np.unique(lengths, return_inverse=True)
        flags = np.zeros((len(own), self.width * 64), dtype=np.uint8)
        flags[:, : len(self.words)] = self.lengths > own[:, None]
        return np.packbits(flags, axis=1, bitorder="little").view(np.uint64)[row]

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word), as positions in ``words``, that are exactly one error apart."""
        found = []
        queries = queries[np.argsort(-self.lengths[queries], kind="stable")]
        for first in range(0, len(queries), QUERY_ROWS):
            own = queries[first : first + QUERY_ROWS]
            size = self.lengths[own]
            exact = self.longer_than(np.full(len(own), -1))
            replaced, extra, missing = (np.zeros_like(exact) for _ in range(3))
            for at in range(size[0]):
                # Queries are sorted by length: those that go on come first.
                on = int(np.searchsorted(-size, -at, side="left"))
                letters = np.array([ord(self.words[q][at]) for q in own[:on]], dtype=np.int64)
                here, back, ahead = (self.having(at + shift, letters) for shift in (0, -1, 1))
                so_far = exact[:on]
                other = so_far & ~here & self.longer_than(np.array([at]))
                replaced[:on] = replaced[:on] & here | other
                extra[:on] = extra[:on] & back | so_far
                missing[:on] = (missing[:on] | so_far) & ahead
                exact[:on] = so_far & here
            shorter, equal, longer = (self.longer_than(size + d) for d in (-2, -1, 0))
            hits = extra & shorter & ~equal | replaced & equal & ~longer | (missing | exact) & longer & ~self.longer_than(size + 1)
            row, word = np.nonzero(hits)
            flags = np.unpackbits(hits[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            hit, bit = np.nonzero(flags)
            found.append((own[row[hit]], word[hit] * 64 + bit))
        return tuple(np.concatenate(part) for part in zip(*found))


def _halves(word: Column) -> Column:
    """Keys of which any two near words share one: a half of the letters of the shorter of the two."""
    keys = []
    for shorter in (F.length(word), F.length(word) - 1):
        half = F.floor(shorter / 2).cast("int")
        keys.append(F.xxhash64(F.lit("first"), shorter, F.substring(word, F.lit(1), half)))
        keys.append(F.xxhash64(F.lit("last"), shorter, F.right(word, shorter - half)))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``: all pairs of distinct ``words`` one error apart, in both directions."""
    rows = words.select("word", "n", F.explode(_halves(F.col("word"))).alias("half"))
    dealt = comparison_blocks(rows, "half", "word")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        own = block.drop_duplicates("word")
        names, n = own["word"].to_numpy(), own["n"].to_numpy()
        query, near = PositionIndex(names.tolist()).near(np.arange(len(names)))
        return pd.DataFrame({"word": names[query], "near": names[near], "near_n": n[near]})

    pairs = dealt.select("block", "word", "n").groupBy("block").applyInPandas(compare, "word string, near string, near_n long")
    # Two words can share several halves, or meet by chance in one more block.
    return pairs.distinct()


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``: the end of each chain of ``word`` and ``form``; each step doubles the part walked."""
    walked = saved(forms.select("word", F.col("form").alias("root")), f"{folder}/roots-0")
    step = 0
    while True:
        onward = walked.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = walked.join(onward, "root", "left")
        if joined.where("further is not null").isEmpty():
            return walked
        step += 1
        walked = saved(joined.select("word", F.coalesce("further", "root").alias("root")), f"{folder}/roots-{step}")


def variants(counts: DataFrame, folder: str, least_ratio: float = 2.0) -> DataFrame:
    """Forms and roots of a vocabulary with one row per ``word`` and its count ``n``.

    Returns per word ``form`` (its near word of largest ``n``, the first in
    code-point order on a tie, if that ``n`` is at least ``least_ratio`` times
    its own; else null), ``root`` (the last of its forms, or itself), ``n``,
    ``n_near`` (number of near words) and ``form_n`` (the form's ``n``).
    Empty input gives no rows.  Intermediate tables go below ``folder``.
    """
    words = saved(counts.where("word is not null").select("word", "n"), f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    around = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    clear = -F.col("best.n") >= F.lit(least_ratio) * F.col("n")
    known = words.join(around, "word", "left").select(
        "word", F.when(clear, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(clear, -F.col("best.n")).alias("form_n"),
    )
    known = saved(known, f"{folder}/forms")
    roots = _roots(known.where("form is not null"), folder)
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

"""SentencePiece encoding and decoding for merge-type vocabularies.

A text is encoded by merging adjacent symbols: an agenda holds every adjacent
pair that forms a piece, ordered by the piece's score and then by position, and
the best pair is merged until none is left.  Symbols outside the vocabulary
become byte pieces.

No piece holds a word mark after another character, so merges never cross the
start of a word; each word is encoded by itself and remembered.  Words that a
worker meets for the first time are checked against the sentencepiece library,
one call per Arrow batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
# Words remembered per worker, and the longest that is remembered.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64
NO_PIECE = float("-inf")


class _Remembered(dict):
    """Ids by word, worked out at first sight; ``new`` lists the words since it was last emptied."""

    def __init__(self, merge: Callable[[str], list[int]]):
        super().__init__()
        self.merge, self.new = merge, []

    def __missing__(self, word: str) -> list[int]:
        self[word] = ids = self.merge(word)
        self.new.append(word)
        return ids


class PieceEncoder:
    """Encodes texts with the pieces of a ``.model`` file whose type is BPE with byte fallback."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.library = SentencePieceProcessor(model_file=model_file)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.library.serialized_model_proto())
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback:
            raise ValueError("the vocabulary must be a merge type with byte fallback")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("the vocabulary must leave texts as they are, but for a leading word mark")
        normal = [(i, p) for i, p in enumerate(model.pieces) if p.type == p.NORMAL]
        if any(MARK in p.piece.lstrip(MARK) or "\n" in p.piece for _, p in normal):
            raise ValueError("a piece crosses a word or line")
        self.ids = {p.piece: i for i, p in normal}
        self.scores = {p.piece: p.score for _, p in normal}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        self.known = _Remembered(self.merge)
        self.words = re.compile(f"\n|{MARK}+[^{MARK}\n]*|[^{MARK}\n]+").findall

    def merge(self, word: str) -> list[int]:
        """Ids of one word, by merging its best-scored adjacent pair until no pair forms a piece."""
        symbols = self._merge_short(word) if len(word) <= LONGEST_REMEMBERED else self._merge_long(word)
        try:
            return [self.ids[s] for s in symbols]
        except KeyError:
            ids = ([self.ids[s]] if s in self.ids else [self.bytes[b] for b in s.encode("utf-8")] for s in symbols)
            return list(chain.from_iterable(ids))

    def _merge_short(self, word: str) -> list[str]:
        """The agenda as a list of scores by position: a scan finds the best pair, the leftmost of equals."""
        symbols, score = list(word), self.scores.get
        agenda = [score(a + b, NO_PIECE) for a, b in zip(word, word[1:])]
        while agenda and (best := max(agenda)) != NO_PIECE:
            i = agenda.index(best)
            symbols[i : i + 2] = [piece := symbols[i] + symbols[i + 1]]
            del agenda[i]
            if i < len(agenda):
                agenda[i] = score(piece + symbols[i + 1], NO_PIECE)
            if i:
                agenda[i - 1] = score(symbols[i - 1] + piece, NO_PIECE)
        return symbols

    def _merge_long(self, word: str) -> list[str]:
        """The agenda as a heap, for texts without spaces."""
        symbols, scores = list(word), self.scores
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        pairs = enumerate(map("".join, zip(word, word[1:])))
        agenda = [(-scores[pair], i, pair) for i, pair in pairs if pair in scores]
        heapify(agenda)
        while agenda:
            _, left, piece = heappop(agenda)
            right = after[left]
            # Either symbol may have been merged since the pair was noted.
            if not symbols[left] or right >= len(symbols) or symbols[left] + symbols[right] != piece:
                continue
            symbols[left], symbols[right] = piece, ""
            after[left] = follower = after[right]
            if follower < len(symbols):
                before[follower] = left
                if (pair := piece + symbols[follower]) in scores:
                    heappush(agenda, (-scores[pair], left, pair))
            if (previous := before[left]) >= 0 and (pair := symbols[previous] + piece) in scores:
                heappush(agenda, (-scores[pair], previous, pair))
        return [s for s in symbols if s]

    def check(self, words: list[str]) -> None:
        """Raise unless the library encodes these words in the same way."""
        plain = [w for w in words if w.startswith(MARK)]
        for word, ids in zip(plain, self.library.encode([w[1:].replace(MARK, " ") for w in plain], num_threads=1)):
            # The library returns nothing for an empty text, whose only symbol would be the mark.
            if word != MARK and ids != self.known[word]:
                raise ValueError(f"the library encodes {word!r} as {ids}, not {self.known[word]}")

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text between the begin and end ids."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        begin, end, ids_of = [self.begin], [self.end], self.known.__getitem__
        out = []
        for text in texts:
            words = self.words(MARK + text.replace(" ", MARK)) if text else []
            out.append(list(chain(begin, chain.from_iterable(map(ids_of, words)), end)))
        self.check(self.known.new)
        for word in self.known.new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
        self.known.new = []
        return out

    def decode(self, ids: list[list[int]]) -> list[str]:
        return [self.library.decode(i) for i in ids]


@lru_cache(maxsize=2)
def _encoder(name: str) -> PieceEncoder:
    return PieceEncoder(SparkFiles.get(name))


def _shipped(spark: SparkSession, model_file: str) -> str:
    """Send the vocabulary to all executors and return its name there."""
    spark.sparkContext.addFile(model_file)
    return model_file.rstrip("/").rsplit("/", 1)[-1]


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every ``text``.

    Returns ``doc_id``, ``token_ids`` (with begin and end ids), ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (of the text that the ids decode to, in UTF-8).  A null
    text is encoded like an empty one: begin and end ids only.
    """
    name = _shipped(documents.sparkSession, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for whole in batches:
            # Slices keep the Python lists of ids small.
            for batch in (whole.slice(at, 500) for at in range(0, whole.num_rows, 500)):
                ids = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
                decoded = encoder.decode(ids)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(ids, type=pa.list_(pa.int32())),
                        pa.array([len(i) for i in ids], type=pa.int64()),
                        pa.array([sha256(np.array(i, dtype="<u4").tobytes()).hexdigest() for i in ids]),
                        pa.array([sha256(t.encode("utf-8")).hexdigest() for t in decoded]),
                    ],
                    names=["doc_id", "token_ids", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    schema = "doc_id long, token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)

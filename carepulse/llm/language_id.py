"""Language identification by the nearest TF-IDF centroid.

Texts become vectors of hashed letter n-grams, weighted by TF-IDF and scaled to
length one.  Each language is described by several centroids, found by
clustering its sample, since texts of one language differ in kind.  A text
takes the language of the centroid with the largest cosine.  It is rejected
when it lies much farther away than training texts of similar length do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.sources.tables import saved

DIMENSIONS = 1 << 14
GRAMS = (2, 3, 4)
CENTROIDS = 4
# Rows per language that the classifier is fitted on, about.
SAMPLE_PER_LANGUAGE = 800
# A text is rejected below this share of the least cosine seen in training.
MARGIN = 0.3
UNKNOWN = "und"
LENGTH_CLASSES = 40

_not_letters = re.compile(r"[\W\d_]+").sub


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed n-grams of the text's letters; None when it has no letters."""
    letters = _not_letters(" ", (text or "").lower())
    if not any(map(str.isalpha, letters)):
        return None
    codes = np.frombuffer(f" {letters.strip()} ".encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    counts = np.zeros(DIMENSIONS, dtype=np.int64)
    gram = codes
    for n in range(2, max(GRAMS) + 1):
        if len(codes) < n:
            break
        gram = (gram[:-1] << np.uint32(8)) | codes[n - 1 :]
        if n in GRAMS:
            counts += np.bincount((gram * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(18), minlength=DIMENSIONS)
    return counts


def _length_class(counts: np.ndarray) -> int:
    return int(counts.sum()).bit_length()


@dataclass
class LanguageModel:
    """Centroids of all languages; ``floors`` hold the least accepted cosine per language and length class."""

    languages: list[str]
    idf: np.ndarray
    owners: np.ndarray
    centroids: np.ndarray
    floors: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine (0 to 1) and whether the text is rejected."""
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, counts is None
        present = np.flatnonzero(counts)
        weights = (1 + np.log(counts[present])) * self.idf[present]
        cosines = weights @ self.centroids[present] / max(float(np.linalg.norm(weights)), 1e-12)
        best = int(cosines.argmax())
        owner, cosine = self.owners[best], min(1.0, max(0.0, float(cosines[best])))
        return self.languages[owner], cosine, cosine < self.floors[owner, _length_class(counts)]


def _vectors(texts: pd.Series, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = [c for c in map(gram_counts, texts) if c is not None]
    rows = np.zeros((len(counts), DIMENSIONS), dtype=np.float32)
    for row, c in zip(rows, counts):
        present = np.flatnonzero(c)
        row[present] = (1 + np.log(c[present])) * idf[present]
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
    return rows, np.array([_length_class(c) for c in counts], dtype=int)


def _cluster(rows: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Unit centroids by spherical k-means, begun at rows far from those already chosen."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(steps):
        own = (rows @ centres.T).argmax(axis=1)
        centres = np.array([rows[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def _floors(cosines: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Least accepted cosine by length class: a share of the least one among texts of that length or longer.

    Short texts lie far from any centroid, so classes below the shortest training text accept everything.
    """
    floors = np.zeros(LENGTH_CLASSES)
    if len(classes):
        least = 1.0
        for c in range(int(classes.max()), int(classes.min()) - 1, -1):
            least = floors[c] = min(least, *cosines[classes == c], 1.0)
        floors[classes.max() :] = floors[classes.max()]
    return MARGIN * floors


def fit(labelled: DataFrame, folder: str, sample: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``labelled``; ``doc_id`` only decides which rows are sampled.

    About ``sample`` rows per language are used, all of them where there are
    fewer.  Rows without a language or letters teach nothing.
    """
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    chance = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    # The few chosen ids are written first, so that texts stay where they are in the join.
    ids = rows.select("doc_id", "lang").join(sizes, "lang").where(chance < sample / F.col("rows")).select("doc_id").distinct()
    chosen = rows.join(saved(ids, f"{folder}/ids"), "doc_id", "left_semi").select("lang", "text")
    chosen = saved(chosen, f"{folder}/sample")

    def frequencies(group: pd.DataFrame) -> pd.DataFrame:
        seen, texts = np.zeros(DIMENSIONS, dtype=np.int64), 0
        for counts in map(gram_counts, group["text"]):
            if counts is not None:
                seen, texts = seen + (counts > 0), texts + 1
        return pd.DataFrame({"texts": [texts], "seen": [seen]})

    found = chosen.groupBy("lang").applyInPandas(frequencies, "texts long, seen array<long>").collect()
    texts = sum(r["texts"] for r in found)
    seen = np.sum([r["seen"] for r in found], axis=0) if found else np.zeros(DIMENSIONS)
    idf = np.log((texts + 1) / (seen + 1)) + 0.1

    def describe(group: pd.DataFrame) -> pd.DataFrame:
        vectors, classes = _vectors(group["text"], idf)
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroids": [], "floors": []})
        centres = _cluster(vectors, centroids)
        floors = _floors((vectors @ centres.T).max(axis=1), classes)
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "centroids": [centres.ravel()], "floors": [floors]})

    learned = chosen.groupBy("lang").applyInPandas(describe, "lang string, centroids array<float>, floors array<double>")
    learned = sorted(learned.collect())
    each = [np.array(r["centroids"], dtype=np.float32).reshape(-1, DIMENSIONS) for r in learned]
    return LanguageModel(
        [r["lang"] for r in learned],
        idf,
        np.repeat(np.arange(len(each)), [len(e) for e in each]),
        np.ascontiguousarray(np.vstack(each).T) if each else np.zeros((DIMENSIONS, 0), dtype=np.float32),
        np.array([r["floors"] for r in learned]),
    )


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` per row.

    A null text or one without letters is ``und`` with score 0 and rejected.
    A model that has seen no language calls every text ``und`` and rejects only those.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch.column(1).to_pylist()]
            langs, scores, rejected = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(langs, type=pa.string()),
                    pa.array(scores, type=pa.float64()),
                    pa.array([bool(r) for r in rejected], type=pa.bool_()),
                ],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)

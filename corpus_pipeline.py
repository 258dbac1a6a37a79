"""From raw documents to token ids: the corpus pipeline.

Each stage reads what the one before kept and writes its result as Parquet to
the shared folder of the cluster, so that a lost executor or a failed stage
costs no earlier work.

1. Documents without a recognisable language go.
2. Of near-duplicate documents, the one with the smallest id stays.
3. Documents that contain benchmark items go.
4. Credentials in texts are masked.
5. Texts are encoded as token ids.

Decisions are made by ``doc_id``: rows that share an id are kept or dropped
together, and rows without one are never dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import decontamination, language_id, piece_codec, secret_scan, simhash
from carepulse.llm.jobs import PIECES
from carepulse.sources.tables import read_table, saved, workspace


def _without(docs: DataFrame, dropped: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the listed ids, which are written first so that Spark knows their size when it plans the join."""
    listed = saved(dropped.where("doc_id is not null").select("doc_id").distinct(), f"{folder}/dropped")
    return docs.join(listed, "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is not recognised: no letters, or far from all texts with a known language."""
    folder = workspace(spark, "known-language")
    found = language_id.identify(docs, language_id.fit(docs, folder))
    return _without(docs, found.where("rejected"), folder)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one of each set of repeated rows."""
    folder = workspace(spark, "distinct-texts")
    groups = saved(simhash.near_duplicates(docs, folder, shingle_words=3, max_distance=2), f"{folder}/members")
    unique = _without(docs, groups.where("doc_id <> component_id"), folder)
    repeated = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    repeated = saved(repeated, f"{folder}/repeated")
    once = unique.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return once.unionByName(unique.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    folder = workspace(spark, "without-benchmarks")
    return _without(docs, decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark"), folder), folder)


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in texts; every document stays."""
    found = saved(secret_scan.scan(docs).select("row_key", "ordinal"), f"{workspace(spark, 'masked-secrets')}/secrets")
    return secret_scan.redact(docs, found)


def encoded_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with digests of the ids and of the text that they decode to."""
    return piece_codec.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECES))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", distinct_texts),
    ("benchmark decontamination", without_benchmarks),
    ("secret masking", masked_secrets),
    ("encoding", encoded_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``; returns the encoded texts."""
    folder = workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs

"""Token totals that follow changes of the corpus without counting it again.

Documents are counted once, when they come, go or change.  A batch of changes
becomes signed sums by source, language and tokenizer version: an insert adds
its count, a delete takes it away, a revision adds the difference.  Totals are
the sum over all committed batches.  The counts of every document are kept too,
so that a delete or revision needs to know no more than its id.

A batch is committed under an id.  Its sums are written to a folder of their
own first and count only once a commit row names that folder.  Committing an
id again changes nothing, also when two runs commit it at the same time: the
first commit row by time and folder counts.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.sources.tables import path_exists

KEYS = ["source", "lang", "tokenizer_version"]
# Pattern that cuts texts before merging, as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(name: str):
    import tiktoken

    with open(SparkFiles.get(name), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(documents: DataFrame, ranks_file: str, version: str) -> DataFrame:
    """Tokens of every ``text``: ``doc_id``, ``source``, ``lang``, ``tokenizer_version``, ``n_tokens``.

    ``ranks_file`` is a vocabulary of base64 tokens with their ranks.  A null text has none.
    """
    documents.sparkSession.sparkContext.addFile(ranks_file)
    name = ranks_file.rstrip("/").rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(name).encode_ordinary
        for batch in batches:
            counts = [len(encode(t)) if t else 0 for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([version] * batch.num_rows, type=pa.string()), pa.array(counts, type=pa.int64())],
                names=["doc_id", *KEYS, "n_tokens"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), *[F.col(c).cast("string") for c in ("source", "lang", "text")])
    return rows.mapInArrow(run, "doc_id long, source string, lang string, tokenizer_version string, n_tokens long")


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add every counted document."""
    return counts.select(*KEYS, F.lit(1).alias("documents"), F.col("n_tokens").alias("tokens"))


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take every counted document away."""
    return counts.select(*KEYS, F.lit(-1).alias("documents"), (-F.col("n_tokens")).alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace earlier counts by new ones, also under another source, language or version."""
    return deletes(before).unionByName(inserts(after))


class TokenRollup:
    """Totals kept below ``folder``, a place that all executors reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _commits(self) -> DataFrame | None:
        path = f"{self.folder}/commits"
        if not path_exists(self.spark, path):
            return None
        rows = self.spark.read.schema("batch_id string, part string, at timestamp").parquet(path)
        return rows.groupBy("batch_id").agg(F.min(F.struct("at", "part")).alias("first")).select("batch_id", "first.at", "first.part")

    def _committed(self, batch_id: str) -> bool:
        commits = self._commits()
        return commits is not None and not commits.where(F.col("batch_id") == batch_id).isEmpty()

    def documents(self) -> DataFrame:
        """Counts of the documents that stand now: ``doc_id``, keys and ``n_tokens``.

        Rows that one batch brought under the same id all stand, until a later batch names that id.
        """
        schema = "doc_id long, source string, lang string, tokenizer_version string, n_tokens long"
        commits = self._commits()
        if commits is None or not path_exists(self.spark, f"{self.folder}/counts"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, part string").parquet(f"{self.folder}/counts").join(commits, "part")
        latest = F.max(F.struct("at", "part")).over(Window.partitionBy("doc_id"))
        rows = rows.withColumn("stands", F.col("doc_id").isNull() | (latest == F.struct("at", "part")))
        return rows.where("stands and n_tokens is not null").select("doc_id", *KEYS, "n_tokens")

    def update(self, batch_id: str, counts: DataFrame, gone: DataFrame | None = None) -> bool:
        """Bring documents up to date; False if the batch was committed before.

        ``counts`` (as of :func:`count_tokens`) holds new and revised documents;
        what is stored under their ids is replaced.  ``gone`` lists in ``doc_id``
        the documents to delete; unknown ids change nothing.  Rows without an id
        are always new.
        """
        if self._committed(batch_id):
            return False
        rows = counts.select("doc_id", *KEYS, "n_tokens")
        if gone is not None:
            gone = gone.where("doc_id is not null").select("doc_id").distinct().join(rows, "doc_id", "left_anti")
            none = [F.lit(None).cast("string").alias(key) for key in KEYS]
            rows = rows.unionByName(gone.select("doc_id", *none, F.lit(None).cast("long").alias("n_tokens")))
        part = uuid.uuid4().hex
        rows.write.parquet(f"{self.folder}/counts/part={part}")
        rows = self.spark.read.parquet(f"{self.folder}/counts/part={part}")
        before = self.documents().join(rows.select("doc_id").distinct(), "doc_id", "left_semi")
        return self.commit(batch_id, revisions(before, rows.where("n_tokens is not null")), part)

    def commit(self, batch_id: str, changes: DataFrame, part: str | None = None) -> bool:
        """Add signed ``changes`` (keys, ``documents``, ``tokens``); False if the batch was committed before."""
        if self._committed(batch_id):
            return False
        part = f"part={part or uuid.uuid4().hex}"
        sums = changes.groupBy(*KEYS).agg(F.sum("documents").cast("long").alias("documents"), F.sum("tokens").cast("long").alias("tokens"))
        sums.write.parquet(f"{self.folder}/deltas/{part}")
        row = self.spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(part[5:]).alias("part"), F.current_timestamp().alias("at"))
        row.coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer_version``, ``documents`` and ``tokens`` over all committed batches.

        Keys may be null.  A key whose documents have all gone is left out.
        """
        schema = "source string, lang string, tokenizer_version string, documents long, tokens long"
        commits = self._commits()
        if commits is None:
            return self.spark.createDataFrame([], schema)
        deltas = self.spark.read.schema(f"{schema}, part string").parquet(f"{self.folder}/deltas")
        sums = deltas.join(commits, "part", "left_semi").groupBy(*KEYS)
        summed = sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return summed.where("documents <> 0 or tokens <> 0")

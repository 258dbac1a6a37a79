"""Runnable jobs over a folder of corpus tables, one per operator.

``folder`` holds ``documents``, ``embeddings``, ``pages`` and ``benchmark`` as
``<name>.parquet``.  Intermediate tables and archives go to a fresh folder
under ``spark.checkpoint.dir``.  ``tokenizers`` is the folder of the tokenizer
vocabularies, by default the one that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import (
    decontamination, embedding_dedup, hard_negatives, language_id, license_scan, piece_codec, repeated_text, secret_scan, simhash,
    spelling_variants, suffix_tree_lm, token_rollup, warc,
)
from carepulse.sources.tables import read_table, workspace

PIECES = "piece_bpe_32k.model"
RANKS = "byte_bpe_50k.tiktoken"


def _vocabulary(tokenizers: str | None, name: str) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """Number of the fold that a document belongs to, by the checksum of its id; zero without an id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)), F.lit(0))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents, with coverage and place."""
    return license_scan.scan(read_table(spark, folder, "documents"))


def piece_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece token counts and digests of ids and decoded texts."""
    encoded = piece_codec.encode(read_table(spark, folder, "documents"), _vocabulary(tokenizers, PIECES))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in documents; the secret itself is given as a digest."""
    found = secret_scan.scan(read_table(spark, folder, "documents"))
    return found.select("doc_id", "ordinal", F.length("secret").alias("n_chars"), F.sha2("secret", 256).alias("secret_sha256"), "probability")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of equal label, with links and groups."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"), workspace(spark, "embedding-duplicates"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items."""
    documents, benchmark = (read_table(spark, folder, t) for t in ("documents", "benchmark"))
    return decontamination.contaminated(documents, benchmark, workspace(spark, "benchmark-leaks"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a suffix tree and by word frequencies; one fold of five is held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", (fold(5) == 1).alias("held_out"))
    return suffix_tree_lm.score(documents, workspace(spark, "text-scores"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read them back: one row per record."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), workspace(spark, "page-archives"))
    return warc.read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents by SimHash: three-word shingles, at most two differing bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), workspace(spark, "text-duplicates"), shingle_words=3, max_distance=2)


def token_totals(spark: SparkSession, folder: str, tokenizers: str | None = None, store: str | None = None) -> DataFrame:
    """Token totals by source, language and tokenizer version, after committing the documents as one batch.

    With a ``store`` from earlier runs, a folder committed before is not counted again.
    """
    rollup = token_rollup.TokenRollup(spark, store or workspace(spark, "token-totals"))
    rollup.update(folder, document_tokens(spark, folder, tokenizers))
    return rollup.totals()


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, with its source, language and tokenizer version."""
    return token_rollup.count_tokens(read_table(spark, folder, "documents"), _vocabulary(tokenizers, RANKS), RANKS)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one fold of four is held out from learning."""
    documents = read_table(spark, folder, "documents")
    held_out = fold(4) == 2
    model = language_id.fit(documents.where(~held_out), workspace(spark, "languages"))
    found = language_id.identify(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents, about one in 97 of which is misspelt by rule first."""
    words = spelling_variants.word_counts(read_table(spark, folder, "documents"), spelling_variants.drop_letters(97))
    return spelling_variants.variants(words.where("n >= 3"), workspace(spark, "spelling-groups"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 200 or more bytes that occur again anywhere."""
    cut = repeated_text.without_repeats(read_table(spark, folder, "documents"), workspace(spark, "repeated-passages"))
    return cut.drop("kept")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, on components in steps of 1/256.

    Every seventh vector first moves to the next label, so that labels hold some errors, as mined ones do.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, folder, "embeddings").where(finite).select(
        "vec_id", label.alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
        (F.col("vec_id") % 100 == 0).alias("is_anchor"),
    )
    return hard_negatives.mine(vectors, workspace(spark, "mined-negatives"))

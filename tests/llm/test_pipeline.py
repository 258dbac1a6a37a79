"""Pipeline stages on small made-up documents with missing, repeated and very long values."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from carepulse.llm import embedding_dedup, secret_scan, warc

# The last columns bear names that the stages use for columns of their own.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, fingerprint long, hits string, row_key int, row string"
SOUNDS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ber", "eit"]}
ITEM = "which river crosses the old town before it reaches the northern sea at last"
# An invented value in the shape of a credential.
SECRET = sha256(b"made up for the pipeline test").hexdigest()[:40]


def table(spark, texts):
    rows = [(i, t, lang, "web", None if t is None else len(t), "x", 1, None, 2, "y") for i, t, lang in texts]
    return spark.createDataFrame(rows, SCHEMA)


def babble(rng, lang, n=60):
    return " ".join("".join(rng.choice(SOUNDS[lang], 3)) for _ in range(n))


@pytest.fixture()
def texts():
    rng = np.random.default_rng(8)
    return [(i, babble(rng, lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)]


def ids(rows):
    return sorted((r["doc_id"] for r in rows.collect()), key=lambda i: (i is None, i))


def test_language_stage_drops_only_unknown_texts(spark, scratch, texts):
    odd = [(900, None, "aa"), (901, "", None), (902, "12 !", None), (903, texts[0][1], None), (None, None, None)]
    docs = table(spark, texts + odd)
    kept = corpus_pipeline.known_language(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert ids(kept) == [*range(80), 903, None]
    unlabelled = table(spark, [(i, t, None) for i, t, _ in texts] + odd[1:2])
    assert ids(corpus_pipeline.known_language(spark, unlabelled, scratch)) == list(range(80))


def test_duplicate_stage_keeps_one_of_each_group(spark, scratch, texts):
    long = "word " * 60_000
    odd = [(900, texts[3][1].upper(), None), (4, texts[4][1], "aa"), (901, None, None), (902, "", None), (903, long, None), (904, long, "aa")]
    docs = table(spark, texts + odd)
    kept = corpus_pipeline.distinct_texts(spark, docs, scratch)
    assert kept.columns == docs.columns and ids(kept) == [*range(80), 901, 903]


def test_benchmark_stage_drops_documents_with_items(spark, scratch, texts):
    spark.createDataFrame([(1, ITEM), (2, None), (None, "x")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    odd = [(900, f"{texts[0][1]} {ITEM.upper()}. {texts[1][1]}", "aa"), (901, None, None), (None, texts[0][1], None), (902, ITEM[:30], None)]
    docs = table(spark, texts + odd)
    kept = corpus_pipeline.without_benchmarks(spark, docs, scratch)
    assert kept.columns == docs.columns and ids(kept) == [*range(80), 901, 902, None]


def test_secret_stage_masks_by_row(spark, scratch, texts):
    leak, harmless = f'{texts[0][1]} token = "{SECRET}"', f"see commit: {SECRET[::-1]} for more"
    odd = [(None, leak, None), (900, leak, None), (900, harmless, None), (901, None, None)]
    docs = table(spark, texts + odd)
    masked = corpus_pipeline.masked_secrets(spark, docs, scratch)
    assert masked.columns == docs.columns
    clean = leak.replace(SECRET, secret_scan.MASK)
    expected = [(i, t) for i, t, _ in texts] + [(None, clean), (900, clean), (900, harmless), (901, None)]
    got = [(r["doc_id"], r["text"], r["n_chars"]) for r in masked.collect()]
    assert sorted(got, key=str) == sorted(((i, t, None if t is None else len(t)) for i, t in expected), key=str)


def test_every_stage_takes_an_empty_table(spark, scratch):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), scratch).count() == 0


def test_pipeline_from_documents_to_tokens(spark, scratch, texts):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    odd = [(900, texts[5][1], "bb"), (901, f"{texts[0][1]} {ITEM} {texts[2][1]}", "aa"), (902, None, None)]
    table(spark, texts + odd).write.parquet(f"{scratch}/documents.parquet")
    tokens = corpus_pipeline.run(spark, scratch)
    assert ids(tokens) == list(range(80)) and tokens.where("n_tokens < 60").count() == 0


def test_archives_keep_every_payload_of_a_repeated_page_id(spark, scratch):
    same, other = "<p>" + "same " * 40, "<p>" + "other " * 40
    rows = [(3, "u", same), (7, "u", same), (7, "u", other), (None, "u", same), (3, "v", same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = warc.read_archives(spark, warc.write_archives(pages, scratch)).collect()
    found = sorted(((r["page_id"], r["refers_to"], r["payload"] and r["payload"].decode()) for r in got), key=str)
    assert found == sorted([(3, None, same), (3, None, same), (7, 3, None), (7, None, other), (None, None, same)], key=str)


def test_vectors_with_repeated_and_missing_ids(spark, scratch):
    near, far = [1.0, 0.0, 0.0, 0.1], [0.0, 1.0, 0.0, 0.0]
    rows = [(5, near, 1), (5, far, 1), (2, near, 1), (None, near, 1), (9, [1.0, 0.0, 0.0, 0.11], 1), (7, [0.0, 0.0, 1.0, 0.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted((tuple(r) for r in embedding_dedup.near_duplicates(df, scratch).collect()), key=str)
    linked = [(2, 3, 2, True), (5, 3, 2, False), (5, 3, 2, False), (7, 0, 7, True), (9, 3, 2, False), (None, 0, None, None)]
    assert got == sorted(linked, key=str)

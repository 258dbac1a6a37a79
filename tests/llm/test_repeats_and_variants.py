"""Repeated passages, spelling variants and hard negatives against brute force on small rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from carepulse.llm import hard_negatives, repeated_text, spelling_variants
from carepulse.llm.suffix_order import suffix_order


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    for _ in range(400):
        symbols = rng.integers(0, rng.integers(1, 6), rng.integers(0, 40))
        expected = sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())
        assert suffix_order(symbols).tolist() == expected


def slow_cut(texts, length):
    starts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, dtype=bool)
        for i in range(len(t) - length + 1):
            if starts[t[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("length", [50, 200])
def test_repeated_passages_are_cut_as_by_comparing_all_strings(spark, scratch, length):
    rng = np.random.default_rng(length)
    letters = np.array(list("abcdefgh éß "))

    def text(n):
        return "".join(rng.choice(letters, n))

    passages = [text(n) for n in (length - 1, length, length + 1, 2 * length, 700)]
    texts = [None, "", "short", "a" * 1000, "ab" * 300, passages[3], passages[3] * 3]
    for _ in range(60):
        parts = [text(int(rng.integers(0, 300)))]
        for p in rng.choice(len(passages), 2):
            cut = int(rng.integers(0, 30))
            parts += [passages[p][cut:], text(int(rng.integers(0, 120)))]
        texts.append("".join(parts))
    # An edited copy, an exact one, and one across the parts in which long texts are read.
    long = text(30_000) * 1
    texts += [texts[20][:150] + "!" + texts[20][151:], texts[21], long, text(1_048_000) + long[:2000]]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    rows.append(rows[25])
    df = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = repeated_text.without_repeats(df, scratch, length).drop("kept").collect()
    expected = slow_cut([(r[1] or "").encode() for r in rows], length)
    assert sorted(map(tuple, got)) == sorted((r[0], *e) for r, e in zip(rows, expected))
    assert 10 < sum(e[1] > 0 for e in expected) < len(rows)


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_as_by_comparing_all_words(spark, scratch):
    rng = np.random.default_rng(9)
    words = {"a" * 300, "a" * 301, "é", "e", "", "ab"} | {"".join(rng.choice(list("abcé"), rng.integers(1, 9))) for _ in range(900)}
    counts = {w: int(rng.integers(1, 60)) for w in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r["word"]: r for r in spelling_variants.variants(df, scratch).collect()}
    around = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(around[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    assert got.keys() == words
    for w in words:
        root = w
        while form[root] is not None:
            root = form[root]
        assert tuple(got[w]) == (w, form[w], root, counts[w], len(around[w]), counts.get(form[w]))


def test_words_are_counted_and_misspelt_by_rule(spark):
    texts = {1: "Ärger ÄRGER naïve×twice, don't Stop_here " * 40, 2: None, 3: "", 4: " ".join(f"w{'xyzab'[i % 5] * (i % 9)}" for i in range(500))}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = Counter()
    for doc, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{doc}:{run}".encode())
            if check % 3 == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            expected[run] += len(run) >= 5
    got = spelling_variants.word_counts(df, spelling_variants.drop_letters(3))
    assert dict(map(tuple, got.collect())) == {w: n for w, n in expected.items() if n}


def slow_negatives(rows):
    items = {}
    for i, label, vector, anchor in rows:
        if None not in (i, label, vector) and None not in vector:
            items[i] = min(items.get(i, (label, vector, anchor)), (label, vector, anchor))
    out = []

    def score(a, b):
        return sum(x * y for x, y in zip(items[a][1], items[b][1]))

    for a in (i for i in items if items[i][2]):
        ranked = sorted(((-score(a, b), b) for b in items if b != a))
        for p, positive in [r for r in ranked if items[r[1]][0] == items[a][0]][:5]:
            fit = [(s, b) for s, b in ranked if items[b][0] != items[a][0] and 30 * -p <= 100 * -s <= 90 * -p]
            out += [(a, positive, k + 1, b, -p, -s) for k, (s, b) in enumerate(fit[:10])]
    return sorted(out)


def test_negatives_as_by_scoring_all_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", 400)
    monkeypatch.setattr(hard_negatives, "BATCH_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 16)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 8)) * 40
    rows = [(i, int(rng.integers(0, 3)), np.round(centres[i % 6] + rng.standard_normal(8) * 12).astype(int).tolist(), i % 20 == 0) for i in range(900)]
    rows += [(1000 + i, i % 2, rows[0][2], i == 5) for i in range(60)]
    rows += [rows[3], (7, 0, [1] * 8, False), (None, 1, [1] * 8, True), (2000, None, [1] * 8, True), (2001, 1, None, True), (2002, 1, [1, None], True), (2003, 1, [], True), (2004, 1, [9, 9], True)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, vector array<long>, is_anchor boolean, rank int")
    got = hard_negatives.mine(df, scratch).collect()
    assert sorted(map(tuple, got)) == slow_negatives(rows)
    assert len(got) > 500


def test_empty_tables_give_no_rows(spark, scratch):
    documents = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, label int, vector array<long>, is_anchor boolean")
    assert repeated_text.without_repeats(documents, f"{scratch}/a").count() == 0
    assert spelling_variants.variants(spelling_variants.word_counts(documents), f"{scratch}/b").count() == 0
    assert hard_negatives.mine(vectors, f"{scratch}/c").count() == 0

"""Near-duplicate operators against brute force on small rows."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from carepulse.llm import embedding_dedup, simhash
from carepulse.operators.components import connected_components


def groups(n, linked):
    """Smallest index reachable from each of ``n`` items."""
    root = list(range(n))
    for _ in range(n):
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def slow_fingerprint(text, size=3):
    words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    words = [w.decode() for w in words.encode().split()]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_are_grouped_as_by_comparing_all_pairs(spark, scratch):
    rng = np.random.default_rng(3)
    vocabulary = [f"word{i}" for i in range(200)]
    texts = [None, "", "  \n", "One", "one", "Ünï cödé wörds here", "a b c\td\x0be"]
    for _ in range(40):
        words = list(rng.choice(vocabulary, 120))
        texts.append(" ".join(words))
        for place in rng.integers(0, 120, size=2):
            words[place] = "changed"
            texts.append(" ".join(words).upper())
    texts.append("long " * 70_000)
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(df, scratch).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert [int(got[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert len(linked) > 10
    assert [got[i]["component_id"] for i in range(len(texts))] == groups(len(texts), linked)


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_bit_planes_find_all_prints_within_the_radius(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 1 << 63, size=700, dtype=np.uint64)
    for i in range(300):
        for bit in rng.integers(0, 64, size=i % 8):
            prints[i + 300] = prints[i] = prints[i] ^ np.uint64(0)
            prints[i + 300] ^= np.uint64(1) << np.uint64(bit)
    matrix = simhash.links_within(prints, radius)
    got = np.unpackbits(matrix.view(np.uint8), axis=1, bitorder="little")[:, : len(prints)]
    assert (got == (np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius)).all()


def test_vectors_are_linked_as_by_comparing_all_pairs(spark, scratch):
    rng = np.random.default_rng(5)
    rows = []
    for label in (0, 1, None):
        for _ in range(60):
            centre = rng.standard_normal(16)
            for _ in range(3):
                rows.append(((centre + rng.standard_normal(16) * 0.08).tolist(), label))
    rows += [(rows[0][0], 0)] * 3 + [([0.0] * 16, 0)] * 2 + [(None, 0), ([], 1), ([1.0, None], 1), ([float("nan")] * 16, 0), ([1.0] * 3, 0)]
    df = spark.createDataFrame([(i, v, lb, 1) for i, (v, lb) in enumerate(rows)], "vec_id long, embedding array<double>, label int, n_links int")
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(df, scratch).collect()}
    fit = [i for i, (v, lb) in enumerate(rows) if lb is not None and v and len(v) == 16 and any(v) and np.isfinite(v).all()]
    unit = {i: np.array(rows[i][0]) / np.linalg.norm(rows[i][0]) for i in fit}
    linked = [(i, j) for i in fit for j in fit if j < i and rows[i][1] == rows[j][1] and unit[i] @ unit[j] >= 0.98]
    assert len(linked) > 30
    links = np.bincount(np.array(linked).ravel(), minlength=len(rows))
    assert [got[i]["n_links"] for i in range(len(rows))] == links.tolist()
    component = groups(len(rows), linked)
    assert [got[i]["component_id"] for i in range(len(rows))] == component
    assert all(got[i]["kept"] == (component[i] == i) for i in range(len(rows)))


def test_components_of_paths_stars_and_loops(spark, scratch):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(200, 260)] + [(7, 7), (None, 3), (301, 300)]
    found = connected_components(spark.createDataFrame(links, "x long, y long"), scratch)
    expected = {i: 10 for i in range(10, 61)} | {i: 100 for i in [100, *range(200, 260)]} | {300: 300, 301: 300}
    assert dict(map(tuple, found.collect())) == expected


def test_empty_tables(spark, scratch):
    documents = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert simhash.near_duplicates(documents, f"{scratch}/a").count() == 0
    assert embedding_dedup.near_duplicates(vectors, f"{scratch}/b").count() == 0

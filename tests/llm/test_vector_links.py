"""Linked vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
from bridgeflow.llm.vector_links import ProjectionForest, linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, root long"


def brute_force(rows, cosine):
    root, links = {i: i for i, *_ in rows}, {i: 0 for i, *_ in rows}
    for i, a, la, _ in rows:
        for j, b, lb, _ in rows:
            if i < j and la is not None and la == lb and a and b and len(a) == len(b):
                with np.errstate(all="ignore"):
                    x, y = np.array(a, "f8"), np.array(b, "f8")
                    near = x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= cosine
                if near:
                    links[i] += 1
                    links[j] += 1
                    low, high = sorted((root[i], root[j]))
                    root = {k: low if r == high else r for k, r in root.items()}
    return {i: (links[i], root[i]) for i in root}


def test_links_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 16))
    rows = []
    for i in range(900):
        v = centres[rng.integers(60)] + rng.normal(size=16) * rng.choice([0.1, 0.3, 1.0])
        rows.append((i, v.astype("f4").tolist(), int(rng.integers(2)), 0))
    rows += [(1000 + i, rows[0][1], rows[0][2], 0) for i in range(40)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3, [1.0, 1.0, 1.1]]
    rows += [(2000 + i, v, 1, 0) for i, v in enumerate(odd)] + [(3000, rows[0][1], None, 0), (3001, rows[0][1], None, 0)]
    known = [(i, None if v and None in v else v, label, 0) for i, v, label, _ in rows]
    expected = brute_force(known, 0.93)
    df = spark.createDataFrame(rows, SCHEMA)
    for block in (2000, 70):
        monkeypatch.setattr("bridgeflow.llm.vector_links.BLOCK_VECTORS", block)
        got = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(df, leaf_vectors=200).collect()}
        assert len(got) == len(rows)
        found = sum(n for n, _ in got.values()) / sum(n for n, _ in expected.values())
        assert 0.99 <= found <= 1
        assert sum(got[i] == expected[i] for i in got) >= 0.98 * len(got)
        assert all(got[i] == expected[i] for i in got if i >= 2000)


def test_empty_table_and_repeated_rows(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(4, [1.0, 2.0], 1, 0), (4, [1.0, 2.0], 1, 0), (None, [2.0, 4.0], 1, 0)]
    got = [tuple(r) for r in linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == [(4, 2, 4), (4, 2, 4), (None, 2, 4)]


def test_deep_trees_keep_close_pairs_together():
    """Planted pairs at the cosine of a link among 64-dimensional vectors, in trees of several depths."""
    rng = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    vectors = unit(rng.normal(size=(40_000, 64)))
    first = vectors[:1000]
    aside = rng.normal(size=first.shape)
    aside = unit(aside - (aside * first).sum(axis=1, keepdims=True) * first)
    partners = 0.93 * first + np.sqrt(1 - 0.93**2) * aside
    for leaf_vectors in (10_000, 1000, 100):
        forest = ProjectionForest(vectors, len(vectors), trees=10, leaf_vectors=leaf_vectors)
        leaves, others = forest.leaves_of(vectors), forest.leaves_of(partners)
        assert np.mean([bool(set(a) & set(b)) for a, b in zip(leaves, others)]) >= 0.95
        assert np.mean([len(found) for found in leaves]) <= 2 * 10

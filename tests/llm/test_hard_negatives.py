"""Hard negatives against scoring all pairs, and the bounds that spare exact scores."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bridgeflow.llm import hard_negatives
from bridgeflow.llm.hard_negatives import CodedVectors, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label string, score int, row int"


def brute_force(rows, anchor):
    whole = {}
    for i, vector, label, *_ in rows:
        usable = i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector)
        if usable:
            row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            whole[i] = max(whole.get(i, row), row)
    found = set()
    for a in filter(anchor, whole):
        own = [(-int(np.dot(v, whole[a][1])), i, label) for i, (label, v) in whole.items() if i != a and len(v) == len(whole[a][1])]
        for p, i, _ in sorted(x for x in own if x[2] == whole[a][0])[:5]:
            hard = sorted(x for x in own if x[2] != whole[a][0] and -80 * p <= -100 * x[0] <= -100 * p)[:5]
            found |= {(a, i, rank, j, -p, -n) for rank, (n, j, _) in enumerate(hard, 1)}
    return found


def vectors(seed, n, length):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, length))
    each = centres[rng.integers(12, size=n)] * rng.choice([0.0, 0.5, 1.0], size=(n, 1)) + rng.normal(size=(n, length)) / 2
    return [(i, v.tolist(), str(rng.integers(4)), 0, 0) for i, v in enumerate(each / np.linalg.norm(each, axis=1, keepdims=True))]


@pytest.mark.parametrize("length", [3, 64, 100])
def test_same_as_scoring_all_pairs(spark, monkeypatch, length):
    rows = vectors(length, 600, length)
    # Ties, repeated rows and ids, and rows that take no part.
    rows += [(700 + i, rows[0][1], str(i % 2), 0, 0) for i in range(20)] + rows[:3] + [(5, rows[9][1], "9", 0, 0)]
    odd = [None, [], [0.0] * length, [None] * length, [float("nan")] * length, [float("inf")] * length, [1.0] * (length + 1)]
    rows += [(800 + i, v, "1", 0, 0) for i, v in enumerate(odd)] + [(900, rows[0][1], None, 0, 0), (None, rows[0][1], "1", 0, 0)]
    for name, size in (("BLOCK_VECTORS", 150), ("BLOCK_ANCHORS", 20)):
        monkeypatch.setattr(hard_negatives, name, size)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in got.collect()]
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert len(found) == len(expected) and set(found) == expected


def test_bounds_hold_and_spare_most_pairs():
    import pyarrow as pa

    rng = np.random.default_rng(1)
    ints = np.floor(256 * rng.normal(size=(2000, 64)) / 8).astype(np.int64)
    codes, alignments, rest = hard_negatives.encode(ints.astype(float))
    table = {"id": range(2000), "label": [0] * 2000, "vector": list(ints), "rest": rest, "alignments": list(alignments)}
    block = CodedVectors(pa.table({**table, "codes": list(codes.reshape(2000, -1).view(np.int64))}))
    left = []
    for anchor in ints[:50]:
        low, high = block.bounds(anchor, np.arange(2000))
        scores = ints @ anchor
        assert (low <= scores).all() and (scores <= high).all()
        left.append((high >= np.sort(scores)[-6]).mean())
    assert np.mean(left) < 0.1


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []

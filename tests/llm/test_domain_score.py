"""Scores separate held-out texts like the target from others, and equal those of plain counting."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from bridgeflow.llm.domain_score import SMOOTHING, domain_scores


def plain_scores(texts: list[str | None], targets: list[str | None], common: int) -> list[tuple[float, float] | None]:
    """Mean losses under both models, counted word by word."""
    split = lambda text: (text or "").lower().split()
    counts = Counter(w for t in texts for w in split(t))
    rare = {w for w, n in counts.items() if n * common < counts.total()}
    classes = len(counts) - len(rare) + 1
    own = lambda w: "other" if w in rare else ("common", w)
    pairs = lambda text: list(zip([None, *map(own, split(text))], split(text)))
    scale = max(1, sum(len(split(t)) for t in targets)) / counts.total()

    def loss(learned, weight, before, word):
        seen = [(b, w) for t in learned for b, w in pairs(t)]
        total, kind = len(seen) * weight, own(word)
        alone = (sum(own(w) == kind for _, w in seen) * weight + SMOOTHING / classes) / (total + SMOOTHING)
        after = [w for b, w in seen if b == before]
        likely = (sum(own(w) == kind for w in after) * weight + SMOOTHING * alone) / (len(after) * weight + SMOOTHING)
        if word in rare:
            others = [w for _, w in seen if w in rare]
            likely *= (others.count(word) * weight + SMOOTHING / len(rare)) / (len(others) * weight + SMOOTHING)
        return -math.log(likely)

    known = {p: (loss(targets, 1, *p), loss(texts, scale, *p)) for t in texts for p in set(pairs(t))}
    return [tuple(sum(known[p][m] for p in pairs(t)) / len(pairs(t)) for m in (0, 1)) if pairs(t) else None for t in texts]


@pytest.mark.parametrize(("common", "frequent"), [(1, 1), (6, 12), (1 << 10, 1 << 20)])
def test_scores_equal_plain_counting(spark, common, frequent):
    rnd = random.Random(5)
    texts = [" ".join(rnd.choices("Ab b cé d e f. g h".split(), range(1, 9), k=rnd.randint(1, 40))) for _ in range(40)]
    texts += [None, "", " \n", "one", texts[0], "a b c " * 300]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row long").repartition(3)
    got = {r.doc_id: r for r in domain_scores(df, df.where("doc_id < 9"), common=common, frequent=frequent).collect()}
    assert len(got) == len(texts)
    for i, expected in enumerate(plain_scores(texts, texts[:9], common)):
        if expected is None:
            assert (got[i].n_words, got[i].target_loss, got[i].score) == (0, None, None)
        else:
            assert (got[i].target_loss, got[i].corpus_loss) == pytest.approx(expected)
            assert got[i].score == pytest.approx(expected[0] - expected[1])


def test_a_very_long_text(spark):
    df = spark.createDataFrame([(1, "a b " * 1_000_000), (2, "a b")], "doc_id long, text string")
    assert {r.doc_id: r.n_words for r in domain_scores(df, df.where("doc_id = 2")).collect()} == {1: 2_000_000, 2: 2}


def test_target_like_texts_score_lower(spark):
    rnd = random.Random(2)
    kinds = (["ka", "lo", "mi", "tu"], ["str", "ung", "ein", "ach"])
    rows = [(i, " ".join("".join(rnd.choices(kinds[i % 2], k=3)) for _ in range(60)), 0.5) for i in range(300)]
    rows += [(900, None, 0.5), (901, "", 0.5), (None, "kalomi", 0.5), (0, rows[0][1], 0.5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = domain_scores(df, df.where("doc_id % 2 = 0 AND doc_id < 150").union(df.where("doc_id = 0"))).collect()
    assert len(got) == len(rows)
    held_out = [r for r in got if r.doc_id is not None and 150 <= r.doc_id < 900]
    assert max(r.score for r in held_out if r.doc_id % 2 == 0) < min(r.score for r in held_out if r.doc_id % 2)
    assert {(r.doc_id, r.n_words, r.score) for r in got if r.doc_id and r.doc_id >= 900} == {(900, 0, None), (901, 0, None)}
    assert domain_scores(df.limit(0), df.limit(0)).collect() == []

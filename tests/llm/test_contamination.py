"""Benchmark passages with replaced words are found; other texts are left alone."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from bridgeflow.llm.contamination import LEAST_WORDS, LONG_WORDS, MASKS, SHORT_MASKS, Passages, benchmark_overlaps


def test_passages_survive_replaced_words(spark, monkeypatch):
    rnd = random.Random(8)
    words = lambda n: [f"w{rnd.randint(0, 3000)}" for _ in range(n)]
    items = [words(n) for n in (12, 20, 35, 60, 200)]
    docs, expected = [(900, None, 0), (901, "", 0), (902, "short", 0)], set()
    for k in range(60):
        body = words(rnd.randint(30, 400))
        if k % 2:
            item = k // 2 % 5
            passage = items[item][:]
            for at in rnd.sample(range(len(passage)), len(passage) // 20 + (len(passage) > 15)):
                passage[at] = "changed"
            cut = rnd.randint(0, len(body))
            body[cut:cut] = passage
            expected.add((k, item))
        docs.append((k, " ".join(body).upper() if k % 3 else "\n ".join(body), 1))
    docs.append(docs[-1])
    bench = [(i, " ".join(t), 0) for i, t in enumerate(items)] + [(0, " ".join(items[0]), 0), (7, None, 0), (8, "w1 w2", 0)]
    documents = spark.createDataFrame(docs, "doc_id long, text string, start_word int")
    benchmark = spark.createDataFrame(bench, "item_id long, text string, id int")
    for block in (20_000_000, 700):
        monkeypatch.setattr("bridgeflow.llm.contamination.BLOCK_CHARS", block)
        got = benchmark_overlaps(documents, benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in got} == expected
        assert len(got) == len(expected) + 1  # the repeated row
        for r in got:
            text = next(t for i, t, _ in docs if i == r.doc_id).lower().split()[r.start_word : r.end_word]
            assert r.same_words == sum(w in items[r.item_id] for w in text) >= 0.75 * len(items[r.item_id])
    assert benchmark_overlaps(documents, benchmark.limit(0)).count() == 0
    assert benchmark_overlaps(documents.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("size", range(LEAST_WORDS, 21))
def test_every_accepted_set_of_replaced_words_leaves_a_seed(size):
    masks = MASKS if size >= LONG_WORDS else SHORT_MASKS
    seeds = [sum(1 << at + place for place in mask) for mask in masks for at in range(size - mask[-1])]
    for replaced in combinations(range(size), size // 4):
        changed = sum(1 << at for at in replaced)
        assert any(not seed & changed for seed in seeds), replaced


@pytest.mark.parametrize("size", [8, 12, 15, 16, 20, 47, 200])
@pytest.mark.parametrize("step", [4, 5])
def test_regularly_replaced_words_are_found(size, step):
    item = [f"w{k}" for k in range(size)]
    passages = Passages([" ".join(item), "other words " * 9], 20, 0.75)
    for first in range(size % step, step):  # at most every fourth word of the item
        changed = [f"new{k}" if k % step == first else w for k, w in enumerate(item)]
        found = passages.find([b"", " ".join(["before"] * 9 + changed + ["after"]).encode()])
        assert [f[:2] for f in found] == [(1, 0)], first

"""Exact copies against grouping whole texts."""

from __future__ import annotations

import hashlib
import random
import re

from bridgeflow.llm import chunk_recipes
from bridgeflow.llm.chunk_recipes import chunks_of, exact_copies

SCHEMA = "doc_id long, text string, keep string, recipe int, row int"


def normal(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts():
    """Invented texts from empty to very long, with copies in other case and with small changes."""
    rnd = random.Random(4)
    out = [None, "", "", "A", "a", "é", "É", "x" * 50_000, "X" * 50_000, "x" * 50_001]
    for n in (10, 600, 5000, 300_000):
        base = "".join(rnd.choice("abcdefgh \n") for _ in range(n))
        out += [base, base.upper(), base + " ", " " + base, base[: n // 2] + "!" + base[n // 2 + 1 :], base]
    return out


def test_same_as_grouping_whole_texts(spark):
    rows = [(i, text, "k", 0, 0) for i, text in enumerate(texts())] + [(None, "a", "k", 0, 0), (None, "alone", "k", 0, 0)]
    got = exact_copies(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(normal(text), []).append(i)
    largest = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    expected = [
        (i, largest[normal(t)], len(groups[normal(t)]), i == largest[normal(t)], hashlib.sha256(normal(t).encode()).hexdigest())
        for i, t, *_ in rows
    ]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_one_of_repeated_rows_stays(spark):
    got = exact_copies(spark.createDataFrame([(7, "a", "", 0, 0), (7, "A", "", 0, 0), (3, "a", "", 0, 0)], SCHEMA)).collect()
    assert sorted(r.kept for r in got) == [False, False, True] and {r.keep_id for r in got} == {7}


def test_chunks_that_share_an_identifier_are_told_apart(spark, monkeypatch):
    plain = chunk_recipes.chunk_id
    monkeypatch.setattr(chunk_recipes, "chunk_id", lambda chunk, attempt: plain(chunk, attempt) if attempt else b"same")
    got = exact_copies(spark.createDataFrame([(1, "a", "", 0, 0), (2, "b", "", 0, 0), (3, "b", "", 0, 0)], SCHEMA)).collect()
    assert sorted((r.doc_id, r.keep_id) for r in got) == [(1, 1), (2, 3), (3, 3)]


def test_chunks_depend_on_the_text_alone():
    several = [t for t in texts() if t]
    together, alone = list(chunks_of(several)), [next(chunks_of([t])) for t in several]
    assert together == alone
    assert [b"".join(c).decode() for c in together] == [normal(t) for t in several]
    # A change in the middle leaves most chunks of a long text as they are.
    first, changed = set(together[-6]), set(together[-2])
    assert len(first - changed) <= 3 < 100 < len(first)


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).collect() == []

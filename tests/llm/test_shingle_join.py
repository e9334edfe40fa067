"""Classes of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from bridgeflow.llm.shingle_join import shingle_classes

SCHEMA = "doc_id long, text string, component_id string"


def brute_force(rows, words=4, percent=85):
    sets = {}
    for i, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[i] = {tuple(found[k : k + words]) for k in range(max(len(found) - words + 1, 1))} if found else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {(i, len(s), root[i]) for i, s in sets.items()}


def texts(seed):
    """Invented documents: copies, edited copies of several lengths, shared passages and chains of edits."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    words = lambda n: [rnd.choice(vocabulary) for _ in range(n)]
    passage = words(60)
    out = [None, "", " \t\n", "one", "One", "two words", "a b c", "a b c d", "A b\tc d", "é É", "Éa éa"]
    for n in (5, 12, 40, 120, 400):
        for _ in range(4):
            base = words(n) + (passage if rnd.random() < 0.4 else [])
            out.append(" ".join(base))
            for _ in range(6):
                for _ in range(rnd.randint(0, max(1, n // 60))):
                    base = base[:]
                    base[rnd.randrange(len(base))] = rnd.choice(vocabulary)
                out.append(rnd.choice([" ", "\n", "  "]).join(base))
    rnd.shuffle(out)
    return [(i, t, "clash") for i, t in enumerate(out)]


def test_classes_match_all_pairs(spark):
    for seed in (1, 2):
        rows = texts(seed)
        got = shingle_classes(spark.createDataFrame(rows, SCHEMA))
        assert got.columns == ["doc_id", "n_shingles", "component_id"]
        assert {tuple(r) for r in got.collect()} == brute_force(rows)


def test_a_family_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr("bridgeflow.llm.shingle_join.BLOCK_SHINGLES", 300)
    rows = texts(3)
    got = shingle_classes(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in got.collect()} == brute_force(rows)


def test_documents_read_from_files_also_several_from_one_row(spark, scratch_dir):
    rows = texts(4)
    half = len(rows) // 2
    pairs = [(*a[:2], *b[:2]) for a, b in zip(rows[:half], rows[half : 2 * half])]
    spark.createDataFrame(pairs, "a long, x string, b long, y string").repartition(3).write.parquet(f"{scratch_dir}/pairs")
    stored = spark.read.parquet(f"{scratch_dir}/pairs").selectExpr("stack(2, a, x, b, y) AS (doc_id, text)")
    assert {tuple(r) for r in shingle_classes(stored).collect()} == brute_force(rows[: 2 * half])


def test_empty_table_and_repeated_rows(spark):
    assert shingle_classes(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(5, "some text here again", ""), (5, "some text here again", ""), (None, "some text here again", ""), (7, None, "")]
    got = [tuple(r) for r in shingle_classes(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted([(5, 1, 5), (5, 1, 5), (None, 1, 5), (7, 0, 7)], key=str)

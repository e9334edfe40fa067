"""The stages together on a small table with copies, benchmark passages, made-up secrets and odd rows."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, keep_one_of_similar, run


def test_stages_keep_clean_documents(spark, scratch_dir):
    rnd = random.Random(6)
    text = lambda n: " ".join("".join(rnd.choices(["ka", "lo", "mi", "tu", "re"], k=3)) for _ in range(n))
    passage, copied = text(40), text(200)
    rows = [(i, text(80), "aa", "s", 1) for i in range(30)]
    rows += [(40, copied, "aa", "s", 1), (41, copied + " end", None, None, None), (41, copied + " end", None, None, None)]
    rows += [(50, text(30) + " " + passage + " " + text(9), "aa", "s", 1), (51, None, "aa", "s", 1), (52, "12 34", "aa", "s", 1)]
    rows += [(60, text(30) + " password=0a1b2c3d4e5f60718 " + text(3), "aa", "s", 1), (61, text(50), None, None, None)]
    rows += [rows[-1], (None, text(20), "aa", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = {i: t for i, t, *_ in rows if i not in (41, 50, 51, 52)}
    current = docs
    for _, stage in STAGES[:-1]:
        current = spark.createDataFrame(stage(spark, current, scratch_dir).collect(), docs.schema)
        assert current.columns == docs.columns
    got = current.collect()
    assert len(got) == len(kept) and {r.doc_id for r in got} == set(kept)
    for r in got:
        assert r.text == kept[r.doc_id].replace("password=0a1b2c3d4e5f60718", "[SECRET]")
    assert {r.doc_id for r in run(spark, scratch_dir).collect()} == set(kept)


def test_a_copy_with_a_fifth_more_words_is_dropped(spark, scratch_dir):
    text = " ".join(f"w{k}" for k in range(200))
    longer = text + " " + " ".join(f"x{k}" for k in range(40))
    docs = spark.createDataFrame([(1, text), (2, longer), (3, "another text of a few words")], "doc_id long, text string")
    assert sorted(r.doc_id for r in keep_one_of_similar(spark, docs, scratch_dir).collect()) == [1, 3]


def test_ids_that_repeat_or_are_missing_tell_nothing(spark, scratch_dir):
    text = lambda name: " ".join(f"{name}{k}" for k in range(30))
    rows = [(1, text("a")), (1, text("b")), (None, text("c")), (None, text("c") + " end"), (5, text("d")), (4, text("d")), (None, text("d"))]
    got = keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch_dir).collect()
    assert sorted((str(r.doc_id), r.text[0]) for r in got) == [("1", "a"), ("1", "b"), ("4", "d"), ("None", "c")]

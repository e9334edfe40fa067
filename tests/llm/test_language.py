"""Language identification on invented languages, with held-out texts and texts without a language."""

from __future__ import annotations

import random

from bridgeflow.llm.language import drop_undetermined, predict_languages, train_language_model

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "ung", "ein", "ach"], "cc": ["ж", "ша", "то", "ни"]}


def sentences(rnd, lang, n):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_texts_without_language(spark):
    rnd = random.Random(3)
    rows = [(i, sentences(rnd, lang, rnd.choice([3, 40, 900])), lang, 1.0) for i, lang in enumerate(["aa", "bb", "cc"] * 120)]
    schema = "doc_id long, text string, lang string, score double"
    df = spark.createDataFrame(rows, schema)
    model = train_language_model(df.where("doc_id % 5 != 0").unionByName(spark.createDataFrame([(1, None, "xx", 0.0), (2, "x", None, 0.0)], schema)))
    assert model.languages == ["aa", "bb", "cc"]
    got = {r.doc_id: r for r in predict_languages(df, model).collect()}
    held_out = [r for r in rows if r[0] % 5 == 0]
    assert sum(got[i].lang_pred == lang for i, _, lang, _ in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in got.values())

    odd = [(1, None, None, 0.0), (1, "", None, 0.0), (None, "12 $ 34\n", None, 0.0), (4, "ka" * 200_000, None, 0.0), (4, "ka lo", None, 0.0)]
    got = [tuple(r)[:2] for r in predict_languages(spark.createDataFrame(odd, schema), model).collect()]
    assert sorted(got, key=str) == sorted([(1, "und"), (1, "und"), (None, "und"), (4, "aa"), (4, "aa")], key=str)


def test_without_labels_every_text_is_undetermined(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = train_language_model(empty)
    assert predict_languages(empty, model).collect() == []
    assert predict_languages(spark.createDataFrame([(1, "ka lo")], "doc_id long, text string"), model).first()[1:] == ("und", 0.0)


def test_without_labels_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "ka lo", None), (2, "12 34", None), (3, None, None), (4, "", None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in drop_undetermined(docs, train_language_model(docs)).collect()] == [1]


def test_copies_and_common_languages_leave_room_for_rare_ones(spark):
    rnd = random.Random(4)
    rows = [(sentences(rnd, "aa", 9), "aa") for _ in range(600)] + [(sentences(rnd, "bb", 9), "bb")] + [(f"copy {k}", "cc") for k in range(3)] * 200
    assert train_language_model(spark.createDataFrame(rows, "text string, lang string"), sample_rows=9).languages == ["aa", "bb", "cc"]

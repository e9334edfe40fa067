"""Surrogates: kinds, formats, coreference and distinctness. All personal data here is made up."""

from __future__ import annotations

import re

from bridgeflow.llm.surrogates import PATTERNS, replace_personal_data
from pyspark.sql import functions as F

TEXTS = [
    None,
    "",
    "nothing personal 4.0. here 12 and 3.14",
    "mail hnp.46@mail3.example.com or HNP.46@mail3.example.com, call +1 (543) 555-9258 now",
    "again hnp.46@mail3.example.com from 67.190.110.215, card 4349000490986231.",
    "Mrs. Helen Brook met Mr Stone; Госпожа Анна Иванова",
    "card 4349 0004 9098 6231",
]


def test_surrogates_keep_kind_format_and_identity(spark):
    rows = [(i, t, "x") for i, t in enumerate([*TEXTS, TEXTS[4]])] + [(None, TEXTS[3], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, entity string")
    got = replace_personal_data(df, "a key").collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r.text for r in got}
    assert [by_id[i] for i in range(3)] == TEXTS[:3] and by_id[7] == by_id[4] and by_id[None] == by_id[3]
    first, second, phone = re.fullmatch(r"mail (\S+) or (\S+), call (.+) now", by_id[3]).groups()
    assert first == second and re.fullmatch(r"[a-z]{3}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com", first) and first != "hnp.46@mail3.example.com"
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", phone) and phone != "+1 (543) 555-9258"
    mail, ip, card = re.fullmatch(r"again (\S+) from (\S+), card (\d{16})\.", by_id[4]).groups()
    assert mail == first and re.fullmatch(r"10(\.\d+){3}", ip) and card != "4349000490986231"
    assert re.fullmatch(r"Mrs\. [A-Z][a-z]+ [A-Z][a-z]+ met Mr [A-Z][a-z]+; Госпожа [А-Я][а-я]+ [А-Я][а-я]+", by_id[5])
    assert re.fullmatch(r"card 43\d\d \d{4} \d{4} \d{4}", by_id[6])
    assert {r.doc_id: r.n_replaced for r in got}[3] == 3
    assert replace_personal_data(df, "another key").where("doc_id = 4").first().text != by_id[4]


def test_no_two_entities_share_a_surrogate(spark):
    # Few names are possible here, so many collide at first.
    names = spark.range(3000).select("id", F.format_string("Mr B%s met x", F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"))
    got = {r.text for r in replace_personal_data(names, "key").collect()}
    assert len(got) == 3000 and all(re.match(r"Mr [A-Z]\w+ met x$", t) for t in got)
    assert "email" in PATTERNS


def test_more_entities_than_short_surrogates(spark):
    # Made-up names, more than there are family names of four syllables, and most of the one-letter addresses.
    letters = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    names = spark.range(21_000).select(F.format_string("Господин Ж%s", F.translate(letters, "abcdefghij", "абвгдежзик")).alias("text"))
    pick = lambda n: F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), (n + 1).cast("int"), F.lit(1))
    mails = spark.range(600).select(F.concat(pick(F.floor(F.col("id") / 26)), F.lit("@"), pick(F.col("id") % 26), F.lit(".example")).alias("text"))
    entities = names.unionByName(mails)
    got = replace_personal_data(entities, "key").collect()
    assert len({r.text for r in got}) == len(got) == 21_600
    assert not {r.text for r in got} & {r.text for r in entities.collect()}

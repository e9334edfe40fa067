"""Mined phrases against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from bridgeflow.llm import phrases
from bridgeflow.llm.phrases import mine_phrases

SCHEMA = "doc_id long, text string, lang string, rank int, word string, bucket int"


def brute_force(rows, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        scored = []
        for phrase, a in f.items():
            longer = [f[x] for x in f if len(x) == 3 and phrase in (x[:2], x[1:])] if len(phrase) == 2 and a >= least else []
            if len(phrase) > 1 and a >= least and not any(n >= least and 100 * n >= 50 * a for n in longer):
                cuts = [(1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


def texts(seed, n=150):
    """Invented texts of few words, so that phrases repeat."""
    rnd = random.Random(seed)
    words = ["the", "The", "of", "new", "york", "city", "é", "É", "a-b", "　", "x"]
    space = [" ", " ", " ", "\t", "  ", ". ", "\n", ",", " "]
    text = lambda: "".join(rnd.choice(words) + rnd.choice(space) for _ in range(rnd.randint(0, 60)))
    rows = [(i, text() + "new york city " * rnd.randint(0, 2), rnd.choice(["en", "de", None, "und"]), 0, "", 0) for i in range(n)]
    return rows + rows[:5] + [(None, None, "en", 0, "", 0), (1, "", "en", 0, "", 0), (2, " . ", "fr", 0, "", 0), (3, "w " * 5000, "en", 0, "", 0)]


def test_same_as_counting_every_phrase(spark):
    rows = texts(1)
    got = mine_phrases(spark.createDataFrame(rows, SCHEMA), least=10, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 10, 40)


def test_small_steps_and_words_with_one_identifier(spark, monkeypatch):
    """Counting in many steps, with identifiers that several words share at first."""
    rows, plain = texts(2), phrases.word_id
    monkeypatch.setattr(phrases, "COUNTED_BYTES", 300)
    monkeypatch.setattr(phrases, "MERGED_BYTES", 500)
    monkeypatch.setattr(phrases, "word_id", lambda word, attempt=0: plain(word, attempt) if attempt else 1 + len(word) % 3)
    got = mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(5), least=10, top=40)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 10, 40)


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []

"""Secrets in texts: keys in known formats, and strings that look random.

Passwords after their names, access keys and long hexadecimal strings are found
by patterns. Other keys have no format, but unlike names and words their
characters follow each other at random. Two Markov models, of random strings
and of ordinary identifiers, say how likely each next character is; a long
enough string is a secret if the first explains it far better.

All work on texts is done by Spark's own functions, row by row without a shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in the order that breaks ties, with their patterns.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "random": r"[A-Za-z0-9+/_=-]{20,}",
}
#: An assigned value of fewer characters is no secret.
ASSIGNED_CHARS = 12
#: Characters that the models tell apart; all others count as one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_"
_CODES = len(ALPHABET) + 1


def labelled_strings(documents: DataFrame, rows: int = 4000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Samples to train on: (value, is_random), from about ``rows`` documents at most.

    Ordinary identifiers are the long words of those documents outside the known
    formats, and lines of one repeated character. Random strings are digests of the rows' numbers in the alphabets
    that keys are written in.
    """
    share = max(1, -(-documents.count() // rows))
    text = F.col(text_column)
    sample = documents.where(F.pmod(F.xxhash64(F.col(id_column), F.length(text)), F.lit(share)) == 0)
    for kind in ("assign", "access", "hex"):
        text = F.regexp_replace(text, PATTERNS[kind], " ")
    ordinary = sample.select(F.explode(F.regexp_extract_all(text, F.lit("[A-Za-z0-9_]{8,}"), F.lit(0))).alias("value"))
    digest = lambda salt: F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 256)
    base64 = F.translate(F.base64(F.unhex(digest("b"))), "=", "")
    base36 = F.conv(F.substring(digest("c"), 1, 15), 16, 36)
    random = documents.sparkSession.range(rows).select(
        F.explode(F.array(digest("a"), base64, F.translate(base64, "+/", ""), base36, F.lower(base36))).alias("value")
    )
    lines = documents.sparkSession.range(1).select(F.explode(F.split(F.lit(ALPHABET + "-"), "")).alias("c"))
    ordinary = ordinary.unionByName(lines.select(F.repeat("c", F.lit(1000)).alias("value")))
    return ordinary.withColumn("is_random", F.lit(False)).unionByName(random.withColumn("is_random", F.lit(True)))


def train_random_odds(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratios of random against ordinary strings, for each pair of neighbouring characters."""
    codes = _codes(F.col("value"))
    pairs = labelled.select(
        "is_random", F.explode(F.arrays_zip(codes.alias("a"), F.slice(codes, F.lit(2), F.size(codes)).alias("b"))).alias("p")
    ).where("p.b IS NOT NULL")
    counts = {(False, a, b): 0 for a in range(_CODES) for b in range(_CODES)}
    counts |= {(True, a, b): 0 for a in range(_CODES) for b in range(_CODES)}
    for r in pairs.groupBy("is_random", "p.a", "p.b").count().collect():  # at most 2 * 64 * 64 rows
        counts[r["is_random"], r["a"], r["b"]] = r["count"]

    def likely(random: bool, a: int) -> list[float]:
        row = [counts[random, a, b] + 0.5 for b in range(_CODES)]
        return [math.log(n / sum(row)) for n in row]

    return [x - y for a in range(_CODES) for x, y in zip(likely(True, a), likely(False, a))]


def secret_spans(text: Column, random_odds: list[float], least_odds: float = 1.25) -> Column:
    """The secrets of a text as an array of (start, rank, kind, end), ordered by the first two.

    Positions count code points, the end is exclusive. Spans of one kind don't
    overlap; a string that lies whole in a span of a known format isn't judged again.
    ``least_odds`` is how much likelier a string has to be as a random one: the
    natural logarithm of the ratio, per pair of neighbouring characters. Null and empty texts have no secrets.
    """
    text = F.coalesce(text, F.lit(""))
    long_enough = lambda s: F.length(F.regexp_extract(s["value"], PATTERNS["assign"], 1)) >= ASSIGNED_CHARS
    odds = F.from_json(F.lit(json.dumps(random_odds)), "array<double>")
    spans = F.concat(
        F.filter(_matches(text, "assign"), long_enough),
        _matches(text, "access"),
        _matches(text, "hex"),
        F.filter(_matches(text, "random"), lambda s: _log_odds(s["value"], odds) >= least_odds),
    )
    # In this order all spans that can hold a random string whole come before it.
    is_random = lambda s: s["kind"] == "random"
    known_end = lambda at, s: F.when(is_random(s), at).otherwise(F.greatest(at, s["end"]))
    placed = lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))
    row = "struct<start:int,rank:int,kind:string,end:int>"
    return _sweep(F.sort_array(spans), row, known_end, lambda at, s: F.when(~is_random(s) | (s["end"] > at), placed(s)))


def redact(text: Column, spans: Column, marker: str = "[SECRET]") -> Column:
    """The text with each secret, or run of overlapping ones, replaced by ``marker``."""
    end = F.length(text)
    ends = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    ends = F.concat(ends, F.array(F.struct(end.alias("start"), end.alias("end"))))
    between = lambda at, s: F.when(s["start"] >= at, F.struct(at.alias("first"), s["start"].alias("last")))
    kept = _sweep(ends, "struct<first:int,last:int>", lambda at, s: F.greatest(at, s["end"]), between)

    def joined(run: Column) -> Column:
        """The kept parts of a run, cut from its own piece of the text: finding a place takes time from the start on."""
        first = run[0]["first"]
        piece = F.substring(text, first + 1, F.element_at(run, -1)["last"] - first)
        cut = lambda piece: F.transform(run, lambda k: F.substring(piece, k["first"] - first + 1, k["last"] - k["first"]))
        return F.array_join(_let(piece, cut), marker)

    return F.when(F.size(spans) > 0, F.array_join(_let(kept, lambda k: F.transform(_runs(k), joined)), marker)).otherwise(text)


def _matches(text: Column, kind: str) -> Column:
    """Leftmost matches that don't overlap, as (start, rank, kind, end, value)."""
    # What lies between the matches gives their places.
    found, gaps = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)), F.split(text, PATTERNS[kind], -1)
    parts = _let(found, lambda f: F.when(F.size(f) > 0, F.arrays_zip(F.slice(gaps, F.lit(1), F.size(f)).alias("gap"), f.alias("value"))))

    def span(at: Column, part: Column) -> Column:
        start = at + F.length(part["gap"])
        return F.struct(
            start.alias("start"),
            F.lit(list(PATTERNS).index(kind)).alias("rank"),
            F.lit(kind).alias("kind"),
            (start + F.length(part["value"])).alias("end"),
            part["value"].alias("value"),
        )

    row = "struct<start:int,rank:int,kind:string,end:int,value:string>"
    return _sweep(parts, row, lambda at, part: at + F.length(part["gap"]) + F.length(part["value"]), span)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _runs(items: Column) -> Column:
    """A filled array cut into about as many runs as each of them is long."""
    width = F.ceil(F.sqrt(F.size(items))).cast("int")
    return F.transform(F.sequence(F.lit(1), F.size(items), width), lambda first: F.slice(items, first, width))


def _sweep(items: Column, row: str, move: Callable[[Column, Column], Column], emit: Callable[[Column, Column], Column]) -> Column:
    """What ``emit(at, item)`` gives for each item in order, without nulls, as an array of the type ``row``.

    ``at`` is a place in the text: 0 for the first item, then what ``move(at, item)`` gave.
    Adding to an array copies it, so each run of items fills one of its own.
    A null or empty array gives an empty one.
    """
    none = F.array().cast(f"array<{row}>")

    def step(done: Column, item: Column) -> Column:
        out = F.concat(done["out"], F.array(emit(done["at"], item)).cast(f"array<{row}>"))
        return F.struct(move(done["at"], item).alias("at"), out.alias("out"))

    def run(done: Column, run_items: Column) -> Column:
        start = F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("out"))
        return F.concat(done, F.array(F.aggregate(run_items, start, step)))

    def swept(items: Column) -> Column:
        start = F.array(F.struct(F.lit(0).alias("at"), none.alias("out")))
        rows = F.flatten(F.transform(F.aggregate(_runs(items), start, run), lambda done: done["out"]))
        return F.when(F.size(items) > 0, F.filter(rows, lambda r: r.isNotNull())).otherwise(none)

    return _let(items, swept)


def _codes(value: Column) -> Column:
    """Place of each character in the alphabet, 0 for all others."""
    return F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def _log_odds(value: Column, odds: Column) -> Column:
    """Mean log-likelihood ratio of the pairs of neighbouring characters."""
    codes = _codes(value)
    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: a * _CODES + b + 1)
    return F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.element_at(odds, pair)) / F.size(pairs)

"""Phrases of two and three words that occur together more often than their parts suggest.

The counts are kept in stripes: each two-word prefix has a counter of the words
that follow it, the end of a piece being one of them. Tasks count their own texts,
and the stripes of all tasks are then merged elementwise. A merged stripe holds all
that a phrase needs: its entries are the counts of three-word phrases, its total is
the count of the prefix, and its largest entry says whether a longer phrase covers
the prefix.

Words stand as 64-bit identifiers in the stripes. Where two words of a language share
one, they get identifiers of their own and the texts are counted again.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.llm.words import mix
from bridgeflow.sources.tables import Scratch

#: Text that a task counts at once, and text whose stripes are merged at once, in bytes.
COUNTED_BYTES = 4 << 20
MERGED_BYTES = 8 << 20

#: A-Z becomes a-z, the signs that end a piece become line breaks, a tab becomes a space.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256))
#: Follows the last word of a piece.
_END = 0

_STRIPES = (
    "lang string, bucket long, first array<long>, second array<long>, width array<long>, next array<long>, times array<long>, "
    "words array<binary>, word_times array<long>"
)
_MERGED = "lang string, first long, second long, next long, times long, total long, longest long, word binary, clash boolean"


def mine_phrases(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    least: int = 10,
    covered_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words stick together.

    Phrases lie within a piece of text between ``.,;:!?`` and line breaks, with A-Z
    lower-cased, and occur ``least`` times or more. With ``a`` occurrences of the phrase,
    ``l`` and ``r`` of its parts before and after a cut, the score is a million times
    a² / (l r), rounded down, at the cut where it is lowest. A phrase is left out if a
    longer one of at least ``least`` occurrences has ``covered_percent`` % of its own.

    Columns: lang, rank, phrase, a, l, r, n (words of the language) and score. Null texts
    are empty, documents without a language count as ``und``, repeated rows count as often
    as they occur. Ties go to the more frequent phrase, then to the first in byte order.
    """
    scratch = Scratch(documents.sparkSession, "phrases")
    texts = documents.select(
        F.coalesce(F.col(language_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).cast("binary").alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, apart = 1 + size // MERGED_BYTES, {}
    for attempt in itertools.count(1):
        stripes = texts.mapInArrow(_stripes(buckets, apart), _STRIPES)
        merged = stripes.groupBy("lang", "bucket").applyInArrow(_merge(least, apart), _MERGED)
        merged = scratch.store(merged, f"merged_{attempt}")
        clashes = [bytes(r["word"]) for r in merged.where("clash").select("word").distinct().collect()]
        if not clashes:
            break
        apart |= {word: word_id(word, attempt) for word in clashes}

    words = merged.where("word IS NOT NULL").select("lang", F.col("first").alias("id"), "times", F.col("word").cast("string").alias("word"))
    pairs = merged.where("second IS NOT NULL AND next IS NULL").select("lang", "first", "second", "times", "longest")
    triples = merged.where("next IS NOT NULL").select("lang", "first", "second", "next", "times", "total")
    found = _scored_pairs(pairs, triples, words, covered_percent).unionByName(_scored_triples(triples, pairs, words))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    sizes = merged.where("first IS NULL").groupBy("lang").agg(F.sum("times").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _cut(place: int, left: str, right: str) -> str:
    """SQL for the score of a phrase that is cut after ``place`` words, with the counts of its parts."""
    exact = "cast({} as decimal(19,0))".format
    product = f"1000000BD * {exact('times')} * {exact('times')}"
    score = f"({product}) div ({exact(left)} * {exact(right)})"
    return f"named_struct('score', {score}, 'place', {place}, 'l', {left}, 'r', {right})"


def _named(words: DataFrame, column: str) -> DataFrame:
    """The words as join partners of one column: identifier, text and count."""
    return words.select("lang", F.col("id").alias(column), F.col("word").alias(f"{column}_word"), F.col("times").alias(f"{column}_times"))


def _phrases(counted: DataFrame, parts: list[str], lowest_cut: str) -> DataFrame:
    cut = counted.withColumn("cut", F.expr(lowest_cut))
    phrase = F.concat_ws(" ", *[f"{part}_word" for part in parts])
    return cut.select("lang", phrase.alias("phrase"), F.col("times").alias("a"), "cut.l", "cut.r", "cut.score")


def _scored_pairs(pairs: DataFrame, triples: DataFrame, words: DataFrame, covered_percent: int) -> DataFrame:
    """Two-word phrases that no longer phrase covers, with words before or after them."""
    before = triples.groupBy("lang", F.col("second").alias("first"), F.col("next").alias("second")).agg(F.max("times").alias("before"))
    longer = F.greatest("longest", F.coalesce("before", F.lit(0)))
    open_pairs = pairs.join(before, ["lang", "first", "second"], "left").where(100 * longer < covered_percent * F.col("times"))
    named = open_pairs.join(_named(words, "first"), ["lang", "first"]).join(_named(words, "second"), ["lang", "second"])
    return _phrases(named, ["first", "second"], _cut(1, "first_times", "second_times"))


def _scored_triples(triples: DataFrame, pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Three-word phrases at the weaker of their two cuts."""
    rest = pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("next"), F.col("times").alias("rest"))
    named = triples.join(rest, ["lang", "second", "next"])
    for column in ("first", "second", "next"):
        named = named.join(_named(words, column), ["lang", column])
    cuts = f"array_min(array({_cut(1, 'first_times', 'rest')}, {_cut(2, 'total', 'next_times')}))"
    return _phrases(named, ["first", "second", "next"], cuts)


def word_id(word: bytes, attempt: int = 0) -> int:
    """Identifier of a word, another one in each attempt; never that of the end of a piece."""
    return xxhash.xxh64_intdigest(word, attempt) or 1


def _ids(words: list[bytes], apart: dict[bytes, int]) -> np.ndarray:
    return np.array([apart.get(w) or word_id(w) for w in words], np.uint64).view(np.int64)


def _stripes(buckets: int, apart: dict[bytes, int]) -> Callable:
    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            # Value by value, so that a batch is never held twice.
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                for part in _parts((text.as_py() or b"").translate(_NORMAL)):
                    held.setdefault(lang, []).append(part)
                    size += len(part)
                    if size >= COUNTED_BYTES:
                        yield from (_counted(lang, b"\n".join(texts), buckets, apart) for lang, texts in held.items())
                        held, size = {}, 0
        yield from (_counted(lang, b"\n".join(texts), buckets, apart) for lang, texts in held.items())

    return stripes


def _parts(text: bytes) -> Iterator[bytes]:
    """A text in runs of whole pieces, so that even a very long one is counted in bounded steps."""
    start = 0
    while len(text) - start > COUNTED_BYTES and (end := text.find(b"\n", start + COUNTED_BYTES)) >= 0:
        yield text[start:end]
        start = end
    yield text[start:]


def _counted(lang: str, text: bytes, buckets: int, apart: dict[bytes, int]) -> pa.RecordBatch:
    """The stripes of one run of normalised text, a row for each bucket that has some."""
    data = np.frombuffer(b"\n" + text + b"\n", np.uint8)
    inside = (data != 32) & (data != 10)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, lengths = edges[::2], np.diff(edges)[::2]
    piece = np.searchsorted(np.flatnonzero(data == 10), starts)
    letters = [None, pa.py_buffer(np.append(0, np.cumsum(lengths)).astype(np.int64)), pa.py_buffer(data[inside])]
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts), letters).dictionary_encode()
    words = coded.dictionary.to_pylist()
    code, ids = coded.indices.to_numpy().astype(np.int64) + 1, np.append(_END, _ids(words, apart))

    # Code 0 is the end of a piece. A prefix is two words, its entries are what follows them.
    second = np.append(np.where(piece[1:] == piece[:-1], code[1:], 0), 0)[: len(code)]
    third = np.where(second > 0, np.append(second[1:], 0)[: len(code)], 0)
    base, whole = len(ids), second > 0
    prefixes, place = np.unique(code[whole] * base + second[whole], return_inverse=True)
    entries, times = np.unique(place * base + third[whole], return_counts=True)
    owner = entries // base
    first, second = ids[prefixes // base], ids[prefixes % base]

    spread = lambda x, y: (mix(x.view(np.uint64) ^ mix(y.view(np.uint64))) % np.uint64(buckets)).astype(np.int64)
    bucket, word_bucket = spread(first, second), spread(ids[1:], ids[1:])
    by_prefix, by_entry, by_word = (np.argsort(b, kind="stable") for b in (bucket, bucket[owner], word_bucket))
    rows = np.unique(np.concatenate((bucket, word_bucket)))
    ends = lambda of: np.append(np.searchsorted(of, rows), len(of)).astype(np.int32)
    listed = lambda of, values: pa.ListArray.from_arrays(ends(of), pa.array(values))
    of_prefix, of_entry, of_word = bucket[by_prefix], bucket[owner][by_entry], word_bucket[by_word]
    width = np.bincount(owner, minlength=len(prefixes)).astype(np.int64)
    columns = {
        "lang": pa.array([lang] * len(rows), pa.string()),
        "bucket": pa.array(rows),
        "first": listed(of_prefix, first[by_prefix]),
        "second": listed(of_prefix, second[by_prefix]),
        "width": listed(of_prefix, width[by_prefix]),
        "next": listed(of_entry, ids[entries % base][by_entry]),
        "times": listed(of_entry, times[by_entry].astype(np.int64)),
        "words": listed(of_word, coded.dictionary.cast(pa.binary()).take(pa.array(by_word))),
        "word_times": listed(of_word, np.bincount(code, minlength=base)[1:][by_word].astype(np.int64)),
    }
    return pa.RecordBatch.from_pydict(columns)


def _merge(least: int, apart: dict[bytes, int]) -> Callable:
    def merge(stripes: pa.Table) -> pa.Table:
        """Add up the stripes of one bucket, and keep what may be a phrase or part of one."""
        flat = lambda name: np.concatenate([c.flatten().to_numpy() for c in stripes.column(name).chunks])
        width, times = flat("width"), flat("times")
        first, second, following = np.repeat(flat("first"), width), np.repeat(flat("second"), width), flat("next")
        order = np.lexsort((following, second, first))
        first, second, following, times = first[order], second[order], following[order], times[order]
        new_prefix = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))[: len(first)]
        entry = np.flatnonzero(new_prefix | np.append(True, following[1:] != following[:-1])[: len(first)])
        if len(entry):
            times = np.add.reduceat(times, entry)
        first, second, following, new_prefix = first[entry], second[entry], following[entry], new_prefix[entry]
        prefix, real = np.flatnonzero(new_prefix), (following != _END) & (times >= least)
        total = np.add.reduceat(times, prefix) if len(prefix) else times
        longest = np.maximum.reduceat(np.where(real, times, 0), prefix) if len(prefix) else times
        total_of_entry = total[np.cumsum(new_prefix) - 1]
        often = total >= least

        words = pa.chunked_array([c.flatten() for c in stripes.column("words").chunks])
        counted = pa.table({"word": words, "times": flat("word_times")}).group_by("word").aggregate([("times", "sum")])
        word, word_times = counted.column("word"), counted.column("times_sum").to_numpy()
        ids = _ids(word.to_pylist(), apart)
        _, which, owners = np.unique(ids, return_inverse=True, return_counts=True)
        clash = owners[which] > 1
        known = np.flatnonzero((word_times >= least) | clash)

        parts = [
            {"first": first[real], "second": second[real], "next": following[real], "times": times[real], "total": total_of_entry[real]},
            {"first": first[prefix][often], "second": second[prefix][often], "times": total[often], "longest": longest[often]},
            {"first": ids[known], "times": word_times[known], "word": word.take(pa.array(known)), "clash": clash[known]},
            {"times": np.array([word_times.sum()])},
        ]
        lang = stripes.column("lang")[0].as_py()
        return pa.concat_tables([_rows(lang, part) for part in parts])

    return merge


def _rows(lang: str, columns: dict) -> pa.Table:
    """A table of all merged columns, null where ``columns`` has none."""
    n = len(columns["times"])
    types = {"word": pa.binary(), "clash": pa.bool_()}
    names = ("first", "second", "next", "times", "total", "longest", "word", "clash")
    filled = {}
    for name in names:
        kind = types.get(name, pa.int64())
        given = columns.get(name)
        filled[name] = pa.nulls(n, kind) if given is None else given.combine_chunks() if isinstance(given, pa.ChunkedArray) else pa.array(given, kind)
    return pa.table({"lang": pa.array([lang] * n, pa.string()), **filled})

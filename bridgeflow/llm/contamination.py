"""Benchmark passages in training documents, found by spaced seeds.

A seed is the hash of some of the words in a short span; a fixed mask says
which. A changed word outside the mask's positions leaves the seed as it is, so
passages are found although words in them were replaced. Where a document and a
benchmark item share a seed, their words are compared around it, position by
position, and the overlap counts if enough of them agree.

The benchmark is the stated query set: it reaches the tasks in blocks of bounded
size, each compared with all documents. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeflow.llm.words import combine, text_groups, word_hashes

#: Word positions that a seed covers. Whichever quarter of the words is replaced in a
#: passage of ``LONG_WORDS`` or more, one of these still lies on kept words only.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 9, 11, 12), (0, 1, 3, 7, 9, 10), (0, 1, 2, 3, 4, 5), (0, 1, 4, 5, 9, 10), (0, 1, 3, 6, 7, 8))
LONG_WORDS = 15
#: The same for shorter passages, down to ``LEAST_WORDS``. Fewer words agree by chance more often.
SHORT_MASKS = ((0, 1, 2, 4), (0, 3, 4, 5), (0, 1, 3, 6))
LEAST_WORDS = 8
#: Characters of benchmark text in one block; about a tenth as many words.
BLOCK_CHARS = 20_000_000
#: Words that are compared at once, so that the arrays stay small.
WORDS_AT_ONCE = 1 << 20


def benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 20,
    agreeing: float = 0.75,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Every document with a benchmark passage: one row for each document row and item.

    They overlap where, in some ``window`` words in a row (or the whole item if
    it is shorter), the ``agreeing`` part of the words are the same. Columns:
    both ids, ``start_word`` and ``end_word`` (the document's words from the
    first to after the last such window) and ``same_words`` in between. Null
    and empty texts on either side overlap with nothing, nor do items of fewer
    than ``LEAST_WORDS`` words. No overlap is missed if ``agreeing`` is 0.75 or
    more and ``window`` at least ``LEAST_WORDS``. Repeated document rows are reported each, repeated items once.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type, item_type = texts.schema["id"].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, `{item_column}` {item_type}, start_word long, end_word long, same_words long"
    blocks = _benchmark_blocks(benchmark, item_column, item_text_column, window, agreeing)
    return reduce(DataFrame.unionAll, [texts.mapInArrow(_overlaps(b, id_column, item_column), schema) for b in blocks])


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 20,
    agreeing: float = 0.75,
    text_column: str = "text",
    item_text_column: str = "text",
) -> DataFrame:
    """The rows of ``documents`` that overlap with no benchmark item, unchanged (see ``benchmark_overlaps``)."""
    kept = documents
    for block in _benchmark_blocks(benchmark, item_text_column, item_text_column, window, agreeing):
        kept = kept.mapInArrow(_without_overlap(block, text_column), documents.schema)
    return kept


def _benchmark_blocks(benchmark: DataFrame, item_column: str, text_column: str, window: int, agreeing: float) -> list[Broadcast]:
    """Indexed passages with their items, in blocks of about ``BLOCK_CHARS`` characters."""
    items = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).alias("text"))
    items = items.where("text IS NOT NULL").dropDuplicates()
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    sent = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).orderBy("item", "text").toArrow()
        passages = Passages(block.column("text").to_pylist(), window, agreeing)
        sent.append(benchmark.sparkSession.sparkContext.broadcast((passages, block.column("item").combine_chunks())))
    return sent


def _without_overlap(sent: Broadcast, text_column: str):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages, _ = sent.value
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            for first, group in text_groups(batch.column(text_column).to_pylist()):
                clean[[first + found[0] for found in passages.find(group)]] = False
            yield batch.filter(pa.array(clean))

    return keep


def _overlaps(sent: Broadcast, id_column: str, item_column: str):
    def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages, items = sent.value
        names = [id_column, item_column, "start_word", "end_word", "same_words"]
        for batch in batches:
            for first, group in text_groups(batch.column("text").to_pylist()):
                if found := passages.find(group):
                    text, item, *numbers = (pa.array(c, pa.int64()) for c in zip(*found))
                    ids = batch.column("id").slice(first, len(group)).take(text)
                    yield pa.RecordBatch.from_arrays([ids, items.take(item), *numbers], names=names)

    return overlaps


class Passages:
    """Benchmark texts, indexed by their seeds."""

    def __init__(self, texts: Sequence[str], window: int, agreeing: float):
        self.window, self.agreeing = window, agreeing
        self.words, self.bounds = word_hashes([t.encode() for t in texts])
        sizes = np.diff(self.bounds)
        widths = np.where(sizes < LEAST_WORDS, 0, np.minimum(sizes, window))
        long, short = widths >= LONG_WORDS, (widths > 0) & (widths < LONG_WORDS)
        self.seeds = []
        for mask, wanted in [(m, long) for m in MASKS] + [(m, short) for m in SHORT_MASKS]:
            if not wanted.any():
                continue
            seeds, at = _seeds(self.words, self.bounds, mask)
            chosen = wanted[np.searchsorted(self.bounds, at, "right") - 1]
            seeds, at = seeds[chosen], at[chosen]
            order = np.argsort(seeds, kind="stable")
            # Almost all seeds of a document miss this table of their lowest bits.
            likely = np.zeros(1 << 22, bool)
            likely[seeds & np.uint64(len(likely) - 1)] = True
            self.seeds.append((mask, seeds[order], at[order], likely))

    def find(self, texts: Sequence[bytes]) -> list[tuple[int, int, int, int, int]]:
        """Overlaps as (text, item, first word, end word, same words)."""
        words, bounds = word_hashes(texts)
        pairs = [np.empty((2, 0), np.int64)]
        for mask, seeds, places, likely in self.seeds:
            own, at = _seeds(words, bounds, mask)
            kept = likely[own & np.uint64(len(likely) - 1)]
            own, at = own[kept], at[kept]
            low, high = np.searchsorted(seeds, own), np.searchsorted(seeds, own, "right")
            times = high - low
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            pairs.append(np.stack((np.repeat(at, times), places[np.repeat(low, times) + nth])))
        at, place = np.concatenate(pairs, axis=1)
        text, item = np.searchsorted(bounds, at, "right") - 1, np.searchsorted(self.bounds, place, "right") - 1
        # Seeds with the same shift between text and item belong to one alignment.
        found: dict[tuple[int, int], list[int]] = {}
        alignments = np.unique(np.stack((text, item, at - place)), axis=1)
        for t, i, shift in alignments[:, self._worth_comparing(words, bounds, *alignments)].T.tolist():
            if overlap := self._compare(words, bounds[t : t + 2], self.bounds[i : i + 2], shift):
                start, end, same = overlap
                known = found.setdefault((t, i), [start, end, 0])
                found[t, i] = [min(known[0], start), max(known[1], end), max(known[2], same)]
        return [(*pair, *overlap) for pair, overlap in found.items()]

    def _worth_comparing(self, words: np.ndarray, bounds: np.ndarray, text, item, shift) -> np.ndarray:
        """Whether as many words agree in the whole alignment as a single window needs; most chance seeds fail this."""
        start = np.maximum(bounds[text], self.bounds[item] + shift)
        size = np.minimum(bounds[text + 1], self.bounds[item + 1] + shift) - start
        least = self.agreeing * np.minimum(self.window, self.bounds[item + 1] - self.bounds[item])
        ends = np.cumsum(size)
        worth = np.zeros(len(size), bool)
        first = 0
        while first < len(size):
            done = ends[first] - size[first]
            to = max(first + 1, int(np.searchsorted(ends, done + WORDS_AT_ONCE, "right")))
            some = slice(first, to)
            at = np.arange(ends[to - 1] - done) + np.repeat(start[some] - (ends[some] - size[some] - done), size[some])
            same = words[at] == self.words[at - np.repeat(shift[some], size[some])]
            worth[some] = np.add.reduceat(same, ends[some] - size[some] - done, dtype=np.int64) >= least[some]
            first = to
        return worth

    def _compare(self, words: np.ndarray, text, item, shift: int) -> tuple[int, int, int] | None:
        start, end = max(text[0], item[0] + shift), min(text[1], item[1] + shift)
        width = min(self.window, int(item[1] - item[0]))
        if end - start < width:
            return None
        same = words[start:end] == self.words[start - shift : end - shift]
        sums = np.concatenate(([0], np.cumsum(same)))
        good = np.flatnonzero(sums[width:] - sums[:-width] >= self.agreeing * width)
        if not len(good):
            return None
        first, last = int(good[0]), int(good[-1]) + width
        return int(start - text[0]) + first, int(start - text[0]) + last, int(sums[last] - sums[first])


def _seeds(words: np.ndarray, bounds: np.ndarray, mask: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """The seeds of a mask that lie within one text, and their first words."""
    span = mask[-1] + 1
    n = max(0, len(words) - span + 1)
    inside = np.ones(n, bool)
    for back in range(1, span):  # those that begin less than a span before the next text
        ends = bounds[1:] - back
        inside[ends[(ends >= 0) & (ends < n)]] = False
    at = np.flatnonzero(inside)
    return combine(words, mask, n)[at], at

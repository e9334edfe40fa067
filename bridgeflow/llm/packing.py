"""Packing of tokenized documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths, as each piece attends to itself only). Pieces are placed
from long to short, each into the open sequence that it leaves the fullest
while every capacity holds.

Pieces of equal length are interchangeable, so the plan is made for counts of
lengths, not for pieces: at most ``max_tokens`` numbers reach the driver, and
the plan is a list of runs, each a range of equal pieces that goes to a range
of sequences. Spark numbers the pieces of each length and looks up their runs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.llm.tokens import token_encoder
from bridgeflow.sources.tables import Scratch

#: Texts whose ids are held at once, in characters.
BATCH_CHARS = 1 << 19


@dataclass(frozen=True)
class Capacities:
    """Limits of one sequence, and how residuals are weighed against each other."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    rule: str = "norm"  # or "dot"

    def demand(self, length: int) -> np.ndarray:
        return np.array([length, 1, length * length], np.int64)

    def score(self, left: np.ndarray, demand: np.ndarray) -> np.ndarray:
        """Lower is better: the norm of what stays free, or its dot product with the demand."""
        whole = np.array([self.tokens, self.documents, self.attention], np.float64)
        weights = np.array(self.weights)
        if self.rule == "norm":
            return (weights * ((left - demand) / whole) ** 2).sum(axis=1)
        return (weights * (left / whole) * (demand / whole)).sum(axis=1)


def plan_sequences(counts: dict[int, int], limits: Capacities) -> np.ndarray:
    """Runs that place ``counts[length]`` pieces of each length.

    A run has the columns length, first piece, first sequence, pieces in each
    sequence and offset of the first one there. Its pieces are numbered within
    their length and fill one sequence after the other.
    """
    empty = np.array([limits.tokens, limits.documents, limits.attention], np.int64)
    left = np.empty((0, 3), np.int64)  # for ranges of sequences filled alike: what is free in each,
    first, number = np.empty(0, np.int64), np.empty(0, np.int64)  # and where the range lies
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        demand, placed, total = limits.demand(length), 0, counts[length]
        while placed < total:
            fitting = np.flatnonzero((left >= demand).all(axis=1))
            if len(fitting):
                at = fitting[np.argmin(limits.score(left[fitting], demand))]
                free, start, size = left[at].copy(), first[at], number[at]
                left, first, number = np.delete(left, at, 0), np.delete(first, at), np.delete(number, at)
            else:
                free, start, size = empty, opened, None
            each = int((free // demand).min())
            if each < 1:
                raise ValueError(f"a piece of {length} tokens exceeds the capacities of an empty sequence")
            if size is None:
                size = -(-(total - placed) // each)
                opened += size
            runs.append((length, placed, start, each, limits.tokens - free[0]))
            full = min(size, (total - placed) // each)
            rest = min(total - placed - full * each, each) if full < size else 0
            parts = [(free - each * demand, start, full), (free - rest * demand, start + full, int(rest > 0))]
            parts.append((free, start + full + (rest > 0), size - full - (rest > 0)))
            parts = [p for p in parts if p[2] > 0 and p[0].min() > 0]
            if parts:
                left = np.vstack([left, *[p[0] for p in parts]])
                first, number = np.append(first, [p[1] for p in parts]), np.append(number, [p[2] for p in parts])
            placed += full * each + rest
    return np.array(runs, np.int64).reshape(-1, 5)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    limits: Capacities = Capacities(),
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Place every document, ended by ``end_id``, into sequences; one row for each piece.

    Only documents longer than a sequence are cut: into full pieces, with the
    shorter one first. Columns: the id, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` (of its ids as unsigned
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` there. Null
    and empty texts are one piece with the end id. Repeated rows are packed
    each; an empty table gives no rows.
    """
    scratch = Scratch(documents.sparkSession, "packing")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    columns = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    pieces = scratch.store(
        texts.mapInArrow(_pieces(tokenizer_path, limits.tokens, end_id), columns + ", task int, nth long"), "pieces"
    )
    counts = scratch.store(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces")), "counts")
    by_length = {r["length"]: r["pieces"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    runs = plan_sequences(by_length, limits)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    numbered = pieces.join(
        counts.select("length", "task", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before")),
        ["length", "task"],
    )
    return numbered.select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number")
    ).mapInPandas(_places(runs, id_column), columns.replace("id ", f"`{id_column}` ", 1) + ", sequence_id long, offset long")


def _pieces(tokenizer_path: str, most: int, end_id: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = token_encoder(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(most + 1, np.int64)  # pieces of each length so far in this task
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for first, last in _slices([len(t) for t in texts], BATCH_CHARS):
                rows, owners = [], []
                for i, ids in enumerate(encode(texts[first:last]), first):
                    ids = np.append(ids, np.array(end_id, "<u4"))
                    cuts = [0, *range((len(ids) - 1) % most + 1, len(ids) + 1, most)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((k, a, b - a, zlib.crc32(ids[a:b].tobytes()), task, seen[b - a]))
                        owners.append(i)
                        seen[b - a] += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(owners)), *columns],
                    names=["id", "piece", "start", "length", "ids_crc32", "task", "nth"],
                )

    return pieces


def _slices(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbours with about ``most`` in all, of one at least."""
    first, held = 0, 0
    for i, size in enumerate(sizes):
        if i > first and held + size > most:
            yield first, i
            first, held = i, 0
        held += size
    if first < len(sizes):
        yield first, len(sizes)


def _places(runs: np.ndarray, id_column: str):
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        order = np.lexsort((runs[:, 1], runs[:, 0]))
        length, first, sequence, each, offset = runs[order].T
        keys = (length << 44) + first  # pieces of one length number fewer than 2^44
        for rows in batches:
            number = rows.pop("number").to_numpy()
            run = np.searchsorted(keys, (rows["length"].to_numpy() << 44) + number, "right") - 1
            nth = number - first[run]
            rows["sequence_id"] = sequence[run] + nth // each[run]
            rows["offset"] = offset[run] + nth % each[run] * rows["length"]
            yield rows.rename(columns={"id": id_column})

    return places

"""Hard negatives: vectors of other labels that score almost as high as an anchor's positives.

All scores are inner products of integer vectors. Most pairs never get an exact one:
each vector, turned by a random rotation, is stored as one-bit codes. A code is the
vector of its signs; what the code leaves of the vector gets a code of its own, and so
on, each with its alignment (how much of the vector lies along the code). Counting equal
bits then estimates a score, and the Cauchy-Schwarz inequality bounds what the last
rest can add. Only pairs whose interval reaches the wanted range are scored exactly,
so the result is that of scoring all pairs.

Anchors and vectors are dealt into blocks, and each pair of blocks is searched in one
task, which hands on a few candidates for each anchor.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.sources.tables import Scratch

#: Vectors and anchors that one task compares.
BLOCK_VECTORS, BLOCK_ANCHORS = 20_000, 1_000
#: Codes of each vector, and bits of each number of an anchor when bits are counted.
LEVELS, ANCHOR_BITS = 4, 8
#: Longer vectors could have scores that no 64-bit integer holds.
LONGEST = 2.0**28


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    low_percent: int = 80,
    high_percent: int = 100,
    units: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    Vectors are rounded down to whole ``units``-ths. An anchor's positives are the
    ``positives`` best-scored other vectors of its label. Their negatives are the
    ``negatives`` best-scored vectors of other labels whose scores are ``low_percent`` to
    ``high_percent`` % of the positive's. Ties go to the smaller id.

    Columns: anchor_id, positive_id, rank (of the negative, from 1), negative_id,
    positive_score and negative_score. Rows without an id, a label or a vector, with null
    or non-finite numbers or with a length of ``LONGEST`` units or more take no part, and
    vectors of different dimensions are never compared. Of rows that share an id, the one
    with the largest label and vector counts.
    """
    scratch = Scratch(vectors.sparkSession, "hard_negatives")
    numbers = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.floor(x * units))
    size = F.aggregate(F.col(vector_column).cast("array<double>"), F.lit(0.0), lambda total, x: total + x * x)
    # A null or NaN among the numbers makes the sum fail both comparisons.
    valid = (size >= 0) & (size * units * units < LONGEST**2) & (F.size(vector_column) > 0)
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & valid)
    rows = rows.select(F.col(id_column).alias("id"), is_anchor.alias("anchor"), F.col(label_column).alias("label"), numbers.alias("vector"))
    rows = rows.groupBy("id").agg(F.max(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    types = {name: rows.schema[name].dataType.simpleString() for name in ("id", "label")}
    coded_columns = (
        f"id {types['id']}, anchor boolean, label {types['label']}, vector array<long>, "
        "length long, codes array<long>, alignments array<double>, rest double"
    )
    coded = scratch.store(rows.mapInArrow(_coded, coded_columns), "coded")
    anchors = scratch.store(coded.where("anchor").select("id", "label", "vector", "length"), "anchors")

    place = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = _search(coded, anchors.withColumn("limits", F.lit(None).cast("array<long>")), _best_of_label(positives), types["id"])
    best = best.withColumn("place", F.row_number().over(place)).where(F.col("place") <= positives)
    best = scratch.store(best.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    limits = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("limits"))
    found = _search(coded, anchors.join(limits, "id"), _best_of_others(negatives, low_percent, high_percent), types["id"])
    rank = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= negatives)
    # Positives of equal score share their negatives.
    return best.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _search(coded: DataFrame, anchors: DataFrame, choose: Callable, id_type: str) -> DataFrame:
    """What ``choose`` finds for each anchor in each block of vectors: (anchor_id, positive_score, id, score)."""
    blocks = 1 + coded.count() // BLOCK_VECTORS
    anchor_blocks = 1 + anchors.count() // BLOCK_ANCHORS
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(*(F.lit(end).cast("long") for end in (0, n - 1))))
    key = ["length", "block", "anchor_block"]
    left = coded.drop("anchor").withColumn("block", own(blocks)).withColumn("anchor_block", every(anchor_blocks))
    right = anchors.withColumn("anchor_block", own(anchor_blocks)).withColumn("block", every(blocks))
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(
        functools.partial(_search_block, choose), f"anchor_id {id_type}, positive_score long, id {id_type}, score long"
    )


@functools.lru_cache(maxsize=4)
def _rotation(length: int) -> np.ndarray:
    """A random rotation of vectors that are filled up to whole 64-bit codes."""
    width = -(-length // 64) * 64
    return np.linalg.qr(np.random.default_rng(length).normal(size=(width, width)))[0][:length]


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes (vector, level, word), their alignments and the length of what all codes leave."""
    rest = vectors @ _rotation(vectors.shape[1])
    codes, alignments = [], []
    for _ in range(LEVELS):
        signs = np.where(rest >= 0, 1.0, -1.0) / np.sqrt(rest.shape[1])
        along = np.einsum("ij,ij->i", rest, signs)
        codes.append(_packed(rest >= 0))
        alignments.append(along)
        rest = rest - along[:, None] * signs
    return np.stack(codes, axis=1), np.stack(alignments, axis=1), np.linalg.norm(rest, axis=1)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy()
        for length in np.unique(lengths).tolist():
            rows = batch.filter(pa.array(lengths == length))
            codes, alignments, rest = encode(_matrix(rows.column("vector")).astype(float))
            lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.size // len(x)).cast(pa.list_(pa.array(x[:0].ravel()).type))
            columns = [rows.column(name) for name in ("id", "anchor", "label", "vector")]
            columns += [pa.array([length] * len(rest), pa.int64()), lists(codes.reshape(len(rest), -1).view(np.int64)), lists(alignments), pa.array(rest)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "anchor", "label", "vector", "length", "codes", "alignments", "rest"])


def _matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of an array."""
    whole = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1)


class CodedVectors:
    """A block of coded vectors, in the order of their ids."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("id")
        self.ids, self.labels = _values(rows.column("id")), _values(rows.column("label"))
        self.vectors, self.rest = _matrix(rows.column("vector")), rows.column("rest").to_numpy()
        self.alignments = _matrix(rows.column("alignments"))
        self.codes = np.ascontiguousarray(_matrix(rows.column("codes"))).view(np.uint64).reshape(len(rows), LEVELS, -1)
        self._ones = np.bitwise_count(self.codes).sum(axis=2, dtype=np.int64)

    def bounds(self, anchor: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A lower and an upper bound of the score of each of ``rows`` with the anchor."""
        turned = anchor @ _rotation(len(anchor))
        low, steps = turned.min(), 2**ANCHOR_BITS - 1
        step = (turned.max() - low) / steps or 1.0
        rounded = np.rint((turned - low) / step).astype(np.int64)
        codes, counted = self.codes[rows], np.zeros((len(rows), LEVELS), np.int64)
        for bit in range(ANCHOR_BITS):
            counted += np.bitwise_count(codes & _packed(rounded >> bit & 1)).sum(axis=2, dtype=np.int64) << bit
        known = low + step * rounded
        along = (2 * (low * self._ones[rows] + step * counted) - known.sum()) / np.sqrt(len(turned))
        estimate = (self.alignments[rows] * along).sum(axis=1)
        # What rounding the anchor and the rest of each vector can change at most.
        length = np.linalg.norm(turned)
        error = np.abs(turned - known).sum() / np.sqrt(len(turned)) * np.abs(self.alignments[rows]).sum(axis=1)
        error += self.rest[rows] * length + 1e-9 * length * (1 + np.abs(self.alignments[rows]).sum(axis=1))
        return estimate - error, estimate + error


def _values(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().to_numpy(zero_copy_only=False)


def _search_block(choose: Callable, vectors: pa.Table, anchors: pa.Table) -> pa.Table:
    """The choice for each anchor among the vectors of one block."""
    owners, limits, places, scores = [], [], [], []
    if len(vectors) and len(anchors):
        block = CodedVectors(vectors)
        columns = _values(anchors.column("id")), _values(anchors.column("label")), _matrix(anchors.column("vector")), anchors.column("limits").to_pylist()
        for number, anchor in enumerate(zip(*columns)):
            for limit, rows, found in choose(block, *anchor):
                owners += [number] * len(rows)
                limits += [limit] * len(rows)
                places.append(rows)
                scores.append(found)
    joined = lambda parts: pa.array(np.concatenate(parts) if parts else [], pa.int64())
    ids = vectors.sort_by("id").column("id") if len(vectors) else anchors.column("id")
    return pa.table({
        "anchor_id": anchors.column("id").take(pa.array(owners, pa.int64())),
        "positive_score": pa.array(limits, pa.int64()),
        "id": ids.take(joined(places)),
        "score": joined(scores),
    })


def _first(rows: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The best-scored rows; rows come in the order of their ids, which breaks ties."""
    order = np.argsort(-scores, kind="stable")[:most]
    return rows[order], scores[order]


def _best_of_label(most: int) -> Callable:
    def choose(block: CodedVectors, own_id, label, anchor: np.ndarray, _) -> Iterator[tuple]:
        rows = np.flatnonzero((block.labels == label) & (block.ids != own_id))
        low, high = block.bounds(anchor, rows)
        if len(rows) > most:
            rows = rows[high >= np.partition(low, -most)[-most]]
        yield None, *_first(rows, block.vectors[rows] @ anchor, most)

    return choose


def _best_of_others(most: int, low_percent: int, high_percent: int) -> Callable:
    def choose(block: CodedVectors, own_id, label, anchor: np.ndarray, limits: list[int]) -> Iterator[tuple]:
        rows = np.flatnonzero(block.labels != label)
        low, high = block.bounds(anchor, rows)
        rows = rows[(100 * high >= low_percent * min(limits)) & (100 * low <= high_percent * max(limits))]
        scores = block.vectors[rows] @ anchor
        for limit in limits:
            inside = (100 * scores >= low_percent * limit) & (100 * scores <= high_percent * limit)
            yield limit, *_first(rows[inside], scores[inside], most)

    return choose

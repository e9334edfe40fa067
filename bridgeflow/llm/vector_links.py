"""Near-duplicate vectors, found in a forest of random-projection trees.

Each tree splits the vectors at the median of a random direction, again and
again. Vectors near a split go to both sides, so close pairs rarely part, and
hardly in all trees. Vectors are compared only within a leaf, exactly; a leaf
with more than fit a task, as of many near copies, is compared in blocks.

The forest is fitted to a bounded sample on the driver; all vectors are indexed
by it. A pair that shares several leaves counts in the first of them. So leaves
return sums and the links that connect their vectors, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeflow.llm.blocks import block_pairs
from bridgeflow.operators.graph import connected_components
from bridgeflow.sources.tables import Scratch

#: Vectors of a leaf that are compared in one task.
BLOCK_VECTORS = 2000
#: Largest part of a node's vectors that both of its halves hold.
WIDEST_OVERLAP = 0.15


class ProjectionForest:
    """Random-projection trees over unit vectors, with overlapping halves.

    The overlap narrows with the depth that ``vectors`` need, so that a tree holds each
    vector about twice at most, however large the table is.
    """

    def __init__(self, sample: np.ndarray, vectors: int, trees: int, leaf_vectors: int, seed: int = 11):
        self._rng = np.random.default_rng(seed)
        levels = max(1, int(np.ceil(np.log2(max(1, vectors) / leaf_vectors))))
        #: Part of a node's vectors that goes to both halves.
        self._shared = min(WIDEST_OVERLAP, 2 ** (1 / levels) - 1)
        self.leaves = 0
        self.trees = [self._grow(sample, levels if vectors > leaf_vectors else 0) for _ in range(trees)]

    def _grow(self, sample: np.ndarray, levels: int):
        if levels and len(sample) >= 32:
            direction = self._rng.normal(size=sample.shape[1])
            direction /= np.linalg.norm(direction)
            along = sample @ direction
            above, below = np.quantile(along, [0.5 - self._shared / 2, 0.5 + self._shared / 2])
            low, high = along <= below, along >= above
            if max(low.sum(), high.sum()) < 0.9 * len(sample):
                return direction, below, above, self._grow(sample[low], levels - 1), self._grow(sample[high], levels - 1)
        self.leaves += 1
        return self.leaves - 1

    def leaves_of(self, vectors: np.ndarray) -> list[list[int]]:
        """The leaves of each vector, in ascending order."""
        found: list[list[int]] = [[] for _ in vectors]

        def descend(node, rows: np.ndarray) -> None:
            if isinstance(node, int):
                for row in rows.tolist():
                    found[row].append(node)
                return
            direction, below, above, low, high = node
            along = vectors[rows] @ direction
            descend(low, rows[along <= below])
            descend(high, rows[along >= above])

        for tree in self.trees:
            descend(tree, np.arange(len(vectors)))
        return found


def linked_vectors(
    vectors: DataFrame,
    cosine: float = 0.93,
    trees: int = 10,
    leaf_vectors: int = 8000,
    sample_rows: int = 50_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Links of each vector with others of the same label at a cosine of at least ``cosine``.

    Columns: the id, ``n_links`` (other vectors linked directly) and
    ``component_id``, the smallest id that links lead to, its own included.
    Vectors that are null, zero or hold null or non-finite numbers, and those
    without a label, link with nothing. So do vectors of different lengths with
    each other. Repeated rows are linked copies.
    """
    scratch = Scratch(vectors.sparkSession, "vector_links")
    vector = F.col(vector_column).cast("array<double>")
    size = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)
    # A null or NaN among the numbers makes the sum fail both comparisons.
    valid = F.col(label_column).isNotNull() & (size > 0) & (size < float("inf"))
    rows = vectors.select(
        F.col(id_column).alias("id"), F.when(valid, F.col(label_column)).alias("label"), F.when(valid, vector).alias("vector")
    )
    copies = rows.where("label IS NOT NULL AND vector IS NOT NULL").groupBy("label", "vector")
    copies = copies.agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("times"))
    copies = scratch.store(copies.withColumn("key", F.monotonically_increasing_id()), "copies")

    placed = _in_leaves(copies, trees, leaf_vectors, sample_rows)
    blocks = block_pairs(placed, ["label", "length", "leaf"], "key", F.lit(1), BLOCK_VECTORS)
    compared = blocks.groupBy("label", "length", "leaf", "left", "right").applyInPandas(_compare(cosine), "key long, links long, root long")
    compared = scratch.store(compared, "compared")
    links = compared.groupBy("key").agg(F.sum("links").alias("links"))
    roots = connected_components(compared.where("key != root").select(F.col("key").alias("src"), F.col("root").alias("dst")))

    roots = roots.select(F.col("node").alias("key"), F.col("label").alias("root"))
    found = copies.join(links, "key").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    smallest = found.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = found.join(smallest, "root").select(
        "label", "vector", (F.col("links") + F.col("times") - 1).alias("n_links"), "component_id"
    )
    return rows.join(found, ["label", "vector"], "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def _in_leaves(copies: DataFrame, trees: int, leaf_vectors: int, sample_rows: int) -> DataFrame:
    """The vectors at unit length, once for each of their leaves."""
    lengths = [r[0] for r in copies.select(F.size("vector")).distinct().collect()]
    total = copies.count()
    forests = {}
    for length in lengths:
        own = copies.where(F.size("vector") == length)
        sample = own.orderBy(F.xxhash64("vector")).limit(sample_rows).select("vector").toArrow().column("vector")
        unit = _unit(np.stack(sample.to_numpy(zero_copy_only=False)))
        forests[length] = ProjectionForest(unit, total, trees, leaf_vectors)
    sent = copies.sparkSession.sparkContext.broadcast(forests)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["vector"].map(len)
            for length, rows in batch.groupby(sizes):
                unit = _unit(np.stack(rows["vector"]))
                leaves = sent.value[length].leaves_of(unit)
                yield rows.assign(vector=list(unit), length=length, leaves=leaves, leaf=leaves).explode("leaf").astype({"leaf": "int64"})

    label = copies.schema["label"].dataType.simpleString()
    schema = f"label {label}, vector array<double>, key long, times long, length long, leaves array<long>, leaf long"
    return copies.select("label", "vector", "key", "times").mapInPandas(index, schema)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare(cosine: float):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        """Links of each vector in one block, or between two, that no earlier leaf has; and a vector it connects with."""
        vectors, keys, times = np.stack(block["vector"]), block["key"].to_numpy(), block["times"].to_numpy()
        linked = vectors @ vectors.T >= cosine
        np.fill_diagonal(linked, False)
        if block["left"].iat[0] != block["right"].iat[0]:
            side = block["block"].to_numpy() == block["left"].iat[0]
            linked &= side[:, None] != side
        roots = np.arange(len(keys))
        while linked.any():
            lower = np.minimum(roots, np.where(linked, roots, len(keys)).min(axis=1))
            lower = lower[lower]
            if (lower == roots).all():
                break
            roots = lower
        # Few vectors have links at all; only those can have had them in an earlier leaf.
        some, links = np.flatnonzero(linked.any(axis=1)), np.zeros(len(keys), np.int64)
        before = [[leaf for leaf in leaves if leaf < block["leaf"].iat[0]] for leaves in block["leaves"].iloc[some]]
        known = sorted({leaf for leaves in before for leaf in leaves})
        held = np.zeros((len(some), len(known)), "f4")
        for row, leaves in zip(held, before):
            row[np.searchsorted(known, leaves)] = 1
        links[some] = (linked[np.ix_(some, some)] & (held @ held.T == 0)) @ times[some]
        return pd.DataFrame({"key": keys, "links": links, "root": keys[roots]})

    return compare

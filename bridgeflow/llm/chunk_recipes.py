"""Exact copies of documents, found by comparing recipes of content-defined chunks.

A rolling hash of the last 32 bytes decides where a text is cut, so equal texts
have equal chunks whatever surrounds them. Each chunk moves through one shuffle,
once for every task that holds it, to verify that its identifier stands for these
bytes alone. From then on a document is the ordered list of its identifiers,
about a hundredth of its text, and lists are compared in place of texts.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeflow.llm.words import mix, text_groups
from bridgeflow.sources.tables import Scratch

#: Chunks are cut at one place in 2048 on average, and have these sizes in bytes.
CUT_BELOW = 1 << 21
SMALLEST_CHUNK, LARGEST_CHUNK = 512, 16_384

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def chunk_id(chunk: bytes, attempt: int) -> bytes:
    """Identifier of a chunk; each attempt hashes anew."""
    return xxhash.xxh3_128_digest(chunk, attempt)


def exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of equal texts, and the row of each group that stays.

    Texts are equal when they are identical after lower-casing A-Z only; null
    counts as empty, and empty texts are one group. Returns one row for each row
    of ``documents``: its id, ``keep_id`` (the largest id of its group),
    ``group_size`` (rows), ``kept`` and ``text_sha256``, the hash of the
    lower-cased text. One row of a group is kept, even if rows repeat the largest
    id; rows without an id are kept only where no row of the group has one.
    """
    scratch = Scratch(documents.sparkSession, "exact_copies")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    attempt = next(n for n in itertools.count() if _is_verified(texts, n))

    columns = f"id {texts.schema['id'].dataType.simpleString()}, text_sha256 string, recipe array<binary>"
    recipes = texts.mapInArrow(_recipes(attempt), columns).withColumn("row", F.monotonically_increasing_id())
    recipes = scratch.store(recipes, "recipes")
    groups = recipes.groupBy("recipe").agg(
        F.max(F.struct(F.col("id").isNotNull().alias("has_id"), "id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    # Most texts have no copy and need no partner in the join.
    several = groups.where("group_size > 1")
    return recipes.join(several, "recipe", "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("keep").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def _is_verified(texts: DataFrame, attempt: int) -> bool:
    """Whether no two different chunks share an identifier."""
    chunks = texts.select("text").mapInArrow(_distinct_chunks(attempt), "chunk_id binary, chunk binary").distinct()
    return chunks.groupBy("chunk_id").count().where("count > 1").isEmpty()


def chunks_of(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The chunks of each lower-cased text, in order."""
    for _, group in text_groups(texts):
        data = b"".join(group).translate(_LOWER)
        rolling = _BYTE_VALUES[np.frombuffer(data, np.uint8)]
        for reach in (1, 2, 4, 8, 16):
            rolling[reach:] = rolling[reach:] + (rolling[:-reach] << np.uint32(reach))
        places = np.flatnonzero(rolling < CUT_BELOW) + 1
        start = 0
        for text in group:
            end, chunks = start + len(text), []
            while start < end:
                # The hash at a text's first bytes depends on the text before it; the smallest size skips them.
                at = np.searchsorted(places, start + SMALLEST_CHUNK)
                cut = min(end, start + LARGEST_CHUNK, places[at] if at < len(places) else end)
                chunks.append(data[start:cut])
                start = cut
            yield chunks


def _recipes(attempt: int) -> Callable:
    def recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, lists = [], []
            for chunks in chunks_of(batch.column("text").to_pylist()):
                hashes.append(hashlib.sha256(b"".join(chunks)).hexdigest())
                lists.append([chunk_id(chunk, attempt) for chunk in chunks])
            columns = [batch.column("id"), pa.array(hashes, pa.string()), pa.array(lists, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "text_sha256", "recipe"])

    return recipes


def _distinct_chunks(attempt: int) -> Callable:
    def distinct_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = list({chunk for text in chunks_of(batch.column("text").to_pylist()) for chunk in text})
            ids = pa.array([chunk_id(chunk, attempt) for chunk in chunks], pa.binary())
            yield pa.RecordBatch.from_arrays([ids, pa.array(chunks, pa.binary())], names=["chunk_id", "chunk"])

    return distinct_chunks

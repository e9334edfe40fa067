"""Exact similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their sets reaches a
threshold; linked documents form classes. The join is a T-occurrence search: a
linked document must occur in at least T of the inverted lists of another
one's shingles, T following from sizes and threshold. As in DivideSkip, short
lists are merged by counting and long ones only probed by binary search for
the documents that can still reach T.

Spark narrows the search first, always without losing a link:

1. Documents with equal sets count as one.
2. A shingle of only one set is missing from every other. Sets with more of
   those than a link allows are done. Shingles of a fixed part of the hash
   range suffice for that count, and most documents of a corpus leave here.
   Of the others a further part is counted. Texts and sets are chosen by their
   places, not joined, so they stay where they are.
3. The sets that stay keep their shared shingles, in an order from rare to
   common. Linked sets share one of the first few, so connecting the sets that
   do gives families that no link leaves.
4. Each family is searched in blocks of bounded size. A block gives the links
   that connect its documents, not all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeflow.config import bound_text_batches
from bridgeflow.llm.blocks import block_pairs
from bridgeflow.llm.places import mark_places, with_places
from bridgeflow.llm.words import shingle_sets, text_groups
from bridgeflow.operators.graph import connected_components
from bridgeflow.sources.tables import Scratch

#: Shingles of one block of a family, about 8 bytes each.
BLOCK_SHINGLES = 1_000_000
#: Part of the hash range whose shingles are counted over the corpus first.
COUNTED_PART = 0.25
#: Part whose shingles are counted next, over the sets still open.
FURTHER_PART = 0.25


def shingle_classes(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 4,
    percent: int = 85,
) -> DataFrame:
    """Class of every document under links of at least ``percent`` % Jaccard similarity.

    Returns one row for each row of ``documents``: its id, ``n_shingles`` (set
    size) and ``component_id``, the smallest id that links lead to, its own
    included. Texts shorter than ``words`` words are one shingle as a whole.
    Null texts and texts without words have no shingle, link with nothing and
    keep their own id. Repeated rows are each other's copies. Null ids are
    never chosen as a class id while another is there.
    """
    bound_text_batches(documents.sparkSession)
    scratch = Scratch(documents.sparkSession, "shingle_join")
    texts = with_places(documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), scratch)
    set_columns = "key long, n long, shingles array<long>"
    row_columns = f"id {texts.schema['id'].dataType.simpleString()}, file long, run long, nth int, {set_columns}"
    sets = scratch.store(texts.mapInArrow(_shingled(words, COUNTED_PART), row_columns), "sets")
    one_row = F.min(F.struct("file", "run", "nth")).alias("place")
    classes = sets.where("n > 0").groupBy("key").agg(F.min("id").alias("first_id"), F.max("n").alias("n"), one_row)
    classes = scratch.store(classes, "classes")

    # Counted in two steps, each stored by itself, so that shuffled shingles have left the disks before the next ones come.
    half, uncounted = COUNTED_PART / 2, classes.select("key", "n", "place", F.lit(0).cast("long").alias("alone"))
    half_counted = scratch.store(_can_link(sets, uncounted, percent, 0, half), "half_counted")
    open_sets = scratch.store(_can_link(sets, half_counted, percent, half, COUNTED_PART), "open")
    scratch.drop("half_counted")
    # From here on only the keys of the texts' sets are needed. Each table goes after its last reader.
    rows = scratch.store(sets.select("id", "key", "n"), "rows")
    scratch.drop("sets")
    open_texts = mark_places(texts.drop("id"), open_sets.select("place.*"), scratch, "open_texts").where("marked").select("text")
    whole = _narrowed(scratch.store(open_texts.mapInArrow(_shingled(words), set_columns), "whole"), open_sets, percent, scratch)
    scratch.drop("whole")
    scratch.drop("open")
    member = whole.join(_families(whole, percent, scratch), "key")
    blocks = block_pairs(member, ["family"], "key", F.col("n"), BLOCK_SHINGLES)
    links = blocks.groupBy("family", "left", "right").applyInPandas(_search(percent), "src long, dst long")
    roots = connected_components(links)
    scratch.drop("narrowed")
    scratch.drop("first_shared")

    joined = classes.join(roots, classes["key"] == roots["node"], "left").select(
        "key", "first_id", F.coalesce("label", "key").alias("root")
    )
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = joined.join(smallest, "root").select(F.col("key").alias("set_key"), "component_id")
    return rows.join(labelled, (rows["key"] == labelled["set_key"]) & (rows["n"] > 0), "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def _can_link(shingled: DataFrame, sets: DataFrame, percent: int, start: float, end: float) -> DataFrame:
    """Those ``sets`` of which few enough shingles occur in no other set.

    ``alone`` has their number so far; those from ``start`` to ``end`` of the hash range are added.
    """
    occurrences = shingled.select("key", F.explode("shingles").alias("h")).where(F.col("h").between(_below(start), _below(end) - 1))
    owners = occurrences.groupBy("h").agg(F.min("key").alias("key"), F.max("key").alias("other"))
    found = owners.where("key = other").groupBy("key").agg(F.count(F.lit(1)).alias("found"))
    counted = sets.join(found, "key", "left").withColumn("alone", F.col("alone") + F.coalesce("found", F.lit(0)))
    return counted.where(f"100 * alone <= {100 - percent} * n").drop("found")


def _narrowed(whole: DataFrame, open_sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Those ``whole`` sets that can still link after the shingles of a further part of the hash range are counted."""
    still_open = _can_link(whole, open_sets, percent, COUNTED_PART, COUNTED_PART + FURTHER_PART)
    still_open = scratch.store(still_open.select("key"), "still_open")
    placed = with_places(whole, scratch)
    chosen = placed.select("key", "file", "run", "nth").join(still_open, "key", "left_semi")
    return scratch.store(mark_places(placed, chosen, scratch, "open_rows").where("marked").drop("marked"), "narrowed")


def _families(whole: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Groups of sets that no link leaves: (key, family)."""
    each = whole.select("key", "n", F.explode("shingles").alias("h"))
    shared = each.groupBy("h").agg(F.count(F.lit(1)).alias("lists")).where("lists > 1")
    # A linked set has at least percent % of the shingles, all of them shared:
    # it can miss so many of the shared ones, and has one of the first after that.
    missed = F.size("ordered") - F.ceil(F.col("n") * percent / 100).cast("int")
    first = (
        each.join(shared, "h")
        .groupBy("key", "n")
        .agg(F.sort_array(F.collect_list(F.struct("lists", "h"))).alias("ordered"))
        .where(missed >= 0)
        .select("key", F.explode(F.slice("ordered", F.lit(1), missed + 1)).alias("entry"))
        .select("key", F.col("entry.h").alias("h"))
    )
    first = scratch.store(first, "first_shared")
    hubs = first.groupBy("h").agg(F.min("key").alias("hub"), F.max("key").alias("other")).where("hub != other")
    edges = first.join(hubs, "h").where("key != hub").select(F.col("key").alias("src"), F.col("hub").alias("dst"))
    return connected_components(edges).select(F.col("node").alias("key"), F.col("label").alias("family"))


def _set_key(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    spread = shingles * np.int64(0x2545F4914F6CDD1D)
    return int(np.sum(spread ^ (spread >> np.int64(31))) ^ np.int64(len(shingles)))


def _below(part: float) -> int:
    """The end of the first ``part`` of the hash range."""
    return -(1 << 63) + int(part * (1 << 64))


def _shingled(words: int, part: float = 1.0):
    """Set key, set size and the shingles in the first ``part`` of the hash range, after the other columns of each text."""

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = [name for name in batch.schema.names if name != "text"]
            for first, group in text_groups(batch.column("text").to_pylist()):
                sets = list(shingle_sets(group, words))
                kept = sets if part == 1 else [s[: np.searchsorted(s, np.int64(_below(part)))] for s in sets]
                offsets = np.concatenate(([0], np.cumsum([len(s) for s in kept]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(name).slice(first, len(sets)) for name in others),
                        pa.array([_set_key(s) for s in sets], pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.ListArray.from_arrays(offsets, np.concatenate(kept)),
                    ],
                    names=[*others, "key", "n", "shingles"],
                )

    return shingled


class ListIndex:
    """Inverted lists of a block of sets: for each shingle the positions of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        entries = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(entries, kind="stable")
        entries, self.owners = entries[order], owners[order]
        self.starts = np.flatnonzero(np.concatenate(([True], entries[1:] != entries[:-1])))
        self.shingles = entries[self.starts]
        self.lengths = np.diff(np.concatenate((self.starts, [len(entries)])))

    def search(self, wanted: np.ndarray, percent: int, open_to: np.ndarray) -> np.ndarray:
        """Positions of the sets, out of those ``open_to`` marks, that link with the set ``wanted``."""
        at = np.searchsorted(self.shingles, wanted)
        at[at == len(self.shingles)] = 0
        at = at[self.shingles[at] == wanted]
        # A link shares at least percent % of either set.
        least = -(-percent * len(wanted) // 100)
        if len(at) < least:
            return np.empty(0, np.int64)
        at = at[np.argsort(self.lengths[at], kind="stable")]
        # Lists longer than the rest together can bear are probed, at most least - 1 of them.
        probed = min(least - 1, int(least / (0.1 * np.log2(self.lengths[at[-1]] + 1) + 1)))
        short, long = at[: len(at) - probed], at[len(at) - probed :]
        lengths = self.lengths[short]
        ends = np.cumsum(lengths)
        merged = np.arange(ends[-1]) + np.repeat(self.starts[short] - ends + lengths, lengths)
        counts = np.bincount(self.owners[merged], minlength=len(self.sizes))
        size = self.sizes
        found = np.flatnonzero(
            (counts >= least - probed) & open_to & (100 * size >= percent * len(wanted)) & (100 * len(wanted) >= percent * size)
        )
        for k, item in enumerate(long):
            if not len(found):
                break
            entries = self.owners[self.starts[item] : self.starts[item] + self.lengths[item]]
            place = np.minimum(np.searchsorted(entries, found), len(entries) - 1)
            counts[found] += entries[place] == found
            found = found[counts[found] + probed - k - 1 >= least]
        shared = counts[found]
        return found[100 * shared >= percent * (size[found] + len(wanted) - shared)]


def _search(percent: int):
    def links(block: pd.DataFrame) -> pd.DataFrame:
        """Links that connect the linked sets of one block, or of two blocks with each other."""
        left = block["block"].to_numpy() == block["left"].iat[0]
        keys, sets = block["key"].to_numpy(), list(block["shingles"])
        indexed = np.flatnonzero(left)
        if not len(indexed):
            return pd.DataFrame([], columns=["src", "dst"], dtype="int64")
        same = block["left"].iat[0] == block["right"].iat[0]
        index = ListIndex([sets[i] for i in indexed])
        group = np.arange(len(sets))  # the sets connected so far
        found = []
        for q in indexed if same else np.flatnonzero(~left):
            for i in indexed[index.search(sets[q], percent, group[indexed] != group[q])]:
                if group[i] != group[q]:
                    found.append((keys[q], keys[i]))
                    group[group == group[i]] = group[q]
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    return links

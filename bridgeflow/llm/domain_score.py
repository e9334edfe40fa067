"""Cross-entropy difference: how much more a document resembles chosen texts than the whole corpus.

Two models predict each word, one learned from the target documents, one from
all. They share the vocabulary of the corpus. A document's score is the mean
difference of the losses per word; the lower it is, the closer the document is
to the target.

The models are bigrams over word classes: each common word is a class, all
others form one more. The class of a word is predicted from the class before it,
and a word that isn't common from how often it occurs among such words. Pairs of
classes are few at any size; the words' losses are a stored table that grows
with the corpus. Its most frequent words, again few, are held by every task.
Each document's other words are joined with the table, where none is a hot key.

Texts stay where they are: which of them are the target's is found from the ids
alone and sent to all tasks as one bit for each row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgeflow.llm.places import PLACE, mark_places
from bridgeflow.llm.words import text_groups, word_hashes
from bridgeflow.sources.tables import Scratch

#: Weight of the less specific prediction, in observations.
SMOOTHING = 5.0
#: A word is common if it is at least one in so many, so there are never more common words than that.
COMMON = 1 << 10
#: The same for the other words whose losses every task holds.
FREQUENT = 1 << 20
#: Text whose words are counted at once in a task.
COUNTED_BYTES = 1 << 22


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the ``target`` texts and in all: (word, target, whole), words as hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, _, chosen in _counted(batches):
            words, place = np.unique(hashes.view(np.int64), return_inverse=True)
            columns = [words, *(np.bincount(p, minlength=len(words)) for p in (place[chosen], place))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["word", "target", "whole"])

    counted = texts.select("text", "target").mapInArrow(count, "word long, target long, whole long")
    return counted.groupBy("word").agg(F.sum("target").alias("target"), F.sum("whole").alias("whole"))


def class_losses(texts: DataFrame, common: np.ndarray) -> np.ndarray:
    """Negative log probability of each class after each, [before, class, model]; the last ``before`` is a text's start."""
    size = len(common) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, (size + 1) * size), np.int64)
        for hashes, bounds, chosen in _counted(batches):
            pairs, _ = _class_pairs(hashes.view(np.int64), bounds, common)
            counts += [np.bincount(p, minlength=counts.shape[1]) for p in (pairs[chosen], pairs)]
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (seen, *counts[:, seen])], names=["pair", "target", "whole"])

    counted = texts.select("text", "target").mapInArrow(count, "pair long, target long, whole long")
    rows = counted.groupBy("pair").agg(F.sum("target").alias("target"), F.sum("whole").alias("whole")).toArrow()
    counts = np.zeros((2, (size + 1) * size))
    for side, name in enumerate(("target", "whole")):
        counts[side, rows.column("pair").to_numpy()] = rows.column(name).to_numpy()
    counts[1] *= _scale(*counts.sum(axis=1))
    counts = counts.reshape(2, size + 1, size)
    alone = (counts.sum(axis=1) + SMOOTHING / size) / (counts.sum(axis=(1, 2))[:, None] + SMOOTHING)
    likely = (counts + SMOOTHING * alone[:, None]) / (counts.sum(axis=2, keepdims=True) + SMOOTHING)
    return np.moveaxis(-np.log(likely), 0, 2).reshape(-1, 2)


def word_losses(words: DataFrame, scale: float) -> DataFrame:
    """Negative log probability of each of the ``words`` among them: (word, whole, target_loss, corpus_loss)."""
    sums = words.agg(F.count(F.lit(1)).alias("words"), F.sum("target").alias("target"), F.sum("whole").alias("whole")).first()

    def loss(side: str, scale: float) -> Column:
        return -F.log((F.col(side) * scale + SMOOTHING / max(sums["words"], 1)) / ((sums[side] or 0) * scale + SMOOTHING))

    return words.select("word", "whole", loss("target", 1.0).alias("target_loss"), loss("whole", scale).alias("corpus_loss"))


def domain_scores(
    documents: DataFrame,
    target_ids: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    common: int = COMMON,
    frequent: int = FREQUENT,
) -> DataFrame:
    """Score of every row of ``documents`` against those whose id is in ``target_ids``.

    Columns: the id, ``n_words``, ``target_loss`` and ``corpus_loss`` (natural
    logarithm per word) and ``score``, their difference. Null texts and those
    without words have null losses. The models are matched in size: the corpus
    counts as if it were as long as the target. Without any target text its model
    gives each word of a class the same chance. ``common`` bounds the words that are classes of their own,
    ``frequent`` the others that every task holds; the latter doesn't change the scores.
    """
    scratch = Scratch(documents.sparkSession, "domain_score")
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    try:
        placed = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *map(F.expr, PLACE))
    except AnalysisException:  # not read from files
        rows = scratch.store(rows, "rows")
        placed = rows.selectExpr("id", "text", *PLACE)
    marked = mark_targets(placed, target_ids.select(F.col(id_column).alias("target_id")), scratch)
    words = scratch.store(word_counts(marked), "words")
    sums = words.agg(F.sum("target").alias("target"), F.sum("whole").alias("whole")).first()
    target, whole = sums["target"] or 0, sums["whole"] or 0
    one_in = lambda n: F.col("whole") * F.lit(n) >= F.lit(whole)
    classes = words.where(one_in(common)).select("word").orderBy("word").toArrow().column("word").to_numpy()  # at most ``common`` rows

    losses = scratch.store(word_losses(words.where(~one_in(common)), _scale(target, whole)), "losses")
    scratch.drop("words")
    held = losses.where(one_in(frequent)).orderBy("word").toArrow()  # at most ``frequent`` rows
    known = np.stack([held.column(c).to_numpy() for c in ("target_loss", "corpus_loss")], axis=1)
    sent = documents.sparkSession.sparkContext.broadcast((classes, class_losses(marked, classes), held.column("word").to_numpy(), known))
    columns = f"row long, id {rows.schema['id'].dataType.simpleString()}, n_words long, target_sum double, corpus_sum double, others array<long>"
    summed = scratch.store(rows.mapInArrow(_summed(sent), columns), "summed")

    others = summed.select("row", F.explode("others").alias("word")).join(losses.where(~one_in(frequent)), "word")
    others = others.groupBy("row").agg(F.sum("target_loss").alias("other_target"), F.sum("corpus_loss").alias("other_corpus"))
    mean = lambda side: F.when(F.col("n_words") > 0, (F.col(f"{side}_sum") + F.coalesce(f"other_{side}", F.lit(0.0))) / F.col("n_words"))
    scored = summed.drop("others").join(others, "row", "left").select("id", "n_words", mean("target").alias("target_loss"), mean("corpus").alias("corpus_loss"))
    return scored.select(F.col("id").alias(id_column), "n_words", "target_loss", "corpus_loss", (F.col("target_loss") - F.col("corpus_loss")).alias("score"))


def mark_targets(placed: DataFrame, target_ids: DataFrame, scratch: Scratch) -> DataFrame:
    """The text of each row and whether its id is a ``target`` one, found without moving a text."""
    chosen = target_ids.where("target_id IS NOT NULL").distinct()
    found = placed.select("id", "file", "run", "nth").join(chosen, F.col("id") == F.col("target_id"), "left_semi")
    return mark_places(placed, found, scratch, "target_bits").select("text", F.col("marked").alias("target"))


def _scale(target: float, whole: float) -> float:
    """What a word of the corpus counts, so that both models learn from as many."""
    return max(target, 1) / max(whole, 1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes of runs of texts, where the texts begin, and which words are the target's."""
    for batch in batches:
        chosen = np.array(batch.column("target").to_pylist(), bool)
        for first, group in text_groups(batch.column("text").to_pylist(), COUNTED_BYTES):
            hashes, bounds = word_hashes(group)
            yield hashes, bounds, np.repeat(chosen[first : first + len(group)], np.diff(bounds))


def _find(wanted: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each number is among the sorted ``known`` ones, and where."""
    if not len(known):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return known[at] == wanted, at


def _class_pairs(words: np.ndarray, bounds: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word's pair of classes, and whether the word is common."""
    is_common, at = _find(words, common)
    own = np.where(is_common, at, len(common))
    before = np.concatenate(([0], own))[: len(own)]
    before[bounds[:-1][np.diff(bounds) > 0]] = len(common) + 1
    return before * (len(common) + 1) + own, is_common


def _summed(sent: Broadcast):
    """Each text's losses as far as tasks know them, and its other words; ``row`` tells the rows apart once they are stored."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, pair_losses, frequent, losses = sent.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, group in text_groups(batch.column("text").to_pylist()):
                hashes, bounds = word_hashes(group)
                words, text = hashes.view(np.int64), np.repeat(np.arange(len(group)), np.diff(bounds))
                pairs, is_common = _class_pairs(words, bounds, common)
                found, at = _find(words, frequent)
                other = ~(found | is_common)
                sums = [
                    np.bincount(text, pair_losses[pairs, side], len(group)).astype("f8")
                    + np.bincount(text[found], losses[at[found], side], len(group))
                    for side in (0, 1)
                ]
                others = np.concatenate(([0], np.cumsum(other)))[bounds].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + len(group))),
                        batch.column("id").slice(first, len(group)),
                        pa.array(np.diff(bounds), pa.int64()),
                        *map(pa.array, sums),
                        pa.ListArray.from_arrays(others, words[other]),
                    ],
                    names=["row", "id", "n_words", "target_sum", "corpus_sum", "others"],
                )
                row += len(group)

    return summed

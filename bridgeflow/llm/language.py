"""Language identification with a small convolutional network over bytes.

Texts are read as windows of a fixed number of bytes. Filters of several widths
run over a window, each keeps its strongest response, and a softmax layer turns
those into a probability for each language. Input bytes are one-hot, so a
filter is a table of weights for each byte and place.

The network learns in numpy on the driver from a bounded sample of labelled
windows. It is then sent to the tasks, which read every window of every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.config import bound_text_batches
from bridgeflow.llm.words import text_groups

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Most training texts of one language. Up to 1000, Spark drops the others before it shuffles.
LANGUAGE_ROWS = 1000
#: What a text without a language gets.
UNDETERMINED = "und"
#: Windows that are computed at once, so that their responses stay in the cache.
_AT_ONCE = 64
_LETTER = re.compile(r"[^\W\d_]")


class ByteConvNet:
    """Probabilities of languages for windows of bytes."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype("f4") for w in WIDTHS]
        self.dense = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype("f4")

    def _tables(self) -> list[list[tuple[int, np.ndarray]]]:
        """The filters with neighbouring places joined: one look-up serves two bytes."""
        joined = []
        for weights in self.filters:
            pairs = [(k, (weights[k][:, None] + weights[k + 1]).reshape(-1, FILTERS)) for k in range(0, len(weights) - 1, 2)]
            joined.append(pairs + [(len(weights) - 1, weights[-1])] * (len(weights) % 2))
        return joined

    def _responses(self, windows: np.ndarray, tables) -> Iterator[np.ndarray]:
        """For each width the response of every filter at every place."""
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        for width, parts in zip(WIDTHS, tables):
            places = WINDOW - width + 1
            total = None
            for k, table in parts:
                found = table.take((pairs if len(table) > 256 else windows)[:, k : k + places], axis=0)
                total = found if total is None else np.add(total, found, out=total)
            yield total

    def predict(self, windows: np.ndarray) -> np.ndarray:
        tables, out = self._tables(), np.empty((len(windows), len(self.languages)), "f4")
        for at in range(0, len(windows), _AT_ONCE):
            some = windows[at : at + _AT_ONCE]
            pooled = np.concatenate([r.max(axis=1) for r in self._responses(some, tables)], axis=1)
            out[at : at + _AT_ONCE] = self._softmax(np.maximum(pooled, 0))
        return out

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.dense[:-1] + self.dense[-1]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, classes: np.ndarray, epochs: int = 6, rate: float = 0.01, seed: int = 7) -> None:
        """Minimise the cross-entropy with Adam; the strongest place of a filter takes its gradient."""
        rng, weights = np.random.default_rng(seed), [*self.filters, self.dense]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), _AT_ONCE):
                some, truth = windows[order[at : at + _AT_ONCE]], classes[order[at : at + _AT_ONCE]]
                rows = np.arange(len(some))
                responses = list(self._responses(some, [list(enumerate(f)) for f in self.filters]))
                places = [r.argmax(axis=1) for r in responses]
                pooled = np.concatenate([r.max(axis=1) for r in responses], axis=1)
                hidden = np.maximum(pooled, 0)
                error = self._softmax(hidden)
                error[rows, truth] -= 1
                error /= len(some)
                back = (error @ self.dense[:-1].T) * (pooled > 0)
                gradients = [np.zeros_like(f) for f in self.filters]
                for i, (gradient, place) in enumerate(zip(gradients, places)):
                    part = back[:, i * FILTERS : (i + 1) * FILTERS]
                    for k in range(len(gradient)):
                        np.add.at(gradient[k], (some[rows[:, None], place + k], np.arange(FILTERS)), part)
                gradients.append(np.vstack((hidden.T @ error, error.sum(axis=0))))
                step += 1
                for w, g, m, s in zip(weights, gradients, mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all texts, zeros after their ends, with the text and the bytes of each."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    data = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    owner = np.repeat(np.arange(len(texts)), counts)
    size = np.full(len(owner), WINDOW)
    filled = counts > 0
    size[np.cumsum(counts)[filled] - 1] = [(len(t) - 1) % WINDOW + 1 for t in texts if t]
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW), owner, size


def train_language_model(
    labelled: DataFrame, sample_rows: int = 4000, text_column: str = "text", language_column: str = "lang"
) -> ByteConvNet:
    """Fit a network to three windows from anywhere in each of ``sample_rows`` labelled texts.

    The texts are distinct and taken from all languages in turn, at most
    ``LANGUAGE_ROWS`` from each, so neither copies nor a common language crowd out a rare one.
    Rows without text or language teach nothing. Without any row left the model
    knows no language.
    """
    text, language = F.col(text_column), F.col(language_column).cast("string")
    order = F.xxhash64(text)
    known = labelled.where(text.isNotNull() & language.isNotNull() & (F.length(text) > 0))
    places = [F.pmod(F.shiftright(order, 16 * k), F.greatest(F.length(text) - WINDOW, F.lit(1))).cast("int") for k in range(3)]
    parts = [text.substr(p + 1, F.lit(WINDOW)) for p in places]
    turn = F.row_number().over(Window.partitionBy("language").orderBy("order"))
    distinct = known.select(order.alias("order"), language.alias("language")).distinct().withColumn("turn", turn)
    chosen = distinct.where(F.col("turn") <= LANGUAGE_ROWS).orderBy("turn", "order", "language").limit(sample_rows)
    sample = known.select(order.alias("order"), language.alias("language"), F.array(*parts).alias("parts"))
    sample = sample.join(F.broadcast(chosen.drop("turn")), ["order", "language"], "left_semi").dropDuplicates(["order", "language"])
    rows = sample.orderBy("order", "language").collect()
    languages = sorted({r["language"] for r in rows})
    model = ByteConvNet(languages)
    if rows:
        texts = [part.encode()[:WINDOW] for r in rows for part in r["parts"]]
        classes = np.repeat([languages.index(r["language"]) for r in rows], 3)
        model.train(np.frombuffer(b"".join(t.ljust(WINDOW, b"\0") for t in texts), np.uint8).reshape(-1, WINDOW), classes)
    return model


def predict_languages(
    documents: DataFrame, model: ByteConvNet, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Language of each text: the id, ``lang_pred`` and ``score``, its mean probability over the text's bytes.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text if the model knows no language. Every row of ``documents`` gives one.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    bound_text_batches(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = label_texts(sent.value, batch.column("text").to_pylist())
            columns = [batch.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_column, "lang_pred", "score"])

    return rows.mapInArrow(predict, schema)


def drop_undetermined(documents: DataFrame, model: ByteConvNet, text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text has a language, unchanged.

    Only ``und`` is dropped, never one language for another. If the model knows
    no language, every text with a letter stays.
    """
    bound_text_batches(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_column).to_pylist()
            if sent.value.languages:
                kept = [n != UNDETERMINED for n in label_texts(sent.value, texts)[0]]
            else:
                kept = [bool(t and _LETTER.search(t)) for t in texts]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def label_texts(model: ByteConvNet, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """The likeliest language of each text and its probability."""
    languages, names, scores = [UNDETERMINED, *model.languages], [], []
    for _, group in text_groups(t if t and model.languages and _LETTER.search(t) else None for t in texts):
        windows, owner, size = _windows(group)
        total = np.zeros((len(group), len(languages)))
        np.add.at(total[:, 1:], owner, model.predict(windows) * size[:, None])
        total /= np.maximum(1, [[len(t)] for t in group])
        best = total.argmax(axis=1)
        names += [languages[b] for b in best]
        scores += np.minimum(total.max(axis=1), 1.0).tolist()
    return names, scores

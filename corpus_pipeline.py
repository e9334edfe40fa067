"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, source_dir), works
on all documents that the step before it kept, and returns documents with the
same columns; the last returns the places of their tokens in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow.llm.contamination import drop_contaminated
from bridgeflow.llm.language import drop_undetermined, train_language_model
from bridgeflow.llm.packing import pack_documents
from bridgeflow.llm.places import mark_places, with_places
from bridgeflow.llm.secret_scan import labelled_strings, redact, secret_spans, train_random_odds
from bridgeflow.llm.shingle_join import shingle_classes
from bridgeflow.llm.tokens import tokenizer_file
from bridgeflow.sources.tables import Scratch, read_source


def keep_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a language: null and empty texts, and those without a letter.

    Nothing else is dropped: whichever language the model finds, the document stays.
    """
    return drop_undetermined(docs, train_language_model(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of similar ones.

    Similar are those that share at least 80 % of their runs of five words. Rows are told
    apart by their place in the files that ``docs`` is read from, so ids may repeat or be
    null, and no text has to be moved; a table that isn't read from files is stored first.
    Documents without a word stay.
    """
    scratch = Scratch(spark, "similar")
    placed = with_places(docs.select(F.struct("*").alias("document")), scratch)
    texts = placed.select(F.struct("file", "run", "nth").alias("row"), "document.doc_id", "document.text")
    classes = scratch.store(shingle_classes(texts, "row", words=5, percent=80), "classes")
    copies = classes.where("row != component_id")
    # Only classes of several rows have to be compared by id.
    several = copies.select("row", "component_id").unionByName(copies.select(F.col("component_id").alias("row"), "component_id").distinct())
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = texts.select("row", "doc_id").join(several, "row").groupBy("component_id").agg(F.min(order).alias("first"))
    dropped = several.join(first, "component_id").where("row != first.row").select("row.*")
    return mark_places(placed, dropped, scratch, "dropped").where("NOT marked").select("document.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_source(spark, source_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts by a marker; all documents stay."""
    odds = train_random_odds(labelled_strings(docs))
    found = docs.withColumn("text", F.struct("text", secret_spans(F.col("text"), odds).alias("spans")))
    clean = found.withColumn("text", redact(F.col("text.text"), F.col("text.spans")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1024."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_languages),
    ("similar documents", keep_one_of_similar),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stored before the next one reads it."""
    scratch, docs = Scratch(spark, "pipeline"), read_source(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, source_dir), f"stage_{number}")
        if number:
            scratch.drop(f"stage_{number - 1}")
    return docs

"""Runnable jobs over the landed text tables: each takes (spark, source_dir) and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow.llm.chunk_recipes import exact_copies
from bridgeflow.llm.contamination import benchmark_overlaps
from bridgeflow.llm.domain_score import domain_scores
from bridgeflow.llm.language import predict_languages, train_language_model
from bridgeflow.llm.main_text import main_texts
from bridgeflow.llm.packing import pack_documents
from bridgeflow.llm.phrases import mine_phrases
from bridgeflow.llm.secret_scan import labelled_strings, secret_spans, train_random_odds
from bridgeflow.llm.shards import mixed_shards
from bridgeflow.llm.shingle_join import shingle_classes
from bridgeflow.llm.surrogates import replace_personal_data
from bridgeflow.llm.tokens import tokenizer_file
from bridgeflow.llm.vector_links import linked_vectors
from bridgeflow.sources.tables import read_source


#: Stands for the secret that a production run passes to ``replace_personal_data``.
EXAMPLE_KEY = "example"


def documents_without_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, with surrogates for the personal data in their texts."""
    replaced = replace_personal_data(read_source(spark, source_dir, "documents"), EXAMPLE_KEY)
    return replaced.select("doc_id", "text", "n_replaced")


def languages_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; the others are held out."""
    documents = read_source(spark, source_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = train_language_model(documents.where(~held_out))
    return predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def scores_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much closer every document is to those labelled as good than to the whole corpus."""
    good = read_source(spark, source_dir, "labels").where("quality = 1")
    return domain_scores(read_source(spark, source_dir, "documents"), good)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document, in pieces where needed, in training sequences of 1024 tokens."""
    return pack_documents(read_source(spark, source_dir, "documents"), tokenizer_file())


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and class of every embedding, and whether it is the one that its class keeps."""
    linked = linked_vectors(read_source(spark, source_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 40 shards of the same mixture; a row's stored size has 16 bytes beside its text."""
    placed = mixed_shards(read_source(spark, source_dir, "documents"))
    return placed.select(
        "doc_id", (F.col("size") + 16).alias("size"), "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def main_text_of_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_texts(read_source(spark, source_dir, "pages"))


def secrets_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    documents = read_source(spark, source_dir, "documents")
    spans = secret_spans(F.col("text"), train_random_odds(labelled_strings(documents)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return documents.select("doc_id", spans.alias("spans")).select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        count("random"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of every document under links of at least 85 % shared runs of four words."""
    return shingle_classes(read_source(spark, source_dir, "documents"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, replaced words allowed for."""
    return benchmark_overlaps(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))


def phrases_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 firmest phrases of two and three words in each language."""
    return mine_phrases(read_source(spark, source_dir, "documents"))


def copies_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of equal texts of every document, and whether it is the one that stays."""
    return exact_copies(read_source(spark, source_dir, "documents"))

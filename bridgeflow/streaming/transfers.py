"""Structured Streaming versions of the transfer jobs.

Each function starts a streaming query over landed Parquet files, runs it
until the currently available input is consumed (``availableNow``), and
returns the sink read back as a batch DataFrame. Progress and operator state
live in the checkpoint location, so calling the function again resumes where
the previous run stopped: no row is emitted twice and none is lost.

Sinks are written per micro-batch into ``batch_id=<n>`` partitions with
overwrite, so Spark's replay of an uncommitted batch after a failure rewrites
the same partition: the output is exactly-once.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow import constants as K
from bridgeflow.functions.dates import utc_date_of
from bridgeflow.operators.cleansing import EVENT_KEY, earliest_delivery
from bridgeflow.operators.marts import CHAIN_DAY_KEYS, chain_day_measures, combined_chain_days
from bridgeflow.operators.staging import attach_decimals, stage_transfers
from bridgeflow.operators.valuation import enrich_transfers
from bridgeflow.sources.feeds import price_points
from bridgeflow.sources.schemas import PRICE_RESPONSES, RAW_TRANSFERS
from bridgeflow.sources.tables import Workspace

DEDUPE_COLUMNS = (
    "evt_tx_hash",
    "evt_index",
    "chain",
    "evt_block_date",
    "evt_block_time",
    "evt_block_number",
    "bridgeData",
    "ingested_at",
)

STREAM_FACT_COLUMNS = (
    "tx_hash",
    "log_index",
    "block_date",
    "source_chain",
    "sending_asset_id",
    "amount_raw",
    "price_usd",
    "decimals",
    "amount_adjusted",
    "volume_usd",
    "volume_eur",
    "fear_greed_score",
)


def exact_path_glob(path: str) -> str:
    """A glob matching exactly ``path`` (file or folder), as file stream sources take globs."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = path if os.path.isdir(path.replace("file:", "")) else exact_path_glob(path)
    return reader.parquet(source)


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_write(df: DataFrame, ws: Workspace, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{ws.path(table)}/batch_id={batch_id}")


def _read_batches(ws: Workspace, table: str) -> DataFrame:
    return ws.spark.read.parquet(ws.path(table))


# First delivery wins -----------------------------------------------------------

def dedupe_stream(
    spark: SparkSession,
    source: str,
    ws: Workspace,
    window_days: int = 10,
    files_per_batch: int | None = None,
    table: str = "transfers_first_delivery",
) -> DataFrame:
    """Emit each event key once, from its earliest delivery, as transfers stream in.

    Per micro-batch: the batch's earliest row per key (a keyed aggregation),
    minus keys already emitted by earlier batches. Only keys that first
    arrived within ``window_days`` before the batch can still repeat, and the
    emitted table is partitioned by arrival day, so the lookup reads just
    those days' partitions. Each batch writes its own (arrival_date,
    batch_id) partitions with dynamic overwrite, so a replayed batch rewrites
    exactly what it wrote before.
    """
    stream = read_stream(spark, source, RAW_TRANSFERS, files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        first = earliest_delivery(batch.select(*RAW_TRANSFERS.fieldNames())).select(*DEDUPE_COLUMNS)
        if ws.has_files(table):
            lower = batch.agg(F.min("ingested_at")).first()[0]
            seen = ws.spark.read.parquet(ws.path(table)).where(F.col("batch_id") < batch_id)
            if lower is not None:
                since = (lower - _dt.timedelta(days=window_days + 1)).date()
                seen = seen.where(F.col("arrival_date") >= F.lit(since)).where(
                    F.col("ingested_at") >= F.lit(lower - _dt.timedelta(days=window_days))
                )
            first = first.join(seen.select(*EVENT_KEY), list(EVENT_KEY), "left_anti")
        (
            first.withColumn("arrival_date", utc_date_of(F.col("ingested_at")))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("arrival_date", "batch_id")
            .parquet(ws.path(table))
        )

    _run(stream.writeStream.foreachBatch(process), ws.path("_checkpoint_" + table))
    if not ws.has_files(table):
        return spark.createDataFrame([], T.StructType([f for f in RAW_TRANSFERS.fields if f.name in DEDUPE_COLUMNS]))
    return ws.spark.read.parquet(ws.path(table)).select(*DEDUPE_COLUMNS)


# Enrichment against fixed reference tables ---------------------------------------

def _freeze(ws: Workspace, name: str, df: DataFrame) -> DataFrame:
    """Store a reference table once per run so every micro-batch joins the same snapshot."""
    return ws.replace(df, name)


def fact_stream_frame(
    spark: SparkSession,
    source: str,
    ws: Workspace,
    native_tokens: DataFrame,
    prices: DataFrame,
    rates: DataFrame,
    sentiment: DataFrame,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming DataFrame of enriched fact rows (stream-static left joins)."""
    natives = _freeze(ws, "ref_native_tokens", native_tokens)
    p = _freeze(ws, "ref_stg_token_prices", prices)
    r = _freeze(ws, "ref_stg_eur_rates", rates)
    s = _freeze(ws, "ref_stg_fear_greed", sentiment)
    stream = read_stream(spark, source, RAW_TRANSFERS, files_per_batch)
    return enrich_transfers(stage_transfers(stream, natives), p, r, s)


def fact_stream(spark: SparkSession, source: str, ws: Workspace, native_tokens, prices, rates, sentiment,
                files_per_batch: int | None = None, table: str = "fct_transfers_stream") -> DataFrame:
    """Append enriched rows to the fact as transfers arrive (file sink, exactly-once)."""
    rows = fact_stream_frame(spark, source, ws, native_tokens, prices, rates, sentiment, files_per_batch)
    writer = rows.select(*STREAM_FACT_COLUMNS).writeStream.format("parquet").option("path", ws.path(table))
    _run(writer.outputMode("append"), ws.path("_checkpoint_" + table))
    return spark.read.parquet(ws.path(table)).select(*STREAM_FACT_COLUMNS)


def rollup_stream(stream: DataFrame, ws: Workspace, name: str, keys: list[str], aggregates: list[Column]) -> DataFrame:
    """Keep a keyed rollup of a stream current and return it, whatever the lateness of its rows.

    The aggregates live in Spark's own streaming state. Without a watermark a key never
    closes, so late rows of any age count; the state grows with the keys, not with the
    rows. Each micro-batch hands on the keys that it changed, and a key's latest row counts.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        _batch_write(batch, ws, name, batch_id)

    rollup = stream.groupBy(*keys).agg(*aggregates)
    _run(rollup.writeStream.outputMode("update").foreachBatch(process), ws.path("_checkpoint_" + name))
    changed = _read_batches(ws, name)
    row = F.struct(*[c for c in rollup.columns if c not in keys])
    return changed.groupBy(*keys).agg(F.max_by(row, "batch_id").alias("row")).select(*keys, "row.*")


def daily_chain_stream(spark: SparkSession, source: str, ws: Workspace, native_tokens, prices, rates, sentiment,
                       files_per_batch: int | None = None, name: str = "agg_daily_volume_by_chain") -> DataFrame:
    """Maintain the per-chain daily mart from the transfer stream, late rows included.

    The sentiment is part of the state's keys: its label as an aggregate would make Spark
    sort all rows of the stream, where numbers alone are summed as they come.
    """
    rows = fact_stream_frame(spark, source, ws, native_tokens, prices, rates, sentiment, files_per_batch)
    return combined_chain_days(rollup_stream(rows, ws, name, list(CHAIN_DAY_KEYS), chain_day_measures()))


# Closing prices ----------------------------------------------------------------

def price_close_stream(spark: SparkSession, source: str, ws: Workspace, token_decimals: DataFrame,
                       files_per_batch: int | None = None, name: str = "price_daily_close") -> DataFrame:
    """Keep the last valid tick per chain, token and UTC day as responses stream in.

    A tick that arrives in any later batch updates its day.
    """
    responses = read_stream(spark, source, PRICE_RESPONSES, files_per_batch)
    points = price_points(responses).where(F.col("price_usd").isNotNull() & (F.col("price_usd") > 0))
    points = points.withColumn("token_address", F.lower("token_address"))
    last = F.max(F.struct("observed_at", "price_usd")).alias("close")
    closes = rollup_stream(points, ws, name, ["chain", "token_address", "price_date"], [last])
    columns = ("chain", "token_address", "price_date", "close.price_usd", "close.observed_at")
    return attach_decimals(closes.select(*columns), token_decimals)


# Running check counts -------------------------------------------------------------

_NOT_NULL_CHECKS = (
    "tx_hash",
    "log_index",
    "block_time",
    "block_date",
    "source_chain",
    "sending_asset_id",
    "is_native_token",
    "bridge_name",
)


def quality_count_stream(spark: SparkSession, source: str, ws: Workspace, native_tokens: DataFrame,
                         accepted_chains=K.ACCEPTED_CHAINS, files_per_batch: int | None = None,
                         table: str = "stg_transfers_check_counts") -> DataFrame:
    """Running failure counts of the staged-transfer checks over the stream.

    State is one row per off-list chain value (plus one for all other rows),
    each holding that group's NULL counts, so it stays as small as the set of
    bad values. Each micro-batch rewrites the full, current counts.
    """
    natives = _freeze(ws, "ref_native_tokens_checks", native_tokens)
    staged = stage_transfers(read_stream(spark, source, RAW_TRANSFERS, files_per_batch), natives)
    off_list = F.when(
        F.col("source_chain").isNotNull() & ~F.col("source_chain").isin(list(accepted_chains)), F.col("source_chain")
    )
    counts = staged.groupBy(off_list.alias("off_list_chain")).agg(
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in _NOT_NULL_CHECKS]
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(ws.path(table))

    _run(counts.writeStream.outputMode("complete").foreachBatch(process), ws.path("_checkpoint_" + table))
    state = ws.spark.read.parquet(ws.path(table))
    stack = ", ".join(f"'{c}', `{c}`" for c in _NOT_NULL_CHECKS)
    totals = state.agg(
        *[F.sum(c).alias(c) for c in _NOT_NULL_CHECKS],
        F.count("off_list_chain").alias("_off_list"),
    )
    not_null = totals.select(F.expr(f"stack({len(_NOT_NULL_CHECKS)}, {stack}) as (column_name, failures)")).select(
        "column_name", F.lit("not_null").alias("check"), F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures")
    )
    accepted = totals.select(
        F.lit("source_chain").alias("column_name"),
        F.lit("accepted_values").alias("check"),
        F.col("_off_list").cast("bigint").alias("failures"),
    )
    report = not_null.unionByName(accepted)
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("PASS")).otherwise(F.lit("ERROR")))


__all__ = [
    "dedupe_stream",
    "fact_stream",
    "daily_chain_stream",
    "price_close_stream",
    "quality_count_stream",
]

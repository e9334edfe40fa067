"""Streaming jobs: results equal the batch jobs, and restarts neither lose nor repeat rows."""

from __future__ import annotations


from pyspark.sql import functions as F

from bridgeflow.operators import marts
from bridgeflow.operators.cleansing import earliest_delivery
from bridgeflow.plans.models import TransferModels
from bridgeflow.sources.tables import Workspace
from bridgeflow.streaming import transfers as st
from tests.compare import compare
from tests.conftest import data_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _land_in_batches(spark, raw, landing, days):
    """Land the export as one file per arrival day, for the given days only."""
    for day in days:
        part = raw.where(F.to_date("ingested_at") == F.lit(day))
        part.coalesce(1).write.mode("overwrite").parquet(f"{landing}/arrival={day.isoformat()}")


def test_dedupe_stream_restart_matches_first_delivery(spark, scratch_dir):
    m = TransferModels(spark, data_dir("sf0.001"))
    raw = m.raw_transfers
    days = sorted({r.d for r in raw.select(F.to_date("ingested_at").alias("d")).distinct().collect()})
    landing = scratch_dir + "/landing"
    ws = Workspace(spark, scratch_dir + "/ws")
    _land_in_batches(spark, raw, landing, days[: len(days) // 2])
    st.dedupe_stream(spark, landing, ws, files_per_batch=3)
    _land_in_batches(spark, raw, landing, days[len(days) // 2:])
    result = st.dedupe_stream(spark, landing, ws, files_per_batch=3)
    expected = earliest_delivery(raw).select(*st.DEDUPE_COLUMNS)
    assert compare(_rows(result), _rows(expected)) is None


def test_fact_stream_restart_matches_batch_fact(spark, scratch_dir):
    m = TransferModels(spark, data_dir("sf0.001"))
    raw = m.raw_transfers
    days = sorted({r.d for r in raw.select(F.to_date("ingested_at").alias("d")).distinct().collect()})
    landing = scratch_dir + "/landing"
    ws = Workspace(spark, scratch_dir + "/ws")
    args = (m.native_tokens, m.stg_token_prices, m.stg_eur_rates, m.stg_fear_greed)
    _land_in_batches(spark, raw, landing, days[:5])
    st.fact_stream(spark, landing, ws, *args, files_per_batch=2)
    _land_in_batches(spark, raw, landing, days[5:])
    result = st.fact_stream(spark, landing, ws, *args, files_per_batch=2)
    assert compare(_rows(result), _rows(m.fact.select(*st.STREAM_FACT_COLUMNS))) is None


def test_daily_chain_stream_matches_mart(spark, scratch_dir):
    m = TransferModels(spark, data_dir("sf0.001"))
    raw = m.raw_transfers
    days = sorted({r.d for r in raw.select(F.to_date("ingested_at").alias("d")).distinct().collect()})
    landing = scratch_dir + "/landing"
    _land_in_batches(spark, raw, landing, days)
    ws = Workspace(spark, scratch_dir + "/ws")
    result = st.daily_chain_stream(spark, landing, ws, m.native_tokens, m.stg_token_prices, m.stg_eur_rates,
                                   m.stg_fear_greed, files_per_batch=4)
    assert compare(_rows(result), _rows(marts.daily_volume_by_chain(m.fact))) is None


def test_quality_count_stream_matches_batch_counts(spark, scratch_dir):
    from bridgeflow.operators import quality

    m = TransferModels(spark, data_dir("sf0.001"))
    ws = Workspace(spark, scratch_dir + "/ws")
    from bridgeflow.sources.tables import source_path

    result = {(r.column_name, r.check): r.failures for r in st.quality_count_stream(
        spark, source_path(data_dir("sf0.001"), "bridge_transfers"), ws, m.native_tokens).collect()}
    rules = [r for r in quality.staging_rules() if r.model == "stg_transfers"]
    expected = {(r.column_name, r.check): r.failures for r in quality.quality_report(
        {"stg_transfers": m.stg_transfers}, rules).collect()}
    assert result == expected


def test_price_close_stream_skips_bad_responses_and_updates_days(spark, scratch_dir):
    from bridgeflow.operators.valuation import daily_close_prices
    from bridgeflow.sources import feeds
    from bridgeflow.sources.schemas import PRICE_RESPONSES, TOKEN_DECIMALS
    from tests.builders import epoch_ms, price_body, ts

    token = "0x" + "ab" * 20
    first = [("arbitrum", token, token, 200, price_body([(epoch_ms(2026, 2, 10, 1), 1.0), (epoch_ms(2026, 2, 11, 1), 2.0)]),
              ts(2026, 3, 1, 1))]
    second = [
        ("arbitrum", token, token, 500, "upstream error", ts(2026, 3, 1, 2)),
        ("arbitrum", token, token, 200, '{"prices": [[17707', ts(2026, 3, 1, 3)),
        ("arbitrum", token.upper().replace("0X", "0x"), token, 200, price_body([(epoch_ms(2026, 2, 10, 23), 3.0)]),
         ts(2026, 3, 1, 4)),
    ]
    landing = scratch_dir + "/landing"
    spark.createDataFrame(first, PRICE_RESPONSES).coalesce(1).write.parquet(landing + "/part=1")
    decimals = spark.createDataFrame([(token, "TKN", 6, None)], TOKEN_DECIMALS)
    ws = Workspace(spark, scratch_dir + "/ws")
    st.price_close_stream(spark, landing, ws, decimals, files_per_batch=1)
    spark.createDataFrame(second, PRICE_RESPONSES).coalesce(1).write.parquet(landing + "/part=2")
    result = st.price_close_stream(spark, landing, ws, decimals, files_per_batch=1)
    everything = spark.createDataFrame(first + second, PRICE_RESPONSES)
    expected = daily_close_prices(feeds.price_points(everything), decimals)
    assert compare(_rows(result), _rows(expected)) is None
    closes = {r.price_date.day: r.price_usd for r in result.collect()}
    assert closes == {10: 3.0, 11: 2.0}


def test_quality_counts_survive_a_restart(spark, scratch_dir):
    from bridgeflow.operators import quality

    m = TransferModels(spark, data_dir("sf0.001"))
    raw = m.raw_transfers
    days = sorted({r.d for r in raw.select(F.to_date("ingested_at").alias("d")).distinct().collect()})
    landing = scratch_dir + "/landing"
    ws = Workspace(spark, scratch_dir + "/ws")
    _land_in_batches(spark, raw, landing, days[:4])
    st.quality_count_stream(spark, landing, ws, m.native_tokens, files_per_batch=2)
    _land_in_batches(spark, raw, landing, days[4:])
    result = {(r.column_name, r.check): r.failures
              for r in st.quality_count_stream(spark, landing, ws, m.native_tokens, files_per_batch=2).collect()}
    rules = [r for r in quality.staging_rules() if r.model == "stg_transfers"]
    expected = {(r.column_name, r.check): r.failures
                for r in quality.quality_report({"stg_transfers": m.stg_transfers}, rules).collect()}
    assert result == expected

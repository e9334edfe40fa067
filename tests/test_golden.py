"""A hand-computed case through staging, the fact, the daily marts and the checks."""

from __future__ import annotations

import datetime as dt

import pytest

from bridgeflow.plans import jobs
from tests.builders import ZERO, epoch_ms, epoch_s, fx_row, price_body, sentiment_body, transfer, ts, write_tables

FRI = dt.date(2026, 2, 6)
SAT = dt.date(2026, 2, 7)
W = "0x" + "1a" * 20  # arbitrum's wrapped native token, 18 decimals
U = "0x" + "ab" * 20  # a 6-decimal token


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    write_tables(
        spark,
        folder,
        bridge_transfers=[
            transfer("t1", 0, "arbitrum", FRI, ZERO, "500000000000000000"),
            transfer("t2", 0, "arbitrum", FRI, U.upper().replace("0X", "0x"), 250000000),
            transfer("t3", 0, "arbitrum", FRI, U, "n/a"),
            transfer("t4", 0, "arbitrum", SAT, U, "100000000"),
            transfer("t5", 0, "sophon", FRI, ZERO, "1000000000000000000"),
            transfer("t6", 0, "arbitrum", FRI, None, 1),
        ],
        price_responses=[
            ("arbitrum", W, ZERO, 200, price_body([(epoch_ms(2026, 2, 6, 12), 2000.0)]), ts(2026, 3, 1)),
            ("arbitrum", U, U, 200, price_body([(epoch_ms(2026, 2, 6, 12), 1.0), (epoch_ms(2026, 2, 7, 12), 1.0)]),
             ts(2026, 3, 1)),
        ],
        fx_observations=[fx_row("2026-02-06", "1.25")],
        sentiment_responses=[(ts(2026, 2, 7, 8), 200, sentiment_body([(epoch_s(2026, 2, 6), "70", "Greed")]))],
        native_tokens=[("arbitrum", W, "WETH", None), ("sophon", None, "WSOPH", "no wrapped token")],
        token_decimals=[(W, "WETH", 18, None), (U, "USDX", 6, None)],
        chain_registry=[("arbitrum", 1, "plat-arb", True), ("sophon", 2, "plat-soph", True)],
    )
    return folder


def test_fact_values(spark, golden):
    fact = {r.tx_hash: r for r in jobs.build_transfer_fact(spark, golden).collect()}
    assert len(fact) == 6
    assert fact["t1"].sending_asset_id == W and fact["t1"].is_native_token
    assert fact["t1"].amount_adjusted == pytest.approx(0.5)
    assert fact["t1"].volume_usd == pytest.approx(1000.0)
    assert fact["t1"].volume_eur == pytest.approx(800.0)
    assert fact["t2"].sending_asset_id == U and fact["t2"].volume_eur == pytest.approx(200.0)
    assert fact["t3"].amount_adjusted is None and fact["t3"].volume_usd is None
    assert fact["t4"].volume_usd == pytest.approx(100.0) and fact["t4"].volume_eur is None
    assert fact["t5"].sending_asset_id == ZERO and fact["t5"].volume_usd is None
    assert fact["t6"].sending_asset_id is None and fact["t6"].is_native_token is False


def test_daily_volume_by_chain(spark, golden):
    rows = [tuple(r) for r in jobs.daily_volume_by_chain(spark, golden).collect()]
    assert rows == [
        ("arbitrum", FRI, pytest.approx(1250.0), pytest.approx(1000.0), 4, 2, 2, pytest.approx(625.0), 1, 3, 70, "Greed"),
        ("sophon", FRI, None, None, 1, 0, 1, None, 1, 0, 70, "Greed"),
        ("arbitrum", SAT, pytest.approx(100.0), None, 1, 1, 0, pytest.approx(100.0), 0, 1, None, None),
    ]


def test_daily_volume_by_bridge_friday(spark, golden):
    fri = [r for r in jobs.daily_volume_by_bridge(spark, golden).collect() if r.block_date == FRI]
    assert len(fri) == 1
    assert fri[0].transfer_count == 5 and fri[0].source_chain_count == 2
    assert fri[0].median_volume_usd == pytest.approx(625.0)


def test_quality_report(spark, golden):
    report = jobs.quality_report(spark, golden).collect()
    assert len(report) == 40
    status = {}
    for r in report:
        status.setdefault(r.status, []).append(r)
    assert len(status["PASS"]) == 37
    [warn] = status["WARN"]
    assert (warn.model, warn.column_name, warn.failures) == ("fct_transfers_enriched", "volume_usd", 3)
    errors = sorted((r.model, r.column_name) for r in status["ERROR"])
    assert errors == [("fct_transfers_enriched", "sending_asset_id"), ("stg_transfers", "sending_asset_id")]


def test_marts_reconcile(spark, golden):
    assert all(r.balanced for r in jobs.reconcile_marts(spark, golden).collect())


def test_advertised_fact_fills_weekend_rate(spark, golden):
    fact = {r.tx_hash: r for r in jobs.build_transfer_fact_advertised(spark, golden).collect()}
    assert fact["t4"].volume_eur == pytest.approx(80.0)
    assert fact["t4"].eur_rate_date == FRI

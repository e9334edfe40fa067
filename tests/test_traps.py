"""Edge cases of staging, feeds and the fact, on small tables built here."""

from __future__ import annotations

import datetime as dt

import pytest

from bridgeflow.operators import quality
from bridgeflow.plans import jobs
from bridgeflow.sources import feeds
from bridgeflow.sources.tables import Workspace
from tests.builders import ZERO, epoch_ms, fx_row, price_body, transfer, ts, write_tables

DAY = dt.date(2026, 2, 10)
W = "0x" + "1a" * 20
U = "0x" + "ab" * 20


def _base(**over):
    tables = dict(
        bridge_transfers=[transfer("a", 0, "arbitrum", DAY, ZERO, "1000000000000000000")],
        price_responses=[("arbitrum", W, ZERO, 200, price_body([(epoch_ms(2026, 2, 10, 1), 2000.0)]), ts(2026, 3, 1))],
        fx_observations=[fx_row("2026-02-10", "1.25")],
        native_tokens=[("arbitrum", W, "WETH", None)],
        token_decimals=[(W, "WETH", 18, None)],
        chain_registry=[("arbitrum", 1, "plat", True)],
    )
    tables.update(over)
    return tables


def test_second_price_same_day_fans_out_and_daily_close_restores(spark, scratch_dir):
    body = price_body([(epoch_ms(2026, 2, 10, 1), 2000.0), (epoch_ms(2026, 2, 10, 20), 2100.0)])
    folder = write_tables(spark, scratch_dir, **_base(price_responses=[("arbitrum", W, ZERO, 200, body, ts(2026, 3, 1))]))
    assert jobs.build_transfer_fact(spark, folder).count() == 2
    assert [tuple(r) for r in jobs.fact_key_duplicates(spark, folder).collect()] == [("a", 0, 2)]
    advertised = jobs.build_transfer_fact_advertised(spark, folder).collect()
    assert len(advertised) == 1 and advertised[0].price_usd == 2100.0


def test_broken_and_null_payload_keep_rows(spark, scratch_dir):
    rows = [
        transfer("a", 0, "arbitrum", DAY, ZERO, "1", raw_payload='{"bridge": "x", "sendingAs'),
        transfer("b", 0, "arbitrum", DAY, ZERO, "1", raw_payload=None),
    ]
    rows[1] = rows[1][:10] + (None,) + rows[1][11:]
    folder = write_tables(spark, scratch_dir, **_base(bridge_transfers=rows))
    staged = jobs.stage_transfers(spark, folder).collect()
    assert len(staged) == 2 and all(r.bridge_name is None and r.amount_raw is None for r in staged)
    reasons = sorted(r.reason for r in jobs.quarantine_invalid_transfers(spark, folder).collect())
    assert reasons == ["payload unparsable", "payload unparsable"]


def test_negative_price_dropped_negative_amount_kept(spark, scratch_dir):
    body = price_body([(epoch_ms(2026, 2, 10, 1), -5.0), (epoch_ms(2026, 2, 10, 2), 0.0), (epoch_ms(2026, 2, 10, 3), None)])
    folder = write_tables(
        spark,
        scratch_dir,
        **_base(
            bridge_transfers=[transfer("a", 0, "arbitrum", DAY, U, "-2000000")],
            price_responses=[("arbitrum", U, U, 200, body, ts(2026, 3, 1))],
        ),
    )
    assert jobs.ingest_token_prices(spark, folder).count() == 3
    assert jobs.stage_token_prices(spark, folder).count() == 0
    fact = jobs.build_transfer_fact(spark, folder).collect()
    assert fact[0].amount_raw == -2000000.0 and fact[0].price_usd is None


def test_huge_amount_is_finite_and_decimals_zero_and_upper_case_seed(spark, scratch_dir):
    big = "9" * 78
    body = price_body([(epoch_ms(2026, 2, 10, 1), 1.0)])
    folder = write_tables(
        spark,
        scratch_dir,
        **_base(
            bridge_transfers=[transfer("a", 0, "arbitrum", DAY, U, big), transfer("b", 0, "arbitrum", DAY, U, "42")],
            price_responses=[("arbitrum", U, U, 200, body, ts(2026, 3, 1))],
            token_decimals=[(U.upper().replace("0X", "0x"), "ZERO", 0, None)],
        ),
    )
    fact = {r.tx_hash: r for r in jobs.build_transfer_fact(spark, folder).collect()}
    assert fact["a"].amount_raw == pytest.approx(1e78) and fact["a"].amount_raw != float("inf")
    assert fact["b"].decimals == 0 and fact["b"].amount_adjusted == 42.0


def test_unknown_chain_reported_once(spark, scratch_dir):
    rows = [transfer("a", 0, "Arbitrum", DAY, ZERO, "1"), transfer("b", 0, "Arbitrum", DAY, ZERO, "1")]
    folder = write_tables(spark, scratch_dir, **_base(bridge_transfers=rows))
    staged = jobs.stage_transfers(spark, folder)
    failures = quality.check_accepted_values(staged, "source_chain", quality.K.ACCEPTED_CHAINS).collect()
    assert [(r.source_chain, r["count"]) for r in failures] == [("Arbitrum", 2)]


def test_repeated_fx_date_fails_unique(spark, scratch_dir):
    obs = [fx_row("2026-02-10", "1.25"), fx_row("2026-02-10", "1.26"), fx_row("2026-02-10", "1.27"), fx_row("2026-02-11", "NaN")]
    folder = write_tables(spark, scratch_dir, **_base(fx_observations=obs))
    rates = jobs.stage_eur_rates(spark, folder)
    assert rates.count() == 3
    assert quality.check_unique(rates, "rate_date").count() == 1


def test_empty_fx_feed_uses_fallback_calendar(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, **_base(fx_observations=[fx_row("2026-02-10", ""), fx_row("2026-02-11", "n/a")]))
    rates = jobs.ingest_eur_rates(spark, folder).collect()
    assert len(rates) == 22
    assert min(r.rate_date for r in rates) == dt.date(2026, 1, 25) and max(r.rate_date for r in rates) == dt.date(2026, 2, 15)
    assert all(r.usd_to_eur == pytest.approx(1 / 1.082) for r in rates)


def test_empty_price_feed_keeps_previous_table(spark, scratch_dir):
    ws = Workspace(spark, scratch_dir + "/ws")
    first = spark.createDataFrame([("arbitrum", W, ZERO, DAY, ts(2026, 2, 10), 1.0)], feeds.price_points(
        spark.createDataFrame([], "chain string, token_address string, raw_address string, status int, body string")
    ).schema)
    assert ws.replace_if_nonempty(first, "raw_token_prices")
    assert not ws.replace_if_nonempty(first.limit(0), "raw_token_prices")
    assert ws.read("raw_token_prices").count() == 1


def test_bad_price_responses_give_no_rows_and_are_reported(spark, scratch_dir):
    responses = [
        ("arbitrum", W, ZERO, 404, '{"error": "not found"}', ts(2026, 3, 1)),
        ("arbitrum", U, U, 200, '{"status": "ok"}', ts(2026, 3, 1)),
        ("arbitrum", "0x" + "cd" * 20, "0x" + "cd" * 20, 200, '{"prices": [[17700', ts(2026, 3, 1)),
    ]
    rows = [transfer("a", 0, "arbitrum", DAY, U, "1"), transfer("b", 0, "arbitrum", DAY, "0x" + "cd" * 20, "1"),
            transfer("c", 0, "arbitrum", DAY, ZERO, "1"), transfer("d", 0, "stable", DAY, U, "1")]
    folder = write_tables(spark, scratch_dir, **_base(bridge_transfers=rows, price_responses=responses,
                                                     chain_registry=[("arbitrum", 1, "plat", True), ("stable", 2, None, True)]))
    assert jobs.ingest_token_prices(spark, folder).count() == 0
    report = {(r.chain, r.raw_address): r.reason for r in jobs.price_skip_report(spark, folder).collect()}
    assert report[("stable", U)] == "no platform mapping"
    assert report[("arbitrum", U)] == "no price data returned"
    assert report[("arbitrum", ZERO)] == "no price data returned"
    assert len(report) == 4


def test_tick_dates_split_at_utc_midnight(spark, scratch_dir):
    body = price_body([(epoch_ms(2026, 2, 10, 23, 59, 59) + 999, 1.0), (epoch_ms(2026, 2, 11), 2.0)])
    folder = write_tables(spark, scratch_dir, **_base(price_responses=[("arbitrum", W, ZERO, 200, body, ts(2026, 3, 1))]))
    dates = sorted(r.price_date for r in jobs.ingest_token_prices(spark, folder).collect())
    assert dates == [dt.date(2026, 2, 10), dt.date(2026, 2, 11)]


def test_no_native_mapping_keeps_sentinel(spark, scratch_dir):
    folder = write_tables(
        spark, scratch_dir, **_base(bridge_transfers=[transfer("a", 0, "sophon", DAY, ZERO, "1")],
                                    native_tokens=[("sophon", None, "WSOPH", None)])
    )
    [row] = jobs.stage_transfers(spark, folder).collect()
    assert row.sending_asset_id == ZERO and row.is_native_token


def test_quarantine_splits_every_row_once(spark):
    from bridgeflow.config import job_workspace
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    quarantined = jobs.quarantine_invalid_transfers(spark, folder).count()
    ws = Workspace(spark, job_workspace(spark, folder, "quarantine_invalid_transfers"))
    valid = ws.read("validated_transfers").where("is_valid AND reason IS NULL").count()
    raw = spark.read.parquet(f"{folder}/bridge_transfers.parquet").count()
    assert quarantined > 0 and valid + quarantined == raw


def test_failed_feed_keeps_previous_sentiment_and_upsert_is_idempotent(spark, scratch_dir):
    from tests.builders import epoch_s, sentiment_body

    pulls = [
        (ts(2026, 2, 10, 8), 200, sentiment_body([(epoch_s(2026, 2, 10), "40", "Fear"), (epoch_s(2026, 2, 9), "45", "Fear")])),
        (ts(2026, 2, 11, 8), 200, sentiment_body([(epoch_s(2026, 2, 10), "41", "Fear")])),
        (ts(2026, 2, 12, 8), 500, "internal error"),
        (ts(2026, 2, 12, 9), 200, '{"data": [{"value": "50"'),
    ]
    folder = write_tables(spark, scratch_dir, **_base(sentiment_responses=pulls))
    first = sorted(tuple(r) for r in jobs.ingest_fear_greed(spark, folder).collect())
    again = sorted(tuple(r) for r in jobs.ingest_fear_greed(spark, folder).collect())
    assert first == again
    assert [(r[0], r[1]) for r in first] == [(dt.date(2026, 2, 9), 45), (dt.date(2026, 2, 10), 41)]

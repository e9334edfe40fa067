"""Marts kept current and values that follow late feeds equal a full rebuild."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from bridgeflow.config import job_workspace
from bridgeflow.operators.cleansing import latest_delivery
from bridgeflow.operators.staging import stage_transfers
from bridgeflow.operators.valuation import enrich_transfers
from bridgeflow.plans import incremental, jobs
from bridgeflow.plans.models import TransferModels
from bridgeflow.sources.tables import Scratch, Workspace
from tests.builders import ZERO, epoch_ms, price_body, transfer, ts, write_tables
from tests.compare import compare
from tests.conftest import data_dir

TOKEN = "0x" + "a" * 40
D1, D2, D3 = dt.date(2026, 2, 2), dt.date(2026, 2, 3), dt.date(2026, 2, 10)


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_marts_after_all_weeks_equal_a_full_rebuild(spark):
    folder = data_dir("sf0.001")
    report = rows(jobs.incremental_mart_refresh(spark, folder))
    ws = Workspace(spark, job_workspace(spark, folder, "incremental_mart_refresh"))
    m = TransferModels(spark, folder)
    events = latest_delivery(m.src.transfers, incremental.MART_DELIVERY_ORDER)
    fact = enrich_transfers(stage_transfers(events, m.native_tokens), m.daily_close_prices(), m.fx_calendar(), m.stg_fear_greed,
                            rate_date_col="observed_date", rate_day_col="day")
    stored = ws.read(incremental.FACT)
    assert compare(rows(stored, *fact.columns), rows(fact)) is None
    for name, build in jobs.MART_BUILDERS.items():
        mart = build(fact)
        assert compare(rows(ws.read(name), *mart.columns), rows(mart)) is None
    # The last state of each day is what the fact holds; a repeated run changes nothing.
    last = {}
    for _, day, _, after, *_ in sorted(report, key=lambda r: r[0]):
        last[day] = after
    assert {d: n for d, n in last.items() if n} == dict(rows(stored.groupBy("block_date").count()))
    tables = ws._tables()
    assert compare(rows(jobs.incremental_mart_refresh(spark, folder)), report) is None
    assert ws._tables() == tables


def test_a_replaced_event_moves_between_days(spark, scratch_dir):
    """The second week brings event a again with another date, and repeats b unchanged."""
    week1, week2 = ts(2026, 2, 4), ts(2026, 2, 11)
    events = [transfer("a", 0, "arbitrum", D1, TOKEN, "1" + "0" * 18, ingested=week1), transfer("b", 0, "arbitrum", D1, TOKEN, "1", ingested=week1)]
    events += [transfer("a", 0, "arbitrum", D2, TOKEN, "3" + "0" * 18, ingested=week2), events[1]]
    prices = [("arbitrum", TOKEN, TOKEN, 200, price_body([(epoch_ms(2026, 2, 2), 2.0), (epoch_ms(2026, 2, 3), 5.0)]), week2)]
    folder = write_tables(spark, scratch_dir, bridge_transfers=events, price_responses=prices)
    got = {(r.run_week, r.block_date): r for r in jobs.incremental_mart_refresh(spark, folder).collect()}
    assert set(got) == {(dt.date(2026, 2, 2), D1), (dt.date(2026, 2, 9), D1), (dt.date(2026, 2, 9), D2)}
    moved, into = got[dt.date(2026, 2, 9), D1], got[dt.date(2026, 2, 9), D2]
    assert (moved.events_before, moved.events_after, into.events_before, into.events_after) == (2, 1, 0, 1)
    assert moved.volume_usd_before == pytest.approx(2.0) and moved.volume_usd_after == pytest.approx(2e-18)
    assert into.volume_usd_before is None and into.volume_usd_after == pytest.approx(15.0)


def test_late_prices_and_rates_rewrite_the_days_they_change(spark, scratch_dir):
    amount = "1" + "0" * 18
    events = [transfer(h, 0, "arbitrum", day, TOKEN, amount) for h, day in zip("abcc", (D1, D2, D2, D2))]
    point = lambda day, price: [(epoch_ms(2026, 2, day, 1), price)]
    update = lambda at, points, status=200: ("arbitrum", TOKEN.upper().replace("X", "x"), TOKEN, status, price_body(points), ts(2026, 2, at, 6))
    updates = [update(3, point(2, 2.0)), update(4, point(2, 2.0)), update(4, point(3, 4.0)), update(5, [], 500), update(6, point(2, 3.0))]
    updates.append(("arbitrum", TOKEN, TOKEN, 200, "{broken", ts(2026, 2, 7, 6)))
    releases = [(ts(2026, 2, 2, 15), "2026-02-02", "1.25", "A"), (ts(2026, 2, 8, 15), "2026-02-03", "2.0", "A"), (ts(2026, 2, 8, 15), "2026-02-04", "NaN", "A")]
    folder = write_tables(spark, scratch_dir, bridge_transfers=events, price_updates=updates, fx_releases=releases)
    got = {(r.run_date.day, r.block_date.day): tuple(r)[2:] for r in jobs.revalue_late_feeds(spark, folder).collect()}
    # Per run and date: repriced and rerated transfers, volumes in USD and EUR before and after.
    assert got == {
        (2, 2): (0, 1, None, None, None, None),
        (3, 2): (1, 0, None, 2.0, None, pytest.approx(1.6)),
        (3, 3): (0, 3, None, None, None, None),
        (4, 3): (3, 0, None, 12.0, None, pytest.approx(9.6)),
        (6, 2): (1, 0, 2.0, 3.0, pytest.approx(1.6), pytest.approx(2.4)),
        (8, 3): (0, 3, 12.0, 12.0, pytest.approx(9.6), 6.0),
    }
    ws = Workspace(spark, job_workspace(spark, folder, "revalue_late_feeds"))
    tables = ws._tables()
    assert jobs.revalue_late_feeds(spark, folder).count() == 6 and ws._tables() == tables


def test_transfers_are_valued_without_another_copy_of_them(spark, scratch_dir, monkeypatch):
    store, stored = Scratch.store, []
    monkeypatch.setattr(Scratch, "store", lambda self, df, name: stored.append(df.columns) or store(self, df, name))
    update = ("arbitrum", TOKEN, TOKEN, 200, price_body([(epoch_ms(2026, 2, 2, 1), 2.0)]), ts(2026, 2, 3, 6))
    event = transfer("a", 0, "arbitrum", D1, TOKEN, "1" + "0" * 18)
    folder = write_tables(spark, scratch_dir, bridge_transfers=[event], price_updates=[update], fx_releases=[])
    assert [r.volume_usd_after for r in jobs.revalue_late_feeds(spark, folder).collect()] == [2.0]
    assert stored and not any("tx_hash" in columns for columns in stored)


def test_token_values_off_by_orders_of_magnitude(spark):
    """Made-up values: an ordinary token, one with wrong decimals, and one with a single corrupt amount."""
    from bridgeflow.operators.marts import token_value_audit

    fact = [("arbitrum", "plain", 18, float(v)) for v in range(1, 40)] + [("arbitrum", None, 18, None)]
    fact += [("bob", "shifted", 18, v * 1e12) for v in (1.0, -2.0)] + [(None, "corrupt", 6, v) for v in (1.0, 3.0, 4.0, 1e30)]
    df = spark.createDataFrame(fact, "source_chain string, sending_asset_id string, decimals int, volume_usd double")
    got = {r.sending_asset_id: tuple(r)[2:] for r in token_value_audit(df).collect()}
    assert got == {
        "plain": (18, 39, 20.0, False, 0, 0.0, 780.0),
        "shifted": (18, 2, 1.5e12, True, 0, 0.0, 3e12),
        "corrupt": (6, 4, 3.5, False, 1, 1e30, 8.0),
    }
    assert token_value_audit(df.limit(0)).collect() == []


def test_retention_by_first_integrator(spark):
    from bridgeflow.operators.marts import sender_retention_by_integrator

    sent = lambda who, day, by, index=0: (who, ts(2026, 2, day), index, by)
    staged = [sent("0xA", 2, "one"), sent("0xa", 9, "two"), sent("0xa", 9, "two"), sent("0xb", 8, "one"), sent("0xb", 23, None)]
    staged += [sent("0xc", 3, None, 1), sent("0xc", 3, "", 1), sent("0xd", 4, None), sent(None, 4, "one")]
    df = spark.createDataFrame(staged, "tx_from string, block_time timestamp, log_index long, integrator string")
    got = {tuple(r) for r in sender_retention_by_integrator(df).collect()}
    monday = dt.date(2026, 2, 2)
    assert got == {
        ("one", monday, 0, 2, 2, 1.0), ("one", monday, 1, 2, 1, 0.5), ("one", monday, 3, 2, 1, 0.5),
        ("", monday, 0, 1, 1, 1.0), (None, monday, 0, 1, 1, 1.0),
    }


def test_csv_text_loads_unchanged(spark, scratch_dir):
    """Deliberately awkward text: blanks, quotes, backslashes, line breaks and an empty field."""
    from bridgeflow.plans.csv_load import load_transfers_csv
    from bridgeflow.sources.csv_export import write_csv
    from bridgeflow.sources.schemas import RAW_TRANSFERS

    texts = ["  a ", 'say "hi", \\ "', "two\nlines", "cr\r\nlf", "\r", "\\", '"', "é中", ",", json.dumps({"a": "x" * 5000}), None]
    base = transfer("a", 0, "arbitrum", D1, ZERO, "1")
    events = [(t, i, t, t, *base[4:10], t, ts(2026, 2, 2, 3, 4, 5, 678901)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(events + events[:2] + [("", 99, *base[2:10], "", base[11])], RAW_TRANSFERS)
    ws = Workspace(spark, scratch_dir + "/ws")
    write_csv(df.select(*reversed(df.columns)), scratch_dir + "/csv")
    expected = sorted((tuple(None if v == "" else v for v in r) for r in df.collect()), key=str)
    for _ in range(2):
        assert sorted(rows(load_transfers_csv(ws, scratch_dir + "/csv")), key=str) == expected
    with pytest.raises(Exception):
        load_transfers_csv(ws, scratch_dir + "/absent")
    assert ws.read("raw_transfers").count() == len(expected) == ws.read("raw_transfers_by_chain").agg(F.sum("transfer_count")).first()[0]
    assert "evt_index" in {r.column_name for r in ws.read("raw_transfers_inferred_types").collect()}

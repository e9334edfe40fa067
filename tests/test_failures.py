"""Failing steps, late rows and malformed values: nothing stored is lost, nothing false is read."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bridgeflow.functions.payload import is_json_object, to_double
from bridgeflow.plans import incremental, jobs
from bridgeflow.sources.feeds import price_points
from bridgeflow.sources.tables import Workspace
from tests.builders import ZERO, transfer
from tests.conftest import data_dir


def test_a_failed_write_keeps_the_old_table(spark, scratch_dir):
    ws = Workspace(spark, scratch_dir)
    ws.replace(spark.range(5), "t")
    failing = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).cast("long").alias("id"))
    for write in (ws.replace, ws.replace_if_nonempty):
        with pytest.raises(Exception, match="broken"):
            write(failing, "t")
        assert ws.read("t").count() == 5


def test_rows_added_to_a_committed_day_are_loaded(spark, scratch_dir):
    from tests.builders import write_tables

    day = dt.date(2026, 2, 10)
    first, second = (transfer(h, 0, "arbitrum", day, ZERO, "1") for h in "ab")
    for number, rows in enumerate(([first], [first, second])):
        folder = write_tables(spark, f"{scratch_dir}/{number}", bridge_transfers=rows)
        source = jobs.TransferModels(spark, folder)
        loaded = incremental.resumable_load(Workspace(spark, f"{scratch_dir}/load"), source.raw_transfers)
        assert loaded.count() == len(rows)
        merged = incremental.upsert_all_batches(Workspace(spark, f"{scratch_dir}/upsert"), source.raw_transfers, source.native_tokens)
        assert merged.count() == len(rows)


def test_only_numbers_are_read_as_numbers(spark):
    texts = ["1", "-2.5", " 3 ", "1e3", ".5", "NaN", "Infinity", "1d", "1.08f", "", "n/a", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(to_double(F.col("t"))).collect()] == [1.0, -2.5, 3.0, 1000.0, 0.5] + [None] * 7


def test_single_quoted_text_is_no_payload(spark):
    df = spark.createDataFrame([('{"a": 1}',), ("{'a': 1}",), ("{",), (None,)], "bridgeData string")
    assert [r[0] for r in df.select(is_json_object()).collect()] == [True, False, False, False]


def test_one_bad_price_leaves_the_others(spark):
    body = '{"prices": [[1770681600000, 1.5], [1770681600000, "n/a"], [1770681600000, null], [1770681600000, 0]]}'
    columns = "chain string, token_address string, raw_address string, status int, body string"
    points = price_points(spark.createDataFrame([("arbitrum", "0x1", "0x1", 200, body)], columns)).collect()
    assert [p.price_usd for p in points] == [1.5, None, None, 0.0]
    assert {p.price_date for p in points} == {dt.date(2026, 2, 10)}


def test_marts_count_every_transfer_once(spark):
    folder = data_dir("sf0.001")
    rows = spark.read.parquet(f"{folder}/bridge_transfers.parquet").count()
    for job in (jobs.daily_volume_by_chain_advertised, jobs.daily_volume_by_integrator_advertised, jobs.daily_volume_by_bridge_advertised):
        assert job(spark, folder).agg(F.sum("transfer_count")).first()[0] == rows

"""Stored tables stay whole, whichever step of a write fails."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bridgeflow.plans import incremental
from bridgeflow.plans.models import TransferModels
from bridgeflow.sources.tables import Workspace
from tests.builders import ZERO, transfer, write_tables

D1, D2 = dt.date(2026, 2, 10), dt.date(2026, 2, 11)


def days(spark, *rows):
    return spark.createDataFrame(list(rows), "n int, day date")


def content(ws, name):
    return sorted(map(tuple, ws.read(name).collect()), key=str)


def failing(df):
    """The same rows, of which the last one cannot be computed."""
    return df.withColumn("n", F.when(F.col("n") == 9, F.raise_error(F.lit("broken")).cast("int")).otherwise(F.col("n")))


WRITES = {
    "whole table": lambda ws, df: ws.replace(df, "t", partition_by="day"),
    "if not empty": lambda ws, df: ws.replace_if_nonempty(df, "t"),
    "single day": lambda ws, df: ws.replace_partitions(df, "t", "day", [D1]),
    "added rows": lambda ws, df: ws.append(df, "t", partition_by="day"),
}


@pytest.mark.parametrize("write", WRITES.values(), ids=WRITES)
@pytest.mark.parametrize("step", ["rows", "list"])
def test_a_failed_step_leaves_the_old_rows(spark, scratch_dir, monkeypatch, write, step):
    ws = Workspace(spark, scratch_dir)
    ws.replace(days(spark, (1, D1), (2, D2)), "t", partition_by="day")
    fresh = days(spark, (3, D1), (9, D1))
    if step == "list":
        monkeypatch.setattr(ws, "_publish", lambda *_: (_ for _ in ()).throw(RuntimeError("broken")))
    with pytest.raises(Exception, match="broken"):
        write(ws, failing(fresh) if step == "rows" else fresh)
    monkeypatch.undo()
    again = Workspace(spark, scratch_dir)
    assert content(again, "t") == [(1, D1), (2, D2)]
    write(again, fresh)
    assert (3, D1) in content(again, "t")


def test_single_partitions_and_empty_tables(spark, scratch_dir):
    ws = Workspace(spark, scratch_dir)
    ws.replace(days(spark, (1, D1), (2, D2), (3, None)), "t", partition_by="day")
    begun = ws.read("t")
    ws.replace_partitions(days(spark, (4, D1), (5, D2)), "t", "day", [D1, None])
    assert content(ws, "t") == [(2, D2), (4, D1)]
    assert begun.count() == 3  # a read that has begun keeps its rows
    ws.replace_partitions(days(spark), "t", "day", [D1, D2])
    assert content(ws, "t") == [] and ws.read("t").columns == ["n", "day"]
    assert len(ws.unused_folders()) == 3 and ws.exists("t") and not ws.exists("other")


def test_tables_written_together_appear_together(spark, scratch_dir):
    ws, reader = Workspace(spark, scratch_dir), Workspace(spark, scratch_dir)
    with ws.together():
        ws.replace(days(spark, (1, D1)), "a")
        assert ws.exists("a") and not reader.exists("a")
        ws.append(days(spark, (2, D1)), "b")
    assert reader.exists("a") and reader.exists("b")
    with pytest.raises(Exception, match="broken"), ws.together():
        ws.replace(days(spark, (5, D1)), "a")
        ws.replace(failing(days(spark, (9, D1))), "b")
    assert content(reader, "a") == content(ws, "a") == [(1, D1)]


def test_a_second_writer_is_noticed(spark, scratch_dir):
    ws, other = Workspace(spark, scratch_dir), Workspace(spark, scratch_dir)
    with pytest.raises(RuntimeError, match="another writer"), ws.together():
        ws.replace(days(spark, (1, D1)), "t")
        other.replace(days(spark, (2, D1)), "t")
    assert content(ws, "t") == [(2, D1)]


def test_a_failed_reload_keeps_the_committed_day(spark, scratch_dir):
    first, second = (transfer(h, 0, "arbitrum", D1, ZERO, "1") for h in "ab")
    ws = Workspace(spark, scratch_dir + "/load")
    load = lambda folder, change=lambda df: df: incremental.resumable_load(ws, change(TransferModels(spark, folder).src.transfers))
    load(write_tables(spark, scratch_dir + "/1", bridge_transfers=[first]))
    more = write_tables(spark, scratch_dir + "/2", bridge_transfers=[first, second])
    broken = lambda df: df.withColumn("chain", F.when(F.col("evt_tx_hash") == "b", F.raise_error(F.lit("broken"))).otherwise(F.col("chain")))
    with pytest.raises(Exception, match="broken"):
        load(more, broken)
    assert ws.read("raw_transfers_loaded").count() == 1
    assert load(more).count() == 2


def test_an_empty_export_gives_empty_tables(spark, scratch_dir):
    m = TransferModels(spark, write_tables(spark, scratch_dir + "/src"))
    assert incremental.resumable_load(Workspace(spark, scratch_dir + "/a"), m.src.transfers).collect() == []
    assert incremental.upsert_all_batches(Workspace(spark, scratch_dir + "/b"), m.src.transfers, m.native_tokens).collect() == []

"""Laws of the incremental jobs: partition refresh, keyed upsert, resumable load."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from bridgeflow.operators.cleansing import latest_delivery
from bridgeflow.operators.staging import stage_transfers
from bridgeflow.plans import incremental as inc
from bridgeflow.plans.models import FACT_TABLE, TransferModels, store_fact
from bridgeflow.sources.schemas import FACT
from bridgeflow.sources.tables import Workspace
from tests.builders import ZERO, transfer, ts, write_tables
from tests.conftest import data_dir
from tests.compare import compare

D1, D2, D3 = dt.date(2026, 2, 10), dt.date(2026, 2, 11), dt.date(2026, 2, 12)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                with open(os.path.join(root, n), "rb") as fh:
                    out[os.path.join(root, n)] = fh.read()
    return out


def test_refresh_partitions_laws(spark, scratch_dir):
    m = TransferModels(spark, data_dir("sf0.001"))
    ws = Workspace(spark, scratch_dir)
    store_fact(ws, m.fact)
    other_days = lambda: {f for f in ws.read(FACT_TABLE).inputFiles() if "block_date=2026-02-10" not in f}
    untouched, files = other_days(), _files(ws.path(FACT_TABLE))
    inc.refresh_partitions(ws, FACT_TABLE, m.fact, [D1])
    inc.refresh_partitions(ws, FACT_TABLE, m.fact, [D1])
    assert other_days() == untouched and files.items() <= _files(ws.path(FACT_TABLE)).items()
    stored = ws.read(FACT_TABLE, FACT)
    assert compare(_rows(stored), _rows(m.fact)) is None


def test_refresh_clears_a_day_left_empty(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir + "/src", bridge_transfers=[
        transfer("a", 0, "arbitrum", D1, ZERO, "1"), transfer("b", 0, "arbitrum", D2, ZERO, "1")])
    m = TransferModels(spark, folder)
    ws = Workspace(spark, scratch_dir + "/ws")
    store_fact(ws, m.fact)
    write_tables(spark, scratch_dir + "/src", bridge_transfers=[transfer("a", 0, "arbitrum", D1, ZERO, "1")])
    inc.refresh_partitions(ws, FACT_TABLE, TransferModels(spark, folder).fact, [D2])
    assert sorted(r.tx_hash for r in ws.read(FACT_TABLE, FACT).collect()) == ["a"]


def _raw(rows):
    return rows


def test_upsert_replay_and_batch_boundaries(spark, scratch_dir):
    rows = [
        transfer("a", 0, "arbitrum", D1, ZERO, "1", ingested=ts(2026, 2, 10, 1), block=1),
        transfer("a", 0, "arbitrum", D1, ZERO, "2", ingested=ts(2026, 2, 12, 1), block=2),
        transfer("b", 0, "gnosis", D2, ZERO, "3", ingested=ts(2026, 2, 11, 1)),
        transfer("b", 0, "gnosis", D2, ZERO, "3", ingested=ts(2026, 2, 11, 1)),
        transfer("c", 1, "bob", D3, ZERO, "4", ingested=ts(2026, 2, 12, 5), block=7),
        transfer("c", 1, "bob", D3, ZERO, "5", ingested=ts(2026, 2, 12, 5), block=9),
    ]
    folder = write_tables(spark, scratch_dir + "/src", bridge_transfers=rows)
    m = TransferModels(spark, folder)
    ws = Workspace(spark, scratch_dir + "/ws")
    first = _rows(inc.upsert_all_batches(ws, m.raw_transfers, m.native_tokens, days_per_merge=1))
    expected = stage_transfers(latest_delivery(m.raw_transfers), m.native_tokens, keep=("ingested_at",)).select(
        *inc.UPSERT_COLUMNS)
    assert compare(first, _rows(expected)) is None
    assert {r[0]: r[6] for r in first} == {"a": 2.0, "b": 3.0, "c": 5.0}
    # Replaying a batch already merged changes nothing, not even a file.
    before = _files(ws.path("raw_transfers_latest"))
    assert inc.merge_events(ws, "raw_transfers_latest", m.raw_transfers.where(F.col("evt_tx_hash") == "a")) == []
    assert _files(ws.path("raw_transfers_latest")) == before
    again = _rows(inc.upsert_all_batches(ws, m.raw_transfers, m.native_tokens))
    assert compare(again, first) is None
    # One batch holding everything gives the same table.
    ws2 = Workspace(spark, scratch_dir + "/ws2")
    inc.merge_events(ws2, "raw_transfers_latest", m.raw_transfers)
    whole = stage_transfers(ws2.read("raw_transfers_latest"), m.native_tokens, keep=("ingested_at",))
    assert compare(_rows(whole.select(*inc.UPSERT_COLUMNS)), first) is None


def test_resumable_load_after_stops(spark, scratch_dir):
    rows = [transfer(f"t{i}", 0, "arbitrum", D1, ZERO, str(i), ingested=ts(2026, 2, 10 + i % 4, 3)) for i in range(12)]
    rows.append(rows[0])
    folder = write_tables(spark, scratch_dir + "/src", bridge_transfers=rows)
    raw = TransferModels(spark, folder).raw_transfers
    ws = Workspace(spark, scratch_dir + "/ws")
    partial = inc.resumable_load(ws, raw, stop_after=1)
    assert 0 < partial.count() < len(rows)
    inc.resumable_load(ws, raw, stop_after=2)
    done = inc.resumable_load(ws, raw)
    assert compare(_rows(done), _rows(raw.select(*inc.RESUME_COLUMNS))) is None
    assert compare(_rows(inc.resumable_load(ws, raw)), _rows(done)) is None

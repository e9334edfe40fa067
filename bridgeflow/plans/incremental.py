"""Incremental maintenance: late data, partition refresh, keyed upserts, resumable loads, marts kept current.

All state lives in tables of a workspace. What a run changes, its progress
included, is published at once, so a run that stops half-way leaves no trace and
a repeated run changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow.functions.dates import utc_date_of, utc_instant, utc_midnight
from bridgeflow.operators.cleansing import DELIVERY_ORDER, EVENT_KEY, delivery
from bridgeflow.operators.staging import stage_transfers
from bridgeflow.sources.tables import Scratch, Workspace, small_table


def late_arrival_dates(raw: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Block dates before the cutoff's day that received rows at or after the cutoff."""
    cutoff_col = utc_instant(cutoff)
    cutoff_day = utc_date_of(cutoff_col)
    late = raw.where(
        (F.col("ingested_at") >= cutoff_col)
        & F.col("evt_block_date").isNotNull()
        & (F.col("evt_block_date") < cutoff_day)
    )
    return late.groupBy(F.col("evt_block_date").alias("block_date")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("ingested_at").alias("latest_arrival")
    )


def refresh_partitions(ws: Workspace, table: str, fresh: DataFrame, dates: Iterable[_dt.date], partition_col: str = "block_date") -> None:
    """Replace the listed date partitions of a stored table with the ``fresh`` rows of those dates."""
    ws.replace_partitions(fresh, table, partition_col, dates)


# Batches by arrival --------------------------------------------------------------

_PROGRESS = T.StructType(
    [
        T.StructField("batch_date", T.DateType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("rows", T.LongType()),
    ]
)


def arrival_batches(raw: DataFrame, period: str = "day") -> dict[_dt.date, int]:
    """First days of the UTC days or weeks in which rows arrived, oldest first, with their rows (one small aggregate)."""
    start = F.trunc(utc_date_of(F.col("ingested_at")), "week") if period == "week" else utc_date_of(F.col("ingested_at"))
    days = raw.groupBy(start.alias("d")).agg(F.count(F.lit(1)).alias("n")).orderBy("d")
    return {r["d"]: r["n"] for r in days.collect() if r["d"] is not None}


def arrived_in(raw: DataFrame, start: _dt.date, days: int = 1) -> DataFrame:
    """Rows that arrived within ``days`` UTC days; two instants, unlike a date made of each row's instant, reach the scan."""
    begin, end = (utc_midnight(F.lit(d)) for d in (start, start + _dt.timedelta(days=days)))
    return raw.where((F.col("ingested_at") >= begin) & (F.col("ingested_at") < end))


def committed_batches(ws: Workspace, progress_table: str) -> dict[_dt.date, int]:
    """Committed batches with the rows they had when last loaded; one with more rows by now is loaded again."""
    if not ws.exists(progress_table):
        return {}
    last = ws.read(progress_table, _PROGRESS).groupBy("batch_date").agg(F.max_by("rows", "committed_at").alias("rows"))
    return {r["batch_date"]: r["rows"] for r in last.collect()}


def record_batches(ws: Workspace, progress_table: str, rows_by_day: dict[_dt.date, int]) -> None:
    """Add finished batches, with the rows they had, to a progress table."""
    now = _dt.datetime.now(_dt.timezone.utc)
    ws.append(small_table(ws.spark, [(d, now, n) for d, n in rows_by_day.items()], _PROGRESS), progress_table)


# Keyed upsert ----------------------------------------------------------------------

UPSERT_COLUMNS = (
    "tx_hash",
    "log_index",
    "block_date",
    "block_number",
    "source_chain",
    "sending_asset_id",
    "amount_raw",
    "bridge_name",
    "integrator",
    "ingested_at",
)

EVENT_DATE = "evt_block_date"


def merge_events(ws: Workspace, table: str, arrivals: DataFrame, order: Sequence[str] = DELIVERY_ORDER) -> list[_dt.date | None]:
    """Merge raw rows into a table of one row per event, the largest by ``order``; return the block dates that changed.

    The table is partitioned by block date. Only partitions are rewritten that hold
    an added or replaced event, or held the row that was replaced. Few events come again,
    so their keys are found first, and stored rows stay where they are.
    """
    scratch = Scratch(ws.spark, "merge")
    arriving = arrivals.withColumn("stored", F.lit(False))
    if ws.exists(table):
        again = ws.read(table).select(*EVENT_KEY).join(arrivals.select(*EVENT_KEY), list(EVENT_KEY), "left_semi")
        again = scratch.store(again, "again")
        arriving = arriving.unionByName(ws.read(table).withColumn("stored", F.lit(True)).join(again, list(EVENT_KEY), "left_semi"))
    # Of equal rows the stored one is the largest, so an event that comes again has not changed.
    row = delivery(arriving.drop("stored"), order)
    merged = arriving.groupBy(*EVENT_KEY).agg(
        F.max(F.struct(row.alias("row"), "stored")).alias("latest"), F.max(F.when(F.col("stored"), F.struct(EVENT_DATE))).alias("before")
    )
    changed = scratch.store(merged.where("NOT latest.stored").select(*EVENT_KEY, "latest.row.*", "before"), "changed")
    dates = changed.select(EVENT_DATE).union(changed.where("before IS NOT NULL").select(f"before.{EVENT_DATE}")).distinct()
    touched = [r[0] for r in dates.collect()]
    if touched:
        rows = changed.select(*arrivals.columns).hint("rebalance", EVENT_DATE)
        if ws.exists(table):
            replaced = scratch.store(changed.where("before IS NOT NULL").select(*EVENT_KEY), "replaced")
            rows = rows.unionByName(ws.read(table, partitions=touched).join(replaced, list(EVENT_KEY), "left_anti"))
        ws.replace_partitions(rows, table, EVENT_DATE, touched)
    scratch.drop("changed")
    return touched


def upsert_all_batches(
    ws: Workspace,
    raw: DataFrame,
    native_tokens: DataFrame,
    table: str = "raw_transfers_latest",
    progress_table: str = "upsert_progress",
    days_per_merge: int | None = None,
) -> DataFrame:
    """Merge every arrival day that has new rows, oldest first; return the staged table.

    Batch boundaries do not change an upsert's result, so the pending days are
    merged ``days_per_merge`` at a time (all at once by default, as a catch-up
    run does). Each merge is published with the days that it covers.
    """
    done = committed_batches(ws, progress_table)
    arrived = arrival_batches(raw)
    pending = [d for d, rows in arrived.items() if done.get(d) != rows]
    step = days_per_merge or max(len(pending), 1)
    for i in range(0, len(pending), step):
        group = pending[i : i + step]
        with ws.together():
            merge_events(ws, table, raw.where(utc_date_of(F.col("ingested_at")).isin(group)))
            record_batches(ws, progress_table, {d: arrived[d] for d in group})
    latest = ws.read(table) if ws.exists(table) else raw.limit(0)
    return stage_transfers(latest, native_tokens, keep=("ingested_at",)).select(*UPSERT_COLUMNS)


# Resumable load ---------------------------------------------------------------

RESUME_COLUMNS = (
    "evt_tx_hash",
    "evt_index",
    "chain",
    "evt_block_date",
    "evt_block_time",
    "evt_block_number",
    "bridgeData",
    "ingested_at",
)


def resumable_load(
    ws: Workspace,
    raw: DataFrame,
    table: str = "raw_transfers_loaded",
    progress_table: str = "load_progress",
    stop_after: int | None = None,
) -> DataFrame:
    """Load the export one arrival day at a time, publishing each day with its progress.

    A stopped run continues after the last published day, and no reader sees a
    part of one. A day that got more rows since is loaded anew. ``stop_after``
    stops after that many days, as an interrupted run would.
    """
    done = committed_batches(ws, progress_table)
    pending = {day: rows for day, rows in arrival_batches(raw).items() if done.get(day) != rows}
    for day, rows in list(pending.items())[:stop_after]:
        batch = arrived_in(raw, day).select(*RESUME_COLUMNS, F.lit(day).alias("arrival_date"))
        with ws.together():
            ws.replace_partitions(batch, table, "arrival_date", [day])
            record_batches(ws, progress_table, {day: rows})
    loaded = ws.read(table) if ws.exists(table) else raw.limit(0)
    return loaded.select(*RESUME_COLUMNS)


# Fact and marts kept current -------------------------------------------------------

#: Which delivery of an event the marts count.
MART_DELIVERY_ORDER = ("ingested_at", "evt_block_number", EVENT_DATE, "chain", "bridgeData")
EVENTS, FACT, REFRESHES, REFRESHED_WEEKS = "events", "fct_transfers", "refreshed_dates", "refreshed_weeks"
_FIGURES = ("events", "volume_usd", "volume_eur")


def refresh_marts_by_week(
    ws: Workspace,
    raw: DataFrame,
    value: Callable[[DataFrame], DataFrame],
    marts: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Bring fact and marts up to date, one run for each week in which rows arrived; report how each day moved.

    ``value`` turns raw events into rows of the fact, and each of ``marts`` rolls the
    fact up by ``block_date``. A run rebuilds the dates on which it added or replaced an
    event, and the date that a replaced event had before. A week with more rows than
    when it was last run is run again.

    One row per run and rebuilt date: the week's Monday, the date (null for events
    without one) and, before and after the run, the events and the sums of their volumes.
    """
    done = committed_batches(ws, REFRESHED_WEEKS)
    for week, rows in arrival_batches(raw, "week").items():
        if done.get(week) != rows:
            with ws.together():
                _refresh_marts(ws, arrived_in(raw, week, days=7), week, value, marts)
                record_batches(ws, REFRESHED_WEEKS, {week: rows})
    names = [f"{figure}_{when}" for figure in _FIGURES for when in ("before", "after")]
    if not ws.exists(REFRESHES):
        columns = [f"{name} {'bigint' if name.startswith('events') else 'double'}" for name in names]
        return ws.spark.createDataFrame([], ", ".join(["run_week date", "block_date date", *columns]))
    # A week that was run again moved each day from before its first run to after its last.
    ends = [(F.min_by if name.endswith("before") else F.max_by)(name, "finished_at").alias(name) for name in names]
    return ws.read(REFRESHES).groupBy("run_week", "block_date").agg(*ends)


def _refresh_marts(ws: Workspace, arrivals: DataFrame, week: _dt.date, value: Callable, marts: Mapping[str, Callable]) -> None:
    known = ws.exists(FACT)
    touched = merge_events(ws, EVENTS, arrivals, MART_DELIVERY_ORDER)
    if not touched:
        return
    before = ws.read(FACT, partitions=touched) if known else None
    fresh = value(ws.read(EVENTS, partitions=touched))
    ws.replace_partitions(fresh, FACT, "block_date", touched)  # the events lie by day already
    fact = ws.read(FACT, partitions=touched)
    for name, build in marts.items():
        ws.replace_partitions(build(fact), name, "block_date", touched)

    # Both states in one aggregate: a date may have rows in only one of them.
    states = fact.select("block_date", "volume_usd", "volume_eur", F.lit("after").alias("state"))
    if before is not None:
        states = states.unionByName(before.select(*states.columns[:-1], F.lit("before").alias("state")))
    figures = []
    for when in ("before", "after"):
        own = F.col("state") == when
        figures.append(F.count(F.when(own, F.lit(1))).alias(f"events_{when}"))
        figures += [F.sum(F.when(own, F.col(volume))).alias(f"{volume}_{when}") for volume in ("volume_usd", "volume_eur")]
    moved = states.groupBy("block_date").agg(*figures)
    now = _dt.datetime.now(_dt.timezone.utc)
    ws.append(moved.select(F.lit(week).alias("run_week"), F.lit(now).alias("finished_at"), *moved.columns), REFRESHES)

"""Stored transfer values that follow late and revised prices and EUR rates.

Each run takes what the feeds delivered on one UTC day. A new closing price changes the
values of its own day; a new rate changes every day from its own to the next observed
one. The days that may differ are valued anew, and those that do are rewritten.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow.functions.dates import utc_date_of, utc_midnight
from bridgeflow.operators.staging import attach_decimals
from bridgeflow.operators.valuation import with_volumes
from bridgeflow.plans.incremental import committed_batches, record_batches
from bridgeflow.sources.feeds import fx_rates, price_points
from bridgeflow.sources.tables import Scratch, Workspace, small_table

VALUES, CLOSES, RATES, REVALUED, RUNS = "transfer_values", "closing_prices", "daily_rates", "revalued_dates", "revaluation_runs"
#: Up to so many closing prices of the days in a run, every task gets all; with more, the transfers are shuffled to them.
SENT_PRICES = 500_000
_TRANSFER = ("tx_hash", "log_index", "block_date", "source_chain", "sending_asset_id", "amount_raw")
_CLOSE_KEY = ("chain", "token_address", "price_date")
_REPORT = T.StructType([T.StructField(name, T.DateType()) for name in ("run_date", "block_date")])
for _name in ("repriced_transfers", "rerated_transfers"):
    _REPORT.add(_name, T.LongType())
for _name in ("volume_usd_before", "volume_usd_after", "volume_eur_before", "volume_eur_after"):
    _REPORT.add(_name, T.DoubleType())


def revalue_by_day(ws: Workspace, staged: DataFrame, token_decimals: DataFrame, price_updates: DataFrame, fx_releases: DataFrame) -> DataFrame:
    """Run every day on which a feed delivered something, oldest first, and report the dates whose values changed.

    A run values the transfers up to its own day from all that has arrived: the last tick of
    a token's day, in its latest delivery; the latest rate on or before a day, in its latest
    release. Failed and unparsable responses add nothing. Each run is published whole, and a
    finished one is not repeated unless its day has more rows by now. ``staged`` is stored
    on the first call.

    One row per run and date on which a price or rate changed, from or to null included: the
    transfers repriced and rerated, and the sums of the volumes before and after.
    """
    if not ws.exists(VALUES):
        unvalued = [F.lit(None).cast(kind).alias(name) for name, kind in
                    (("price_usd", "double"), ("decimals", "int"), ("usd_to_eur", "double"), ("amount_adjusted", "double"),
                     ("volume_usd", "double"), ("volume_eur", "double"))]
        ws.replace(staged.select(*_TRANSFER, *unvalued).hint("rebalance", "block_date"), VALUES, partition_by="block_date")
    deliveries = price_updates.select(utc_date_of(F.col("fetched_at")).alias("day")).unionByName(
        fx_releases.select(utc_date_of(F.col("released_at")).alias("day"))
    )
    delivered = {r["day"]: r["count"] for r in deliveries.where("day IS NOT NULL").groupBy("day").count().orderBy("day").collect()}
    done = committed_batches(ws, RUNS)
    before = None
    for day, rows in delivered.items():
        if done.get(day) != rows:
            with ws.together():
                _revalue(ws, day, before, token_decimals, price_updates, fx_releases)
                record_batches(ws, RUNS, {day: rows})
        before = day
    return ws.read(REVALUED) if ws.exists(REVALUED) else ws.spark.createDataFrame([], _REPORT)


def _revalue(ws: Workspace, day: _dt.date, before: _dt.date | None, token_decimals: DataFrame, price_updates: DataFrame, fx_releases: DataFrame) -> None:
    delivered = price_updates.where((F.col("fetched_at") >= _start(day)) & (F.col("fetched_at") < _start(day, 1)))
    closes = _closing(price_points(delivered, keep=("fetched_at",)))
    repriced = set(_dates(ws.append(closes, CLOSES, partition_by="price_date")))
    in_scope = {d for d in _dates(ws.partitions(VALUES)) if d <= day}
    if not in_scope:
        return
    # The calendar that the last run used stays beside the new one, to tell which days changed.
    rates = _rates_until(fx_releases, _start(day, 1), min(in_scope), max(in_scope))
    if ws.exists(RATES):
        earlier = ws.read(RATES).select("day", F.col("usd_to_eur").alias("earlier"))
        rates = rates.join(earlier, "day", "left")
    else:
        rates = rates.withColumn("earlier", F.lit(None).cast("double"))
    rates = ws.replace(rates.select("day", "usd_to_eur", "earlier").coalesce(1), RATES)
    rerated = {r["day"] for r in rates.where("NOT usd_to_eur <=> earlier").collect()}
    # Transfers of the days since the last run are valued for the first time.
    first = {d for d in in_scope if before is None or d > before}
    _rewrite(ws, day, in_scope & (repriced | rerated | first), rates, token_decimals)


def _dates(partitions: list[str | None]) -> list[_dt.date]:
    return [_dt.date.fromisoformat(value) for value in partitions if value is not None]


def _rewrite(ws: Workspace, day: _dt.date, dates: set[_dt.date], rates: DataFrame, token_decimals: DataFrame) -> None:
    """Value the transfers of ``dates`` anew; store and report the dates on which a price or rate changed."""
    if not dates:
        return
    stored = ws.read(VALUES, partitions=dates)
    # Each delivery of a day's closing price is a row; the latest counts.
    closes = ws.read(CLOSES, partitions=dates).groupBy(*_CLOSE_KEY).agg(F.max("close").alias("close"))
    scratch = Scratch(ws.spark, "revalue")
    # Counted first: unless they are very many, prices go to all tasks, and no transfer is shuffled or stored on the way.
    prices = scratch.store(attach_decimals(closes.select(*_CLOSE_KEY, "close.price_usd"), token_decimals), "prices")
    revalued = _valued(stored, F.broadcast(prices) if prices.count() <= SENT_PRICES else prices, rates)
    changed = lambda name: F.count(F.when(~F.col(name).eqNullSafe(F.col(f"old_{name}")), F.lit(1)))
    sums = [F.sum(f"{side}{volume}").alias(f"{volume}_{when}") for volume in ("volume_usd", "volume_eur") for side, when in (("old_", "before"), ("", "after"))]
    report = revalued.groupBy("block_date").agg(changed("price_usd").alias("repriced_transfers"), changed("usd_to_eur").alias("rerated_transfers"), *sums)
    moved = report.where("repriced_transfers + rerated_transfers > 0").collect()
    if moved:
        changed_dates = [r["block_date"] for r in moved]
        ws.replace_partitions(revalued.select(*stored.columns), VALUES, "block_date", changed_dates)
        ws.append(small_table(ws.spark, [(day, *r) for r in moved], _REPORT), REVALUED)
    scratch.drop("prices")


def _start(day: _dt.date, later: int = 0) -> Column:
    return utc_midnight(F.lit(day + _dt.timedelta(days=later)))


def _closing(points: DataFrame) -> DataFrame:
    """Last tick per chain, token and day, in its latest delivery, then at the higher price."""
    valid = points.where(F.col("price_usd") > 0).withColumn("token_address", F.lower("token_address"))
    return valid.groupBy(*_CLOSE_KEY).agg(F.max(F.struct("observed_at", "fetched_at", "price_usd")).alias("close"))


def _rates_until(fx_releases: DataFrame, end: Column, first: _dt.date, last: _dt.date) -> DataFrame:
    """The rate of each day from what was released before ``end``; the feed has about one row a day, which makes a short list."""
    released = fx_rates(fx_releases.where(F.col("released_at") < end), keep=("released_at",))
    usable = released.where((F.col("usd_to_eur") > 0) & (F.col("usd_to_eur") < float("inf")) & F.col("rate_date").isNotNull())
    listed = usable.agg(F.collect_list(F.struct("rate_date", "released_at", "usd_to_eur")).alias("rates"))
    days = listed.select("rates", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    known = F.filter("rates", lambda rate: rate["rate_date"] <= F.col("day"))
    return days.select("day", F.array_max(known)["usd_to_eur"].alias("usd_to_eur"))


def _valued(stored: DataFrame, prices: DataFrame, rates: DataFrame) -> DataFrame:
    """The stored transfers with new values, the old ones beside them."""
    old = [F.col(name).alias(f"old_{name}") for name in ("price_usd", "usd_to_eur", "volume_usd", "volume_eur")]
    rows = stored.select(*_TRANSFER, *old).join(rates.select(F.col("day").alias("block_date"), "usd_to_eur"), "block_date", "left")
    prices = prices.select(
        F.col("chain").alias("source_chain"), F.col("token_address").alias("sending_asset_id"), F.col("price_date").alias("block_date"), "price_usd", "decimals"
    )
    return with_volumes(rows.join(prices, ["source_chain", "sending_asset_id", "block_date"], "left"))

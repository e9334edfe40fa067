"""Valuation: join prices, EUR rates and sentiment onto staged transfers.

The fact keeps the transfers on the left of three left outer equi-joins, so
an unpriced transfer survives with NULL volumes (never zero).

Scale notes: the rate and sentiment tables have one row per calendar day and
are broadcast by Spark's size check. The price table grows with tokens x days;
its join is left to the planner (broadcast when small, sort-merge otherwise)
and AQE splits a hot (chain, token, day) partition on the transfer side. All
prices of a token's day are joined as one list and become rows last, so that a
transfer is moved once and not for each of its prices.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bridgeflow import constants as K
from bridgeflow.operators.staging import attach_decimals
from bridgeflow.sources.schemas import FACT_COLUMNS


def with_volumes(df: DataFrame) -> DataFrame:
    """Scaled amount, USD and EUR volumes; NULL whenever an input is NULL."""
    amount_adjusted = F.col("amount_raw") / F.pow(F.lit(10.0), F.col("decimals"))
    volume_usd = amount_adjusted * F.col("price_usd")
    return df.withColumns(
        {
            "amount_adjusted": amount_adjusted,
            "volume_usd": volume_usd,
            "volume_eur": volume_usd * F.col("usd_to_eur"),
        }
    )


def enrich_transfers(
    transfers: DataFrame,
    prices: DataFrame,
    rates: DataFrame,
    sentiment: DataFrame,
    rate_date_col: str = "rate_date",
    rate_day_col: str | None = None,
    by_day: bool = False,
) -> DataFrame:
    """The enriched transfer fact.

    ``prices`` has chain, token_address, price_date, price_usd, decimals;
    ``rates`` has the join day, usd_to_eur and the observed rate date;
    ``sentiment`` has fear_greed_date, score and label. Every match
    combination gives a row, so n prices for a key give n rows.

    ``by_day`` brings the transfers of a day together, to be written as few large
    files; AQE splits a hot day over several tasks and merges small ones.
    """
    p = prices.groupBy(
        F.col("chain").alias("_p_chain"),
        F.col("token_address").alias("_p_token"),
        F.col("price_date").alias("_p_date"),
    ).agg(F.collect_list(F.struct("price_usd", "decimals")).alias("_prices"))
    day_col = rate_day_col or rate_date_col
    r = rates.select(
        F.col(day_col).alias("_r_day"),
        "usd_to_eur",
        F.col(rate_date_col).alias("eur_rate_date"),
    )
    s = sentiment.select(
        F.col("fear_greed_date").alias("_s_date"), "fear_greed_score", "fear_greed_label"
    )
    joined = (
        transfers.join(
            p,
            (transfers["source_chain"] == p["_p_chain"])
            & (transfers["sending_asset_id"] == p["_p_token"])
            & (transfers["block_date"] == p["_p_date"]),
            "left",
        )
        .join(r, F.col("block_date") == r["_r_day"], "left")
        .join(s, F.col("block_date") == s["_s_date"], "left")
    )
    if by_day:
        joined = joined.hint("rebalance", "block_date")
    priced = joined.select("*", F.inline_outer("_prices"))
    return with_volumes(priced).select(*FACT_COLUMNS)


def daily_close_prices(
    price_points: DataFrame,
    token_decimals: DataFrame,
    default_decimals: int = K.DEFAULT_DECIMALS,
) -> DataFrame:
    """One price per chain, token and UTC day: the last valid tick.

    The latest ``observed_at`` wins, then the higher price. ``max_by`` keeps
    a fixed-size buffer per group, so the aggregation is partial on the map
    side and a hot token-day costs no more memory than a cold one.
    """
    valid = price_points.where(F.col("price_usd").isNotNull() & (F.col("price_usd") > 0))
    order = F.struct("observed_at", "price_usd")
    closes = valid.groupBy(
        "chain", F.lower("token_address").alias("token_address"), "price_date"
    ).agg(F.max_by(order, order).alias("_close"))
    closes = closes.select(
        "chain",
        "token_address",
        "price_date",
        F.col("_close.price_usd").alias("price_usd"),
        F.col("_close.observed_at").alias("observed_at"),
    )
    return attach_decimals(closes, token_decimals, default_decimals=default_decimals)


def fx_forward_fill(
    spark: SparkSession,
    rates: DataFrame,
    start: _dt.date | None,
    end: _dt.date | None,
) -> DataFrame:
    """Daily calendar carrying the latest rate observed on or before each day.

    The calendar runs from the earlier of ``start`` and the first rate date
    through ``end``. A date with several rates keeps the larger usd_to_eur.
    The unpartitioned window runs over the calendar (one row per day), never
    over transfers.
    """
    per_day = rates.where(F.col("rate_date").isNotNull()).groupBy("rate_date").agg(
        F.max_by(F.struct("usd_to_eur", "eur_usd_rate"), F.struct("usd_to_eur", "eur_usd_rate")).alias("_r")
    ).select("rate_date", "_r.usd_to_eur", "_r.eur_usd_rate")
    bounds = per_day.agg(F.min("rate_date").alias("_first"))
    first_start = F.least(F.lit(start), F.col("_first")) if start is not None else F.col("_first")
    end_lit = F.lit(end)
    calendar = bounds.select(
        F.explode(
            F.when(
                first_start.isNotNull() & end_lit.isNotNull() & (first_start <= end_lit),
                F.sequence(first_start, end_lit, F.expr("interval 1 day")),
            )
        ).alias("day")
    )
    joined = calendar.join(per_day, calendar["day"] == per_day["rate_date"], "left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "day",
        F.last("usd_to_eur", ignorenulls=True).over(w).alias("usd_to_eur"),
        F.last("eur_usd_rate", ignorenulls=True).over(w).alias("eur_usd_rate"),
        F.last("rate_date", ignorenulls=True).over(w).alias("observed_date"),
    )


def transfer_date_bounds(raw: DataFrame) -> tuple[_dt.date | None, _dt.date | None]:
    """Earliest and latest non-NULL block date (one small aggregate)."""
    row = raw.agg(F.min("evt_block_date").alias("lo"), F.max("evt_block_date").alias("hi")).first()
    return row["lo"], row["hi"]

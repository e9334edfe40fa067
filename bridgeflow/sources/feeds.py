"""Parsers for landed feed responses and lookup tables.

Responses are stored as rows (status, body) by the fetchers; parsing them is a
Spark job over those rows: filter on status, ``from_json`` into an array,
``explode`` one row per element. Bad answers add no rows and never fail the job.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow import constants as K
from bridgeflow.functions.dates import utc_date_from_epoch_ms, utc_date_from_epoch_seconds
from bridgeflow.functions.payload import to_double

# Elements are read as text, so that one bad element does not void its response.
PRICE_BODY_DDL = "prices array<array<string>>"
SENTIMENT_BODY_DDL = "data array<struct<value: string, value_classification: string, timestamp: string>>"


def _empty_to_null(df: DataFrame) -> DataFrame:
    """Empty text becomes NULL; every other value is kept as written."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.simpleString() == "string":
            c = F.when(c == "", F.lit(None).cast("string")).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def load_native_tokens(native_tokens: DataFrame) -> DataFrame:
    """Chain to wrapped-native-token lookup, keyed by chain_name."""
    return _empty_to_null(
        native_tokens.select("chain_name", "wrapped_native_token_address", "native_symbol", "notes")
    )


def load_token_decimals(token_decimals: DataFrame) -> DataFrame:
    """Token decimals lookup; addresses keep their case (matching ignores it)."""
    return _empty_to_null(
        token_decimals.select(
            "token_address", "symbol", F.col("decimals").cast("int").alias("decimals"), "notes"
        )
    )


def price_points(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per ``[epoch_ms, price]`` element of every usable price response.

    Usable means status 200 and a body that parses as JSON with a ``prices``
    array. Nothing is deduplicated: a response stored twice gives its points
    twice. A price that is null or no number stays NULL; zero is kept. ``keep``
    names columns of the response to carry along.
    """
    parsed = responses.where(F.col("status") == 200).select(
        "chain",
        "token_address",
        "raw_address",
        *keep,
        F.from_json("body", PRICE_BODY_DDL).getField("prices").alias("prices"),
    )
    points = parsed.select(
        "chain", "token_address", "raw_address", *keep, F.explode("prices").alias("point")
    )
    epoch_ms = to_double(F.get(F.col("point"), 0)).cast("long")
    return points.select(
        "chain",
        "token_address",
        "raw_address",
        utc_date_from_epoch_ms(epoch_ms).alias("price_date"),
        F.timestamp_millis(epoch_ms).alias("observed_at"),
        to_double(F.get(F.col("point"), 1)).alias("price_usd"),
        *keep,
    )


def price_response_outcomes(responses: DataFrame) -> DataFrame:
    """Count responses per outcome: points, empty, unparsable or failed status."""
    prices = F.from_json("body", PRICE_BODY_DDL).getField("prices")
    outcome = (
        F.when(F.col("status") != 200, F.lit("failed status"))
        .when(prices.isNull(), F.lit("unparsable body"))
        .when(F.size(prices) == 0, F.lit("empty series"))
        .otherwise(F.lit("points"))
    )
    return responses.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("responses"))


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def fx_rates(observations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Daily EUR rates from the FX feed's observation rows (no dedupe).

    An observation counts when its value parses as a finite number; the
    conversion factor is the inverse of the USD-per-EUR quote.
    """
    value = to_double(F.col("obs_value"))
    return observations.where(_finite(value)).select(
        F.col("time_period").try_cast("date").alias("rate_date"),
        value.alias("eur_usd_rate"),
        F.try_divide(F.lit(1.0), value).alias("usd_to_eur"),
        *keep,
    )


def fx_fallback_calendar(
    spark: SparkSession,
    start: _dt.date = K.FALLBACK_FX_START,
    end: _dt.date = K.FALLBACK_FX_END,
    rate: float = K.FALLBACK_EUR_USD_RATE,
) -> DataFrame:
    """A constant rate for every calendar day from ``start`` to ``end``."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("rate_date")
    )
    return days.select(
        "rate_date",
        F.lit(float(rate)).alias("eur_usd_rate"),
        (F.lit(1.0) / F.lit(float(rate))).alias("usd_to_eur"),
    )


def ingest_eur_rates(spark: SparkSession, observations: DataFrame) -> DataFrame:
    """Usable FX observations, or the fallback calendar when there are none."""
    rates = fx_rates(observations)
    if rates.isEmpty():
        return fx_fallback_calendar(spark)
    return rates


def sentiment_items(pulls: DataFrame) -> DataFrame:
    """One row per ``data[]`` item of every usable sentiment pull."""
    parsed = pulls.where(F.col("status") == 200).select(
        "fetched_at", F.from_json("body", SENTIMENT_BODY_DDL).getField("data").alias("data")
    )
    items = parsed.select("fetched_at", F.explode("data").alias("item"))
    seconds = F.col("item.timestamp").try_cast("long")
    return items.select(
        utc_date_from_epoch_seconds(seconds).alias("date"),
        F.col("item.value").try_cast("bigint").alias("value"),
        F.col("item.value_classification").alias("value_classification"),
        "fetched_at",
    )


def latest_pull_per_day(items: DataFrame) -> DataFrame:
    """One row per date from the latest pull containing it, even a NULL value.

    Merging is idempotent: re-applying a pull already merged leaves the same
    row, because ties on ``fetched_at`` resolve on the row's own values.
    """
    winner = F.max_by(
        F.struct("value", "value_classification", "fetched_at"),
        F.struct("fetched_at", "value", "value_classification"),
    )
    return (
        items.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(winner.alias("w"))
        .select("date", "w.value", "w.value_classification", "w.fetched_at")
    )

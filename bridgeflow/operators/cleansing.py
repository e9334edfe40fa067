"""Deduplication and validation of the raw transfer export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgeflow.operators import quality
from bridgeflow.operators.staging import stage_transfers

EVENT_KEY = ("evt_tx_hash", "evt_index")


#: Among the deliveries of one event, the largest by these columns is the latest.
DELIVERY_ORDER = ("ingested_at", "evt_block_number")


def delivery(raw: DataFrame, order: Sequence[str] = DELIVERY_ORDER, key: Sequence[str] = EVENT_KEY) -> Column:
    """A row without its key, as a value that sorts by ``order`` first and by all other columns after that."""
    return F.struct(*order, *[c for c in raw.columns if c not in order and c not in key])


def latest_delivery(raw: DataFrame, order: Sequence[str] = DELIVERY_ORDER) -> DataFrame:
    """One row per event key: the latest ``ingested_at``, then the larger block number.

    Tasks keep one row per key each before the shuffle, so a key re-delivered
    many times costs no more than one delivered once.
    """
    latest = raw.groupBy(*EVENT_KEY).agg(F.max(delivery(raw, order)).alias("row"))
    return latest.select(*EVENT_KEY, "row.*").select(*raw.columns)


def earliest_delivery(raw: DataFrame) -> DataFrame:
    """One row per event key: the earliest ``ingested_at`` (first arrival)."""
    earliest = raw.groupBy(*EVENT_KEY).agg(F.min(delivery(raw, ["ingested_at"])).alias("row"))
    return earliest.select(*EVENT_KEY, "row.*").select(*raw.columns)


def validate_transfers(raw: DataFrame, native_tokens: DataFrame) -> DataFrame:
    """Staged rows plus ``ingested_at`` and ``reason``: the first failed rule, NULL when valid."""
    flagged = raw.withColumn("_payload_ok", quality.payload_ok_column())
    staged = stage_transfers(flagged, native_tokens, keep=("ingested_at", "_payload_ok"))
    reason = quality.first_failed_rule(F.col("_payload_ok"))
    return staged.withColumn("reason", reason).drop("_payload_ok")

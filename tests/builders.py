"""Small landed tables built by the tests, written as Parquet into a folder."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from bridgeflow.sources.schemas import SOURCE_SCHEMAS

ZERO = "0x" + "0" * 40
UTC = dt.timezone.utc


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def epoch_ms(*args) -> int:
    return int(ts(*args).timestamp() * 1000)


def epoch_s(*args) -> int:
    return int(ts(*args).timestamp())


def payload(**keys) -> str:
    return json.dumps(keys)


def transfer(tx, idx, chain, day, asset, amount, bridge="hopx", integrator="app", ingested=None, raw_payload=None, block=1,
             dest=None):
    """One raw transfer row; ``asset=None`` leaves the key out of the payload."""
    keys = {"transactionId": tx, "bridge": bridge, "integrator": integrator, "referrer": "0xRef", "receiver": "0xABCD",
            "minAmount": amount, "hasSourceSwaps": False, "hasDestinationCall": False}
    if asset is not None:
        keys["sendingAssetId"] = asset
    if dest is not None:
        keys["destinationChainId"] = dest
    body = raw_payload if raw_payload is not None else json.dumps(keys)
    block_time = dt.datetime.combine(day, dt.time(12), tzinfo=UTC)
    return (tx, idx, chain, "0xROUTER", day, block_time, block, "0xFROM", "0xTO", 1, body, ingested or block_time)


def write_tables(spark: SparkSession, folder: str, **tables) -> str:
    """Write each given list of row tuples as <name>.parquet with its declared schema.

    Tables not given are written empty, so every job finds all its inputs.
    """
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def price_body(points) -> str:
    return json.dumps({"prices": [[ms, p] for ms, p in points]})


def sentiment_body(items) -> str:
    return json.dumps({"data": [{"value": v, "value_classification": c, "timestamp": str(s)} for s, v, c in items]})


def fx_row(day: str, value: str):
    return (day, "EXR.D.USD.EUR.SP00.A", "D", "USD", "EUR", "SP00", value, "A", "reference rate")

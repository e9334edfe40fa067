"""Staging: type, rename and clean one source each.

Staging models are lazy DataFrames (exposed as views, never stored); the fact
job inlines them into one plan.

Joins against lookups (native tokens, decimals, chain registry) are plain
equi-joins. Those lookups are small files, so Spark's size-checked automatic
broadcast (``spark.sql.autoBroadcastJoinThreshold`` against file statistics,
then AQE against runtime sizes) turns them into broadcast joins; if a lookup
ever outgrew the threshold the same plan would fall back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeflow import constants as K
from bridgeflow.functions.payload import (
    is_zero_address,
    parse_payload,
    to_boolean,
    to_double,
    to_int,
)
from bridgeflow.sources.schemas import STAGED_TRANSFER_COLUMNS


def unpack_transfers(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename the envelope columns and unpack the payload (no native resolution).

    ``keep`` names raw columns to carry through unchanged (e.g. ``ingested_at``).
    """
    p = F.col("_p")
    return raw.select(
        "*", parse_payload("bridgeData").alias("_p")
    ).select(
        F.col("evt_tx_hash").alias("tx_hash"),
        F.col("evt_index").alias("log_index"),
        p.getField("transactionId").alias("transfer_id"),
        F.col("evt_block_time").alias("block_time"),
        F.col("evt_block_date").alias("block_date"),
        F.col("evt_block_number").alias("block_number"),
        F.col("chain").alias("source_chain"),
        F.lower("contract_address").alias("contract_address"),
        to_int(p.getField("destinationChainId")).alias("destination_chain_id"),
        F.lower(p.getField("sendingAssetId")).alias("sending_asset_id_raw"),
        to_double(p.getField("minAmount")).alias("amount_raw"),
        p.getField("bridge").alias("bridge_name"),
        p.getField("integrator").alias("integrator"),
        p.getField("referrer").alias("referrer"),
        F.lower(p.getField("receiver")).alias("receiver"),
        to_boolean(p.getField("hasSourceSwaps")).alias("has_source_swaps"),
        to_boolean(p.getField("hasDestinationCall")).alias("has_destination_call"),
        F.col("evt_tx_from").alias("tx_from"),
        F.col("evt_tx_to").alias("tx_to"),
        F.col("evt_tx_index").alias("tx_index"),
        *[F.col(c) for c in keep],
    )


def native_address_lookup(native_tokens: DataFrame) -> DataFrame:
    """chain_name -> wrapped native token address, chains with an address only."""
    return native_tokens.where(F.col("wrapped_native_token_address").isNotNull()).select(
        F.col("chain_name").alias("_native_chain"),
        F.col("wrapped_native_token_address").alias("_native_address"),
    )


def resolve_native_token(
    unpacked: DataFrame, native_tokens: DataFrame, zero_address: str = K.ZERO_ADDRESS
) -> DataFrame:
    """Flag native-coin rows and replace the sentinel with the wrapped token.

    The sentinel stays when the chain has no (non-NULL) mapping; other assets
    pass through. ``native_tokens`` is keyed by chain_name, so row counts hold.
    """
    lookup = native_address_lookup(native_tokens)
    joined = unpacked.join(
        lookup, unpacked["source_chain"] == lookup["_native_chain"], "left"
    )
    native = is_zero_address(F.col("sending_asset_id_raw"), zero_address)
    return joined.select(
        *[c for c in unpacked.columns],
        native.alias("is_native_token"),
        F.when(native, F.coalesce(F.col("_native_address"), F.col("sending_asset_id_raw")))
        .otherwise(F.col("sending_asset_id_raw"))
        .alias("sending_asset_id"),
    )


def stage_transfers(raw: DataFrame, native_tokens: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Staged transfer events: one row per raw row, no filter, no dedupe."""
    staged = resolve_native_token(unpack_transfers(raw, keep), native_tokens)
    return staged.select(*STAGED_TRANSFER_COLUMNS, *keep)


def decimals_lookup(token_decimals: DataFrame) -> DataFrame:
    """Lower-cased address -> decimals and symbol, one row per address.

    The lookup is unique by address as written; should two entries differ
    only in case, the larger decimals wins so that the join keeps row counts.
    """
    return token_decimals.groupBy(F.lower("token_address").alias("_dec_address")).agg(
        F.max("decimals").alias("_dec_decimals"),
        F.max_by("symbol", "decimals").alias("_dec_symbol"),
    )


def attach_decimals(
    prices: DataFrame,
    token_decimals: DataFrame,
    address_col: str = "token_address",
    default_decimals: int = K.DEFAULT_DECIMALS,
) -> DataFrame:
    """Add ``decimals``: the lookup entry matching the address ignoring case, else the default."""
    lookup = decimals_lookup(token_decimals)
    joined = prices.join(lookup, F.lower(prices[address_col]) == lookup["_dec_address"], "left")
    return joined.select(
        *prices.columns,
        F.coalesce(F.col("_dec_decimals"), F.lit(default_decimals)).cast("int").alias("decimals"),
    )


def stage_token_prices(
    price_points: DataFrame,
    token_decimals: DataFrame,
    default_decimals: int = K.DEFAULT_DECIMALS,
) -> DataFrame:
    """Valid price points (price above 0) with lower-cased addresses and decimals.

    No dedupe: several points of one chain, token and day all stay.
    """
    valid = price_points.where(F.col("price_usd").isNotNull() & (F.col("price_usd") > 0)).select(
        "chain",
        F.lower("token_address").alias("token_address"),
        F.lower("raw_address").alias("raw_address"),
        "price_date",
        "price_usd",
    )
    return attach_decimals(valid, token_decimals, default_decimals=default_decimals)


def stage_eur_rates(raw_eur_rates: DataFrame) -> DataFrame:
    """Rates with a conversion factor; days without an observation stay absent."""
    return raw_eur_rates.where(F.col("usd_to_eur").isNotNull()).select(
        "rate_date", "eur_usd_rate", "usd_to_eur"
    )


def stage_fear_greed(raw_fear_greed: DataFrame) -> DataFrame:
    """Daily sentiment with a value; the label keeps its case."""
    return raw_fear_greed.where(F.col("value").isNotNull()).select(
        F.col("date").alias("fear_greed_date"),
        F.col("value").cast("int").alias("fear_greed_score"),
        F.col("value_classification").alias("fear_greed_label"),
    )


def distinct_requested_tokens(raw: DataFrame) -> DataFrame:
    """Distinct (chain, lower-cased asset) pairs, taken before native resolution."""
    asset = F.lower(parse_payload("bridgeData").getField("sendingAssetId"))
    return raw.select("chain", asset.alias("raw_address")).where(
        F.col("raw_address").isNotNull()
    ).distinct()


def plan_price_requests(
    raw: DataFrame,
    chain_registry: DataFrame,
    native_tokens: DataFrame,
    zero_address: str = K.ZERO_ADDRESS,
) -> DataFrame:
    """The price series to request: platform id and the address to ask for.

    Unlike staging, an unmapped native coin resolves to NULL and is skipped.
    """
    return _resolved_pairs(raw, chain_registry, native_tokens, zero_address).where(
        F.col("platform_id").isNotNull() & F.col("token_address").isNotNull()
    ).select("chain", "raw_address", "token_address", "platform_id")


def _resolved_pairs(
    raw: DataFrame, chain_registry: DataFrame, native_tokens: DataFrame, zero_address: str
) -> DataFrame:
    pairs = distinct_requested_tokens(raw)
    platforms = chain_registry.where(F.col("price_platform").isNotNull()).select(
        F.col("chain_name").alias("_plat_chain"), F.col("price_platform").alias("platform_id")
    ).dropDuplicates(["_plat_chain"])
    lookup = native_address_lookup(native_tokens)
    joined = pairs.join(platforms, pairs["chain"] == platforms["_plat_chain"], "left").join(
        lookup, pairs["chain"] == lookup["_native_chain"], "left"
    )
    native = F.col("raw_address") == F.lit(zero_address)
    return joined.select(
        "chain",
        "raw_address",
        F.when(native, F.col("_native_address")).otherwise(F.col("raw_address")).alias("token_address"),
        "platform_id",
        native.alias("_is_native"),
    )


def price_skip_report(
    raw: DataFrame,
    chain_registry: DataFrame,
    native_tokens: DataFrame,
    price_points: DataFrame,
    zero_address: str = K.ZERO_ADDRESS,
) -> DataFrame:
    """Every token pair that got no price series, with the first reason that holds."""
    pairs = _resolved_pairs(raw, chain_registry, native_tokens, zero_address)
    answered = price_points.select(
        F.col("chain").alias("_ans_chain"), F.lower("raw_address").alias("_ans_raw")
    ).distinct()
    checked = pairs.join(
        answered,
        (pairs["chain"] == answered["_ans_chain"]) & (pairs["raw_address"] == answered["_ans_raw"]),
        "left",
    )
    reason = (
        F.when(F.col("platform_id").isNull(), F.lit("no platform mapping"))
        .when(F.col("_is_native") & F.col("token_address").isNull(), F.lit("no native token mapping"))
        .when(F.col("_ans_raw").isNull(), F.lit("no price data returned"))
    )
    token = F.when(F.col("platform_id").isNull() | F.col("token_address").isNull(), F.col("raw_address")).otherwise(
        F.col("token_address")
    )
    return checked.select(
        "chain", "raw_address", token.alias("token_address"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())

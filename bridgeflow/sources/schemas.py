"""Declared schemas of the landed inputs and of the stored models.

Inputs are read with these schemas so that columns bind by name and no
inference pass runs over the data.
"""

from pyspark.sql import types as T

RAW_TRANSFERS = T.StructType(
    [
        T.StructField("evt_tx_hash", T.StringType()),
        T.StructField("evt_index", T.LongType()),
        T.StructField("chain", T.StringType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("evt_block_date", T.DateType()),
        T.StructField("evt_block_time", T.TimestampType()),
        T.StructField("evt_block_number", T.LongType()),
        T.StructField("evt_tx_from", T.StringType()),
        T.StructField("evt_tx_to", T.StringType()),
        T.StructField("evt_tx_index", T.LongType()),
        T.StructField("bridgeData", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PRICE_RESPONSES = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("token_address", T.StringType()),
        T.StructField("raw_address", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

FX_OBSERVATIONS = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "time_period",
            "series_key",
            "freq",
            "currency",
            "currency_denom",
            "exr_type",
            "obs_value",
            "obs_status",
            "title",
        )
    ]
)

SENTIMENT_RESPONSES = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

NATIVE_TOKENS = T.StructType(
    [
        T.StructField("chain_name", T.StringType()),
        T.StructField("wrapped_native_token_address", T.StringType()),
        T.StructField("native_symbol", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

TOKEN_DECIMALS = T.StructType(
    [
        T.StructField("token_address", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("decimals", T.IntegerType()),
        T.StructField("notes", T.StringType()),
    ]
)

CHAIN_REGISTRY = T.StructType(
    [
        T.StructField("chain_name", T.StringType()),
        T.StructField("chain_id", T.LongType()),
        T.StructField("price_platform", T.StringType()),
        T.StructField("is_source", T.BooleanType()),
    ]
)

FX_RELEASES = T.StructType(
    [
        T.StructField("released_at", T.TimestampType()),
        T.StructField("time_period", T.StringType()),
        T.StructField("obs_value", T.StringType()),
        T.StructField("obs_status", T.StringType()),
    ]
)

SOURCE_SCHEMAS = {
    "bridge_transfers": RAW_TRANSFERS,
    "price_responses": PRICE_RESPONSES,
    "price_updates": PRICE_RESPONSES,
    "fx_observations": FX_OBSERVATIONS,
    "fx_releases": FX_RELEASES,
    "sentiment_responses": SENTIMENT_RESPONSES,
    "native_tokens": NATIVE_TOKENS,
    "token_decimals": TOKEN_DECIMALS,
    "chain_registry": CHAIN_REGISTRY,
}

# Parsed feed tables.
RAW_TOKEN_PRICES = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("token_address", T.StringType()),
        T.StructField("raw_address", T.StringType()),
        T.StructField("price_date", T.DateType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("price_usd", T.DoubleType()),
    ]
)

RAW_EUR_RATES = T.StructType(
    [
        T.StructField("rate_date", T.DateType()),
        T.StructField("eur_usd_rate", T.DoubleType()),
        T.StructField("usd_to_eur", T.DoubleType()),
    ]
)

RAW_FEAR_GREED = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("value", T.LongType()),
        T.StructField("value_classification", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Column order of the staged transfers model.
STAGED_TRANSFER_COLUMNS = (
    "tx_hash",
    "log_index",
    "transfer_id",
    "block_time",
    "block_date",
    "block_number",
    "source_chain",
    "contract_address",
    "destination_chain_id",
    "sending_asset_id",
    "sending_asset_id_raw",
    "is_native_token",
    "amount_raw",
    "bridge_name",
    "integrator",
    "referrer",
    "receiver",
    "has_source_swaps",
    "has_destination_call",
    "tx_from",
    "tx_to",
    "tx_index",
)

# The enriched transfer fact.
FACT = T.StructType(
    [
        T.StructField("tx_hash", T.StringType()),
        T.StructField("log_index", T.LongType()),
        T.StructField("transfer_id", T.StringType()),
        T.StructField("block_time", T.TimestampType()),
        T.StructField("block_date", T.DateType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("source_chain", T.StringType()),
        T.StructField("destination_chain_id", T.IntegerType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("bridge_name", T.StringType()),
        T.StructField("integrator", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("has_source_swaps", T.BooleanType()),
        T.StructField("has_destination_call", T.BooleanType()),
        T.StructField("sending_asset_id", T.StringType()),
        T.StructField("sending_asset_id_raw", T.StringType()),
        T.StructField("is_native_token", T.BooleanType()),
        T.StructField("receiver", T.StringType()),
        T.StructField("amount_raw", T.DoubleType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("decimals", T.IntegerType()),
        T.StructField("amount_adjusted", T.DoubleType()),
        T.StructField("volume_usd", T.DoubleType()),
        T.StructField("volume_eur", T.DoubleType()),
        T.StructField("usd_to_eur", T.DoubleType()),
        T.StructField("eur_rate_date", T.DateType()),
        T.StructField("fear_greed_score", T.IntegerType()),
        T.StructField("fear_greed_label", T.StringType()),
        T.StructField("tx_from", T.StringType()),
        T.StructField("tx_to", T.StringType()),
        T.StructField("tx_index", T.LongType()),
    ]
)

FACT_COLUMNS = tuple(f.name for f in FACT.fields)

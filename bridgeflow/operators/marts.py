"""Daily marts and other rollups of the enriched transfer fact.

Every rollup aggregates in two levels. The first level groups the fact by the
mart's keys plus the day's sentiment (and, for distinct counts, the counted
columns) with fixed-width buffers only, so Spark runs a hash aggregate with a
map-side partial step: a hot integrator or chain is combined before the
shuffle. The second level combines that much smaller result, where the string
``max`` of the label and the distinct counts are cheap.

NULL volumes stay NULL: sums skip them and a group with none sums to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.functions.dates import utc_date_of
from bridgeflow.operators.medians import exact_median_by_group
from bridgeflow.sources.tables import materialize

_SENTIMENT = ("fear_greed_score", "fear_greed_label")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _partial_measures() -> list[Column]:
    return [
        F.sum("volume_usd").alias("_usd"),
        F.sum("volume_eur").alias("_eur"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("volume_usd").alias("_priced"),
    ]


def _combined_measures() -> list[Column]:
    return [
        F.sum("_usd").alias("total_volume_usd"),
        F.sum("_eur").alias("total_volume_eur"),
        F.sum("_rows").cast("bigint").alias("transfer_count"),
    ]


def _avg_usd() -> Column:
    return F.when(F.col("_priced_all") > 0, F.col("total_volume_usd") / F.col("_priced_all"))


def _sentiment_max() -> list[Column]:
    return [F.max("fear_greed_score").alias("fear_greed_score"), F.max("fear_greed_label").alias("fear_greed_label")]


def order_daily_report(df: DataFrame) -> DataFrame:
    """Presentation order: day ascending, then USD total descending, NULLs last."""
    return df.orderBy(F.col("block_date").asc_nulls_last(), F.col("total_volume_usd").desc_nulls_last())


#: The first level of the mart by chain: its keys with the day's sentiment.
CHAIN_DAY_KEYS = ("source_chain", "block_date", *_SENTIMENT)


def chain_day_measures() -> list[Column]:
    """Aggregates of the fact by ``CHAIN_DAY_KEYS``."""
    return [
        *_partial_measures(),
        _count_if(F.col("is_native_token")).alias("_native"),
        _count_if(~F.col("is_native_token")).alias("_erc20"),
    ]


def daily_volume_by_chain(fact: DataFrame) -> DataFrame:
    """Per source chain and day: volumes, priced/unpriced and native/non-native counts."""
    return combined_chain_days(fact.groupBy(*CHAIN_DAY_KEYS).agg(*chain_day_measures()))


def combined_chain_days(partial: DataFrame) -> DataFrame:
    """The mart by chain from its first level."""
    keys = ["source_chain", "block_date"]
    combined = partial.groupBy(*keys).agg(
        *_combined_measures(),
        F.sum("_priced").alias("_priced_all"),
        F.sum("_native").cast("bigint").alias("native_token_transfers"),
        F.sum("_erc20").cast("bigint").alias("erc20_transfers"),
        *_sentiment_max(),
    )
    return combined.select(
        *keys,
        "total_volume_usd",
        "total_volume_eur",
        "transfer_count",
        F.col("_priced_all").cast("bigint").alias("priced_transfer_count"),
        (F.col("transfer_count") - F.col("_priced_all")).cast("bigint").alias("unpriced_transfer_count"),
        _avg_usd().alias("avg_volume_usd"),
        "native_token_transfers",
        "erc20_transfers",
        "fear_greed_score",
        "fear_greed_label",
    )


def daily_volume_by_bridge(fact: DataFrame, stored: bool = False) -> DataFrame:
    """Per bridge and day: volumes, source chain count, mean and exact median USD value.

    The fact is read three times. Unless it is ``stored`` already, the few columns are
    stored first rather than computed anew.
    """
    keys = ["bridge_name", "block_date"]
    rows = fact.select(*keys, *_SENTIMENT, "source_chain", "volume_usd", "volume_eur")
    if not stored:
        rows = materialize(rows, "bridge_values")
    partial = rows.groupBy(*keys, *_SENTIMENT, "source_chain").agg(*_partial_measures())
    combined = partial.groupBy(*keys).agg(
        *_combined_measures(),
        F.sum("_priced").alias("_priced_all"),
        F.count_distinct("source_chain").alias("source_chain_count"),
        *_sentiment_max(),
    )
    medians = exact_median_by_group(rows, keys, "volume_usd", "median_volume_usd")
    joined = combined.join(medians, [combined[k].eqNullSafe(medians[k]) for k in keys], "left")
    return joined.select(
        *[combined[k] for k in keys],
        "total_volume_usd",
        "total_volume_eur",
        "transfer_count",
        F.col("source_chain_count").cast("bigint").alias("source_chain_count"),
        _avg_usd().alias("avg_volume_usd"),
        "median_volume_usd",
        "fear_greed_score",
        "fear_greed_label",
    )


def daily_volume_by_integrator(fact: DataFrame) -> DataFrame:
    """Per integrator (as written) and day: volumes, chains and bridges used."""
    keys = ["integrator", "block_date"]
    partial = fact.groupBy(*keys, *_SENTIMENT, "source_chain", "bridge_name").agg(*_partial_measures())
    combined = partial.groupBy(*keys).agg(
        *_combined_measures(),
        F.sum("_priced").alias("_priced_all"),
        F.count_distinct("source_chain").alias("chains_used"),
        F.count_distinct("bridge_name").alias("bridges_used"),
        *_sentiment_max(),
    )
    return combined.select(
        *keys,
        "total_volume_usd",
        "total_volume_eur",
        "transfer_count",
        F.col("chains_used").cast("bigint").alias("chains_used"),
        F.col("bridges_used").cast("bigint").alias("bridges_used"),
        _avg_usd().alias("avg_volume_usd"),
        "fear_greed_score",
        "fear_greed_label",
    )


def daily_volume_by_token(fact: DataFrame) -> DataFrame:
    """Per chain, resolved token and day: transfers, scaled amount and USD volume."""
    return fact.groupBy("source_chain", "sending_asset_id", "block_date").agg(
        F.count(F.lit(1)).alias("transfer_count"),
        F.count("volume_usd").alias("priced_transfer_count"),
        F.sum("amount_adjusted").alias("total_amount"),
        F.sum("volume_usd").alias("total_volume_usd"),
    )


def unpriced_share_by_day(fact: DataFrame) -> DataFrame:
    """Share of fact rows without a USD volume, per day."""
    counted = fact.groupBy("block_date").agg(
        F.count(F.lit(1)).alias("rows"), _count_if(F.col("volume_usd").isNull()).alias("unpriced")
    )
    return counted.select(
        "block_date", "rows", "unpriced", (F.col("unpriced") / F.col("rows")).alias("unpriced_share")
    )


def market_share(daily: DataFrame, dim: str) -> DataFrame:
    """Each member's share of the day's USD volume and the change since its previous active day.

    ``daily`` is a daily mart (one row per member and day). Both windows run
    over that mart, which has one row per member-day, not over the fact.
    """
    rows = daily.where(F.col("block_date").isNotNull()).select(dim, "block_date", "total_volume_usd")
    day_totals = rows.groupBy("block_date").agg(F.sum("total_volume_usd").alias("day_total"))
    with_total = rows.join(day_totals, "block_date")
    share = F.when(
        F.col("total_volume_usd").isNotNull() & F.col("day_total").isNotNull() & (F.col("day_total") != 0),
        F.col("total_volume_usd") / F.col("day_total"),
    )
    shared = with_total.withColumn("share", share)
    w = Window.partitionBy(dim).orderBy("block_date")
    prev = F.lag("share").over(w)
    return shared.select(
        dim,
        "block_date",
        "total_volume_usd",
        "day_total",
        "share",
        prev.alias("prev_share"),
        (F.col("share") - prev).alias("share_change"),
    )


def daily_points(fact: DataFrame) -> DataFrame:
    """One point per non-NULL day: x = the day's largest score, y = its USD volume."""
    return (
        fact.where(F.col("block_date").isNotNull())
        .groupBy("block_date")
        .agg(F.max("fear_greed_score").alias("x"), F.sum("volume_usd").alias("y"))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .select("block_date", F.col("x").cast("double").alias("x"), "y")
    )


def _moments(points: DataFrame) -> DataFrame:
    return points.agg(
        F.count(F.lit(1)).alias("days"),
        F.covar_samp("x", "y").alias("sxy"),
        F.var_samp("x").alias("sxx"),
        F.var_samp("y").alias("syy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )


def volume_sentiment_correlation(fact: DataFrame) -> DataFrame:
    """Pearson correlation of daily USD volume with the daily sentiment score."""
    m = _moments(daily_points(fact))
    corr = F.when(
        (F.col("days") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
        F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")),
    )
    return m.select(F.col("days").cast("bigint").alias("days"), corr.alias("correlation"))


def volume_sentiment_regression(fact: DataFrame) -> DataFrame:
    """Least-squares line of daily USD volume on the daily sentiment score."""
    m = _moments(daily_points(fact))
    ok = (F.col("days") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    intercept = F.when(ok, F.col("my") - F.col("sxy") / F.col("sxx") * F.col("mx"))
    r2 = F.when(ok & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return m.select(
        F.col("days").cast("bigint").alias("days"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        r2.alias("r_squared"),
    )


def volume_by_sentiment_label(fact: DataFrame) -> DataFrame:
    """Per sentiment label: active days, transfers, total and average daily USD volume."""
    per_day = fact.groupBy("fear_greed_label", "block_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("volume_usd").alias("_usd")
    )
    agg = per_day.groupBy("fear_greed_label").agg(
        F.count("block_date").alias("days"),
        F.sum("_rows").cast("bigint").alias("transfer_count"),
        F.sum("_usd").alias("total_volume_usd"),
    )
    avg = F.when(F.col("days") > 0, F.col("total_volume_usd") / F.col("days"))
    return agg.select("fear_greed_label", "days", "transfer_count", "total_volume_usd", avg.alias("avg_daily_volume_usd"))


def bridge_rank_by_sentiment(fact: DataFrame) -> DataFrame:
    """Bridges ranked by USD volume within each sentiment label, NULL totals last."""
    totals = fact.groupBy("fear_greed_label", "bridge_name").agg(
        F.sum("volume_usd").alias("total_volume_usd"), F.count(F.lit(1)).alias("transfer_count")
    )
    w = Window.partitionBy("fear_greed_label").orderBy(F.col("total_volume_usd").desc_nulls_last())
    return totals.select(
        "fear_greed_label",
        "bridge_name",
        "total_volume_usd",
        "transfer_count",
        F.rank().over(w).cast("int").alias("rank_in_label"),
    )


def cross_chain_flows(fact: DataFrame, chain_registry: DataFrame) -> DataFrame:
    """Transfers and volume per source chain and destination chain."""
    flows = fact.groupBy("source_chain", "destination_chain_id").agg(
        F.count(F.lit(1)).alias("transfer_count"),
        F.sum("volume_usd").alias("total_volume_usd"),
        F.sum("volume_eur").alias("total_volume_eur"),
    )
    names = chain_registry.groupBy(F.col("chain_id").alias("_dest_id")).agg(
        F.min("chain_name").alias("destination_chain_name")
    )
    joined = flows.join(names, flows["destination_chain_id"] == names["_dest_id"], "left")
    return joined.select(
        "source_chain",
        "destination_chain_id",
        "destination_chain_name",
        "transfer_count",
        "total_volume_usd",
        "total_volume_eur",
    )


def token_dimension(staged: DataFrame, token_decimals: DataFrame, native_tokens: DataFrame, default_decimals: int = 18) -> DataFrame:
    """Every traded (chain, token) with symbol and decimals, independent of prices."""
    tokens = staged.where(F.col("sending_asset_id").isNotNull()).groupBy(
        F.col("source_chain").alias("chain"), F.col("sending_asset_id").alias("token_address")
    ).agg(F.count(F.lit(1)).alias("transfers"))
    listed = token_decimals.groupBy(F.lower("token_address").alias("_l_addr")).agg(
        F.max("decimals").alias("_l_decimals"), F.max_by("symbol", "decimals").alias("_l_symbol")
    )
    natives = native_tokens.where(F.col("wrapped_native_token_address").isNotNull()).groupBy(
        F.col("wrapped_native_token_address").alias("_n_addr")
    ).agg(F.min("native_symbol").alias("_n_symbol"))
    joined = tokens.join(listed, F.lower(tokens["token_address"]) == listed["_l_addr"], "left").join(
        natives, tokens["token_address"] == natives["_n_addr"], "left"
    )
    return joined.select(
        "chain",
        "token_address",
        F.coalesce("_l_symbol", "_n_symbol").alias("symbol"),
        F.coalesce(F.col("_l_decimals"), F.lit(default_decimals)).cast("int").alias("decimals"),
        F.col("_l_addr").isNotNull().alias("listed"),
        "transfers",
    )


def attach_chain_ids(staged: DataFrame, chain_registry: DataFrame) -> DataFrame:
    """Numeric source chain id and destination chain name for each staged transfer."""
    by_name = chain_registry.groupBy(F.col("chain_name").alias("_src_name")).agg(
        F.min("chain_id").alias("source_chain_id")
    )
    by_id = chain_registry.groupBy(F.col("chain_id").alias("_dst_id")).agg(
        F.min("chain_name").alias("destination_chain_name")
    )
    joined = staged.join(by_name, staged["source_chain"] == by_name["_src_name"], "left").join(
        by_id, staged["destination_chain_id"] == by_id["_dst_id"], "left"
    )
    return joined.select(
        "tx_hash", "log_index", "source_chain", "source_chain_id", "destination_chain_id", "destination_chain_name"
    )


def fx_gap_days(raw: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Transfer days with no same-day EUR rate, and the last rate date before each."""
    days = raw.where(F.col("evt_block_date").isNotNull()).groupBy(
        F.col("evt_block_date").alias("block_date")
    ).agg(F.count(F.lit(1)).alias("transfers"))
    rate_days = staged_rates.where(F.col("rate_date").isNotNull()).select("rate_date").distinct()
    gaps = days.join(rate_days, days["block_date"] == rate_days["rate_date"], "left_anti")
    # Both sides hold one row per calendar day, so the as-of lookup is a
    # small union ordered by date with a running max of the rate dates.
    marks = gaps.select("block_date", "transfers", F.lit(None).cast("date").alias("_rate")).unionByName(
        rate_days.select(
            F.col("rate_date").alias("block_date"),
            F.lit(None).cast("bigint").alias("transfers"),
            F.col("rate_date").alias("_rate"),
        )
    )
    w = Window.orderBy("block_date", F.col("transfers").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_last = marks.select("block_date", "transfers", F.max("_rate").over(w).alias("last_rate_date"))
    return with_last.where(F.col("transfers").isNotNull())



def token_price_gaps(staged: DataFrame, staged_prices: DataFrame) -> DataFrame:
    """Chain-token-days that have transfers but no valid price point.

    ``priced_days`` counts the days on which the same chain and token do have
    a price, telling a missing day (backfill it) from a token the feed never
    covers (map it). Both sides are reduced to distinct keys before the joins.
    """
    keys = ["source_chain", "sending_asset_id", "block_date"]
    days = staged.dropna(subset=keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transfers")
    )
    priced = staged_prices.select(
        F.col("chain").alias("source_chain"),
        F.col("token_address").alias("sending_asset_id"),
        F.col("price_date").alias("block_date"),
    ).distinct()
    gaps = days.join(priced, keys, "left_anti")
    per_token = priced.groupBy("source_chain", "sending_asset_id").agg(F.count(F.lit(1)).alias("priced_days"))
    joined = gaps.join(per_token, ["source_chain", "sending_asset_id"], "left")
    return joined.select(*keys, "transfers", F.coalesce(F.col("priced_days"), F.lit(0)).alias("priced_days"))


def sender_activity_by_day(staged: DataFrame) -> DataFrame:
    """Active and first-seen senders per source chain and day.

    A sender is the lower-cased transaction sender; it is new on the first
    day it sends on that chain. Both steps are plain aggregations on
    (chain, sender[, day]) keys, so hot wallets are combined map-side.
    """
    sends = staged.where(F.col("tx_from").isNotNull() & F.col("block_date").isNotNull()).select(
        "source_chain", "block_date", F.lower("tx_from").alias("sender")
    )
    active = sends.groupBy("source_chain", "block_date", "sender").agg(F.count(F.lit(1)).alias("_transfers"))
    first_day = sends.groupBy("source_chain", "sender").agg(F.min("block_date").alias("_first_day"))
    tagged = active.join(
        first_day,
        active["source_chain"].eqNullSafe(first_day["source_chain"]) & (active["sender"] == first_day["sender"]),
    ).select(active["source_chain"], "block_date", active["sender"], "_transfers", "_first_day")
    return tagged.groupBy("source_chain", "block_date").agg(
        F.count(F.lit(1)).alias("active_senders"),
        _count_if(F.col("_first_day") == F.col("block_date")).alias("new_senders"),
        F.sum("_transfers").cast("bigint").alias("transfers"),
    )


def token_value_audit(fact: DataFrame, orders: float = 1e6) -> DataFrame:
    """Tokens whose USD values are off by orders of magnitude.

    Values are USD volumes without their sign. A token's scale is suspect if its median
    value is over ``orders`` times larger or smaller than that of all transfers, a sign of
    wrong decimals. Single values over ``orders`` times their token's median are a sign of
    corrupt amounts; they are counted and summed apart from the others. Medians are exact,
    so however large such values are, they don't move the yardstick.
    """
    keys = ["source_chain", "sending_asset_id"]
    priced = fact.where(F.col("volume_usd").isNotNull())
    # A stored column makes all transfers one group, whose median is found like any other's.
    values = priced.select(*keys, "decimals", F.abs("volume_usd").alias("value"), F.lit("all").alias("everything"))
    values = materialize(values, "token_values")
    overall = exact_median_by_group(values, ["everything"], "value", "median").first()
    typical = F.lit(overall["median"] if overall else None).cast("double")
    medians = exact_median_by_group(values, keys, "value", "median_value_usd")
    medians = medians.select(*[F.col(k).alias(f"_{k}") for k in keys], "median_value_usd")
    rows = values.join(medians, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    extreme = F.col("value") > orders * F.col("median_value_usd")
    sum_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("value"))), F.lit(0.0))
    median = F.col("median_value_usd")
    return rows.groupBy(*keys, "median_value_usd").agg(
        F.max("decimals").alias("decimals"),
        F.count(F.lit(1)).alias("priced_transfers"),
        _count_if(extreme).alias("extreme_transfers"),
        sum_if(extreme).alias("extreme_value_usd"),
        sum_if(~extreme).alias("other_value_usd"),
    ).select(
        *keys, "decimals", "priced_transfers", "median_value_usd",
        ((median > orders * typical) | (typical > orders * median)).alias("scale_suspect"),
        "extreme_transfers", "extreme_value_usd", "other_value_usd",
    )


def sender_retention_by_integrator(staged: DataFrame) -> DataFrame:
    """Share of an integrator's new senders that come back, by weeks since their first transfer.

    A sender (an address, whatever its case) belongs to the integrator of its first transfer
    and to that transfer's UTC week; transfers through any integrator count as coming back.
    Integrators are taken as written, null and empty ones as groups of their own. The
    transfers shrink to one row per sender and week before anything else happens, so hot
    wallets cost little.
    """
    sends = staged.where(F.col("tx_from").isNotNull() & F.col("block_time").isNotNull()).select(
        F.lower("tx_from").alias("sender"),
        F.trunc(utc_date_of(F.col("block_time")), "week").alias("week"),
        F.struct("block_time", "log_index", F.col("integrator").isNull().alias("unnamed"), "integrator").alias("transfer"),
    )
    weeks = sends.groupBy("sender", "week").agg(F.min("transfer").alias("transfer"))
    first = F.min(F.struct("transfer", "week")).over(Window.partitionBy("sender"))
    active = weeks.withColumn("first", first).groupBy(
        F.col("first.transfer.integrator").alias("integrator"),
        F.col("first.week").alias("cohort_week"),
        (F.datediff("week", "first.week") / 7).cast("int").alias("weeks_since"),
    ).agg(F.count(F.lit(1)).alias("active_senders"))
    # All senders of a cohort are active in its first week.
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_senders"))).over(Window.partitionBy("integrator", "cohort_week"))
    return active.withColumn("cohort_senders", size).select(
        "integrator", "cohort_week", "weeks_since", "cohort_senders", "active_senders",
        (F.col("active_senders") / F.col("cohort_senders")).alias("retention"),
    )

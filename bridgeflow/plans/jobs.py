"""Runnable jobs: each takes (spark, source_dir) and returns its result DataFrame.

``source_dir`` is a folder holding the landed tables as ``<name>.parquet``.
Jobs that store tables write them into a workspace folder named after the
job and the source folder (see ``bridgeflow.config``), replacing what a
previous run wrote, and return the stored result read back.
"""

from __future__ import annotations

import datetime as _dt
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow.config import job_workspace
from bridgeflow.functions.dates import utc_midnight
from bridgeflow.functions.payload import payload_field
from bridgeflow.operators import cleansing, forecast, graph, marts, profiling, quality, sketches, staging
from bridgeflow.operators.journeys import bridge_journeys as join_journeys
from bridgeflow.operators.medians import approx_median_by_group
from bridgeflow.operators.valuation import enrich_transfers
from bridgeflow.plans import incremental
from bridgeflow.plans.models import FACT_TABLE, TransferModels, store_fact
from bridgeflow.plans.revaluation import revalue_by_day
from bridgeflow.sources import feeds
from bridgeflow.streaming import transfers as streams
from bridgeflow.sources.schemas import FACT, RAW_FEAR_GREED, RAW_TOKEN_PRICES
from bridgeflow.sources.tables import Scratch, Workspace, source_path


_LOG = logging.getLogger(__name__)


def _ws(spark: SparkSession, source_dir: str, job: str) -> Workspace:
    return Workspace(spark, job_workspace(spark, source_dir, job))


# Ingestion ---------------------------------------------------------------

def load_raw_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw transfer export (declared schema, bound by name), replacing the table.

    Also stores the per-chain row count report next to it.
    """
    ws = _ws(spark, source_dir, "load_raw_transfers")
    return _load_raw_transfers(TransferModels(spark, source_dir), ws)


def _load_raw_transfers(m: TransferModels, ws: Workspace) -> DataFrame:
    stored = ws.replace(m.raw_transfers, "raw_transfers")
    ws.replace(profiling.count_by_chain(stored), "raw_transfers_by_chain")
    return stored


def load_native_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chain -> wrapped native token lookup, replaced whole."""
    ws = _ws(spark, source_dir, "load_native_tokens")
    return ws.replace(TransferModels(spark, source_dir).native_tokens, "native_tokens")


def load_token_decimals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The token decimals lookup, replaced whole."""
    ws = _ws(spark, source_dir, "load_token_decimals")
    return ws.replace(TransferModels(spark, source_dir).token_decimals, "token_decimals")


def plan_price_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The (chain, token) price series to request, with platform and request address."""
    m = TransferModels(spark, source_dir)
    return staging.plan_price_requests(m.raw_transfers, m.chain_registry, m.native_tokens)


def _ingest_token_prices(m: TransferModels, ws: Workspace) -> DataFrame:
    points = m.raw_token_prices
    ws.replace(feeds.price_response_outcomes(m.src.price_responses), "price_response_outcomes")
    ws.replace_if_nonempty(points, "raw_token_prices")
    return ws.read("raw_token_prices", RAW_TOKEN_PRICES) if ws.exists("raw_token_prices") else points


def ingest_token_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed price points; the stored table is replaced only when points arrived."""
    ws = _ws(spark, source_dir, "ingest_token_prices")
    return _ingest_token_prices(TransferModels(spark, source_dir), ws)


def price_skip_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token pairs without a price series and the first reason why."""
    m = TransferModels(spark, source_dir)
    return staging.price_skip_report(m.raw_transfers, m.chain_registry, m.native_tokens, m.raw_token_prices)


def _ingest_eur_rates(m: TransferModels, ws: Workspace) -> DataFrame:
    return ws.replace(m.raw_eur_rates, "raw_eur_rates")


def ingest_eur_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily EUR rates from the FX feed, or the constant fallback calendar."""
    ws = _ws(spark, source_dir, "ingest_eur_rates")
    return _ingest_eur_rates(TransferModels(spark, source_dir), ws)


def _ingest_fear_greed(m: TransferModels, ws: Workspace) -> DataFrame:
    """Upsert the parsed pulls into the stored sentiment table by date."""
    incoming = feeds.sentiment_items(m.src.sentiment_responses)
    if ws.exists("raw_fear_greed"):
        current = ws.read("raw_fear_greed", RAW_FEAR_GREED)
        merged = feeds.latest_pull_per_day(current.unionByName(incoming))
    else:
        merged = feeds.latest_pull_per_day(incoming)
    return ws.replace(merged.select(*RAW_FEAR_GREED.fieldNames()), "raw_fear_greed")


def ingest_fear_greed(spark: SparkSession, source_dir: str) -> DataFrame:
    """One sentiment value per day, the latest pull winning; upserted by date."""
    ws = _ws(spark, source_dir, "ingest_fear_greed")
    return _ingest_fear_greed(TransferModels(spark, source_dir), ws)


RAW_TABLES = ("raw_transfers", "raw_token_prices", "raw_eur_rates", "raw_fear_greed")


def run_ingestion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the four ingestion steps in order and report each raw table's rows.

    A failing step leaves its previous table in place and does not stop the
    steps after it.
    """
    ws = _ws(spark, source_dir, "run_ingestion")
    m = TransferModels(spark, source_dir)
    steps = [
        lambda: _load_raw_transfers(m, ws),
        lambda: ws.replace(staging.plan_price_requests(m.raw_transfers, m.chain_registry, m.native_tokens), "price_requests"),
        lambda: _ingest_token_prices(m, ws),
        lambda: ws.replace(
            staging.price_skip_report(m.raw_transfers, m.chain_registry, m.native_tokens, m.raw_token_prices), "price_skip_report"
        ),
        lambda: _ingest_eur_rates(m, ws),
        lambda: _ingest_fear_greed(m, ws),
    ]
    names = ("transfers", "price requests", "token prices", "price skip report", "EUR rates", "sentiment")
    for name, step in zip(names, steps, strict=True):
        try:
            step()
        except Exception:
            # A failed feed keeps its previous table; the remaining steps still run.
            _LOG.exception("ingestion step %r failed; its previous table is kept", name)
    return _row_counts(spark, ws, RAW_TABLES).select("table_name", "rows")


def _row_counts(spark: SparkSession, ws: Workspace, names) -> DataFrame:
    probes = {
        n: profiling.TableProbe(lambda n=n: ws.exists(n), lambda n=n: ws.read(n)) for n in names
    }
    return profiling.table_row_counts(spark, probes)


def raw_table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the four raw tables after ingestion, 'missing' for absent ones."""
    run_ingestion(spark, source_dir)
    ws = _ws(spark, source_dir, "run_ingestion")
    return _row_counts(spark, ws, RAW_TABLES)


# Staging -------------------------------------------------------------------

def stage_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    return TransferModels(spark, source_dir).stg_transfers


def stage_token_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return TransferModels(spark, source_dir).stg_token_prices


def stage_eur_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return TransferModels(spark, source_dir).stg_eur_rates


def stage_fear_greed(spark: SparkSession, source_dir: str) -> DataFrame:
    return TransferModels(spark, source_dir).stg_fear_greed


# Fact and marts -------------------------------------------------------------

def build_transfer_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the enriched transfer fact (partitioned by block_date)."""
    ws = _ws(spark, source_dir, "build_transfer_fact")
    return store_fact(ws, TransferModels(spark, source_dir).fact_by_day)


def build_transfer_fact_advertised(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with daily close prices and forward-filled EUR rates, stored."""
    ws = _ws(spark, source_dir, "build_transfer_fact_advertised")
    return store_fact(ws, TransferModels(spark, source_dir).advertised_fact(by_day=True), "fct_transfers_advertised")


MART_BUILDERS = {
    "agg_daily_volume_by_chain": marts.daily_volume_by_chain,
    "agg_daily_volume_by_bridge": marts.daily_volume_by_bridge,
    "agg_daily_volume_by_integrator": marts.daily_volume_by_integrator,
}
#: The same marts of a fact that is stored.
STORED_FACT_MARTS = {**MART_BUILDERS, "agg_daily_volume_by_bridge": partial(marts.daily_volume_by_bridge, stored=True)}


def _mart_job(spark: SparkSession, source_dir: str, name: str, once: bool = False) -> DataFrame:
    """Store a daily mart; ``once`` counts each transfer once, not for each price of its token."""
    models, table = TransferModels(spark, source_dir), f"{name}_advertised" if once else name
    fact = models.advertised_fact() if once else models.fact
    stored = _ws(spark, source_dir, table).replace(MART_BUILDERS[name](fact), table)
    return marts.order_daily_report(stored)


def daily_volume_by_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily USD/EUR volume per source chain with priced and native breakdowns."""
    return _mart_job(spark, source_dir, "agg_daily_volume_by_chain")


def daily_volume_by_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily USD/EUR volume per bridge with source chains, mean and exact median."""
    return _mart_job(spark, source_dir, "agg_daily_volume_by_bridge")


def daily_volume_by_integrator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily USD/EUR volume per integrator with chains and bridges used."""
    return _mart_job(spark, source_dir, "agg_daily_volume_by_integrator")


def daily_volume_by_chain_advertised(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily volume per source chain with every transfer counted once."""
    return _mart_job(spark, source_dir, "agg_daily_volume_by_chain", once=True)


def daily_volume_by_bridge_advertised(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily volume and median transfer value per bridge with every transfer counted once."""
    return _mart_job(spark, source_dir, "agg_daily_volume_by_bridge", once=True)


def daily_volume_by_integrator_advertised(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily volume per integrator with every transfer counted once."""
    return _mart_job(spark, source_dir, "agg_daily_volume_by_integrator", once=True)


STAGING_MODELS = ("stg_transfers", "stg_token_prices", "stg_eur_rates", "stg_fear_greed")


def _build_marts(spark: SparkSession, source_dir: str, ws: Workspace) -> tuple[TransferModels, dict[str, DataFrame]]:
    """Stage, store the fact once, and build the three marts from the stored fact."""
    m = TransferModels(spark, source_dir)
    m.publish_views()
    fact = store_fact(ws, m.fact_by_day)
    stored = {FACT_TABLE: fact}
    for name, build in STORED_FACT_MARTS.items():
        stored[name] = ws.replace(build(fact), name)
    return m, stored


def build_all_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh: staging views, stored fact and marts, and each model's row count."""
    ws = _ws(spark, source_dir, "build_all_marts")
    m, stored = _build_marts(spark, source_dir, ws)
    counts = [
        spark.table(v).agg(F.lit(v).alias("model"), F.count(F.lit(1)).alias("rows")) for v in STAGING_MODELS
    ] + [df.agg(F.lit(n).alias("model"), F.count(F.lit(1)).alias("rows")) for n, df in stored.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the 40 declared checks over staging views, the stored fact and marts."""
    ws = _ws(spark, source_dir, "quality_report")
    m, stored = _build_marts(spark, source_dir, ws)
    models = {v: spark.table(v) for v in STAGING_MODELS}
    models.update(stored)
    return quality.quality_report(models, quality.declared_rules())


# Profiling ------------------------------------------------------------------

def transfers_by_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.count_by_chain(TransferModels(spark, source_dir).raw_transfers)


def transfers_by_token(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.count_by_token(TransferModels(spark, source_dir).raw_transfers)


def native_transfers_by_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.count_native_by_chain(TransferModels(spark, source_dir).raw_transfers)


def transfers_by_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.count_by_bridge(TransferModels(spark, source_dir).raw_transfers)


def top_integrators(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.top_integrators(TransferModels(spark, source_dir).raw_transfers, 15)


def sample_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.sample_rows(TransferModels(spark, source_dir).raw_transfers, 3)


def source_date_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    m = TransferModels(spark, source_dir)
    return (
        profiling.date_span(m.raw_transfers, "evt_block_date", "transfers")
        .unionByName(profiling.date_span(m.raw_eur_rates, "rate_date", "eur_rates"))
        .unionByName(profiling.date_span(m.raw_fear_greed, "date", "fear_greed"))
    )


def price_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.price_coverage(TransferModels(spark, source_dir).raw_token_prices)


def latest_fx_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.latest_fx_rate(TransferModels(spark, source_dir).raw_eur_rates)


def sentiment_label_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.sentiment_label_days(TransferModels(spark, source_dir).raw_fear_greed)


def infer_payload_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.infer_payload_schema(TransferModels(spark, source_dir).raw_transfers)


# Quality extensions -----------------------------------------------------------

def dedupe_raw_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per event key, the latest delivery winning; stored."""
    ws = _ws(spark, source_dir, "dedupe_raw_transfers")
    deduped = cleansing.latest_delivery(TransferModels(spark, source_dir).raw_transfers)
    return ws.replace(deduped, "raw_transfers_deduped")


def quarantine_invalid_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split raw rows into valid staged transfers and a quarantine with the failed rule."""
    ws = _ws(spark, source_dir, "quarantine_invalid_transfers")
    m = TransferModels(spark, source_dir)
    validated = cleansing.validate_transfers(m.raw_transfers, m.native_tokens)
    # One write for both outcomes; a reader of either skips the other's files.
    checked = validated.withColumn("is_valid", F.col("reason").isNull())
    ws.replace(checked, "validated_transfers", partition_by="is_valid")
    return ws.read("validated_transfers", partitions=["false"]).select(
        F.col("tx_hash").alias("evt_tx_hash"), F.col("log_index").alias("evt_index"), "ingested_at", "reason"
    )


def fact_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique_key(TransferModels(spark, source_dir).fact, ["tx_hash", "log_index"])


def price_grain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    prices = TransferModels(spark, source_dir).stg_token_prices
    return (
        prices.groupBy("chain", "token_address", "price_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
        )
        .where(F.col("rows") > 1)
    )


def negative_amount_check(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = TransferModels(spark, source_dir).fact
    return quality.check_expression(fact, F.col("amount_adjusted") >= 0).select(
        "tx_hash", "log_index", "amount_raw", "amount_adjusted"
    )


def orphan_chain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged source chain names and destination ids missing from the chain registry."""
    m = TransferModels(spark, source_dir)
    staged = m.stg_transfers
    registry = m.chain_registry
    src = quality.check_relationship(staged, "source_chain", registry, "chain_name")
    dst = quality.check_relationship(
        staged.withColumn("_dst", F.col("destination_chain_id").cast("bigint")), "_dst", registry, "chain_id"
    )
    return (
        src.groupBy(F.lit("source_chain").alias("relationship"), F.col("source_chain").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .unionByName(
            dst.groupBy(
                F.lit("destination_chain_id").alias("relationship"),
                F.col("destination_chain_id").cast("string").alias("value"),
            ).agg(F.count(F.lit(1)).alias("rows"))
        )
    )


AS_OF = _dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=_dt.timezone.utc)


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fresh or stale per source at 2026-03-01 12:00 UTC."""
    m = TransferModels(spark, source_dir)
    return quality.check_freshness(
        spark,
        {
            "transfers": (m.raw_transfers, F.col("evt_block_time"), 24.0),
            "token_prices": (m.raw_token_prices, F.col("observed_at"), 48.0),
            "eur_rates": (m.stg_eur_rates, utc_midnight(F.col("rate_date")), 96.0),
            "fear_greed": (m.stg_fear_greed, utc_midnight(F.col("fear_greed_date")), 48.0),
        },
        AS_OF,
    )


def reconcile_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    ws = _ws(spark, source_dir, "reconcile_marts")
    _, stored = _build_marts(spark, source_dir, ws)
    return quality.reconcile(
        stored[FACT_TABLE],
        {
            "by_chain": stored["agg_daily_volume_by_chain"],
            "by_bridge": stored["agg_daily_volume_by_bridge"],
            "by_integrator": stored["agg_daily_volume_by_integrator"],
        },
    )


def fact_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_profile(TransferModels(spark, source_dir).fact)


# Described analyses -------------------------------------------------------------

def fx_forward_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    return TransferModels(spark, source_dir).fx_calendar()


def daily_close_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return TransferModels(spark, source_dir).daily_close_prices()


def fx_gap_days(spark: SparkSession, source_dir: str) -> DataFrame:
    m = TransferModels(spark, source_dir)
    return marts.fx_gap_days(m.raw_transfers, m.stg_eur_rates)


def attach_chain_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    m = TransferModels(spark, source_dir)
    return marts.attach_chain_ids(m.stg_transfers, m.chain_registry)


def token_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    m = TransferModels(spark, source_dir)
    return marts.token_dimension(m.stg_transfers, m.token_decimals, m.native_tokens)


def daily_volume_by_token(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.daily_volume_by_token(TransferModels(spark, source_dir).fact)


def unpriced_share_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.unpriced_share_by_day(TransferModels(spark, source_dir).fact)


def chain_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = TransferModels(spark, source_dir).fact
    return marts.market_share(marts.daily_volume_by_chain(fact), "source_chain")


def bridge_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = TransferModels(spark, source_dir).fact
    daily = fact.groupBy("bridge_name", "block_date").agg(F.sum("volume_usd").alias("total_volume_usd"))
    return marts.market_share(daily, "bridge_name")


def integrator_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = TransferModels(spark, source_dir).fact
    daily = fact.groupBy("integrator", "block_date").agg(F.sum("volume_usd").alias("total_volume_usd"))
    return marts.market_share(daily, "integrator")


def volume_by_sentiment_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.volume_by_sentiment_label(TransferModels(spark, source_dir).fact)


def volume_sentiment_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.volume_sentiment_correlation(TransferModels(spark, source_dir).fact)


def volume_sentiment_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.volume_sentiment_regression(TransferModels(spark, source_dir).fact)


def bridge_rank_by_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.bridge_rank_by_sentiment(TransferModels(spark, source_dir).fact)


def cross_chain_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    m = TransferModels(spark, source_dir)
    return marts.cross_chain_flows(m.fact, m.chain_registry)


def late_arrival_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Block dates that received rows at or after 2026-02-20 00:00 UTC, before that day."""
    return incremental.late_arrival_dates(TransferModels(spark, source_dir).raw_transfers, _dt.datetime(2026, 2, 20, tzinfo=_dt.timezone.utc))


def approx_median_volume_by_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median USD value per bridge and day (rank error below 1%)."""
    fact = TransferModels(spark, source_dir).fact
    return approx_median_by_group(
        fact, ["bridge_name", "block_date"], "volume_usd", "approx_median_volume_usd", count_alias="transfer_count"
    ).select("bridge_name", "block_date", "transfer_count", "approx_median_volume_usd")

# Incremental -------------------------------------------------------------------

REFRESH_DATES = (_dt.date(2026, 2, 10), _dt.date(2026, 2, 11))
REFRESH_COLUMNS = (
    "tx_hash",
    "log_index",
    "block_date",
    "source_chain",
    "sending_asset_id",
    "amount_raw",
    "price_usd",
    "decimals",
    "volume_usd",
    "volume_eur",
    "fear_greed_score",
)


def refresh_fact_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the 2026-02-10 and 2026-02-11 partitions of the stored fact from current inputs."""
    ws = _ws(spark, source_dir, "refresh_fact_dates")
    m = TransferModels(spark, source_dir)
    if not ws.exists(FACT_TABLE):
        store_fact(ws, m.fact_by_day)
    incremental.refresh_partitions(ws, FACT_TABLE, m.fact, REFRESH_DATES)
    stored = ws.read(FACT_TABLE, FACT)
    return stored.where(F.col("block_date").isin(list(REFRESH_DATES))).select(*REFRESH_COLUMNS)


def upsert_staged_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge arrival-day batches into the event-keyed staged table, newest delivery winning."""
    ws = _ws(spark, source_dir, "upsert_staged_transfers")
    m = TransferModels(spark, source_dir)
    return incremental.upsert_all_batches(ws, m.raw_transfers, m.native_tokens)


def resume_raw_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the export arrival day by arrival day, resuming after the last committed day."""
    ws = _ws(spark, source_dir, "resume_raw_load")
    return incremental.resumable_load(ws, TransferModels(spark, source_dir).src.transfers)


def incremental_mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep fact and daily marts current week by week, and report how each rebuilt day moved."""
    ws = _ws(spark, source_dir, "incremental_mart_refresh")
    m = TransferModels(spark, source_dir)
    scratch = Scratch(spark, "valuation")
    feeds_now = [("closes", m.daily_close_prices()), ("rates", m.fx_calendar()), ("sentiment", m.stg_fear_greed)]
    closes, rates, sentiment = [scratch.store(df, name) for name, df in feeds_now]
    natives = m.native_tokens

    def value(events: DataFrame) -> DataFrame:
        return enrich_transfers(staging.stage_transfers(events, natives), closes, rates, sentiment, rate_date_col="observed_date", rate_day_col="day")

    return incremental.refresh_marts_by_week(ws, m.src.transfers, value, STORED_FACT_MARTS)


def revalue_late_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow late and revised prices and EUR rates day by day, and report the dates whose values changed."""
    m = TransferModels(spark, source_dir)
    updates, releases = m.src.table("price_updates"), m.src.table("fx_releases")
    return revalue_by_day(_ws(spark, source_dir, "revalue_late_feeds"), m.stg_transfers, m.token_decimals, updates, releases)


# Graph, sketches, forecasting ------------------------------------------------------

def address_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected clusters of addresses linked by transfers (sender to receiver)."""
    return graph.address_clusters(TransferModels(spark, source_dir).stg_transfers)


def chain_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of chains over the graph of cross-chain transfer counts."""
    m = TransferModels(spark, source_dir)
    staged = m.stg_transfers
    return graph.pagerank(graph.flow_nodes(staged, m.chain_registry), graph.chain_flow_edges(staged, m.chain_registry))


def approx_top_integrators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrators holding at least 1% of raw rows, with counts within 0.1% of all rows."""
    raw = TransferModels(spark, source_dir).raw_transfers
    values = raw.select(payload_field("integrator").alias("integrator"))
    return sketches.frequent_values(values, "integrator", support=0.01, error=0.001)


def daily_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next seven days of USD volume per chain from trend and sentiment, each transfer counted once."""
    fact = TransferModels(spark, source_dir).advertised_fact()
    return forecast.daily_volume_forecast(marts.daily_volume_by_chain(fact), horizon=7)


# Streaming ---------------------------------------------------------------------------

def _stream_inputs(spark: SparkSession, source_dir: str, job: str):
    return _ws(spark, source_dir, job), TransferModels(spark, source_dir), source_path(source_dir, "bridge_transfers")


def stream_dedupe_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the export and emit each event key once, its first delivery winning."""
    ws, _, source = _stream_inputs(spark, source_dir, "stream_dedupe_transfers")
    return streams.dedupe_stream(spark, source, ws)


def stream_transfer_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich streamed transfers against fixed price, rate and sentiment tables; append to the fact."""
    ws, m, source = _stream_inputs(spark, source_dir, "stream_transfer_fact")
    return streams.fact_stream(spark, source, ws, m.native_tokens, m.stg_token_prices, m.stg_eur_rates, m.stg_fear_greed)


def stream_daily_volume_by_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the per-chain daily mart up to date from the transfer stream, late rows included."""
    ws, m, source = _stream_inputs(spark, source_dir, "stream_daily_volume_by_chain")
    return streams.daily_chain_stream(spark, source, ws, m.native_tokens, m.stg_token_prices, m.stg_eur_rates, m.stg_fear_greed)


def stream_price_daily_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closing price per chain, token and day from streamed price responses."""
    ws, m, _ = _stream_inputs(spark, source_dir, "stream_price_daily_close")
    return streams.price_close_stream(spark, source_path(source_dir, "price_responses"), ws, m.token_decimals)


def stream_quality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running failure counts of the staged-transfer checks over the transfer stream."""
    ws, m, source = _stream_inputs(spark, source_dir, "stream_quality_counts")
    return streams.quality_count_stream(spark, source, ws, m.native_tokens)


def token_price_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chain-token-days with transfers but no valid price, and the token's priced days."""
    m = TransferModels(spark, source_dir)
    return marts.token_price_gaps(m.stg_transfers, m.stg_token_prices)


def sender_activity_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active and first-seen senders per source chain and day, behind volume changes."""
    return marts.sender_activity_by_day(TransferModels(spark, source_dir).stg_transfers)


def token_value_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens with USD values that are off by orders of magnitude, each transfer counted once."""
    return marts.token_value_audit(TransferModels(spark, source_dir).advertised_fact())


def sender_retention_by_integrator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly retention of senders by the integrator that first brought them."""
    return marts.sender_retention_by_integrator(TransferModels(spark, source_dir).stg_transfers)


def bridge_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Onward transfers joined into journeys, so that money passing through several chains counts once."""
    m = TransferModels(spark, source_dir)
    order = ("ingested_at", "evt_block_number", "evt_block_date", "chain", "bridgeData", "evt_block_time", "evt_tx_from")
    events = staging.stage_transfers(cleansing.latest_delivery(m.raw_transfers, order), m.native_tokens)
    return join_journeys(Scratch(spark, "journeys").store(events, "events"), m.daily_close_prices(), m.chain_registry)

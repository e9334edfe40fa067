"""Wiring of sources into the staged models and the enriched fact.

``TransferModels`` builds each model lazily from one source folder, so a job
touches only the tables its plan needs and Catalyst sees one plan from the
Parquet scans to the result. Staging models can be published as temp views
for SQL users (``publish_views``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeflow.config import apply_recommended_conf
from bridgeflow.operators import staging, valuation
from bridgeflow.sources import feeds
from bridgeflow.sources.tables import Sources, Workspace

FACT_TABLE = "fct_transfers_enriched"


class TransferModels:
    """The staged models and fact over one folder of landed tables."""

    def __init__(self, spark: SparkSession, source_dir: str):
        apply_recommended_conf(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.src = Sources(spark, source_dir)

    # Raw and lookup tables -------------------------------------------------
    @cached_property
    def raw_transfers(self) -> DataFrame:
        """The transfer export, spread over at least one partition per core.

        A large export already scans as many splits; a small one (a single
        row group) would run the whole pipeline in one task, so it is
        redistributed round-robin. The check reads only file metadata.
        """
        raw = self.src.transfers
        cores = self.spark.sparkContext.defaultParallelism
        if raw.rdd.getNumPartitions() < cores:
            raw = raw.repartition(cores)
        return raw

    @property
    def native_tokens(self) -> DataFrame:
        return feeds.load_native_tokens(self.src.native_tokens)

    @property
    def token_decimals(self) -> DataFrame:
        return feeds.load_token_decimals(self.src.token_decimals)

    @property
    def chain_registry(self) -> DataFrame:
        return self.src.chain_registry

    # Parsed feeds ----------------------------------------------------------
    @property
    def raw_token_prices(self) -> DataFrame:
        return feeds.price_points(self.src.price_responses)

    @cached_property
    def raw_eur_rates(self) -> DataFrame:
        return feeds.ingest_eur_rates(self.spark, self.src.fx_observations)

    @property
    def raw_fear_greed(self) -> DataFrame:
        return feeds.latest_pull_per_day(feeds.sentiment_items(self.src.sentiment_responses))

    # Staging ---------------------------------------------------------------
    @property
    def stg_transfers(self) -> DataFrame:
        return staging.stage_transfers(self.raw_transfers, self.native_tokens)

    @property
    def stg_token_prices(self) -> DataFrame:
        return staging.stage_token_prices(self.raw_token_prices, self.token_decimals)

    @property
    def stg_eur_rates(self) -> DataFrame:
        return staging.stage_eur_rates(self.raw_eur_rates)

    @property
    def stg_fear_greed(self) -> DataFrame:
        return staging.stage_fear_greed(self.raw_fear_greed)

    # Fact --------------------------------------------------------------------
    @property
    def fact(self) -> DataFrame:
        """The enriched fact as the models define it (exact-date joins, tick prices)."""
        return self._fact()

    @property
    def fact_by_day(self) -> DataFrame:
        """The same fact with each day's rows together, as ``store_fact`` takes it."""
        return self._fact(by_day=True)

    def _fact(self, by_day: bool = False) -> DataFrame:
        return valuation.enrich_transfers(
            self.stg_transfers, self.stg_token_prices, self.stg_eur_rates, self.stg_fear_greed, by_day=by_day
        )

    def daily_close_prices(self) -> DataFrame:
        return valuation.daily_close_prices(self.raw_token_prices, self.token_decimals)

    def fx_calendar(self) -> DataFrame:
        start, end = valuation.transfer_date_bounds(self.raw_transfers)
        return valuation.fx_forward_fill(self.spark, self.stg_eur_rates, start, end)

    def advertised_fact(self, by_day: bool = False) -> DataFrame:
        """The fact with one daily close price per token and forward-filled EUR rates."""
        return valuation.enrich_transfers(
            self.stg_transfers,
            self.daily_close_prices(),
            self.fx_calendar(),
            self.stg_fear_greed,
            rate_date_col="observed_date",
            rate_day_col="day",
            by_day=by_day,
        )

    def publish_views(self) -> None:
        """Expose the staging models by name for ``spark.sql`` (not stored)."""
        self.stg_transfers.createOrReplaceTempView("stg_transfers")
        self.stg_token_prices.createOrReplaceTempView("stg_token_prices")
        self.stg_eur_rates.createOrReplaceTempView("stg_eur_rates")
        self.stg_fear_greed.createOrReplaceTempView("stg_fear_greed")


def store_fact(ws: Workspace, fact: DataFrame, name: str = FACT_TABLE) -> DataFrame:
    """Write the fact, whose days lie together, partitioned by block_date and return the stored table."""
    return ws.replace(fact, name, partition_by="block_date").select(*[F.col(c) for c in fact.columns])

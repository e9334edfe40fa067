"""Journeys: transfers that pass the same money on from chain to chain, counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.operators.graph import connected_components
from bridgeflow.operators.valuation import with_volumes
from bridgeflow.sources.tables import Scratch

#: Names a transfer, and sorts transfers by time.
_TRANSFER = ("block_time", "tx_hash", "log_index")


def onward_links(transfers: DataFrame, chain_registry: DataFrame, most_hours: int = 24) -> DataFrame:
    """Pairs (src, dst) of transfers of which the second passes the first one's money on.

    It is the next thing that happens at the first one's receiver on the chain it arrives
    at, and happens at most ``most_hours`` later. Addresses are compared whatever their
    case; a null address or chain links nothing. Each transfer has at most one other
    before it and one after it.

    What happens at one address and chain is put in order hour by hour, and one row for
    each hour then connects the hours. So a wallet with much of the traffic is spread
    over as many tasks as it has busy hours.
    """
    ids = chain_registry.groupBy(F.col("chain_name").alias("source_chain")).agg(F.min("chain_id").alias("chain"))
    # A transfer that stays at its place leaves before it arrives.
    event = lambda arrives: F.struct(*_TRANSFER, F.lit(arrives).alias("arrives")).alias("event")
    sent = transfers.join(ids, "source_chain").select(F.lower("tx_from").alias("address"), "chain", event(False))
    received = transfers.select(F.lower("receiver").alias("address"), F.col("destination_chain_id").cast("bigint").alias("chain"), event(True))
    events = sent.unionByName(received).where("address IS NOT NULL AND chain IS NOT NULL")
    events = Scratch(transfers.sparkSession, "journeys").store(events.withColumn("hour", F.date_trunc("hour", "event.block_time")), "events")

    place = ["address", "chain"]
    in_hour = Window.partitionBy(*place, "hour").orderBy("event")
    ordered = events.select(*place, "hour", "event", F.lag("event").over(in_hour).alias("a"), F.lead("event").over(in_hour).isNull().alias("ends"))
    within = ordered.select("a", F.col("event").alias("b"))
    # The rows of an hour lie together by now, so its first and last event are found without moving them again.
    hours = ordered.where("a IS NULL OR ends").groupBy(*place, "hour").agg(F.min("event").alias("b"), F.max("event").alias("last"))
    between = hours.select(F.lag("last").over(Window.partitionBy(*place).orderBy("hour")).alias("a"), "b")
    soon = F.col("b.block_time") <= F.col("a.block_time") + F.make_dt_interval(hours=F.lit(most_hours))
    node = lambda side: F.struct(*[f"{side}.{c}" for c in _TRANSFER])
    return within.unionByName(between).where(F.col("a.arrives") & ~F.col("b.arrives") & soon).select(node("a").alias("src"), node("b").alias("dst"))


def bridge_journeys(transfers: DataFrame, prices: DataFrame, chain_registry: DataFrame) -> DataFrame:
    """One row for each run of transfers that pass money on, however long, or for a transfer on its own.

    ``transfers`` are staged, one row for each event; ``prices`` has one price for each chain,
    token and day. Key, source chain and USD volume are those of the first transfer, the final
    chain is where the last one goes.
    """
    price = prices.select(
        F.col("chain").alias("source_chain"), F.col("token_address").alias("sending_asset_id"), F.col("price_date").alias("block_date"),
        "price_usd", "decimals",
    )
    valued = with_volumes(
        transfers.join(price, ["source_chain", "sending_asset_id", "block_date"], "left").withColumn("usd_to_eur", F.lit(None).cast("double"))
    ).select(F.struct(*_TRANSFER).alias("node"), "source_chain", "volume_usd", "destination_chain_id")
    # A component's label is its smallest node: the journey's first transfer.
    members = connected_components(onward_links(transfers, chain_registry))
    journeys = valued.join(members, "node", "left").groupBy(F.coalesce("label", "node").alias("first")).agg(
        F.min_by(F.struct("source_chain", "volume_usd"), "node").alias("start"),
        F.max_by(F.struct("node.block_time", "destination_chain_id"), "node").alias("end"),
        F.count(F.lit(1)).alias("transfers"),
    )
    return journeys.select(
        "first.tx_hash", "first.log_index", "start.source_chain", F.col("end.destination_chain_id").alias("final_chain_id"), "transfers",
        F.col("first.block_time").alias("started_at"), F.col("end.block_time").alias("last_sent_at"), "start.volume_usd",
    )

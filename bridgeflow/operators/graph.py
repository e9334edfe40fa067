"""Graph analyses over transfers, as iterative DataFrame jobs.

Both algorithms keep their state in small DataFrames and store it every
round as Parquet in the session's checkpoint folder (``materialize``), so the
plan stays shallow and a lost executor recomputes one round only.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.sources.tables import Scratch, materialize


def transfer_edges(staged: DataFrame) -> DataFrame:
    """Undirected sender-receiver edges, lower-cased, both directions, distinct."""
    pairs = staged.where(F.col("tx_from").isNotNull() & F.col("receiver").isNotNull()).select(
        F.lower("tx_from").alias("a"), F.lower("receiver").alias("b")
    )
    both = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    return both.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (src, dst) with the smallest node of its connected component.

    Two steps alternate until the edges no longer change. In the first, every
    node hands its larger neighbours to its smallest one; in the second, its
    smaller neighbours. Edges keep their component, and end as stars around the
    smallest node, after a number of rounds that grows with the logarithm of
    the longest path. A round's minima are combined map-side and joined back,
    so a node with very many neighbours is split like any skewed join key.
    """
    scratch = Scratch(edges.sparkSession, "components")
    pairs = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    )
    # A node with only a loop has no other edge to survive in, so loops are kept apart.
    pairs = scratch.store(pairs.distinct(), "pairs")
    links = pairs.where(F.col("hi") != F.col("lo"))
    before, current = None, "pairs"
    for step in itertools.count():
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            links.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        to_smallest = _link_to_smallest(both, larger=True)
        downward = to_smallest.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
        name = f"links_{step}"
        links = scratch.store(_link_to_smallest(downward, larger=False).distinct(), name)
        if current != "pairs":
            scratch.drop(current)
        current = name
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("label"))
    loops = pairs.where(F.col("hi") == F.col("lo")).select(F.col("lo").alias("node"), F.col("lo").alias("label"))
    labels = links.select(F.col("hi").alias("node"), F.col("lo").alias("label")).unionByName(roots).unionByName(loops)
    return labels.groupBy("node").agg(F.min("label").alias("label"))


def _link_to_smallest(neighbours: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours ``v`` of each node ``u`` to the smallest node among ``u`` and them.

    ``larger`` moves only neighbours above ``u``; otherwise all neighbours lie
    below ``u`` and both they and ``u`` itself move.
    """
    smallest = neighbours.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    joined = neighbours.join(smallest, "u")
    if larger:
        return joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    moved = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(smallest.select(F.col("u").alias("hi"), F.col("m").alias("lo")))


def address_clusters(staged: DataFrame) -> DataFrame:
    """Every address on a transfer edge with its cluster id and cluster size."""
    labels = connected_components(transfer_edges(staged))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("address"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def chain_flow_edges(staged: DataFrame, chain_registry: DataFrame) -> DataFrame:
    """Weighted edges source chain -> destination chain name (staged row counts)."""
    names = chain_registry.groupBy(F.col("chain_id").alias("_id")).agg(F.min("chain_name").alias("dst"))
    flows = staged.select("source_chain", F.col("destination_chain_id").cast("bigint").alias("_dest"))
    named = flows.join(names, flows["_dest"] == names["_id"], "left")
    return (
        named.where(F.col("source_chain").isNotNull() & F.col("dst").isNotNull())
        .groupBy(F.col("source_chain").alias("src"), "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def flow_nodes(staged: DataFrame, chain_registry: DataFrame) -> DataFrame:
    """Every non-NULL source chain and every registry name matched by a destination id."""
    names = chain_registry.groupBy(F.col("chain_id").alias("_id")).agg(F.min("chain_name").alias("dst"))
    dests = staged.select(F.col("destination_chain_id").cast("bigint").alias("_dest")).distinct()
    matched = dests.join(names, dests["_dest"] == names["_id"]).select(F.col("dst").alias("node"))
    sources = staged.where(F.col("source_chain").isNotNull()).select(F.col("source_chain").alias("node"))
    return sources.unionByName(matched).distinct()


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, squarings: int = 12) -> DataFrame:
    """Exact-to-rounding PageRank of a small weighted graph by repeated squaring.

    PageRank with damping d, uniform teleport and dangling mass spread over
    all N nodes equals, after normalising, the stationary distribution of a
    chain with one extra teleport state T: a node follows an out-edge with
    probability d * w / out, and otherwise (or, if it has no out-edges, always)
    moves to T; T moves to every node with probability 1 / N. The chain is
    made lazy ((I + M) / 2, same stationary distribution, aperiodic) and its
    transition matrix is squared ``squarings`` times (2^12 = 4096 steps); any
    column of the result is the stationary distribution, and
    rank(b) = pi(b) / (1 - pi(T)).

    Each squaring is one equi-join on the middle state and one aggregation
    over at most (N + 1)^2 entries; the matrix is stored every third squaring.
    """
    teleport = "\u0000teleport"
    nodes = materialize(nodes.select(F.col("node").cast("string").alias("node")).distinct(), "pagerank_nodes")
    everything = Window.partitionBy()
    out = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    follow = edges.join(out, "src").select(
        F.col("dst").alias("i"), F.col("src").alias("j"), (F.lit(damping) * F.col("w") / F.col("_out")).alias("p")
    )
    leave = nodes.join(out, nodes["node"] == out["src"], "left").select(
        F.lit(teleport).alias("i"),
        F.col("node").alias("j"),
        F.when(F.col("_out").isNull(), F.lit(1.0)).otherwise(F.lit(1.0 - damping)).alias("p"),
    )
    arrive = nodes.select(
        F.col("node").alias("i"), F.lit(teleport).alias("j"), (F.lit(1.0) / F.count(F.lit(1)).over(everything)).alias("p")
    )
    states = nodes.select(F.col("node").alias("s")).unionByName(nodes.limit(1).select(F.lit(teleport).alias("s")))
    stay = states.select(F.col("s").alias("i"), F.col("s").alias("j"), F.lit(1.0).alias("p"))
    moves = follow.unionByName(leave).unionByName(arrive).unionByName(stay)
    matrix = materialize(moves.groupBy("i", "j").agg((F.sum("p") / F.lit(2.0)).alias("p")), "pagerank_matrix")
    for step in range(1, squarings + 1):
        left = matrix.select("i", F.col("j").alias("m"), F.col("p").alias("_pl"))
        right = matrix.select(F.col("i").alias("m"), "j", F.col("p").alias("_pr"))
        matrix = left.join(right, "m").groupBy("i", "j").agg(F.sum(F.col("_pl") * F.col("_pr")).alias("p"))
        # Both join sides are the same plan, so Spark computes it once; storing
        # every third square keeps the plan shallow.
        if step % 3 == 0 or step == squarings:
            matrix = materialize(matrix, "pagerank_matrix")
    pi = matrix.where(F.col("j") == F.lit(teleport)).select("i", "p")
    at_teleport = F.max(F.when(F.col("i") == F.lit(teleport), F.col("p"))).over(everything)
    ranks = pi.select("i", (F.col("p") / (F.lit(1.0) - at_teleport)).alias("rank")).where(F.col("i") != F.lit(teleport))
    return nodes.join(ranks, nodes["node"] == ranks["i"], "left").select(
        F.col("node").alias("chain"), F.coalesce(F.col("rank"), F.lit(0.0)).alias("rank")
    )

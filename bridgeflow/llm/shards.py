"""Shards that all hold the same mixture of sources.

Rows are shuffled within their source and spread evenly over the line from 0 to
1: row k of n lies at (k + 1/2) / n. Any stretch of that line holds each source
in its proportion, so cutting the rows there into equal parts gives shards of
the whole's mixture, their sizes at most one row apart.

Rows are numbered by a range partitioning and the sizes of its parts. No task
holds a whole source, and texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.sources.tables import Scratch


def mixed_shards(
    documents: DataFrame,
    shards: int = 40,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Shard and place of every row of ``documents``.

    Columns: the id, ``source``, ``size`` (UTF-8 bytes of the text), ``text_crc32``
    (unsigned, of those bytes), ``shard`` (from 0) and ``slot`` (its place there,
    from 0 without gaps). Null texts count as empty; rows without a source form
    a source of their own. Repeated rows get a place each, in any order.
    """
    scratch = Scratch(documents.sparkSession, "shards")
    data = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.octet_length(data).alias("size"), F.crc32(data).alias("crc")
    )
    # A null never equals another in a join, so sources get a name that is never null.
    rows = rows.withColumn("stratum", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed), "id", "crc"))

    within = _numbered(rows, ["stratum"], ["order", "id"], scratch, "within_source")
    spread = within.withColumn("at", (F.col("number") + 0.5) / F.col("total")).drop("number", "total")
    placed = _numbered(spread.withColumn("all", F.lit(0)), ["all"], ["at", "stratum"], scratch, "over_all")

    shard = F.expr(f"cast((number * {shards}) div total as int)")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        F.col("id").alias(id_column), "source", F.col("size").cast("long").alias("size"), F.col("crc").alias("text_crc32"), "shard",
        (F.col("number") - first).alias("slot"),
    )


def _numbered(rows: DataFrame, group: list[str], order: list[str], scratch: Scratch, name: str) -> DataFrame:
    """``rows`` with ``number``, the place in their group from 0, and ``total``, the group's size."""
    sort = [*group, *order]
    # The new ids hold the partition in their upper bits and count its rows in the lower 33.
    ordered = rows.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("place", F.monotonically_increasing_id())
    ordered = scratch.store(ordered, name).withColumn("part", F.shiftright("place", 33))
    parts = ordered.groupBy(*group, "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *group, "part", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"), F.sum("rows").over(whole).alias("total")
    )
    numbered = ordered.join(parts, [*group, "part"])
    return numbered.withColumn("number", F.col("place") - F.col("first") + F.col("before")).drop("place", "part", "first", "before")

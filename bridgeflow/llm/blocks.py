"""Comparing the members of a group with each other in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, group: list[str], key: str, size: Column, most: int) -> DataFrame:
    """Deal each group into blocks of about ``most`` in ``size`` and pair every block with every other and itself.

    A row comes once for each pair (``left``, ``right``) that its own ``block``
    is part of. A group that fits one block makes one task, a larger one as many
    as it has pairs, so no member misses another.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.sum(size) / most).cast("int").alias("blocks"))
    placed = members.join(sizes, group).withColumn("block", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int"))
    paired = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    ends = {"left": F.least("block", "with"), "right": F.greatest("block", "with")}
    return paired.withColumns(ends).drop("with", "blocks")

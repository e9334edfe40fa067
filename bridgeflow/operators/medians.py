"""Exact and approximate medians per group, in bounded memory whatever a group's size.

The exact median takes two passes. The first finds, from Spark's fixed-size quantile
summaries, two values that the middle of each group lies between, with a margin of
several times their error. The second counts the values below them and picks the middle
from the few between them, repeated values counted once. All groups go this way, the
largest included, and no step brings a whole group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgeflow.sources.tables import materialize

#: A summary finds ranks to within one ``ACCURACY``-th of a group; the margin is five times that.
ACCURACY = 10_000
MARGIN = 5 / ACCURACY
#: Up to so many groups, every task gets the bounds of all; with more, the values are shuffled to them.
SENT_GROUPS = 500_000


def exact_median_by_group(df: DataFrame, keys: Sequence[str], value: str, alias: str = "median") -> DataFrame:
    """Exact median of the non-NULL ``value`` per group (mean of the two middle values).

    Groups whose values are all NULL are absent from the result; NULL keys are
    groups of their own. ``df`` is read twice, so it should be a stored table.
    """
    values = df.where(F.col(value).isNotNull()).select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col(value).alias("_v"))
    own = [f"_k{i}" for i in range(len(keys))]
    around = F.percentile_approx("_v", [0.5 - MARGIN, 0.5 + MARGIN], ACCURACY)
    bounds = values.groupBy(*own).agg(around.alias("_around"), F.count(F.lit(1)).alias("_n"))
    bounds = bounds.select(*[F.col(k).alias(f"{k}_") for k in own], F.col("_around")[0].alias("_low"), F.col("_around")[1].alias("_high"), "_n")
    # Stored and counted first: while the number of groups is unknown, Spark would shuffle and sort every value to find its bounds.
    bounds = materialize(bounds, "median_bounds")
    if bounds.count() <= SENT_GROUPS:
        bounds = F.broadcast(bounds)

    near = values.join(bounds, [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in own]).where(F.col("_v") <= F.col("_high"))
    # All values below the lower bound are counted as one, without a value.
    counted = near.groupBy(*own, F.when(F.col("_v") >= F.col("_low"), F.col("_v")).alias("_v")).agg(
        F.count(F.lit(1)).alias("_times"), F.first("_n").alias("_n")
    )
    upward = Window.partitionBy(*own).orderBy(F.col("_v").asc_nulls_first())
    ranked = counted.withColumn("_upto", F.sum("_times").over(upward))
    middle = []
    for rank in (F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1):
        at = (F.col("_upto") >= rank) & (F.col("_upto") - F.col("_times") < rank)
        found = F.max(F.when(at, F.col("_v")))
        middle.append(F.when(found.isNull(), F.raise_error(F.lit("a quantile summary missed the middle"))).otherwise(found))
    return ranked.groupBy(*own).agg(((middle[0] + middle[1]) / 2).alias(alias)).select(
        *[F.col(o).alias(k) for o, k in zip(own, keys)], alias
    )


def approx_median_by_group(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    alias: str = "approx_median",
    accuracy: int = 10_000,
    count_alias: str | None = None,
) -> DataFrame:
    """Approximate median per group with rank error at most n / ``accuracy``.

    ``percentile_approx`` keeps a fixed-size quantile summary per group and
    merges summaries, so memory per group is bounded whatever its size. The
    result is one of the group's values; NULL when the group has none.
    ``count_alias`` adds the exact row count of the group in the same pass.
    """
    aggs = [F.percentile_approx(value, 0.5, accuracy).alias(alias)]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*keys).agg(*aggs)

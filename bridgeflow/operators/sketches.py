"""Frequent values in bounded memory, by Spark's own frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_values(values: DataFrame, col: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Values with count at least ``support * N`` (and perhaps down to ``support - error``).

    Estimates are within ``error * N`` of the true counts. NULL is a value of its own.
    """
    # A sketch with room for n values overcounts by at most 3.5 / n of all rows; half the error is left as margin.
    room = math.ceil(7 / error)
    most = math.ceil(1 / (support - error))  # no more values can be that frequent
    # The sketch sees text only, so NULL is written as "n" and a value with "v" before it.
    marked = values.select(F.coalesce(F.concat(F.lit("v"), F.col(col).cast("string")), F.lit("n")).alias("marked"))
    found = marked.agg(F.expr(f"approx_top_k(marked, {most}, {room})").alias("top"), F.count(F.lit(1)).alias("total"))
    value = F.when(F.col("marked") != "n", F.substring("marked", 2, 2**31 - 1))
    return (
        found.select("total", F.inline("top").alias("marked", "approx_count"))
        .where(F.col("approx_count") >= F.lit(support - error / 2) * F.col("total"))
        .select(value.alias(col), "approx_count")
        .orderBy(F.col("approx_count").desc())
    )

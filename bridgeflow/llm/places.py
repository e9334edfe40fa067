"""Choosing rows of a large table by where they stand in its files, so that their texts aren't moved.

A join sends both of its sides across the cluster once neither is small. The rows
wanted are few bytes though: one bit for each row of the table, which all tasks can hold.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgeflow.sources.tables import Scratch

#: Where a row stands: its file, and its run of 64 rows and place in it.
PLACE = (
    "xxhash64(_metadata.file_path) AS file",
    "shiftright(_metadata.row_index, 6) AS run",
    "CAST(_metadata.row_index % 64 AS int) AS nth",
)


def with_places(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """``rows`` with the columns of ``PLACE``; a table that isn't read from files is stored first."""
    try:
        return rows.selectExpr("*", *PLACE)
    except AnalysisException:
        return scratch.store(rows, "placed_rows").selectExpr("*", *PLACE)


def mark_places(placed: DataFrame, chosen: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``placed`` with ``marked``, whether a row's place is one of ``chosen``, instead of the place.

    ``name`` is the table in ``scratch`` that holds the marks.
    """
    bits = scratch.store(chosen.groupBy("file", "run").agg(F.expr("bit_or(shiftleft(1L, nth))").alias("bits")), name)
    marked = F.coalesce(F.getbit("bits", F.col("nth")) == 1, F.lit(False))
    return placed.join(F.broadcast(bits), ["file", "run"], "left").withColumn("marked", marked).drop("file", "run", "nth", "bits")

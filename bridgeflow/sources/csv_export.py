"""CSV form of the raw transfer export and of the lookup files.

Columns are matched by header name, never by position, so a reordered export
still loads correctly. Every field is read as text and converted with safe
casts; the JSON payload keeps its quotes and commas because the reader treats
a doubled quote inside a quoted field as an escaped quote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow.sources.schemas import RAW_TRANSFERS

#: Both sides keep blanks at either end, and a line ends only at a line feed outside quotes.
_TEXT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_OPTIONS = {**_TEXT_OPTIONS, "multiLine": "true", "mode": "PERMISSIVE"}


#: Fields may hold line breaks, so a task reads a whole file; files of this many rows let many tasks read an export.
ROWS_PER_FILE = 100_000


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV with every column read as text (no inference pass)."""
    return spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false").csv(path)


def _typed(text: DataFrame, schema: T.StructType) -> DataFrame:
    present = set(text.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            value = F.col(f"`{field.name}`")
            value = F.when(value == "", F.lit(None)).otherwise(value)
            cols.append(value.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return text.select(*cols)


def read_transfers_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw transfer export from CSV, typed like the Parquet export."""
    return _typed(read_csv_text(spark, path), RAW_TRANSFERS)


def read_seed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A small lookup file (native tokens, token decimals); an empty field is NULL."""
    return _typed(read_csv_text(spark, path), schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as headered CSV that reads back unchanged, but for empty text, which becomes NULL."""
    times = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    df.write.mode("overwrite").options(**_TEXT_OPTIONS, **times, quoteAll="true", maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def infer_csv_schema(spark: SparkSession, path: str) -> DataFrame:
    """Column names and the types Spark infers from the data, in file order."""
    inferred = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "true").csv(path)
    rows = [(f.name, f.dataType.simpleString()) for f in inferred.schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string")

"""Reading landed tables and writing stored ones.

``read_source`` reads one landed Parquet table with its declared schema.
``Workspace`` is a folder of stored Parquet tables whose writes are published as
their last step, for whole tables, single partitions or several tables at once.
"""

from __future__ import annotations

import contextlib
import json
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgeflow.config import checkpoint_dir
from bridgeflow.sources.schemas import SOURCE_SCHEMAS


#: How Spark names the partition of rows without a value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Whether Spark removes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a landed table; columns are bound by name to the declared schema."""
    schema = SOURCE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(source_path(source_dir, name))
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


class Sources:
    """Lazy accessors for the landed tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @property
    def transfers(self) -> DataFrame:
        return self.table("bridge_transfers")

    @property
    def price_responses(self) -> DataFrame:
        return self.table("price_responses")

    @property
    def fx_observations(self) -> DataFrame:
        return self.table("fx_observations")

    @property
    def sentiment_responses(self) -> DataFrame:
        return self.table("sentiment_responses")

    @property
    def native_tokens(self) -> DataFrame:
        return self.table("native_tokens")

    @property
    def token_decimals(self) -> DataFrame:
        return self.table("token_decimals")

    @property
    def chain_registry(self) -> DataFrame:
        return self.table("chain_registry")


class Workspace:
    """A folder of stored Parquet tables that are always whole.

    Every write goes to a new folder. Which folders make up each table stands in one
    small file, the latest of the workspace's lists, and a write is published by putting
    a new list in place as its last step. A write that fails before that changes nothing,
    and a read that has begun keeps the rows it began with. ``together`` publishes the
    writes of several tables at once. A workspace has one writer at a time.

    Folders that no longer belong to a table are left for whoever clears up the storage;
    ``unused_folders`` names them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Within ``together``: number of the list that was the latest, and the tables as written since.
        self._open: tuple[int, dict[str, dict]] | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _hadoop(self, path: str):
        """The file system of a path, and the path as that file system knows it."""
        sc = self.spark.sparkContext
        place = sc._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(sc._jsc.hadoopConfiguration()), place

    def _names(self, path: str) -> list[str]:
        """Names in a folder, none if it doesn't exist."""
        fs, place = self._hadoop(path)
        return [status.getPath().getName() for status in fs.listStatus(place)] if fs.exists(place) else []

    def _latest(self) -> tuple[int, dict[str, dict]]:
        """Number of the latest list, and the schema and folders of every table in it."""
        if self._open:
            return self._open
        number = max((int(name) for name in self._names(self.path("_lists")) if name.isdigit()), default=0)
        if not number:
            return 0, {}
        fs, place = self._hadoop(f"{self.path('_lists')}/{number}")
        stream = fs.open(place)
        try:
            return number, json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _tables(self) -> dict[str, dict]:
        return self._latest()[1]

    def _publish(self, after: int, tables: dict[str, dict]) -> None:
        """Put a new list in place after the one it was made from: written under another name first, then renamed."""
        fs, draft = self._hadoop(f"{self.path('_lists')}/draft-{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        try:
            stream.write(json.dumps(tables).encode())
        finally:
            stream.close()
        _, place = self._hadoop(f"{self.path('_lists')}/{after + 1}")
        if fs.exists(place) or not fs.rename(draft, place):
            raise RuntimeError(f"another writer has changed {self.root}")

    @contextlib.contextmanager
    def together(self) -> Iterator[None]:
        """Publish all writes made inside at once, or none of them if one fails; reads inside see them already."""
        number, tables = self._latest()
        self._open = number, dict(tables)
        try:
            yield
            written = self._open[1]
        finally:
            self._open = None
        self._publish(number, written)

    def _put(self, name: str, table: dict) -> None:
        number, tables = self._latest()
        tables[name] = table
        if not self._open:
            self._publish(number, tables)

    def _write(self, df: DataFrame, name: str, partition_by: str | None = None) -> list[str]:
        """Write rows to a new folder and name what belongs to the table: the folder, or each partition in it."""
        folder = f"write=w{uuid.uuid4().hex}"
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(f"{self.path(name)}/{folder}")
        if not partition_by:
            return [folder]
        return [f"{folder}/{part}" for part in self._names(f"{self.path(name)}/{folder}") if part.startswith(f"{partition_by}=")]

    def has_files(self, name: str) -> bool:
        """Whether a stream, which keeps its own record of what is complete, has written to the folder."""
        return any("=" in child for child in self._names(self.path(name)))

    def exists(self, name: str) -> bool:
        return name in self._tables()

    def read(self, name: str, schema: T.StructType | None = None, partitions: Iterable | None = None) -> DataFrame:
        """The stored rows; with ``partitions``, those of these values alone, without a look at other folders."""
        table = self._tables()[name]
        schema = schema or T.StructType.fromJson(table["schema"])
        wanted = None if partitions is None else {_folder_value(v) for v in partitions}
        folders = [f"{self.path(name)}/{f}" for f in table["folders"] if wanted is None or f.split("=")[-1] in wanted]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*folders).select(schema.fieldNames())

    def partitions(self, name: str) -> list[str | None]:
        """Values of a partitioned table's partitions as text, read from its list alone."""
        return _partition_values(self._tables()[name]["folders"])

    def replace(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Replace the whole table with ``df`` and return the stored table."""
        self._put(name, {"schema": df.schema.jsonValue(), "folders": self._write(df, name, partition_by)})
        return self.read(name)

    def replace_if_nonempty(self, df: DataFrame, name: str) -> bool:
        """Replace the table only when ``df`` has a row; keep the old one otherwise."""
        if df.isEmpty():
            return False
        self.replace(df, name)
        return True

    def replace_partitions(self, df: DataFrame, name: str, partition_by: str, values: Iterable) -> None:
        """Replace the partitions of ``values`` with the rows that ``df`` has of them; the others stay as they are.

        A partition without rows in ``df`` is gone afterwards.
        """
        values = set(values)
        column, known = F.col(partition_by), [v for v in values if v is not None]
        wanted = column.isin(known) if None not in values else column.isin(known) | column.isNull()
        replaced = {f"{partition_by}={_folder_value(v)}" for v in values}
        table = self._tables().get(name, {"folders": []})
        kept = [folder for folder in table["folders"] if folder.split("/")[-1] not in replaced]
        self._put(name, {"schema": df.schema.jsonValue(), "folders": kept + self._write(df.where(wanted), name, partition_by)})

    def append(self, df: DataFrame, name: str, partition_by: str | None = None) -> list[str | None]:
        """Add rows to a table; return the partitions that got some, as ``partitions`` does."""
        table, added = self._tables().get(name, {"folders": []}), self._write(df, name, partition_by)
        self._put(name, {"schema": df.schema.jsonValue(), "folders": table["folders"] + added})
        return _partition_values(added)

    def unused_folders(self) -> list[str]:
        """Folders of earlier or failed writes that no table reads any more."""
        used = {f"{name}/{folder.split('/')[0]}" for name, table in self._tables().items() for folder in table["folders"]}
        written = [f"{name}/{folder}" for name in self._names(self.root) for folder in self._names(self.path(name)) if folder.startswith("write=")]
        return [self.path(folder) for folder in sorted(written) if folder not in used]


def _folder_value(value) -> str:
    return NULL_PARTITION if value is None else str(value)


def _partition_values(folders: list[str]) -> list[str | None]:
    values = [folder.split("=")[-1] for folder in folders]
    return [None if v == NULL_PARTITION else v for v in values]


def small_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few rows made by the driver, as a table that needs no Python worker to be read."""
    return spark.createDataFrame(pd.DataFrame(rows, columns=schema.fieldNames(), dtype=object), schema)


class Scratch:
    """Tables that one job stores on its way, in a new folder under the checkpoint folder.

    Storing cuts the lineage as ``DataFrame.checkpoint`` does, but computes the
    input a single time (an RDD checkpoint recomputes it to write the files).
    The folder is shared by the whole cluster, so a lost executor never loses
    the stored rows. ``drop`` removes a table once nothing reads it any more.
    What was shuffled to compute a table leaves the disks as soon as it is stored;
    Spark would keep it until the driver happens to collect its garbage.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._stored: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP, None)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(SHUFFLE_CLEANUP)
            else:
                self.spark.conf.set(SHUFFLE_CLEANUP, before)
        self._stored.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        self._stored.remove(name)
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once, store it in the checkpoint folder and read it back (see ``Scratch``)."""
    return Scratch(df.sparkSession, "materialized").store(df, label)

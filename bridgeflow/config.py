"""Session settings, workspace and checkpoint locations.

Jobs never assume a machine-local folder. Stored tables go to a workspace
under the session's warehouse (or ``spark.bridgeflow.workspace`` when set);
lineage is cut with ``DataFrame.checkpoint`` into the cluster's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.bridgeflow.workspace"

# Runtime settings the jobs are written for. AQE re-plans joins and coalesces
# shuffle partitions from runtime statistics; skew join splits hot keys.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Fall back from whole-stage code generation when a generated method is too
    # large for the JVM's JIT (8000 bytecodes): wide staging projections would
    # otherwise run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A task writes the files of this many partitions side by side; only with more does it sort its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "40",
    # Hashes and addresses are hexadecimal text, which Snappy stores at full length and Zstandard at half.
    "spark.sql.parquet.compression.codec": "zstd",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs are tuned for."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)


#: Text that Python is sent, and sends back, at once. Spark counts rows otherwise, 10,000 of them however long.
TEXT_BATCH_BYTES = 1 << 22


def bound_text_batches(spark: SparkSession) -> None:
    """Hand texts to Python tasks in batches of bounded size, so that their memory doesn't grow with the texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(TEXT_BATCH_BYTES))


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def workspace_root(spark: SparkSession) -> str:
    """Root folder for stored tables: the explicit setting, else the warehouse."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/bridgeflow"


def dataset_key(source_dir: str) -> str:
    """Short stable name for a source folder, so datasets never share tables."""
    norm = os.path.normpath(_strip_scheme(source_dir))
    base = os.path.basename(norm) or "root"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"


def job_workspace(spark: SparkSession, source_dir: str, job: str) -> str:
    """Folder holding the tables one job writes for one source dataset."""
    return f"{workspace_root(spark)}/{dataset_key(source_dir)}/{job}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; falls back to one inside the workspace."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or workspace_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target

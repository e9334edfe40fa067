"""Which rows a job moves between tasks, sorts and stores, seen from its plans and files."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pytest

from bridgeflow.llm.domain_score import PLACE, mark_targets
from bridgeflow.operators import marts
from bridgeflow.operators.medians import exact_median_by_group
from bridgeflow.operators.valuation import enrich_transfers
from bridgeflow.config import TEXT_BATCH_BYTES, apply_recommended_conf, bound_text_batches
from bridgeflow.sources.csv_export import ROWS_PER_FILE, write_csv
from bridgeflow.sources.schemas import FACT
from bridgeflow.sources.tables import Scratch, Workspace
from corpus_pipeline import keep_one_of_similar

JOIN_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
DAY = "DATE'2026-02-01'"


@pytest.fixture()
def large_tables(spark):
    """Joins as Spark plans them when both tables are large."""
    before = spark.conf.get(JOIN_LIMIT)
    spark.conf.set(JOIN_LIMIT, "-1")
    yield
    spark.conf.set(JOIN_LIMIT, before)


def _fact(spark, **layout):
    computed = {"price_usd", "decimals", "amount_adjusted", "volume_usd", "volume_eur", "usd_to_eur", "eur_rate_date", "fear_greed_score", "fear_greed_label"}
    given = {"source_chain": "'bob'", "sending_asset_id": "'0x1'", "block_date": DAY, "amount_raw": "id * 100D"}
    columns = [f"CAST({given.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in FACT if f.name not in computed]
    transfers = spark.range(1, 3).selectExpr(*columns)
    prices = spark.range(1, 4).selectExpr("'bob' AS chain", "'0x1' AS token_address", f"{DAY} AS price_date", "id * 1D AS price_usd", "2 AS decimals")
    rates = spark.sql(f"SELECT {DAY} AS rate_date, 0.5D AS usd_to_eur")
    sentiment = spark.sql(f"SELECT {DAY} AS fear_greed_date, 40 AS fear_greed_score, 'Fear' AS fear_greed_label")
    return enrich_transfers(transfers, prices, rates, sentiment, **layout)


def test_a_transfer_is_moved_once_and_not_for_each_of_its_prices(spark):
    fact = _fact(spark, by_day=True)
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Generate") < plan.index("RebalancePartitions")
    assert sorted(r.volume_eur for r in fact.collect()) == [0.5, 1.0, 1.0, 1.5, 2.0, 3.0]


def test_the_first_level_of_the_chain_mart_sorts_no_rows(spark):
    partial = _fact(spark).groupBy(*marts.CHAIN_DAY_KEYS).agg(*marts.chain_day_measures())
    assert "SortAggregate" not in partial._jdf.queryExecution().executedPlan().toString()


def test_hexadecimal_text_is_stored_at_about_half_its_length(spark, scratch_dir):
    apply_recommended_conf(spark)
    ws = Workspace(spark, scratch_dir)
    ws.replace(spark.range(0, 20_000, 1, 1).selectExpr("sha2(CAST(id AS string), 256) AS hash"), "hashes")
    sizes = [os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(ws.path("hashes")) for f in files if f.endswith(".parquet")]
    assert 0 < sum(sizes) < 0.65 * 20_000 * 64


def test_a_csv_export_is_written_as_files_for_many_tasks(spark, scratch_dir):
    write_csv(spark.range(0, 2 * ROWS_PER_FILE + 1, 1, 1), f"{scratch_dir}/export")
    assert len([f for f in os.listdir(f"{scratch_dir}/export") if f.endswith(".csv")]) == 3


def test_values_are_not_shuffled_to_the_bounds_of_their_medians(spark, large_tables):
    medians = exact_median_by_group(spark.range(0, 99).selectExpr("id % 3 AS k", "id * 1D AS v"), ["k"], "v")
    assert "SortMergeJoin" not in medians._jdf.queryExecution().executedPlan().toString()
    assert {r.k: r.median for r in medians.collect()} == {0: 48.0, 1: 49.0, 2: 50.0}


def test_texts_are_not_moved_to_find_those_of_the_target(spark, scratch_dir, large_tables):
    spark.range(0, 200, 1, 3).selectExpr("id % 150 AS doc_id", "concat('w', id) AS text").write.parquet(f"{scratch_dir}/docs")
    docs = spark.read.parquet(f"{scratch_dir}/docs")
    marked = mark_targets(docs.selectExpr("doc_id AS id", "text", *PLACE), spark.range(0, 300, 7).toDF("target_id"), Scratch(spark, "marked"))
    assert "Exchange hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()
    assert {r.text for r in marked.where("target").collect()} == {f"w{i}" for i in range(200) if i % 150 % 7 == 0}
    assert marked.count() == 200


def test_texts_are_not_moved_to_drop_similar_ones(spark, scratch_dir, large_tables):
    spark.range(0, 90, 1, 3).selectExpr("id AS doc_id", "concat('some words of text ', id % 60) AS text").write.parquet(f"{scratch_dir}/docs")
    kept = keep_one_of_similar(spark, spark.read.parquet(f"{scratch_dir}/docs"), scratch_dir)
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))


def test_long_texts_reach_python_in_small_batches(spark):
    bound_text_batches(spark)
    sizes = spark.range(0, 3000, 1, 1).selectExpr("repeat('long text ', 1000) AS text").mapInArrow(
        lambda batches: (pa.RecordBatch.from_pydict({"bytes": [b.nbytes]}) for b in batches), "bytes long"
    )
    assert max(r.bytes for r in sizes.collect()) < 2 * TEXT_BATCH_BYTES


def test_shuffled_rows_leave_the_disk_once_a_table_is_stored(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before = shuffled()
    stored = Scratch(spark, "shuffled").store(spark.range(0, 1000, 1, 3).repartition(2), "rows")
    for _ in range(50):  # the files go shortly after the query's end
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert stored.count() == 1000

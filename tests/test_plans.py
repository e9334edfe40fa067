"""Plan shape of the main jobs: JVM-only expressions, pruned scans, no cartesian products."""

from __future__ import annotations

from bridgeflow.operators import marts
from bridgeflow.plans.models import TransferModels
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_and_no_cartesian(spark):
    plan = _plan(TransferModels(spark, data_dir("sf0.001")).fact)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_mart_scan_reads_only_needed_columns(spark):
    m = TransferModels(spark, data_dir("sf0.001"))
    plan = _plan(marts.daily_volume_by_chain(m.fact))
    scan = [line for line in plan.splitlines() if "bridge_transfers.parquet" in line][0]
    for unused in ("evt_tx_from", "evt_tx_to", "evt_tx_index", "ingested_at", "contract_address"):
        assert unused not in scan


def test_status_filter_pushed_to_price_scan(spark):
    plan = _plan(TransferModels(spark, data_dir("sf0.001")).stg_token_prices)
    scan = [line for line in plan.splitlines() if "price_responses.parquet" in line][0]
    assert "EqualTo(status,200)" in scan

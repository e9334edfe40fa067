"""Every job with reference SQL matches it, on the small dataset and on the odd one."""

from __future__ import annotations

import os

import pytest

from bridgeflow.plans import jobs
from bridgeflow.plans.reference_sql import model_sql, reference_sql
from tests.compare import compare, duckdb_rows
from tests.conftest import data_dir

SQL = reference_sql() | model_sql()

# Jobs whose results hinge on odd rows (NULLs, repeats, broken payloads).
ODD_CASES = (
    "daily_volume_by_chain",
    "daily_volume_by_bridge",
    "daily_volume_by_integrator",
    "dedupe_raw_transfers",
    "quarantine_invalid_transfers",
    "ingest_token_prices",
    "ingest_fear_greed",
    "ingest_eur_rates",
    "price_skip_report",
    "transfers_by_token",
    "top_integrators",
    "token_dimension",
    "fx_forward_fill",
    "daily_close_prices",
    "stream_dedupe_transfers",
    "token_price_gaps",
    "sender_activity_by_day",
)


@pytest.fixture(scope="module")
def check(spark, tmp_path_factory):
    """Compare a job with its SQL, which reads the staged transfers and the fact as the library stores them."""
    stored: dict[str, dict[str, str]] = {}

    def check(folder: str, name: str) -> None:
        if folder not in stored:
            root = tmp_path_factory.mktemp("models")
            stored[folder] = {"stg_transfers": f"{root}/stg_transfers", "fct": f"{root}/fct"}
            jobs.stage_transfers(spark, folder).write.parquet(stored[folder]["stg_transfers"])
            jobs.build_transfer_fact(spark, folder).write.parquet(stored[folder]["fct"])
        result = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
        _, expected = duckdb_rows(folder, SQL[name], stored[folder])
        assert compare(result, expected) is None, compare(result, expected)

    return check


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(check, name):
    check(data_dir("sf0.001"), name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(check, name):
    folder = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd")
    if not os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
        if not os.path.isdir(folder):
            pytest.skip("no odd dataset next to the test data")
    else:
        folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    check(folder, name)

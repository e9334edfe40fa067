"""Loading the transfer export from CSV text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bridgeflow.operators.profiling import count_by_chain
from bridgeflow.sources.csv_export import infer_csv_schema, read_transfers_csv
from bridgeflow.sources.tables import Workspace


def load_transfers_csv(ws: Workspace, path: str) -> DataFrame:
    """Replace the raw transfers table by the rows of a CSV export and return it.

    Columns are bound by header name. Beside the table two reports are stored: the rows per
    chain, and the column types that the text suggests, to notice an export that has changed.
    All three are published together, so a failed load leaves the earlier ones.
    """
    with ws.together():
        stored = ws.replace(read_transfers_csv(ws.spark, path), "raw_transfers")
        ws.replace(count_by_chain(stored), "raw_transfers_by_chain")
        ws.replace(infer_csv_schema(ws.spark, path).coalesce(1), "raw_transfers_inferred_types")
    return ws.read("raw_transfers")

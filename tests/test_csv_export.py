"""CSV export round trips, header binding and schema inference."""

from __future__ import annotations

import datetime as dt

from bridgeflow.sources.csv_export import infer_csv_schema, read_seed_csv, read_transfers_csv, write_csv
from bridgeflow.sources.schemas import NATIVE_TOKENS, RAW_TRANSFERS
from tests.builders import ZERO, transfer
from tests.compare import compare


def test_round_trip_keeps_payload_quotes_and_commas(spark, scratch_dir):
    rows = [
        transfer("a", 0, "arbitrum", dt.date(2026, 2, 10), ZERO, "1"),
        transfer("b", 1, "gnosis", dt.date(2026, 2, 11), None, "2",
                 raw_payload='{"bridge": "say \\"hi\\", then, go", "minAmount": "3"}'),
        transfer("c", 2, None, dt.date(2026, 2, 12), ZERO, "3", raw_payload=None),
    ]
    # A row with no block date and no payload.
    rows[2] = rows[2][:4] + (None,) + rows[2][5:10] + (None,) + rows[2][11:]
    df = spark.createDataFrame(rows, RAW_TRANSFERS)
    write_csv(df, scratch_dir + "/csv")
    back = read_transfers_csv(spark, scratch_dir + "/csv")
    assert compare([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()]) is None


def test_columns_bind_by_header_not_position(spark, scratch_dir):
    df = spark.createDataFrame([transfer("a", 7, "bob", dt.date(2026, 2, 10), ZERO, "1")], RAW_TRANSFERS)
    reordered = df.select(*reversed(df.columns))
    write_csv(reordered, scratch_dir + "/csv")
    [row] = read_transfers_csv(spark, scratch_dir + "/csv").collect()
    assert row.evt_index == 7 and row.chain == "bob" and row.evt_tx_hash == "a"


def test_seed_empty_field_is_null(spark, scratch_dir):
    path = scratch_dir + "/seed.csv"
    with open(path, "w") as fh:
        fh.write("chain_name,wrapped_native_token_address,native_symbol,notes\n")
        fh.write("sophon,,WSOPH,no address\n")
    [row] = read_seed_csv(spark, path, NATIVE_TOKENS).collect()
    assert row.wrapped_native_token_address is None and row.notes == "no address"


def test_infer_schema_lists_columns_in_order(spark, scratch_dir):
    df = spark.createDataFrame([(1, 2.5, "x")], "a int, b double, c string")
    df.write.option("header", "true").csv(scratch_dir + "/plain")
    inferred = {r.column_name: r.data_type for r in infer_csv_schema(spark, scratch_dir + "/plain").collect()}
    assert inferred == {"a": "int", "b": "double", "c": "string"}

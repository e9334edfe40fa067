"""Staged transfers, the fact and merged deliveries, column by column, on rows computed by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from bridgeflow.plans import jobs
from tests.builders import ZERO, epoch_ms, epoch_s, fx_row, payload, price_body, sentiment_body, transfer, ts, write_tables

DAY = dt.date(2026, 2, 10)
NOON = ts(2026, 2, 10, 12)
WRAPPED, TOKEN = "0x" + "1a" * 20, "0x" + "ab" * 20
FULL = dict(
    transactionId="T-1", bridge="Hopx", integrator=" App", referrer="0xRef", receiver="0xABcd", minAmount="2500000",
    sendingAssetId="0x" + "AB" * 20, destinationChainId="42", hasSourceSwaps=True, hasDestinationCall="no",
)


def _row(tx: str, body: str | None, chain: str | None = "arbitrum", day: dt.date | None = DAY):
    return (tx, 7, chain, "0xROUTER", day, NOON, 99, "0xFrom", "0xTo", 3, body, NOON)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        _row("full", payload(**FULL)),
        _row("native", payload(**FULL | {"sendingAssetId": ZERO, "destinationChainId": 2**31, "minAmount": 5, "hasSourceSwaps": "YES"})),
        _row("unmapped", payload(**FULL | {"sendingAssetId": ZERO, "hasSourceSwaps": "perhaps", "minAmount": "n/a"}), "sophon"),
        _row("no chain", payload(sendingAssetId=ZERO), None),
        _row("no day", payload(**FULL), "arbitrum", None),
        _row("array", "[1, 2]"),
        _row("broken", '{"bridge": "Hopx", "minAm'),
        _row("none", None),
        _row("none", None),
    ]
    return write_tables(
        spark,
        str(tmp_path_factory.mktemp("models")),
        bridge_transfers=rows,
        price_responses=[
            ("arbitrum", TOKEN, TOKEN, 200, price_body([(epoch_ms(2026, 2, 10, 1), 2.0), (epoch_ms(2026, 2, 10, 2), 4.0)]), ts(2026, 3, 1)),
            ("gnosis", WRAPPED, ZERO, 200, price_body([(epoch_ms(2026, 2, 10, 1), 9.0)]), ts(2026, 3, 1)),
        ],
        fx_observations=[fx_row("2026-02-10", "1.25")],
        sentiment_responses=[(ts(2026, 2, 11, 8), 200, sentiment_body([(epoch_s(2026, 2, 10), "30", "Fear")]))],
        native_tokens=[("arbitrum", WRAPPED, "WETH", None), ("sophon", None, "WSOPH", None)],
        token_decimals=[(TOKEN, "USDX", 6, None)],
    )


def test_staged_transfers(spark, folder):
    rows = jobs.stage_transfers(spark, folder).collect()
    assert len(rows) == 9
    staged = {r.tx_hash: r.asDict() for r in rows}
    envelope = dict(
        log_index=7, block_date=DAY, block_number=99, source_chain="arbitrum", contract_address="0xrouter", tx_from="0xFrom",
        tx_to="0xTo", tx_index=3,
    )
    full = envelope | dict(
        tx_hash="full", transfer_id="T-1", destination_chain_id=42, sending_asset_id=TOKEN, sending_asset_id_raw=TOKEN,
        is_native_token=False, amount_raw=2500000.0, bridge_name="Hopx", integrator=" App", referrer="0xRef", receiver="0xabcd",
        has_source_swaps=True, has_destination_call=False,
    )
    block_times = {r.pop("block_time").astimezone(dt.timezone.utc) for r in staged.values()}
    assert block_times == {NOON}
    assert staged["full"] == full
    # An id beyond 32 bits doesn't fit its column.
    assert staged["native"] == full | dict(
        tx_hash="native", destination_chain_id=None, sending_asset_id=WRAPPED, sending_asset_id_raw=ZERO, is_native_token=True, amount_raw=5.0
    )
    assert staged["unmapped"] == full | dict(
        tx_hash="unmapped", source_chain="sophon", sending_asset_id=ZERO, sending_asset_id_raw=ZERO, is_native_token=True, amount_raw=None,
        has_source_swaps=None,
    )
    nothing = {name: None for name in full if name not in envelope} | {"is_native_token": False}
    assert staged["no chain"] == envelope | nothing | dict(
        tx_hash="no chain", source_chain=None, sending_asset_id=ZERO, sending_asset_id_raw=ZERO, is_native_token=True
    )
    assert staged["no day"] == full | dict(tx_hash="no day", block_date=None)
    for tx in ("array", "broken", "none"):
        assert staged[tx] == envelope | nothing | {"tx_hash": tx}


def test_fact_has_a_row_for_every_price_of_the_day(spark, folder):
    rows = jobs.build_transfer_fact(spark, folder).collect()
    assert len(rows) == 10  # one transfer meets two prices
    values = lambda r: (
        r.price_usd, r.decimals, r.amount_adjusted, r.volume_usd, r.volume_eur, r.usd_to_eur, r.eur_rate_date, r.fear_greed_score, r.fear_greed_label
    )
    day = (pytest.approx(0.8), DAY, 30, "Fear")
    assert sorted(values(r) for r in rows if r.tx_hash == "full") == [(2.0, 6, 2.5, 5.0, 4.0, *day), (4.0, 6, 2.5, 10.0, 8.0, *day)]
    # The wrapped token has a price on another chain only.
    for tx in ("native", "unmapped", "no chain", "array"):
        assert [values(r) for r in rows if r.tx_hash == tx] == [(None,) * 5 + day]
    assert [values(r) for r in rows if r.tx_hash == "no day"] == [(None,) * 9]
    staged = {tuple(r) for r in jobs.stage_transfers(spark, folder).collect()}
    assert {tuple(r[c] for c in jobs.stage_transfers(spark, folder).columns) for r in rows} == staged


def test_advertised_fact_has_one_row_for_each_transfer(spark, folder):
    rows = jobs.build_transfer_fact_advertised(spark, folder).collect()
    assert len(rows) == 9
    [full] = [r for r in rows if r.tx_hash == "full"]
    assert (full.price_usd, full.volume_usd, full.volume_eur, full.eur_rate_date) == (4.0, 10.0, pytest.approx(8.0), DAY)


def test_later_deliveries_replace_earlier_ones(spark, scratch_dir):
    sent = [
        transfer("a", 0, "arbitrum", DAY, TOKEN, 1, ingested=ts(2026, 2, 10, 13), block=1),
        transfer("a", 0, "gnosis", DAY, ZERO, 2, ingested=ts(2026, 2, 12), block=2),
        transfer("a", 0, "kaia", DAY, TOKEN, 3, ingested=ts(2026, 2, 11), block=3),
        transfer("a", 1, "kaia", DAY, None, "x", ingested=ts(2026, 2, 11), block=4),
    ]
    folder = write_tables(spark, scratch_dir, bridge_transfers=sent + sent[:2], native_tokens=[("gnosis", WRAPPED, "WXDAI", None)])
    rows = jobs.upsert_staged_transfers(spark, folder).collect()
    got = {(r.tx_hash, r.log_index, r.block_number, r.source_chain, r.sending_asset_id, r.amount_raw) for r in rows}
    assert len(rows) == 2 and got == {("a", 0, 2, "gnosis", WRAPPED, 2.0), ("a", 1, 4, "kaia", None, None)}

"""Journeys against a plain search over all transfers."""

from __future__ import annotations

import datetime as dt
import random

from bridgeflow.operators.journeys import bridge_journeys
from bridgeflow.plans import jobs
from tests.builders import epoch_ms, payload, price_body, ts, write_tables

CHAINS = {"arbitrum": 1, "gnosis": 2, "kaia": 3}
START = ts(2026, 2, 10)
STAGED = (
    "tx_hash string, log_index long, block_time timestamp, block_date date, source_chain string, destination_chain_id int, "
    "tx_from string, receiver string, sending_asset_id string, amount_raw double"
)
PRICES = "chain string, token_address string, price_date date, price_usd double, decimals int"


def plain_journeys(rows):
    """(first, last, number) of every journey, by looking at all transfers for each one."""
    key = lambda r: (r[2], r[0], r[1])
    rows, after = sorted(rows, key=key), {}
    for a in rows:
        place = (a[7], a[5])
        if None in place:
            continue
        sent = [b for b in rows if key(b) > key(a) and ((b[6] or "").lower(), CHAINS.get(b[4])) == place]
        if sent and sent[0][2] - a[2] <= dt.timedelta(hours=24):
            if not any(key(a) < key(c) < key(sent[0]) and (c[7], c[5]) == place for c in rows):
                after[key(a)] = sent[0]
    found, continued = set(), {key(b) for b in after.values()}
    for first in rows:
        if key(first) not in continued:
            last, number = first, 1
            while key(last) in after:
                last, number = after[key(last)], number + 1
            found.add((first[0], first[1], first[4], last[5], number, first[2], last[2]))
    return found


def test_journeys_match_a_plain_search(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        time = START + dt.timedelta(minutes=rnd.choice([rnd.randrange(60 * 24 * 9), 60 * rnd.randrange(200)]))
        sender, receiver = (rnd.choice(["a", "b", "C", "d", "e", "f", None]) for _ in range(2))
        chain, to = rnd.choice([*CHAINS, "elsewhere", None]), rnd.choice([1, 2, 3, 9, None])
        rows.append((f"t{i // 2}", i % 2, time, time.date(), chain, to, sender, receiver and receiver.lower(), "x", 1.0))
    # One journey of 120 transfers, a day apart each, and a pause of a second more than a day at its end.
    for i in range(121):
        time = START + dt.timedelta(days=i, seconds=i == 120)
        rows.append((f"long{i:03}", 0, time, time.date(), "kaia", 3, f"W{i}", f"w{i + 1}", "x", 1.0))
    registry = spark.createDataFrame(list(CHAINS.items()), "chain_name string, chain_id long")
    got = bridge_journeys(spark.createDataFrame(rows, STAGED), spark.createDataFrame([], PRICES), registry).collect()
    found = {tuple(r)[:5] + tuple(t.astimezone(dt.timezone.utc) for t in (r.started_at, r.last_sent_at)) for r in got}
    assert found == plain_journeys(rows) and len(got) == len(found)
    assert sum(r.transfers for r in got) == len(rows) and max(r.transfers for r in got) == 120


def test_money_that_passes_through_counts_once(spark, scratch_dir):
    token, day = "0x" + "ab" * 20, START.date()

    def sent(tx, hour, chain, to, sender, receiver, amount, asset=token, late=0):
        body = payload(sendingAssetId=asset, receiver=receiver, destinationChainId=to, minAmount=amount, bridge="hopx")
        time = START + dt.timedelta(hours=hour)
        return (tx, 0, chain, "0xR", day, time, 1, sender, "0xTo", 1, body, time + dt.timedelta(hours=late))

    rows = [
        sent("a", 1, "arbitrum", 2, "0xA", "0xB", 3_000_000),
        sent("b", 2, "gnosis", 3, "0xb", "0xC", 2_900_000),
        sent("c", 3, "gnosis", 1, "0xb", "0xC", 50_000),  # the second onward transfer starts a journey of its own
        sent("c", 3, "gnosis", 9, "0xb", "0xC", 50_000, late=5),
    ]
    folder = write_tables(
        spark,
        scratch_dir,
        bridge_transfers=rows + rows[:2],
        price_responses=[("arbitrum", token, token, 200, price_body([(epoch_ms(2026, 2, 10, 1), 2.0), (epoch_ms(2026, 2, 10, 2), 4.0)]), ts(2026, 3, 1))],
        token_decimals=[(token, "USDX", 6, None)],
        chain_registry=[(name, number, None, True) for name, number in CHAINS.items()],
    )
    got = jobs.bridge_journeys(spark, folder).collect()
    assert sorted((r.tx_hash, r.source_chain, r.final_chain_id, r.transfers, r.volume_usd) for r in got) == [
        ("a", "arbitrum", 3, 2, 12.0), ("c", "gnosis", 9, 1, None),
    ]
    assert jobs.bridge_journeys(spark, write_tables(spark, scratch_dir + "/empty")).collect() == []

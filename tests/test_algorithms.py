"""Distributed algorithms checked against brute force on small inputs built here."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bridgeflow.operators.graph import connected_components, pagerank
from bridgeflow.operators.medians import approx_median_by_group, exact_median_by_group
from bridgeflow.operators.sketches import frequent_values


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(6):
        n = rnd.choice([1, 2, 5, 40, 101])
        rows += [(f"g{g}", float(rnd.randint(0, 20))) for _ in range(n)]
    rows += [(None, 3.0), (None, 9.0), ("g0", None), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    expected = {}
    for k in {r[0] for r in rows}:
        vals = [v for kk, v in rows if kk == k and v is not None]
        if vals:
            expected[k] = statistics.median(vals)
    got = {r.k: r.m for r in exact_median_by_group(df, ["k"], "v", "m").collect()}
    assert got == pytest.approx(expected)


@pytest.mark.parametrize("distinct", [1_000_000, 300])
def test_exact_median_of_large_groups(spark, distinct):
    """Far more rows than a quantile summary keeps, in one hot group and small ones, with and without many ties."""
    value = F.pmod(F.xxhash64("id"), F.lit(distinct)).cast("double")
    rows = spark.range(0, 300_001, 1, 5).select(F.when(F.col("id") % 50 == 0, F.col("id") % 7).alias("k"), value.alias("v"))
    got = {r.k: r.m for r in exact_median_by_group(rows, ["k"], "v", "m").collect()}
    values = rows.toPandas()
    expected = {None if np.isnan(k) else k: v.median() for k, v in values.groupby("k", dropna=False).v}
    assert got == expected


def test_approx_median_rank_error(spark):
    rnd = random.Random(3)
    vals = [rnd.random() * 1000 for _ in range(5000)]
    df = spark.createDataFrame([("a", v) for v in vals], "k string, v double")
    [row] = approx_median_by_group(df, ["k"], "v", "m").collect()
    rank = sorted(vals).index(row.m)
    assert abs(rank - len(vals) / 2) <= 0.01 * len(vals)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(60)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(45)] + [("n001", "n001")]
    parent = {n: n for a, b in edges for n in (a, b)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    expected = {n: min(ms) for ms in members.values() for n in ms}
    both = edges + [(b, a) for a, b in edges]
    df = spark.createDataFrame(sorted(set(both)), "src string, dst string")
    got = {r.node: r.label for r in connected_components(df).collect()}
    assert got == expected


def test_a_long_path_is_one_component(spark):
    path = spark.range(299).selectExpr("id AS src", "id + 1 AS dst")
    loop = spark.createDataFrame([(900, 900)], "src long, dst long")
    got = {r.node: r.label for r in connected_components(path.unionByName(loop)).collect()}
    assert got == {**dict.fromkeys(range(300), 0), 900: 900}


def test_pagerank_matches_power_iteration(spark):
    nodes = ["a", "b", "c", "d", "e"]
    edges = [("a", "b", 3.0), ("b", "c", 1.0), ("c", "a", 2.0), ("a", "c", 1.0), ("b", "a", 1.0), ("a", "a", 1.0)]
    n = len(nodes)
    idx = {x: i for i, x in enumerate(nodes)}
    out = Counter()
    for s, _, w in edges:
        out[s] += w
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = np.full(n, 0.15 / n)
        dangling = sum(r[idx[x]] for x in nodes if out[x] == 0)
        nxt += 0.85 * dangling / n
        for s, d, w in edges:
            nxt[idx[d]] += 0.85 * r[idx[s]] * w / out[s]
        r = nxt
    got = {row.chain: row.rank for row in pagerank(
        spark.createDataFrame([(x,) for x in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string, w double"),
    ).collect()}
    assert got == pytest.approx({x: r[idx[x]] for x in nodes}, abs=1e-12)
    assert sum(got.values()) == pytest.approx(1.0)


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(5)
    values = ["hot"] * 3000 + [None] * 400 + ["warm"] * 150 + [f"tail{rnd.randint(0, 5000)}" for _ in range(6000)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "integrator string").repartition(4)
    true = Counter(values)
    total = len(values)
    got = {r.integrator: r.approx_count for r in frequent_values(df, "integrator", 0.01, 0.001).collect()}
    for value, count in true.items():
        if count >= 0.01 * total:
            assert value in got
    for value, est in got.items():
        assert true[value] >= 0.009 * total
        assert abs(est - true[value]) <= 0.001 * total
    assert {None, "hot", "warm"} == set(got)
    coarse = {r.integrator: r.approx_count for r in frequent_values(df, "integrator", 0.1, 0.05).collect()}
    assert set(coarse) == {"hot"} and abs(coarse["hot"] - 3000) <= 0.05 * total
    assert frequent_values(df.limit(0), "integrator").collect() == []


def test_forecast_recovers_an_exact_trend(spark):
    import datetime as dt

    from bridgeflow.operators.forecast import daily_volume_forecast

    start = dt.date(2026, 2, 1)
    rows = []
    for i in range(10):
        day = start + dt.timedelta(days=i)
        score = 30 + (i * 7) % 40
        rows.append(("arbitrum", day, 1000.0 + 50.0 * i + 2.0 * score, score))
        rows.append(("gnosis", day, 500.0, None))
    daily = spark.createDataFrame(rows, "source_chain string, block_date date, total_volume_usd double, fear_greed_score int")
    got = {(r.source_chain, r.horizon_day): r for r in daily_volume_forecast(daily, horizon=3).collect()}
    assert len(got) == 6
    arb = got[("arbitrum", 1)]
    assert arb.forecast_date == dt.date(2026, 2, 11)
    assert arb.trend_per_day == pytest.approx(50.0) and arb.sentiment_coef == pytest.approx(2.0)
    last_score = 30 + (9 * 7) % 40
    assert arb.forecast_volume_usd == pytest.approx(1000.0 + 50.0 * 10 + 2.0 * last_score)
    assert got[("gnosis", 3)].forecast_volume_usd == pytest.approx(500.0)


def test_sample_transfers_are_input_rows(spark):
    from bridgeflow.plans import jobs
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    sample = [tuple(r) for r in jobs.sample_transfers(spark, folder).collect()]
    raw = Counter(tuple(r) for r in spark.read.parquet(f"{folder}/bridge_transfers.parquet").collect())
    assert len(sample) == 3
    assert not Counter(sample) - raw

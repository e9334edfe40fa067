"""Mixed shards: sizes, places, and every source in proportion."""

from __future__ import annotations

import zlib
from collections import Counter

from bridgeflow.llm.shards import mixed_shards


def test_every_shard_has_the_mixture(spark):
    sources = ["big"] * 700 + ["small"] * 90 + [None] * 40 + [""] * 13
    rows = [(i, None if i % 50 == 0 else f"té{i % 9}", s, -1) for i, s in enumerate(sources)]
    rows += [rows[3], (None, "", "big", -1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")
    got = mixed_shards(df, shards=8).collect()
    assert len(got) == len(rows)
    assert Counter((r.doc_id, r.size, r.text_crc32, r.source) for r in got) == Counter(
        (i, len((t or "").encode()), zlib.crc32((t or "").encode()), s) for i, t, s, _ in rows
    )
    shards = {k: sorted(r.slot for r in got if r.shard == k) for k in range(8)}
    assert all(slots == list(range(len(slots))) for slots in shards.values())
    assert {len(s) for s in shards.values()} <= {len(rows) // 8, len(rows) // 8 + 1}
    for source, total in Counter(r.source for r in got).items():
        assert all(abs(sum(r.source == source for r in got if r.shard == k) - total / 8) <= 2 for k in range(8))
    assert mixed_shards(df.limit(0)).collect() == []

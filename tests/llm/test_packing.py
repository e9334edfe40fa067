"""Packing: exact round trips of the ids, capacities, and few sequences."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from bridgeflow.llm.packing import Capacities, pack_documents, plan_sequences
from bridgeflow.llm.tokens import token_encoder, tokenizer_file


def filled(counts, limits):
    """Sequences of a plan as lists of (offset, length), after checking that every piece has one run."""
    runs, sequences = plan_sequences(counts, limits), defaultdict(list)
    for length, total in counts.items():
        own = sorted(r[1:] for r in runs.tolist() if r[0] == length)
        for (first, sequence, each, offset), after in zip(own, [r[0] for r in own[1:]] + [total]):
            for nth in range(after - first):
                sequences[sequence + nth // each].append((offset + nth % each * length, length))
    return sequences


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_plans_keep_every_capacity(rule):
    rnd = random.Random(4)
    for limits in (Capacities(100, 100, 10_000, rule=rule), Capacities(100, 3, 5_000, rule=rule)):
        counts = {rnd.randint(1, 70): rnd.randint(1, 500) for _ in range(60)}
        sequences = filled(counts, limits)
        assert sum(map(len, sequences.values())) == sum(counts.values())
        for pieces in sequences.values():
            pieces.sort()
            assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
            assert sum(n for _, n in pieces) <= limits.tokens and len(pieces) <= limits.documents
            assert sum(n * n for _, n in pieces) <= limits.attention
        if limits.documents == 100:
            assert len(sequences) <= 1.02 * sum(n * c for n, c in counts.items()) / 100 + 1
    with pytest.raises(ValueError):
        plan_sequences({101: 1}, Capacities(100, 10, 10**6))


def test_pieces_hold_the_tokens_of_each_document(spark):
    texts = [None, "", "a", "Some words here.\n", "x  y <|endoftext|>", "été 漢字 " * 9, "long text, " * 700, "a"]
    rows = [(i, t, 1, 2) for i, t in enumerate(texts)] + [(2, "a", 1, 2), (None, "b", 1, 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, piece int, length int").repartition(3)
    packed = pack_documents(df, tokenizer_file(), Capacities(64, 64, 64 * 64)).collect()
    encode = token_encoder(tokenizer_file())
    got, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        got[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in rows[:8]:
        ids = np.append(encode([text or ""])[0], np.array(2, "<u4"))
        pieces = sorted(got[i])[:: 2 if i == 2 else 1]
        assert [p[0] for p in pieces] == list(range(len(pieces))) and all(p[2] == 64 for p in pieces[1:])
        assert sum(p[2] for p in pieces) == len(ids)
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == crc for _, s, n, crc in pieces)
    assert len(got[2]) == 2 and len(got[None]) == 1
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert ends[-1] <= 64 and [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
    assert pack_documents(df.limit(0), tokenizer_file()).collect() == []

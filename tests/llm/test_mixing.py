"""Source mixing: targets by hand, totals kept, expectations right."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from ledgerflow.llm.mixing import mix_sources, settle


def plain_targets(sizes: dict) -> dict:
    """Share all words by weight, cap, and share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, free, rest = {}, set(sizes), float(sum(sizes.values()))
    while free:
        level = rest / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > 3 * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in free}
        target |= {s: 3.0 * sizes[s] for s in over}
        rest -= sum(target[s] for s in over)
        free -= over
    return target


def test_mix(spark, monkeypatch):
    monkeypatch.setattr("ledgerflow.llm.mixing.FAN_IN", 20)  # so that the tree has several levels
    rng = random.Random(5)
    docs = [(i, " ".join("w" * (1 + rng.randrange(3)) for _ in range(int(rng.expovariate(.02)))),
             rng.choice(["a", "a", "a", "a", "a", "b", "B", "é", "", None])) for i in range(3000)]
    docs += [(None, None, "b"), (7, "same row", "a"), (7, "same row", "a"), (1, "", "only empty")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(3)
    rows = mix_sources(frame).drop("row").collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for _, text, source in docs:
        sizes[source] += len((text or "").split())
    want = plain_targets(sizes)
    named = {(round(t, 3), sizes[s]): s for s, t in want.items()}
    assert len(rows) == len(docs)
    for r in rows:
        source = named[round(r.target, 3), r.source_size]
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size
        taken[source] += r.taken
    for source, words in want.items():
        longest = max(len((t or "").split()) for _, t, s in docs if s == source)
        assert abs(taken[source] - words) <= longest / 2 + 1e-6
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(frame.repartition(5)).drop("row").collect()))


def test_rounding_keeps_expectations():
    size = np.array([50, 20, 20, 7, 3, 1])
    share = np.array([.5, .3, .9, .25, .6, .1])
    total = np.zeros(len(size))
    for seed in range(4000):
        out, still = settle(size, share, np.random.default_rng(seed))
        assert abs((out * size).sum() - (share * size).sum()) < 1e-6
        assert all(x in (0, 1) for k, x in enumerate(out) if k != still)
        total += out
    assert np.abs(total / 4000 - share).max() < .04


def test_no_documents(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0

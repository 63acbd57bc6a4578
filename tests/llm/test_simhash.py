"""SimHash fingerprints and their links, against plain versions."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from ledgerflow.llm.simhash import link_close, near_duplicates


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int], radius: int) -> list[int]:
    """Smallest position linked to each position."""
    group = list(range(len(values)))
    for i, x in enumerate(values):
        for j in range(i):
            if (x ^ values[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_index_links_all_close_values():
    rng = random.Random(3)
    for spread in (1, 3, 64):
        values = {0}
        for _ in range(12):
            centre = rng.getrandbits(64)
            values |= {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(spread + 1))}) for _ in range(25)}
        values = sorted(values, key=lambda _: rng.random())
        got = link_close(np.array(values, np.uint64), 2).tolist()
        want = plain_groups(values, 2)
        assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr("ledgerflow.llm.simhash.BLOCK", 8)  # so that crowded keys are split
    rng = random.Random(4)
    word = lambda: rng.choice("alpha Beta gamma délta x y z".split()) + str(rng.randrange(30))
    texts = [None, "", " \t\n", "One", "one", "one two", "One\nTWO", "É", "é"]
    for _ in range(15):
        base = [word() for _ in range(rng.randrange(1, 400))]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n "]).join(copy))
    rng.shuffle(texts)
    got = {r.doc_id: r for r in near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == plain_groups(prints, 2)


def test_null_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (None, "other words here now")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(rows).collect()) == [(0, 0), (0, 5), (5, 5)]
    assert near_duplicates(rows.limit(0)).count() == 0

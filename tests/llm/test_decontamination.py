"""Benchmark passages in documents, against a comparison of all windows with all items."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

from ledgerflow.llm.decontamination import _Items, _search, find_benchmark_passages


def shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def test_all_windows(spark):
    rng = random.Random(6)
    word = lambda: rng.choice(["red", "Grün", "blue", "é"]) + str(rng.randrange(60))
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 12, 45, 60, 60])))) for i in range(25)]
    items += [(30, None), (31, ""), (32, "same same same same same same same same same same")]
    docs = [(0, None), (1, ""), (2, "same " * 30), (None, items[1][1] * 2)]
    for i in range(3, 80):
        words = [word() for _ in range(rng.randrange(80))]
        passage = (rng.choice(items)[1] or "").split()
        for _ in range(rng.randrange(2)):  # some passages are changed, some beyond recognition
            if passage:
                passage[rng.randrange(len(passage))] = word()
        docs.append((i, rng.choice([" ", "\n"]).join(words[:20] + passage + words[20:]).upper() if i % 5 == 0
                     else " ".join(words[:9] + passage + words[9:])))
    want = {}
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").split()
    for d, text in docs:
        words = lower(text)
        for i, item in items:
            own = lower(item)
            if len(own) >= 5:
                score = max((sum((a & b).values()) / sum((a | b).values()) for k in range(len(words) - len(own) + 1)
                             for a, b in [(shingles(words[k:k + len(own)]), shingles(own))]), default=0)
                if score >= .8:
                    want[d, i] = round(score, 9)
    got = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in got} == want
    assert len(want) > 20 and any(s < 1 for s in want.values())


def test_documents_shorter_than_the_item(spark):
    words = [f"w{i}" for i in range(60)]
    docs = [(1, " ".join(words[:-1])), (2, " ".join(words[3:])), (3, " ".join(words[:40])), (4, " ".join(words[:4])),
            (5, " ".join(words)), (None, " ".join(words[1:]))]
    got = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).collect()
    assert {(r.doc_id, round(r.similarity * 56), r.at, r.words) for r in got} == {
        (1, 55, 0, 59), (2, 53, 0, 57), (5, 56, 0, 60), (None, 55, 0, 59)}


def test_memory_of_a_text_made_of_items(spark):
    """A text of a hundred items among thousands needs no table of all its windows and all items."""
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(9999)}" for _ in range(40)) for _ in range(3000)]
    items = _Items(list(range(len(texts))), [t.encode() for t in texts], 5)
    tracemalloc.start()
    found = _search([" ".join(texts[:100]).encode()], items, 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {i for _, i in found} == set(range(100)) and peak < 200_000_000


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a b c d e f")], "item_id long, text string")
    assert find_benchmark_passages(docs, items).count() == 1
    assert find_benchmark_passages(docs.limit(0), items).count() == find_benchmark_passages(docs, items.limit(0)).count() == 0

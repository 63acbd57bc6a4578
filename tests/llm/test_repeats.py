"""Removal of repeated passages and byte strings, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from ledgerflow.llm import exchange
from ledgerflow.llm.repeated_bytes import remove_repeated_bytes
from ledgerflow.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string"


def made_up_documents(seed: int) -> list[tuple]:
    """Invented texts that share passages, with copies, nulls, odd spaces and a repetitive one."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["ab", "é", "cde", "f", "ghij", "kl", "日本", "m.", "nop"]) + str(rng.randrange(40))
    passages = [" ".join(word() for _ in range(rng.randrange(8, 60))) for _ in range(12)]
    docs = []
    for i in range(60):
        parts = [rng.choice(passages) if rng.random() < .5 else " ".join(word() for _ in range(rng.randrange(40)))
                 for _ in range(rng.randrange(6))]
        docs.append((i, rng.choice([" ", "\n", " \t\r\n"]).join(parts), "x"))
    docs += [(70, docs[5][1], "x"), (71, docs[5][1] + " end", "x"), (72, None, None), (73, "", "x"), (74, "a " * 700, "x"),
             (75, "b" * 900, "x"), (76, "start " + "b" * 450, "x"), (None, docs[7][1], "x"), (None, docs[7][1], "x"),
             (8, docs[9][1], "x")]
    rng.shuffle(docs)
    return docs


def test_repeated_passages(spark):
    docs = made_up_documents(1)
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, _ in docs]
    order = lambda i: float("inf") if i is None else i
    first = defaultdict(lambda: float("inf"))
    for (i, _, _), words in zip(docs, split):
        for k in range(len(words) - 12):
            first[tuple(words[k:k + 13])] = min(first[tuple(words[k:k + 13])], order(i))
    want = Counter()
    for (i, _, _), words in zip(docs, split):
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < order(i) for j in range(k, k + 13)}
        want[i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)] += 1
    got = remove_repeated_passages(spark.createDataFrame(docs, SCHEMA))
    assert got.columns == ["doc_id", "n_words", "n_removed", "text"]
    assert Counter(map(tuple, got.collect())) == want
    assert any(n for _, _, n, _ in want)


def test_repeated_bytes(spark):
    docs = made_up_documents(2)
    for length in (120, 400):
        texts = [(text or "").encode() for _, text, _ in docs]
        seen = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
        want = Counter()
        for (i, _, _), t in zip(docs, texts):
            gone = bytearray(len(t))
            for k in range(len(t) - length + 1):
                if seen[t[k:k + length]] > 1:
                    gone[k:k + length] = b"\x01" * length
            want[i, len(t), sum(gone), len(re.findall(b"\x01+", gone)), bytes(c for c, g in zip(t, gone) if not g)] += 1
        got = Counter((*r[:4], bytes(r[4])) for r in remove_repeated_bytes(
            spark.createDataFrame(docs, SCHEMA), length=length).collect())
        assert got == want
        assert any(n for _, _, n, _, _ in want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(none).count() == 0
    assert remove_repeated_bytes(none).count() == 0


def test_a_chunk_sends_few_rows_at_any_size():
    """Rows for each megabyte of text stay bounded while the corpus grows a thousandfold."""
    for size in (10**9, 30 * 10**9, 10**12):
        how = exchange.plan_deal(size, 200)
        rows = min(2**how.bits, 0.3 * size / how.chunks / 8)  # a chunk reaches each bucket once at most
        assert rows / (size / how.chunks / 1e6) <= 4_100
        assert 0.3 * size / 2**how.bits <= 32e6

"""Fill-in-the-middle samples against a plain version, and the compressed border set against a sorted list."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.fill_in_middle import (ArrayContainer, BitmapContainer, BorderSet, RunContainer, fill_in_middle,
                                           restored)


def plain_version(key, text, percent=100):
    """Lines, form, lengths and output, by the definition."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 40])
def test_samples_equal_plain_version(spark, percent):
    rng = random.Random(3)
    texts = ["", None, "\n", "\n\n\n", "one line", "ends with a feed\n", "a<P>b\nc", "<\nP>", "é\n\U0001f600x\r\ny", "S>\n<", "$1\\2\n$&"]
    texts += ["".join(rng.choice("ab é\n") for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += ["x\n" * 50_000, "\n" * 200_000, "".join(rng.choice(("word ", "ß\n")) for _ in range(150_000)), "no feed " * 40_000]
    rows = [(None if i % 50 == 7 else i // 2, text, "kept", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, key long")
    got = fill_in_middle(docs, percent=percent)
    assert got.columns == ["doc_id", "key", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    found = {r.key: (tuple(r)[2:7], r.back) for r in got.withColumn("back", restored("output", "form")).collect()}
    assert len(found) == len(rows)
    for key, text, _, i in rows:
        assert found[i] == (plain_version(key, text, percent), text or "")


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_border_set_selects_from_each_kind_of_container():
    rng = np.random.default_rng(1)
    sparse = rng.choice(1 << 16, 500, replace=False)
    dense = rng.choice(1 << 16, 30_000, replace=False) + (1 << 16)
    runs = np.concatenate([np.arange(a, a + 900) for a in range(5 << 16, 6 << 16, 5_000)])
    whole = np.arange(7 << 16, 8 << 16)
    positions = np.unique(np.concatenate((sparse, dense, runs, whole)))
    borders = BorderSet(positions)
    kinds = [type(c) for c in borders.containers]
    assert kinds[:2] == [ArrayContainer, BitmapContainer] and set(kinds[2:]) == {RunContainer}
    k = rng.permutation(len(positions))
    assert (borders.select(k) == positions[k]).all()
    assert len(BorderSet(positions[:0]).select(k[:0])) == 0


def test_draws_do_not_depend_on_partitions(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc\nd\n").alias("text"))
    one, many = (sorted(fill_in_middle(docs.repartition(n)).collect()) for n in (1, 7))
    assert one == many

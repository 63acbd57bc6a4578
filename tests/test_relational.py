"""Sorting for presentation, and the smallest row of each key."""

from __future__ import annotations

from ledgerflow.operators.relational import smallest_per_key, sort_output

ROWS = [("b", 1), (None, 3), ("a", None), ("a", 2), ("b", 1), (None, None)]


def test_sorted_with_nulls_last(spark):
    rows = sort_output(spark.createDataFrame(ROWS, "k string, v int"), ["k", "v"]).collect()
    assert [tuple(r) for r in rows] == [("a", 2), ("a", None), ("b", 1), ("b", 1), (None, 3), (None, None)]


def test_smallest_row_of_each_key(spark):
    rows = smallest_per_key(spark.createDataFrame(ROWS, "k string, v int"), "k", ["v"]).collect()
    assert sorted(map(tuple, rows)) == [("a", 2), ("b", 1)]

"""How filters of a corpus interact: what each removes in every order in which they could be applied.

Five filters can be applied in 120 orders. Filtering the corpus for each would read it 600 times. But what a
filter removes depends only on which filters a document fails, so documents are counted once by that, for
each part of the corpus. A part's counts form a tensor with one axis for each filter and two places on each
axis: passed or failed. Every figure is a contraction of it, with "pass", "fail" or "all" chosen on each axis.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import permutations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.exchange import saved
from ledgerflow.sources.lake import table_scan

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
RESULT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in FIGURES)


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on a text: too short, repetitive, too many capitals, symbols of markup or code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {"A": F.size(words) < 100,
            "B": 100 * F.size(F.array_distinct(words)).cast("long") < 80 * F.size(words).cast("long"),
            "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long") > 10 * F.length(text).cast("long"),
            "D": text.rlike(r"[#$%&*|]")}


def count_failures(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], id_col: str, text: Column,
                   part: Column) -> DataFrame:
    """Documents by part and failed filters: ``part``, ``fails`` (a bit for each filter), ``n``, ``good``, ``toxic``.

    The last bit is that of the filter against copies. Copies of a text agree in all other bits. So each document
    is first counted as a copy, and then one of each text, the one with the smallest id, is counted again as
    failing and as passing. No task holds the copies of a text, and no row meets its copies in a join.
    """
    bits = reduce(add, [failed.cast("int") * (1 << i) for i, failed in enumerate(filters.values())])
    copy = 1 << len(filters)
    facts = saved(docs.select(F.col(id_col).alias("id"), part.alias("part"), bits.alias("fails"),
                              F.sha2(text, 256).alias("digest")), "failed-filters")
    first = facts.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "part", "fails")).alias("x"))
    weighed = F.explode(F.array(*[F.struct((F.col("x.fails") + bit).alias("fails"), F.lit(n).alias("n"))
                                  for bit, n in ((copy, -1), (0, 1))])).alias("w")
    rows = facts.select("id", "part", (F.col("fails") + copy).alias("fails"), F.lit(1).alias("n")).unionByName(
        first.select("x.id", "x.part", weighed).select("id", "part", "w.*"))

    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        *[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).cast("int").alias(name)
          for c, name in (("quality", "good"), ("toxic", "toxic"))]).where("good + toxic > 0")
    labelled = rows.join(marks, "id").groupBy("part", "fails").agg(
        F.lit(0).cast("long").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    zero = F.lit(0).cast("long")
    return rows.groupBy("part", "fails").agg(F.sum("n").alias("n"), zero.alias("good"), zero.alias("toxic")).unionByName(
        labelled).groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def contract(counts: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Sums of ``counts`` (kinds x 2 x ... x 2) for each row of ``choices`` (rows x filters x 2)."""
    k = counts.ndim - 1
    operands = [counts, [0, *range(2, k + 2)]]
    for axis in range(k):
        operands += [choices[:, axis], [1, axis + 2]]
    return np.einsum(*operands, [0, 1], optimize=True)


def interactions(counts: np.ndarray, names: str) -> dict[str, np.ndarray | list]:
    """Order, step and figures of every step of every order, from counts of all, good and toxic documents."""
    k = len(names)
    steps = [(order, step) for order in permutations(range(k)) for step in range(k)]

    def choose(chosen) -> np.ndarray:
        return np.array([[chosen(order, step, axis) for axis in range(k)] for order, step in steps], np.int64)

    kept, *_ = contract(counts, choose(lambda order, step, axis: PASS if axis in order[:step + 1] else ALL))
    removed, good, toxic = contract(counts, choose(
        lambda order, step, axis: FAIL if axis == order[step] else PASS if axis in order[:step] else ALL))
    fails, *_ = contract(counts, choose(lambda order, step, axis: FAIL if axis == order[step] else ALL))
    alone, *_ = contract(counts, choose(lambda order, step, axis: FAIL if axis == order[step] else PASS))
    own = np.array([order[step] for order, step in steps])
    total = np.zeros(k, np.int64)
    np.add.at(total, own, removed)
    return {"filter_order": ["".join(names[axis] for axis in order) for order, _ in steps],
            "step": np.array([step + 1 for _, step in steps], np.int32), "kept": kept, "removed": removed,
            "redundant": fails - removed, "unique_fails": alone, "good_lost": good, "toxic_lost": toxic, "shapley": total[own]}


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """A row for each part, order of the filters and step, with the counts named in ``FIGURES``.

    Filters A to D are those of ``text_filters``; E drops every text that a document with a smaller id holds.
    ``labels`` has ``id_col``, ``quality`` (1 is good) and ``toxic``; ids labelled twice count with either
    label. A null text is empty and a null part is ''. Null ids have no labels and count as larger than all others;
    of rows that share the smallest id, one passes E. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    filters = text_filters(text)
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    names = "".join(filters) + "E"

    def work(table: pa.Table) -> pa.Table:
        # The first filter is the lowest bit, so it is the last axis until the tensor is turned.
        counts = np.zeros((3, 1 << len(names)), np.int64)
        counts[:, table["fails"].to_numpy()] = [table[c].to_numpy() for c in ("n", "good", "toxic")]
        tensor = counts.reshape(3, *[2] * len(names)).transpose(0, *range(len(names), 0, -1))
        figures = interactions(tensor, names)
        return pa.table({"part": pa.array([table["part"][0].as_py()] * len(figures["step"])), **figures})

    return count_failures(docs, labels, filters, id_col, text, part).groupBy("part").applyInArrow(work, RESULT)


def filter_audit_table(spark: SparkSession, root: str) -> DataFrame:
    """Interaction of five common filters in each language of ``documents``."""
    docs = table_scan(spark, root, "documents").select("doc_id", "text", "lang")
    return audit_filters(docs, table_scan(spark, root, "labels"))

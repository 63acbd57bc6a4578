"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.exchange import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node of ``links`` (a, b).

    Each round points every node at the smallest node that it or a neighbour knows, first for
    larger neighbours, then for smaller ones, until every component is a star around its root. A
    round is a grouped minimum and a join, which adaptive execution splits for a node with very many
    links. Rounds are written to the checkpoint folder and go on until nothing changes.
    """
    stars = saved(_ordered(links), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = stars.union(stars.select("b", "a"))
        larger = both.join(_smallest(both), "a").where("b > a").select("b", "least")
        down = _ordered(larger)
        smaller = down.join(_smallest(down), "a")
        stars = saved(_ordered(smaller.select("b", "least").union(smaller.select("a", "least"))), "links")


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    a, b = (F.col(c) for c in links.columns)
    return links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()

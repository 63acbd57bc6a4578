"""Mix sources to target weights by repeating or leaving out whole documents.

A source whose target is 2.3 times its size takes each of its documents twice, and a third time with
probability 0.3. Independent draws would miss the target, so pivotal rounding decides: two documents
with open probabilities exchange mass, in a random direction that keeps each one's expectation, until
one of them is settled at 0 or 1. Mass is counted in words, so every exchange keeps the source's total.

Leaves of a reduction tree settle some hundred documents each and leave one open at most. These
residuals meet in the next level, until one is left in each source, which is rounded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.exchange import row_key, saved
from ledgerflow.llm.textbytes import WORD
from ledgerflow.sources.lake import table_scan

FAN_IN = 500  # documents or residuals settled together
_OPEN = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_times: float) -> DataFrame:
    """``source``, ``place``, ``source_size``, ``n`` and ``target`` of each source of ``sizes``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share all words. A target
    stops at ``max_times`` its source's size; the rest is shared again by weight. Ranks come from a
    distributed sort and the row counts before each partition, so no task holds all sources.
    """
    grouped = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    ordered = saved(grouped.orderBy(F.asc_nulls_last("source")).withColumns({
        "part": F.spark_partition_id(), "at": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}), "sources")
    before, offsets = 0, []
    for part, n in sorted(ordered.groupBy("part").count().collect()):  # a row for each partition
        offsets.append((part, before))
        before += n
    spark = sizes.sparkSession
    starts = F.broadcast(spark.createDataFrame(offsets, "part int, before long"))
    place = (F.col("before") + F.col("at")).cast("int")
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("place"), F.lit(len(weights))) + 1)
    ranked = saved(ordered.join(starts, "part").withColumn("place", place).withColumn("weight", weight), "ranked-sources")
    limit = F.col("source_size") * max_times
    total, level, capped = ranked.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1
    while True:
        full = limit <= F.col("weight") * level
        n, taken, open_weight = ranked.agg(F.count_if(full), F.sum(F.when(full, limit)),
                                           F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not open_weight:
            break
        capped, level = n, (total - (taken or 0)) / open_weight
    return ranked.select("source", "place", "source_size", "n",
                         F.least(limit, F.col("weight") * level).cast("double").alias("target"))


def settle(size: np.ndarray, share: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int | None]:
    """Round the shares of documents, given from large to small, and keep the sum of size times share.

    Returns the shares, all 0 or 1 but one at most, and the place of that one.
    """
    share, draws = share.tolist(), rng.random(len(share)).tolist()
    open_one = None
    for k, a in enumerate(size.tolist()):
        if not _OPEN < share[k] < 1 - _OPEN or not a:
            share[k] = float(round(share[k])) if a else 0.0
            continue
        if open_one is None:
            open_one = k
            continue
        i, b = open_one, size[open_one]
        up = min(b * (1 - share[i]), a * share[k])  # words that can move to i, and from it
        down = min(b * share[i], a * (1 - share[k]))
        moved = up if draws[k] * (up + down) < down else -down
        share[i] += moved / b
        share[k] -= moved / a
        still = [p for p in (i, k) if _OPEN < share[p] < 1 - _OPEN]
        for p in {i, k} - set(still):
            share[p] = float(round(share[p]))
        open_one = still[0] if still else None
    return np.array(share), open_one


def _settle_nodes(rows: DataFrame, seed: int, level: int) -> DataFrame:
    """Settle each group (place, node): add ``extra`` (0 or 1), or ``open`` with what is left to draw."""

    def node(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("row", "ascending")])
        place, at = table["place"][0].as_py(), table["node"][0].as_py()
        share, still = settle(table["size"].to_numpy(), table["share"].to_numpy(),
                              np.random.default_rng([seed, level, place, at]))
        is_open = np.arange(len(share)) == (-1 if still is None else still)
        table = table.set_column(table.schema.get_field_index("share"), "share", pa.array(share))
        return table.append_column("extra", pa.array(np.where(is_open, 0, share).astype(np.int32))).append_column(
            "open", pa.array(is_open))

    rows = rows.drop("extra", "open")
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema]).add("extra", T.IntegerType()).add("open", T.BooleanType())
    return rows.groupBy("place", "node").applyInArrow(node, schema)


def _draw_residuals(leaves: DataFrame, seed: int) -> DataFrame:
    """``place``, ``node`` and ``drawn`` for the open document of each leaf, level by level."""
    rows = leaves.where("open").select("place", "node", F.col("node").alias("leaf"), "row", "size", "share")
    drawn, level = rows.select("place", "leaf", F.lit(0).alias("drawn")).limit(0), 0
    highest = rows.agg(F.max("node")).first()[0]
    while highest is not None:
        level, highest = level + 1, highest // FAN_IN
        settled = saved(_settle_nodes(rows.withColumn("node", F.floor(F.col("node") / FAN_IN)), seed, level), "mix-level")
        rows = settled.where("open")
        drawn = drawn.union(settled.where("not open").select("place", "leaf", "extra"))
        if not highest:  # one residual is left in each source; the nearer end misses the target least
            drawn = drawn.union(rows.select("place", "leaf", F.round("share").cast("int")))
            break
    return drawn.select("place", F.col("leaf").alias("node"), F.lit(True).alias("open"), "drawn")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (5, 2, 1), max_times: int = 3, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target`` (both of its source), ``taken``
    (words the mix takes, repeats counted), ``copies`` and ``row`` (``row_key`` of id and text). No
    document is taken more than ``max_times``. A null source is one of its own, the last. A text
    without words, or null, has size 0 and gets the whole part of its source's share. The same rows
    and seed give the same mix; equal rows may swap their copies. Other columns are left out.
    """
    # Counting words is all that needs the text.
    sizes = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                              row_key(id_col, text_col).alias("row")), "sizes")
    targets = source_targets(sizes, weights, max_times).withColumnRenamed("source", "named")
    times = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(max_times)))
    planned = sizes.join(targets, F.col("source").eqNullSafe(F.col("named"))).withColumn("times", times).select(
        "id", "row", "size", "source_size", "target", "place", F.floor(F.col("times") + _OPEN).alias("whole"),
        F.greatest(F.col("times") - F.floor(F.col("times") + _OPEN), F.lit(0.0)).alias("share"),
        F.pmod("row", F.ceil(F.col("n") / FAN_IN)).alias("node"))
    leaves = saved(_settle_nodes(planned, seed, 0), "mix-leaves")
    copies = F.col("whole") + F.coalesce("drawn", "extra")
    return leaves.join(_draw_residuals(leaves, seed), ["place", "node", "open"], "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", (copies * F.col("size")).alias("taken"),
        copies.cast("int").alias("copies"), "row")


def mix_table(spark: SparkSession, root: str) -> DataFrame:
    """Mix of all documents."""
    return mix_sources(table_scan(spark, root, "documents")).drop("row")

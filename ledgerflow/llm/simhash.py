"""Group near-duplicate documents by SimHash, with a Gray-ordered hierarchical index.

Sorting fingerprints by their rank in the Gray code puts values that differ in few bits close
together. Over the sorted values stands a tree. A node knows which bits all its members share, so
two nodes whose shared bits already differ too often are dropped with all they hold, and only the
rest is looked at in finer nodes.

To spread the work, fingerprints are cut into more parts than bits may differ, plus two, so that
any linked pair agrees in two whole parts at least. All fingerprints that agree in two parts meet in
one shard, where an index links them. Equal fingerprints are merged first. Where very many different
ones agree in two parts, they are split into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.exchange import row_id, saved
from ledgerflow.llm.textbytes import Texts, Words, add_columns
from ledgerflow.sources.lake import table_scan

_PIECE = 65_535  # shingles that a 16-bit lane can count
_PAIRS = 1 << 20  # node pairs looked at together
BLOCK = 4096


def _fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    plain = [b" ".join(text.lower().split()) for text in texts]  # bytes.lower() changes A-Z only
    laid = Texts.of(plain)
    words = Words.of(laid)
    first = words.windows(shingle)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < shingle))
    text = np.concatenate((words.text[first], short))
    start = np.concatenate((words.start[first], laid.starts[short]))
    stop = np.concatenate((words.stop[first + shingle - 1], laid.stops[short]))
    blob = laid.data.tobytes()
    hashes = np.fromiter((xxhash.xxh64_intdigest(blob[a:b], 42) for a, b in zip(start.tolist(), stop.tolist())),
                         np.uint64, len(start))
    sizes = np.bincount(text, minlength=len(texts))
    ends = np.cumsum(np.bincount(words.text[first], minlength=len(texts)))
    # Short texts have one shingle each, after all others.
    pieces = [(a, b, i) for i, (n, b) in enumerate(zip(sizes.tolist(), ends.tolist())) if n and counts[i] >= shingle
              for a, b in ((a, min(a + _PIECE, b)) for a in range(b - n, b, _PIECE))]
    pieces += [(len(first) + k, len(first) + k + 1, i) for k, i in enumerate(short.tolist())]
    result = np.zeros(len(texts), np.uint64)
    if not pieces:
        return result
    begin, _, owner = np.array(pieces).T
    ones = np.zeros((len(texts), 64), np.int64)
    lanes = np.uint64(0x0001000100010001)
    for bit in range(16):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, begin)
        for lane in range(4):
            np.add.at(ones[:, bit + 16 * lane], owner, (sums >> np.uint64(16 * lane)).astype(np.int64) & 0xFFFF)
    for bit in range(64):
        result |= (2 * ones[:, bit] > sizes).astype(np.uint64) << np.uint64(bit)
    return result


def add_fingerprint(docs: DataFrame, text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Add ``fingerprint``, the SimHash of the text's word shingles in lower case, as a long.

    A text with fewer words is one shingle; a text without words, or null, has fingerprint 0.
    """
    return add_columns(docs, text_col, "fingerprint long", lambda texts: [_fingerprints(texts, shingle).view(np.int64)])


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of each ``a`` and ``b``; a group's label is its first member."""
    while True:
        x, y = label[a], label[b]
        new = x != y
        if not new.any():
            return label
        a, b, x, y = a[new], b[new], x[new], y[new]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != label[label]).any():
            label = label[label]


def link_close(values: np.ndarray, radius: int) -> np.ndarray:
    """Group distinct 64-bit values linked by pairs that differ in at most ``radius`` bits.

    Returns for each value a value of its group, the same one for all.
    """
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    order = np.argsort(rank)
    sorted_values = values[order]
    # A node's bits that are set in all its members, and those that are set in any.
    levels = [(sorted_values, sorted_values)]
    while len(levels[-1][0]) > 1:
        every, some = (np.append(x, x[-1:]) if len(x) % 2 else x for x in levels[-1])
        levels.append((every[::2] & every[1::2], some[::2] | some[1::2]))
    label = np.arange(len(values))
    close = np.flatnonzero(np.bitwise_count(sorted_values[1:] ^ sorted_values[:-1]) <= radius)
    label = _join(label, close, close + 1)
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, i, j = todo.pop()
        if len(i) > _PAIRS:
            todo += [(level, i[_PAIRS:], j[_PAIRS:]), (level, i[:_PAIRS], j[:_PAIRS])]
            continue
        every, some = levels[level]
        vary = (every[i] ^ some[i]) | (every[j] ^ some[j])
        least = np.bitwise_count((every[i] ^ every[j]) & ~vary)
        # If even the varying bits can't exceed the radius, all members are linked. Within such a
        # node, neighbours in Gray order are linked already.
        all_close = least + np.bitwise_count(vary) <= radius
        label = _join(label, i[all_close] << level, j[all_close] << level)
        open_pair = (least <= radius) & ~all_close
        if level and open_pair.any():
            i, j = 2 * i[open_pair], 2 * j[open_pair]
            i, j = np.concatenate((i, i, i + 1, i + 1)), np.concatenate((j, j + 1, j, j + 1))
            real = (i <= j) & (j < len(levels[level - 1][0]))
            todo.append((level - 1, i[real], j[real]))
    out = np.empty_like(values)
    out[order] = sorted_values[label]
    return out


def link_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all ``fingerprint`` values within ``max_bits``; a spanning tree a shard."""
    parts = max_bits + 2
    cuts = [round(k * 64 / parts) for k in range(parts + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    shared = [masks[i] | masks[j] for i, j in combinations(range(parts), 2)]
    keys = F.array(*[F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))))
                     for n, m in enumerate(shared)])
    routed = distinct.select("fingerprint", F.explode(keys).alias("key"))
    crowded = routed.groupBy("key").count().where(F.col("count") > BLOCK).select(
        "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.hash("fingerprint"), F.col("blocks"))
    pairs = F.when(F.col("blocks").isNull(), F.array(F.lit("all"))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.concat_ws(":", F.least(block, other), F.greatest(block, other))))
    shards = 4 * int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = routed.join(crowded, "key", "left").withColumn("pair", F.explode(pairs)).select(
        "fingerprint", F.pmod(F.xxhash64("key", "pair"), F.lit(shards)).alias("shard")).distinct()

    def link(table: pa.Table) -> pa.Table:
        values = table["fingerprint"].to_numpy().view(np.uint64)
        group = link_close(values, max_bits)
        joined = group != values
        return pa.table({"a": values[joined].view(np.int64), "b": group[joined].view(np.int64)})

    return dealt.groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits), ``component_id``, ``row`` and ``first`` of each document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest id that links reach. Texts without words are all linked. A null
    id never is the smallest; a component of null ids only has a null ``component_id``. ``first`` marks the
    row that stands for its component, the one with the smallest id; ``row`` is the ``row_id`` of id and text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), row_id(id_col, text_col).alias("row"))
    marked = saved(add_fingerprint(rows, "text", shingle).drop("text"), "fingerprints")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    distinct = saved(marked.groupBy("fingerprint").agg(F.min(order).alias("least")), "distinct-fingerprints")
    roots = components(link_fingerprints(distinct, max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("least"))
    named = saved(rooted.drop("least").join(smallest, "root").select("fingerprint", "least"), "components")
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("least.id").alias("component_id"), "row", (F.col("row") == F.col("least.row")).alias("first"))


def near_duplicates_table(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of each document."""
    return near_duplicates(table_scan(spark, root, "documents")).drop("row", "first")

"""Compare the fingerprints of a whole corpus, without a shuffled row for each.

A corpus has about as many window fingerprints as words or bytes, too many to shuffle as rows.
Documents are dealt into chunks of a few megabytes. A chunk sorts its distinct fingerprints and
sends each range of values, packed, to the bucket of that range. A bucket sees all chunks and
answers one bit for each fingerprint it got. The chunk, computed again from the same documents,
has the same sorted fingerprints, so that the bits need no key or position.

A fingerprint travels once for each chunk however often it occurs there, so a passage that
stands in a third of all documents makes no large group. Answers are written to the shared
checkpoint folder, and a lost executor costs only its own chunks or buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources.lake import materialize

PACKED = "chunk int, bucket int, keys binary, extra binary"
ANSWERS = "chunk int, stage int, bucket int, n int, yes binary"
# Bytes of fingerprints that a byte of text gives rise to, about.
KEY_SHARE = 0.3
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back; its shuffle files go at once."""
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        return materialize(df, name)
    finally:
        conf.set(_CLEANUP, before)


def row_key(*columns: str) -> Column:
    """A hash of 64 bits to deal rows by; among billions of rows a few unequal ones share it."""
    return F.xxhash64(*columns)


def row_id(*columns: str) -> Column:
    """A name of 128 bits for a row; only rows equal in all ``columns`` share it, also among many billions."""
    parts = [*columns, *[F.isnull(c) for c in columns]]
    return F.concat_ws("-", F.hex(F.xxhash64(*parts)), F.hex(F.xxhash64(F.lit("second"), *parts)))


@dataclass(frozen=True)
class Deal:
    """Number of chunks, and of leading fingerprint bits that name a bucket."""

    chunks: int
    bits: int


def plan_deal(size: int, tasks: int, chunk_mb: float = 4, bucket_mb: float = 32) -> Deal:
    """Chunks of ``chunk_mb`` of text, and buckets of about ``bucket_mb`` of fingerprints, for ``size`` bytes.

    A chunk sends a row to each bucket that it reaches, so buckets are as few as their memory allows.
    """
    buckets = max(tasks, size * KEY_SHARE / (bucket_mb * 1e6), 4)
    return Deal(max(tasks, math.ceil(size / (chunk_mb * 1e6))), math.ceil(math.log2(buckets)))


def deal(docs: DataFrame, text: str = "text") -> tuple[DataFrame, Deal]:
    """Give each document a chunk by a hash of its columns."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    how = plan_deal(size, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return docs.withColumn("chunk", F.pmod(F.xxhash64(*docs.columns), F.lit(how.chunks)).cast("int")), how


def pack(chunk: int, keys: np.ndarray, flags: np.ndarray, how: Deal, width: int = 8,
         extra: np.ndarray | None = None) -> pa.Table:
    """One row for each bucket that sorted distinct ``keys`` reach.

    ``flags`` (0 to 3) ride in the two lowest bits. A ``width`` under 8 bytes keeps the leading
    bits only, enough where a rare false match is looked at again.
    """
    bits = np.uint64(how.bits)
    bucket = (keys >> (np.uint64(64) - bits)).astype(np.int32)
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    value = (keys << bits) >> np.uint64(64 - 8 * width)
    value = (value & ~np.uint64(3)) | flags.astype(np.uint64)
    body = value.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width:]
    edges = np.append(starts, len(keys))

    def rows(data: np.ndarray, size: int) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer((edges * size).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])

    return pa.table({
        "chunk": pa.array(np.full(len(starts), chunk, np.int32)), "bucket": bucket[starts],
        "keys": rows(body, width),
        "extra": pa.nulls(len(starts), pa.binary()) if extra is None else rows(extra, extra.itemsize)})


class Groups:
    """Equal fingerprints together: reduce a column over each group, and back to its members."""

    def __init__(self, keys: np.ndarray, *more: np.ndarray):
        """Group by ``keys``, and by further columns where given."""
        self.order = np.lexsort((*more[::-1], keys)) if more else np.argsort(keys)
        new = np.zeros(len(keys), bool)
        new[:1] = True
        for column in (keys, *more):
            column = column[self.order]
            new[1:] |= column[1:] != column[:-1]
        self.starts = np.flatnonzero(new)
        self.keys = keys[self.order[self.starts]]
        self.sizes = np.diff(np.append(self.starts, len(keys)))

    def first(self) -> np.ndarray:
        """Whether each member is the one that stands for its group."""
        out = np.zeros(len(self.order), bool)
        out[self.order[self.starts]] = True
        return out

    def each(self, reduce: np.ufunc, column: np.ndarray) -> np.ndarray:
        """The reduced column of each group, groups in order of their fingerprints."""
        return reduce.reduceat(column[self.order], self.starts) if len(column) else column

    def spread(self, by_group: np.ndarray) -> np.ndarray:
        """Each member's value of its group."""
        out = np.empty(len(self.order), by_group.dtype)
        out[self.order] = np.repeat(by_group, self.sizes)
        return out


def answer(packed: DataFrame, judge: Callable[[np.ndarray, np.ndarray, np.ndarray | None], np.ndarray],
           stage: int, width: int = 8) -> DataFrame:
    """Let ``judge`` decide in each bucket.

    It gets fingerprints, flags and any extra values, and returns one truth value or one row of
    them for each.
    """

    def bucket(table: pa.Table) -> pa.Table:
        parts = table["keys"].to_pylist()
        data = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, width)
        wide = np.zeros((len(data), 8), np.uint8)
        wide[:, 8 - width:] = data
        extra = table["extra"].to_pylist()
        extra = None if extra[0] is None else np.frombuffer(b"".join(extra), np.int64)
        value = wide.view(">u8").ravel().astype(np.uint64)
        yes = judge(value >> np.uint64(2), (value & np.uint64(3)).astype(np.uint8), extra)
        edges = np.concatenate(([0], np.cumsum([len(x) // width for x in parts])))
        n = np.diff(edges) * (yes.size // len(yes))
        return pa.table({
            "chunk": table["chunk"], "stage": pa.array(np.full(len(n), stage, np.int32)),
            "bucket": table["bucket"], "n": pa.array(n.astype(np.int32)),
            "yes": pa.array([np.packbits(yes[a:b]).tobytes() for a, b in zip(edges, edges[1:])], pa.binary())})

    return packed.groupBy("bucket").applyInArrow(bucket, ANSWERS)


def with_answers(dealt: DataFrame, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table],
                 schema: str | T.StructType) -> DataFrame:
    """Run ``work`` on each chunk of documents with the answers that it got."""
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(work, schema)


def read_answers(table: pa.Table, stage: int) -> np.ndarray:
    """The answers to a chunk's sorted distinct fingerprints, in their order."""
    rows = sorted((b, n, y) for s, b, n, y in zip(*(table[c].to_pylist() for c in ("stage", "bucket", "n", "yes")))
                  if s == stage)
    parts = [np.unpackbits(np.frombuffer(y, np.uint8), count=n) for _, n, y in rows]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)

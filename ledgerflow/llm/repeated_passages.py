"""Remove passages that an earlier document already has.

A repeat is a run of at least ``window`` words that also stands in a document with a smaller id.
Every document is cut into non-overlapping blocks of half that length, and these blocks are the
index. Any repeat holds one of its source's blocks whole, so each rolling run of block length
probes the index, and only around a hit is there anything to compare. Hits are extended by
comparing the full windows around them; adjoining windows are one maximal repeat.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm import exchange as ex
from ledgerflow.llm.textbytes import Spans, Texts, Words, as_bytes, byte_spans, covered
from ledgerflow.sources.lake import table_scan

_LAST = np.iinfo(np.int64).max
_PROBE_BYTES = 5  # a chance match among probes only costs a comparison of windows


class _Chunk:
    """Words of a chunk's documents and their runs of block and window length."""

    def __init__(self, table: pa.Table, window: int):
        self.window, self.block = window, (window + 1) // 2
        self.texts = as_bytes(table["text"])
        self.ids = np.asarray(table["id"].fill_null(_LAST).to_numpy())
        laid = Texts.of(self.texts)
        self.words, self.begins = Words.of(laid), laid.starts
        self.runs = Spans(byte_spans(laid.data)(self.words.start, self.words.stop))
        self.probes = self.words.windows(self.block)
        self.anchors = ex.Groups(self.runs(self.probes, self.probes + self.block))

    def anchor_flags(self) -> np.ndarray:
        """Bit 0: one of its places is a reference block. Bit 1: it stands in several documents."""
        text = self.words.text[self.probes]
        block = (self.probes - self.words.first[text]) % self.block == 0
        several = self.anchors.each(np.minimum, text) != self.anchors.each(np.maximum, text)
        return self.anchors.each(np.maximum, block.astype(np.uint8)) | several.astype(np.uint8) << 1

    def extend(self, hits: np.ndarray) -> None:
        """Take up the windows that hold a block found in another document."""
        hit = np.zeros(len(self.words.text) + 1, np.int64)
        hit[self.probes + 1] = self.anchors.spread(hits)
        hit = np.cumsum(hit)
        starts = self.words.windows(self.window)
        self.starts = starts[hit[starts + self.window - self.block + 1] > hit[starts]]
        self.windows = ex.Groups(self.runs(self.starts, self.starts + self.window))
        self.owner = self.ids[self.words.text[self.starts]]
        self.earliest = self.windows.each(np.minimum, self.owner)

    def removed(self, elsewhere: np.ndarray) -> np.ndarray:
        """Which words a repeat covers."""
        repeat = self.windows.spread(elsewhere) | (self.windows.spread(self.earliest) < self.owner)
        return covered(self.starts[repeat], self.window, len(self.words.text))


def _shared_block(keys: np.ndarray, flags: np.ndarray, _) -> np.ndarray:
    groups = ex.Groups(keys)
    seen = groups.each(np.bitwise_or, flags)
    return groups.spread((seen & 1 > 0) & ((seen & 2 > 0) | (groups.sizes > 1)))


def _earlier_elsewhere(keys: np.ndarray, _, earliest: np.ndarray) -> np.ndarray:
    groups = ex.Groups(keys)
    return groups.spread(groups.each(np.minimum, earliest)) < earliest


def cut_out(text: bytes, start: np.ndarray, stop: np.ndarray, gone: np.ndarray) -> bytes:
    """``text`` without the words that are ``gone`` and the blanks behind them; line breaks between other words stay."""
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    kept, at = [], 0
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
        kept.append(text[at:start[first]])
        at = int(stop[last - 1])
        gap = text[at:start[last]] if last < len(start) else text[at:]
        at += len(gap) - len(gap.lstrip(b" \t"))
    return b"".join([*kept, text[at:]])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 13, keep_layout: bool = False) -> DataFrame:
    """Documents without the words that repeat a passage of a document with a smaller id.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``text_col`` with the kept words joined by
    one space, then the other input columns, except those named like one of these. With ``keep_layout``
    the words are cut out of the text as it stands, and a text without repeats stays as it is, null
    included. A null text has no words. A null id counts as later than any other. Rows with one id are separate
    documents that remove nothing from each other. Documents shorter than a window stay whole.
    """
    names = [id_col, "n_words", "n_removed", text_col]
    others = [c for c in docs.columns if c not in names]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.struct(F.lit(0).alias("_"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(others)]).alias("rest"))
    dealt, how = ex.deal(rows)

    def probe(table: pa.Table) -> pa.Table:
        chunk = _Chunk(table, window)
        return ex.pack(table["chunk"][0].as_py(), chunk.anchors.keys, chunk.anchor_flags(), how, _PROBE_BYTES)

    def compare(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table, window)
        chunk.extend(ex.read_answers(answers, 0))
        keys = chunk.windows.keys
        return ex.pack(table["chunk"][0].as_py(), keys, np.zeros(len(keys), np.uint8), how, extra=chunk.earliest)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table, window)
        chunk.extend(ex.read_answers(answers, 0))
        gone = chunk.removed(ex.read_answers(answers, 1))
        total = np.concatenate(([0], np.cumsum(gone)))
        first = chunk.words.first
        if keep_layout:
            begin, end = (x - np.repeat(chunk.begins, chunk.words.counts()) for x in (chunk.words.start, chunk.words.stop))
            kept = [cut_out(text, begin[a:b], end[a:b], gone[a:b]) if total[b] > total[a] else whole for text, whole, a, b in zip(
                chunk.texts, table["text"].cast(pa.binary()).to_pylist(), first[:-1], first[1:])]
        else:
            kept = [b" ".join(compress(text.split(), keep.tolist()) if cut else text.split()) for text, cut, keep in zip(
                chunk.texts, total[first[1:]] > total[first[:-1]], np.split(~gone, first[1:-1]))]
        return pa.table({"id": table["id"], "n_words": chunk.words.counts(),
                         "n_removed": total[first[1:]] - total[first[:-1]],
                         "text": pa.array(kept, pa.binary()).view(pa.string()), "rest": table["rest"]})

    texts = dealt.select("id", "text", "chunk")
    hits = ex.saved(ex.answer(texts.groupBy("chunk").applyInArrow(probe, ex.PACKED), _shared_block, 0, _PROBE_BYTES),
                    "shared-blocks")
    repeats = ex.saved(ex.answer(ex.with_answers(texts, hits, compare, ex.PACKED), _earlier_elsewhere, 1),
                       "repeated-windows")
    schema = T.StructType().add("id", "long").add("n_words", "long").add("n_removed", "long").add("text", "string")
    schema.add(rows.schema["rest"])
    result = ex.with_answers(dealt, hits.union(repeats), remove, schema)
    return result.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("text").alias(text_col),
                         *[F.col(f"rest.c{i}").alias(c) for i, c in enumerate(others)])


def repeated_passages_table(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document, with a digest of the text that stays."""
    docs = table_scan(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

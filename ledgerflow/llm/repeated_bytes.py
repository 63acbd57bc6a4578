"""Remove long byte strings that occur anywhere else in the corpus, by prefix-free parsing.

A rolling hash of eight bytes sets triggers, and triggers cut the text into phrases, so equal
strings are cut alike wherever they stand. A suffix of the corpus is a suffix of one phrase (from
the dictionary) followed by a suffix of the parse. Sorting both parts together puts equal suffixes
side by side. Since only equality over ``length`` bytes matters, fingerprints of that length are
sorted instead of letters, which spares comparisons and gives the same neighbours.

Most suffixes are settled by whole phrases: when a phrase and what follows it occur twice, so do
all suffixes that start in it; when what follows a trigger is unique, so are the suffixes up to it.
Only the rest are sorted one by one: those near the ends of repeats, with one copy of each phrase
that they may match, and those in long phrases.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import exchange as ex
from ledgerflow.llm.textbytes import Texts, as_bytes, byte_spans, covered, mix
from ledgerflow.sources.lake import table_scan

TRIGGER_BYTES = 8
PHRASE_BYTES = 24  # mean length


class _Chunk:
    """Phrases of a chunk's documents and the suffixes that start in them."""

    def __init__(self, table: pa.Table, length: int):
        self.length, self.near = length, length // 4
        self.texts = as_bytes(table["text"])
        self.laid = laid = Texts.of(self.texts)
        self.spans = byte_spans(laid.data)
        size = len(laid.data)
        at = np.ndarray(max(0, size - TRIGGER_BYTES + 1), "<u8", laid.data.tobytes(), strides=(1,))
        triggers = np.flatnonzero(mix(at) < np.uint64(2**64 // PHRASE_BYTES))
        text = np.searchsorted(laid.starts, triggers, "right") - 1
        inside = triggers + TRIGGER_BYTES <= laid.stops[text]
        self.triggers, text = triggers[inside], text[inside]
        self.stop = laid.stops[text]
        before = np.concatenate(([-1], triggers[:-1]))[inside]
        begin = np.maximum(np.maximum(before + 1, laid.starts[text]), self.triggers - self.near)
        self.zones = begin, self.triggers + 1
        # Every suffix that starts in the zone before a trigger takes in the ``part`` after it. The
        # ``whole`` of the zone and its suffixes is missing where the text ends too soon.
        fits = self.triggers + length - self.near <= self.stop
        begin, trigger, stop = begin[fits], self.triggers[fits], self.stop[fits]
        self.parts = begin, trigger + 1
        part = self.spans(trigger, trigger + length - self.near)
        self.complete = trigger + length <= stop
        self.whole = np.where(self.complete, self.spans(begin, np.minimum(trigger + length, stop)), np.uint64(0)).view(np.int64)
        self.phrases = ex.Groups(part, self.whole)

    def phrase_flags(self) -> np.ndarray:
        """Bit 0: the phrase occurs twice here. Bit 1: its whole is known."""
        return (self.phrases.sizes > 1) | self.phrases.each(np.maximum, self.complete.astype(np.uint8)) << 1

    def settle(self, answers: np.ndarray) -> None:
        """Settle suffixes by whole phrases; take up the others."""
        known, compared = (self.phrases.spread(x) for x in answers.reshape(-1, 2).T)
        compared &= ~known | self.phrases.first()
        size = len(self.laid.data)
        long = self.laid.stops - self.laid.starts >= self.length
        fits = _within(self.laid.starts[long], self.laid.stops[long] - self.length + 1, size)
        begin, end = self.parts
        self.known = fits & _within(begin[known], end[known], size)
        near = _within(*self.zones, size)
        self.open = np.flatnonzero(fits & (~near | _within(begin[compared], end[compared], size)))
        self.suffixes = ex.Groups(self.spans(self.open, self.open + self.length))

    def removed(self, repeated: np.ndarray) -> np.ndarray:
        self.known[self.open[self.suffixes.spread(repeated)]] = True
        return covered(np.flatnonzero(self.known), self.length, len(self.laid.data))


def _within(begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges; no two ranges overlap."""
    change = np.zeros(size + 1, np.int8)
    change[begin] += 1
    change[end] -= 1
    return np.cumsum(change[:size], dtype=np.int8) > 0


def _settled(keys: np.ndarray, flags: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Whether a phrase repeats whole, and whether its suffixes must be compared one by one."""
    phrases, parts = ex.Groups(keys, whole), ex.Groups(keys)
    again = phrases.spread((phrases.sizes > 1) | (phrases.each(np.maximum, flags & 1) > 0))
    known = again & (flags & 2 > 0)
    first = phrases.first()
    differ = parts.spread(parts.each(np.add, first.astype(np.int64)) > 1)
    return np.stack((known, (differ | again & ~known) & (first | ~known)), axis=1)


def _twice(keys: np.ndarray, flags: np.ndarray, _) -> np.ndarray:
    groups = ex.Groups(keys)
    return groups.spread((groups.sizes > 1) | (groups.each(np.maximum, flags) > 0))


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 400) -> DataFrame:
    """Texts without the bytes that lie in a string of ``length`` bytes found twice or more.

    All copies go, the first one too, and copies within a document count. Returns ``id_col``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (binary, since a
    cut can fall inside a character). A null text is empty. Repeated rows are separate documents,
    so they remove each other where long enough. Other columns are left out.
    """
    dealt, how = ex.deal(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))

    def parse(table: pa.Table) -> pa.Table:
        chunk = _Chunk(table, length)
        phrases = chunk.phrases
        return ex.pack(table["chunk"][0].as_py(), phrases.keys, chunk.phrase_flags(), how,
                       extra=phrases.each(np.maximum, chunk.whole))

    def compare(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table, length)
        chunk.settle(ex.read_answers(answers, 0))
        return ex.pack(table["chunk"][0].as_py(), chunk.suffixes.keys, chunk.suffixes.sizes > 1, how)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table, length)
        chunk.settle(ex.read_answers(answers, 0))
        gone = chunk.removed(ex.read_answers(answers, 1))
        total = np.concatenate(([0], np.cumsum(gone)))
        begins = np.concatenate(([0], np.cumsum(np.diff(gone, prepend=False) & gone)))
        start, stop = chunk.laid.starts, chunk.laid.stops
        n = total[stop] - total[start]
        kept = [chunk.laid.data[a:b][~gone[a:b]].tobytes() if cut else text
                for text, a, b, cut in zip(chunk.texts, start, stop, n)]
        return pa.table({"id": table["id"], "n_bytes": stop - start, "n_removed": n,
                         "n_spans": begins[stop] - begins[start], "kept": pa.array(kept, pa.binary())})

    phrases = ex.saved(ex.answer(dealt.groupBy("chunk").applyInArrow(parse, ex.PACKED), _settled, 0), "phrases")
    suffixes = ex.saved(ex.answer(ex.with_answers(dealt, phrases, compare, ex.PACKED), _twice, 1), "suffixes")
    id_type = dealt.schema["id"].dataType.simpleString()
    return ex.with_answers(dealt, phrases.union(suffixes), remove,
                           f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
                           ).withColumnRenamed("id", id_col)


def repeated_bytes_table(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed from each document, with a digest of what stays."""
    docs = table_scan(spark, root, "documents")
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

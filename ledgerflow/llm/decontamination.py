"""Find documents that hold a passage of a benchmark.

A window of a document has as many words as the benchmark item that it is compared with; a document
with fewer words is one window. SimHash fingerprints of both are cut into blocks. If two fingerprints differ in at most ``r`` bits, some
block of the ``m`` differs in at most ``r / m`` bits, so tables of the items by nearby block values
give every item within the radius, and no window is compared with all items. Each candidate is then
verified by the similarity of its word shingles, counted with their repeats.

Items are read in blocks of a fixed number of words and each block is sent to all tasks, so a large
benchmark takes more passes, not more memory. A window can only be similar enough if it shares
shingles with an item, so fingerprints are computed around shared shingles alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerflow.llm.textbytes import Spans, Texts, Words, as_bytes, byte_spans, slices
from ledgerflow.sources.lake import table_scan

ITEM_WORDS = 2_000_000  # words of the items that one pass holds in memory
RADIUS = 20
_PAIRS = 1 << 22  # windows times items that are looked up at once
_BLOCKS = 8  # of 8 bits each


class _Corpus:
    """Words, shingle fingerprints and their bit counts for a list of texts."""

    def __init__(self, texts: list[bytes], shingle: int):
        laid = Texts.of([text.lower() for text in texts])
        self.words = Words.of(laid)
        self.values = byte_spans(laid.data)(self.words.start, self.words.stop)
        self.starts = self.words.windows(shingle)
        self.shingles = np.zeros(len(self.values), np.uint64)
        self.shingles[self.starts] = Spans(self.values)(self.starts, self.starts + shingle)


def _simhash(shingles: np.ndarray) -> np.ndarray:
    """Fingerprints of equally long rows of shingles."""
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8).reshape(*shingles.shape, 8), axis=2)
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int32) > shingles.shape[1], axis=1).view(np.uint64).ravel()


class _Items:
    """Benchmark items of one pass, ready to be searched."""

    def __init__(self, ids: list, texts: list[bytes], shingle: int):
        corpus = _Corpus(texts, shingle)
        counts, first = corpus.words.counts(), corpus.words.first
        self.shingle = shingle
        self.ids, self.bags, self.lengths, known = [], [], [], []
        for k, item in enumerate(ids):
            if counts[k] >= shingle:
                own = corpus.shingles[first[k]:first[k] + counts[k] - shingle + 1]
                self.ids.append(item)
                self.bags.append(own)
                self.lengths.append(int(counts[k]))
                known.append(own)
        self.known = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint64)
        self.by_length = {}
        for length in sorted(set(self.lengths)):
            members = np.array([i for i, n in enumerate(self.lengths) if n == length])
            prints = _simhash(np.stack([self.bags[i] for i in members]))
            # For each block and each value that it can have: which items are near in that block.
            blocks = prints.view(np.uint8).reshape(-1, _BLOCKS).T
            differ = np.bitwise_count(blocks[:, None, :] ^ np.arange(256, dtype=np.uint8)[None, :, None])
            self.by_length[length] = members, prints, differ <= RADIUS // _BLOCKS

    def candidates(self, length: int, windows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Window number and item for fingerprints within the radius."""
        members, prints, near = self.by_length[length]
        values, alike = np.unique(_simhash(windows), return_inverse=True)  # equal fingerprints are looked up once
        order, ends = np.argsort(alike, kind="stable"), np.cumsum(np.bincount(alike, minlength=len(values)))
        step = max(1, _PAIRS // len(members))
        for first in range(0, len(values), step):
            part = values[first:first + step]
            blocks = part.view(np.uint8).reshape(-1, _BLOCKS)
            found = near[0][blocks[:, 0]]
            for b in range(1, _BLOCKS):
                found |= near[b][blocks[:, b]]
            value, item = np.nonzero(found)
            within = np.bitwise_count(prints[item] ^ part[value]) <= RADIUS
            for v, i in zip((value[within] + first).tolist(), members[item[within]].tolist()):
                for window in order[ends[v - 1] if v else 0:ends[v]].tolist():
                    yield window, i


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags of shingles."""
    x, y = Counter(a.tolist()), Counter(b.tolist())
    return (x & y).total() / (x | y).total()


def _search(texts: list[bytes], items: _Items, threshold: float) -> dict[tuple[int, int], tuple[float, int, int]]:
    """Best similarity, place and words of each (text, item) at or over the threshold."""
    corpus = _Corpus(texts, items.shingle)
    shared = np.zeros(len(corpus.values) + 1, np.int64)
    shared[corpus.starts + 1] = np.isin(corpus.shingles[corpus.starts], items.known)
    shared = np.cumsum(shared)
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    if not shared[-1]:
        return best
    counts, first = corpus.words.counts(), corpus.words.first
    for length in items.by_length:
        least = threshold * (length - items.shingle + 1)  # shingles that a similar window shares with an item
        short = np.flatnonzero((counts < length) & (counts - items.shingle + 1 >= max(1, least)))
        whole = [(int(n), first[short[counts[short] == n]]) for n in np.unique(counts[short])]
        for size, starts in [(length, corpus.words.windows(length)), *whole]:
            inner = size - items.shingle + 1
            starts = starts[shared[starts + inner] - shared[starts] >= least]
            for part in np.array_split(starts, len(starts) * inner // 1_000_000 + 1):
                if not len(part):
                    continue
                windows = corpus.shingles[part[:, None] + np.arange(inner)]
                for k, item in items.candidates(length, windows):
                    score = similarity(windows[k], items.bags[item])
                    key = int(corpus.words.text[part[k]]), item
                    if score >= threshold and score > best.get(key, (0,))[0]:
                        best[key] = score, int(part[k] - first[key[0]]), size
    return best


def _passes(items: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list, list[bytes]]]:
    """Items in blocks of bounded size, one after the other."""
    ids, texts, size = [], [], 0
    for row in items.select(item_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1].encode())
        size += row[1].count(" ") + 1
        if size >= ITEM_WORDS:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def find_benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item that it holds.

    Returns ``id_col``, ``item_col``, ``similarity`` of the best window, its first word ``at`` and
    ``words``, its length. Words are compared in lower case (A-Z). Null texts and items hold
    nothing; an item with fewer words than a shingle is too short to be told from chance and is never
    found. Repeated documents or items give repeated rows.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type, item_type = docs.schema["id"].dataType.simpleString(), items.schema[item_col].dataType.simpleString()
    found = []
    for ids, texts in _passes(items, item_col, text_col):
        sent = docs.sparkSession.sparkContext.broadcast((ids, texts))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            block = _Items(*sent.value, shingle)
            for part in slices(batches, "text"):
                best = sorted(_search(as_bytes(part["text"]), block, threshold).items())
                rows = [(k, block.ids[i], score, at, size) for (k, i), (score, at, size) in best]
                place, *rest = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(place, pa.int64())),
                     *(pa.array(x, kind) for x, kind in zip(rest, (item_arrow, pa.float64(), pa.int64(), pa.int64())))],
                    ["id", "item", "similarity", "at", "words"])

        item_arrow = to_arrow_type(items.schema[item_col].dataType)
        found.append(docs.mapInArrow(search, f"id {id_type}, item {item_type}, similarity double, at long, words long"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result.withColumnsRenamed({"id": id_col, "item": item_col})


def benchmark_passages_table(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in each document."""
    return find_benchmark_passages(table_scan(spark, root, "documents"), table_scan(spark, root, "benchmark"))

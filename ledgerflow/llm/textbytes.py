"""Vectorised work on many texts at once: word positions and span fingerprints.

Texts of a batch are laid end to end in one byte array, a line break between them. A word is a
run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return;
since these are ASCII, UTF-8 words are never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(way: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of the odd base, or of its inverse, modulo 2**64; kept for the next batch."""
    if len(_powers[way]) < n:
        factor = _BASE if way == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, 1 << 16), factor, np.uint64)
        steps[0] = 1
        _powers[way] = np.cumprod(steps, dtype=np.uint64)
    return _powers[way][:n]


class Spans:
    """Fingerprints of any spans of a sequence, each in constant time, from prefix sums."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power("up", len(values)), out=self.sums[1:], dtype=np.uint64)

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        total = (self.sums[stop] - self.sums[start]) * _power("down", len(self.sums))[start]
        return mix(total + (stop - start).astype(np.uint64) * np.uint64(_BASE))


def byte_spans(data: np.ndarray) -> Spans:
    return Spans(_BYTE_VALUES[data])


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts in UTF-8; a null is an empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


@dataclass
class Texts:
    """Texts laid end to end: text ``i`` is ``data[starts[i]:stops[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Texts:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        stops = np.cumsum(sizes + 1) - 1
        return cls(np.frombuffer(b"\n".join([*texts, b""]), np.uint8), stops - sizes, stops)


@dataclass
class Words:
    """Words of many texts in order: their byte positions, text numbers and first word of each text."""

    start: np.ndarray
    stop: np.ndarray
    text: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Words:
        space = np.concatenate(([True], _SPACE[texts.data], [True]))
        edges = np.flatnonzero(space[1:] != space[:-1])
        start, stop = edges[::2], edges[1::2]
        first = np.searchsorted(start, np.append(texts.starts, len(texts.data)))
        return cls(start, stop, np.repeat(np.arange(len(texts.starts)), np.diff(first)), first)

    def windows(self, size: int) -> np.ndarray:
        """Number of the first word of every run of ``size`` words within one text."""
        last = len(self.text) - size + 1
        if last <= 0:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.text[:last] == self.text[size - 1:])

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a run of ``size`` that begins at one of ``starts``."""
    change = np.zeros(length + size + 1, np.int32)
    change[starts] += 1
    change[starts + size] -= 1
    return np.cumsum(change[:length]) > 0


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice take about ``size`` bytes, one text at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths.astype(np.int64) + 1) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def add_columns(docs: DataFrame, text: str, schema: str, work: Callable[[list[bytes]], list]) -> DataFrame:
    """Documents with columns that ``work`` derives from a list of texts.

    Input columns named like a new one are replaced. The text may be any column; a null is empty.
    """
    new = T.StructType.fromDDL(schema)
    docs = docs.drop(*[f.name for f in new if f.name != text])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            columns = work(as_bytes(part[text]))
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, columns)], [*part.schema.names, *new.names])

    return docs.mapInArrow(run, T.StructType([*docs.schema, *new]))

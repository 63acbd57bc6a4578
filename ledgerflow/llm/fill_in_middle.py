"""Fill-in-the-middle samples: cut a text at two line borders and let its middle part come last.

A model trained on such samples learns to fill a gap from what stands before and after it. Where to cut is
drawn by line number, and the place of the k-th border must be found for every text. The borders of all texts
of a batch are therefore held as one compressed set in the manner of Roaring bitmaps: positions that share all
but their low 16 bits form a container, which is a sorted array, a bitmap or a list of runs, whichever is
smallest. The number of borders before each container is known, so the k-th is found by a search for its
container and a selection inside it, for all cuts of a batch at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.textbytes import Texts, as_bytes, slices
from ledgerflow.sources.lake import table_scan

# Marks that open the prefix, the suffix and the middle of a sample.
MARKS = ("<P>", "<S>", "<M>")
RESULT = "n_units long, form string, prefix_chars long, middle_chars long, output string"


class ArrayContainer:
    """Few values: sorted, two bytes each."""

    def __init__(self, low: np.ndarray):
        self.values = low.astype(np.uint16)

    @staticmethod
    def size(low: np.ndarray) -> int:
        return 2 * len(low)

    def select(self, k: np.ndarray) -> np.ndarray:
        return self.values[k]


class BitmapContainer:
    """Many scattered values: a bit for each of 65,536, and the number of values before each 64 bits."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << 16, bool)
        bits[low] = True
        self.words = np.packbits(bits, bitorder="little").reshape(-1, 8)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words).sum(axis=1, dtype=np.int64))))

    @staticmethod
    def size(low: np.ndarray) -> int:
        return 1 << 13

    def select(self, k: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, k, "right") - 1
        seen = np.cumsum(np.unpackbits(self.words[word], axis=1, bitorder="little"), axis=1, dtype=np.int64)
        return 64 * word + np.argmax(seen > (k - self.before[word])[:, None], axis=1)


class RunContainer:
    """Values that follow each other: the start of each run and the number of values before it."""

    def __init__(self, low: np.ndarray):
        first = _run_starts(low)
        self.starts, self.before = low[first].astype(np.uint16), first

    @staticmethod
    def size(low: np.ndarray) -> int:
        return 4 * len(_run_starts(low))

    def select(self, k: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, k, "right") - 1
        return self.starts[run] + (k - self.before[run])


def _run_starts(low: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(low, prepend=-2) != 1)


class BorderSet:
    """A set of positions, given sorted, that tells the k-th smallest for many k at once."""

    def __init__(self, positions: np.ndarray):
        high = positions >> 16
        first = np.flatnonzero(np.diff(high, prepend=-1))
        self.high = high[first]
        self.before = np.append(first, len(positions))
        self.containers = []
        for a, b in zip(self.before, self.before[1:]):
            low = positions[a:b] & 0xFFFF
            kind = min((ArrayContainer, BitmapContainer, RunContainer), key=lambda container: container.size(low))
            self.containers.append(kind(low))

    def select(self, k: np.ndarray) -> np.ndarray:
        """The ``k``-th smallest position, counted from 0."""
        out = np.empty(len(k), np.int64)
        which = np.searchsorted(self.before, k, "right") - 1
        for c in np.unique(which):
            here = which == c
            out[here] = (int(self.high[c]) << 16) + self.containers[c].select(k[here] - self.before[c]).astype(np.int64)
        return out


def line_borders(laid: Texts) -> tuple[BorderSet, np.ndarray, np.ndarray]:
    """Borders between the lines of all texts, the number of borders before each text, and its lines.

    A line ends behind its line feed or with its text.
    """
    ends = np.flatnonzero(laid.data == 0x0A) + 1
    borders = np.union1d(ends[ends <= laid.stops[-1]], np.concatenate((laid.starts, laid.stops)))
    first = np.searchsorted(borders, laid.starts)
    return BorderSet(borders), first, np.searchsorted(borders, laid.stops) - first


def draws(seed: int, key: object) -> list[int]:
    """Four numbers under 2**32 that depend on the seed and the key alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def make_samples(texts: list[bytes], keys: list, seed: int, percent: int, suffix_first_percent: int,
                 marks: Sequence[str]) -> list[tuple]:
    """The columns of ``RESULT`` for each text, as rows."""
    laid = Texts.of(texts)
    borders, first, lines = line_borders(laid)
    drawn = np.array([draws(seed, key) for key in keys], np.int64)
    cuts = np.sort(drawn[:, :2] % (lines + 1)[:, None], axis=1)
    begin, end = (borders.select(first + cuts[:, i]) - laid.starts for i in (0, 1))
    p, s, m = opening = [mark.encode() for mark in marks]
    rows = []
    for text, n, a, b, (*_, change, order) in zip(texts, lines.tolist(), begin.tolist(), end.tolist(), drawn.tolist()):
        if not text or change % 100 >= percent or any(mark in text for mark in opening):
            rows.append((n, "plain", None, None, text))
            continue
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if order % 100 < suffix_first_percent:
            form, output = "spm", b"".join((s, suffix, p, prefix, m, middle))
        else:
            form, output = "psm", b"".join((p, prefix, s, suffix, m, middle))
        rows.append((n, form, len(prefix.decode()), len(middle.decode()), output))
    return rows


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, percent: int = 100,
                   suffix_first_percent: int = 50, marks: Sequence[str] = MARKS) -> DataFrame:
    """Documents with ``output`` in place of their text.

    Both cuts fall on line borders and depend on ``seed`` and the id alone, so reruns agree; equal ids, and
    all null ids, draw alike. Of the texts, ``percent`` in 100 are rearranged, and of these
    ``suffix_first_percent`` in 100 have the suffix first (form ``spm``), the others the prefix (``psm``).
    Texts that are empty, null or hold one of the ``marks`` stay as they are (``plain``, null as ''), with null
    for ``prefix_chars`` and ``middle_chars``. ``n_units`` counts lines. Input columns named like a result are
    replaced.
    """
    new = T.StructType.fromDDL(RESULT)
    used = [c for c in docs.columns if c not in {text_col, *new.names}]
    source = docs.select(F.struct(*used).alias("kept") if used else F.lit(None).alias("kept"),
                         F.col(id_col).cast("string").alias("key"), F.col(text_col).alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = make_samples(as_bytes(part["text"]), part["key"].to_pylist(), seed, percent, suffix_first_percent, marks)
            n, form, prefix, middle, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part["kept"], pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())], ["kept", *new.names])

    out = source.mapInArrow(work, T.StructType([source.schema["kept"], *new]))
    return out.select(*[F.col("kept")[c].alias(c) for c in used], *new.names)


def restored(output: str, form: str, marks: Sequence[str] = MARKS) -> Column:
    """The original text of a sample, from its columns ``output`` and ``form``."""
    p, s, m = map(re.escape, marks)
    return F.when(F.col(form) == "psm", F.regexp_replace(output, f"(?s)^{p}(.*){s}(.*){m}(.*)$", "$1$3$2")).when(
        F.col(form) == "spm", F.regexp_replace(output, f"(?s)^{s}(.*){p}(.*){m}(.*)$", "$2$3$1")).otherwise(F.col(output))


def fill_in_middle_table(spark: SparkSession, root: str) -> DataFrame:
    """Form, lengths and digests of each document's sample; the second digest is of the text restored from it."""
    samples = fill_in_middle(table_scan(spark, root, "documents").select("doc_id", "text"))
    return samples.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                          F.sha2("output", 256).alias("output_sha256"),
                          F.sha2(restored("output", "form"), 256).alias("restored_sha256"))

"""XML export files: one document with a single root, whose children are records or groups of them.

A document may be far larger than a task's memory, and where its text is cut into blocks says nothing about its
elements. So the blocks are read twice. The first pass finds out what each block does to the depth of open
elements, for every state that it could begin in, such as "inside a comment"; put one after the other, these
results tell how each block really begins. With that, the second pass cuts the children of the root out of all
blocks at once, and only those that cross a border are put together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import xml as OX
from ledgerflow.sources.lake import materialize
from ledgerflow.sources.records import file_name_col

# Where a piece of text, which ends with the next '>', can begin: between tags, in a comment, a CDATA section or an
# instruction, or in an attribute value with either quote.
TEXT, COMMENT, CDATA, INSTRUCTION, DOUBLE, SINGLE = range(6)
_OPENERS = (("!--", COMMENT), ("![CDATA[", CDATA), ("?", INSTRUCTION))
_ENDS = {COMMENT: "--", CDATA: "]]", INSTRUCTION: "?"}
_QUOTES = {DOUBLE: '"', SINGLE: "'"}
# Characters of children that go back to Spark together.
BATCH_CHARS = 1 << 20


def read_piece(state: int, piece: str) -> tuple[int, int, int, bool]:
    """State behind the piece, where a start tag begins in it (or -1), change of depth, and whether a tag ended."""
    if state in _ENDS:
        return (TEXT if piece.endswith(_ENDS[state]) else state), -1, 0, False
    begin = -1
    if state == TEXT:
        begin = piece.find("<")
        if begin < 0:
            return TEXT, -1, 0, False
        rest = piece[begin + 1:]
        if rest.startswith("/"):
            return TEXT, -1, -1, True
        if rest[:1] in ("!", "?"):
            for opener, inside in _OPENERS:
                if rest.startswith(opener):
                    return (TEXT if rest[len(opener):].endswith(_ENDS[inside]) else inside), -1, 0, False
            return TEXT, -1, 0, False
        quote = None
    else:
        rest, quote = piece, _QUOTES[state]
    while quote or '"' in rest or "'" in rest:
        if not quote:
            quote = rest[min(i for i in (rest.find('"'), rest.find("'")) if i >= 0)]
            rest = rest.split(quote, 1)[1]
        if quote not in rest:
            return (DOUBLE if quote == '"' else SINGLE), begin, 0, False
        rest, quote = rest.split(quote, 1)[1], None
    return TEXT, begin, 0 if rest.endswith("/") else 1, True


class Run:
    """What a block does if it begins in one state; ``seen`` counts tags and texts by relative depth."""

    def __init__(self):
        self.depth, self.seen, self.joined = 0, Counter(), None

    def join(self, other: Run) -> None:
        """From here on this run does the same as ``other``, at another depth."""
        self.joined = other, self.depth - other.depth, other.seen.copy()

    def total(self) -> tuple[int, Counter]:
        if self.joined is None:
            return self.depth, self.seen
        other, shift, before = self.joined
        depth, seen = other.total()
        return depth + shift, self.seen + Counter({(what, at + shift): n for (what, at), n in (seen - before).items()})


def summarise(pieces: Iterator[str]) -> list[tuple[int, int, Counter]]:
    """For each state that a block may begin in: the state behind it, the change of depth, and what it saw."""
    runs = [Run() for _ in range(6)]
    live = dict(enumerate(runs))
    for piece in pieces:
        # Nearly always: a tag without attributes, which changes nothing for runs that began inside something else.
        if (TEXT in live and piece[-1:] not in "-]?" and '"' not in piece and "'" not in piece
                and (at := piece.find("<")) >= 0 and (first := piece[at + 1:at + 2]) not in ("!", "?")):
            run = live[TEXT]
            if at and piece[:at].strip():
                run.seen["text", run.depth] += 1
            run.seen["end" if first == "/" else "start", run.depth] += 1
            if first == "/":
                run.depth -= 1
            elif piece[-1] != "/":
                run.depth += 1
            continue
        after: dict[int, Run] = {}
        for state, run in live.items():
            new, begin, change, _ = read_piece(state, piece)
            if state == TEXT and (piece if (at := piece.find("<")) < 0 else piece[:at]).strip():
                run.seen["text", run.depth] += 1
            if begin >= 0:
                run.seen["start", run.depth] += 1
            elif change < 0:
                run.seen["end", run.depth] += 1
            run.depth += change
            if new in after:
                run.join(after[new])
            else:
                after[new] = run
        live = after
    states = {id(run): state for state, run in live.items()}

    def last(run: Run) -> int:
        return states[id(run)] if run.joined is None else last(run.joined[0])

    return [(last(run), *run.total()) for run in runs]


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """File and start of each block that a task reads, with the block's pieces in order."""
    def parts() -> Iterator[tuple[tuple[str, int], list[str]]]:
        for batch in batches:
            if batch.num_rows:
                names, starts = batch["file_name"].dictionary_encode(), batch["block"].to_numpy()
                cuts = np.flatnonzero(np.diff(names.indices.to_numpy()) | np.diff(starts)) + 1
                for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                    yield (names[int(begin)].as_py(), int(starts[begin])), batch["value"].slice(begin, end - begin).to_pylist()

    for block, group in groupby(parts(), itemgetter(0)):
        yield block, chain.from_iterable(pieces for _, pieces in group)


def export_blocks(pieces: DataFrame) -> tuple[dict[tuple[str, int], tuple[int, int, int]], list[tuple[str, int, bool]]]:
    """How each block begins (state, depth, children before it), and children and completeness of each file.

    What is collected has one entry for each block of a file, like the driver's own list of them.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for (name, block), texts in blocks_of(batches):
            for state, (after, depth, seen) in enumerate(summarise(texts)):
                yield pa.RecordBatch.from_pylist([{
                    "file_name": name, "block": block, "state": state, "after": after, "depth": depth,
                    "what": [what for what, _ in seen], "at": [at for _, at in seen], "n": list(seen.values())}], schema)

    schema = pa.schema([("file_name", pa.string()), ("block", pa.int64()), ("state", pa.int32()), ("after", pa.int32()),
                        ("depth", pa.int64()), ("what", pa.list_(pa.string())), ("at", pa.list_(pa.int64())), ("n", pa.list_(pa.int64()))])
    found = pieces.mapInArrow(work, "file_name string, block long, state int, after int, depth long, "
                                    "what array<string>, at array<long>, n array<long>")

    def follow(table: pd.DataFrame) -> pd.DataFrame:
        """Go through the blocks of one file."""
        state, depth, total, rows = TEXT, 0, Counter(), []
        by_start = {(r.block, r.state): r for r in table.itertuples()}
        for block in sorted(table["block"].unique()):
            row = by_start[block, state]
            rows.append((row.file_name, block, state, depth, total["start", 1], None))
            total.update({(what, at + depth): n for what, at, n in zip(row.what, row.at, row.n)})
            state, depth = row.after, depth + row.depth
        complete = (state, depth, total["start", 0], total["text", 0], total["end", 0]) == (TEXT, 0, 1, 0, 0)
        rows.append((row.file_name, None, None, None, total["start", 1], complete))
        return pd.DataFrame(rows, columns=["file_name", "block", "state", "depth", "children", "complete"]).astype(
            {"block": "Int64", "state": "Int32", "depth": "Int64", "complete": "boolean"})

    begins, files = {}, []
    for r in found.groupBy("file_name").applyInPandas(
            follow, "file_name string, block long, state int, depth long, children long, complete boolean").toLocalIterator():
        if r.block is None:
            files.append((r.file_name, r.children, r.complete))
        else:
            begins[r.file_name, r.block] = r.state, r.depth, r.children
    return begins, files


def cut_children(pieces: Iterator[str], state: int, depth: int, children: int) -> Iterator[tuple[int, bool, str]]:
    """Number, wholeness and text of each child of the root, or part of one, in a block that begins as given."""
    inside = depth > 1 or (depth == 1 and state in _QUOTES)
    parts, whole = [], not inside
    for piece in pieces:
        state, begin, change, ended = read_piece(state, piece)
        if depth == 1 and begin >= 0:
            inside, whole, parts, piece = True, True, [], piece[begin:]
            children += 1
        depth += change
        if inside:
            parts += piece, ">"
            if ended and depth == 1:
                yield children - 1, whole, "".join(parts)
                inside, parts = False, []
    if parts:
        yield children - 1, False, "".join(parts)


def read_exports(spark: SparkSession, paths: Sequence[str] | str) -> tuple[DataFrame, DataFrame]:
    """(files, children) of XML export files; an empty file has no row.

    Files have ``file_name``, ``children`` (their number) and ``complete``: one root, all tags closed, no text outside.
    Children have ``file_name``, ``child_pos`` (0-based) and the text ``src``.
    """
    pieces = spark.read.option("lineSep", ">").text([paths] if isinstance(paths, str) else list(paths)).select(
        file_name_col().alias("file_name"), F.col("_metadata.file_block_start").alias("block"), "value")
    begins, files = export_blocks(pieces)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for (name, block), texts in blocks_of(batches):
            for child, whole, src in cut_children(texts, *begins[name, block]):
                rows.append({"file_name": name, "child_pos": child, "block": block, "whole": whole, "src": src})
                chars += len(src)
                if chars > BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("file_name", pa.string()), ("child_pos", pa.int32()), ("block", pa.int64()), ("whole", pa.bool_()),
                        ("src", pa.string())])

    found = materialize(pieces.mapInArrow(work, "file_name string, child_pos int, block long, whole boolean, src string"), "children")
    joined = found.where("not whole").groupBy("file_name", "child_pos").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("block", "src")))["src"], "").alias("src"))
    return (spark.createDataFrame(files, "file_name string, children long, complete boolean"),
            found.where("whole").select("file_name", "child_pos", "src").unionByName(joined))


def flatten_exports(children: DataFrame) -> DataFrame:
    """One row per transaction record, each child (file_name, child_pos, ingested_at, src) shredded as a document."""
    return OX.flatten_documents(children.withColumnRenamed("child_pos", "doc_no")).withColumnRenamed("doc_no", "child_pos")

"""Web archives: write pages as WARC files, read them, and merge their indexes.

Archives are written by Spark's text writer. Its line separator is the blank line that ends a WARC
record, so each file is a valid archive on whatever store the session writes to. A payload seen before
is not stored again: a revisit record refers to the record that has it.

Reading an archive gives one index entry for each capture, sorted by URL key and time. Such sorted runs
are dealt out by ranges of the key, and a loser tree merges the runs of each range, so that all
partitions together are one ordered history of captures.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.exchange import saved
from ledgerflow.session import scratch_path
from ledgerflow.sources.lake import table_scan

REVISIT_BYTES = 100  # shorter payloads are stored again
# An archive is read whole by one task. Pages of a megabyte or more get an archive each, so none exceeds a gigabyte
# unless a single page does.
RECORDS_PER_FILE = 1000
LARGE_PAGE = 1 << 20
MERGED_ENTRIES = 200_000  # index entries that one task merges
_END = b"\r\n\r\n"
ENTRY = ("url_key string, captured string, page_id long, url string, record_type string, refers_to long, "
         "payload_bytes long, payload_digest string, archive string, offset long, length long")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write a response or revisit record for each page.

    Among equal payloads of at least ``REVISIT_BYTES``, rows with the smallest id are responses and
    the others revisit them. A null payload is empty, a null URL is left out, and line breaks in URLs
    are percent-encoded. A null id is never referred to. ``captured`` is the time of all captures.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"),
                        F.octet_length(html).alias("bytes"), F.sha2(html.cast("binary"), 256).alias("digest"))
    # Only payloads that repeat are looked up, so that pages are rarely shuffled.
    again = saved(rows.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    rows = rows.join(again, "digest", "left")
    revisit = F.coalesce(~F.col("first").eqNullSafe(F.col("id")) & F.col("first").isNotNull(), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    "bytes", F.lit("\r\n\r\n"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {captured}\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), url, F.lit("\r\n")), F.lit("")),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                  "WARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">\r\n"))).otherwise(""),
        F.lit("WARC-Payload-Digest: sha256:"), "digest",
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes")), F.lit("\r\n\r\n"),
        http, F.when(revisit, "").otherwise(F.col("html")))
    for folder, size, per_file in (("pages", F.col("bytes") < LARGE_PAGE, RECORDS_PER_FILE), ("large", F.col("bytes") >= LARGE_PAGE, 1)):
        rows.where(size).select(record).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", per_file).text(f"{path}/{folder}")


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """Header fields, block, offset and length of each record."""
    at = 0
    while at < len(archive):
        body = archive.index(_END, at) + len(_END)
        fields = dict(line.split(": ", 1) for line in archive[at:body].decode().split("\r\n")[1:] if line)
        stop = body + int(fields["Content-Length"])
        yield fields, archive[body:stop], at, stop - at
        at = stop + len(_END)


def url_key(url: str) -> str:
    """Sort key of a URL: host from the top domain down, then the rest."""
    host, slash, rest = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + rest


def _entry(fields: dict[str, str], block: bytes, path: str, offset: int, length: int) -> tuple:
    http, _, payload = block.partition(_END)
    number = lambda name: int(fields[name][10:-1] or 0) if len(fields.get(name, "")) > 11 else None
    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.decode().rpartition("Content-Length: ")[2]) if revisit else len(payload)
    digest = fields["WARC-Payload-Digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest()
    url = fields.get("WARC-Target-URI")
    return (url_key(url or ""), fields["WARC-Date"], number("WARC-Record-ID"), url, fields["WARC-Type"],
            number("WARC-Refers-To"), size, digest, path, offset, length)


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is None, entry[2] or 0


def _batch(entries: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*entries), schema)], schema=schema)


_SCHEMA = pa.schema([(name, pa.int64() if kind == "long" else pa.string())
                     for name, kind in (field.split() for field in ENTRY.split(", "))])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """An index entry for each capture, as one sorted run for each archive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                entries = [_entry(fields, block, name, offset, length)
                           for fields, block, offset, length in records(content.as_py())]
                if entries:
                    yield _batch(sorted(entries, key=_order), _SCHEMA)

    return spark.read.format("binaryFile").load(f"{path}/*").select("path", "content").mapInArrow(run, ENTRY)


def merge_runs(runs: list[list], key) -> Iterator:
    """Merge sorted runs with a loser tree: each inner node holds the loser of its match."""
    heads = [iter(run) for run in runs]
    k = len(runs)
    items = [next(head, None) for head in heads]
    keys = [None if item is None else key(item) for item in items]

    def beats(a: int, b: int) -> bool:
        return keys[a] is not None and (keys[b] is None or (keys[a], a) < (keys[b], b))

    winners, losers = [0] * k + list(range(k)), [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k else 0
    while k and keys[best] is not None:
        yield items[best]
        items[best] = next(heads[best], None)
        keys[best] = None if items[best] is None else key(items[best])
        node = (k + best) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def merge_indexes(entries: DataFrame) -> DataFrame:
    """Index entries in one global order of URL key, time and page.

    Each partition gets a range of the order, and there are so many that a task merges about
    ``MERGED_ENTRIES``, however many captures there are in all or of one URL. What arrives from one archive
    is still sorted, and a new run begins wherever the order falls, so any order of arrival is merged right.
    """
    ranges = max(int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-entries.count() // MERGED_ENTRIES))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[list[tuple]] = []
        for batch in batches:
            for entry in zip(*(column.to_pylist() for column in batch.columns)):
                if not runs or _order(entry) < _order(runs[-1][-1]):
                    runs.append([])
                runs[-1].append(entry)
        merged = []
        for entry in merge_runs(runs, _order):
            merged.append(entry)
            if len(merged) == 10_000:
                yield _batch(merged, _SCHEMA)
                merged = []
        if merged:
            yield _batch(merged, _SCHEMA)

    return entries.repartitionByRange(ranges, "url_key", "captured", F.asc_nulls_last("page_id")).mapInArrow(merge, ENTRY)


def capture_history(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` as archives below ``path`` and return the merged index of all captures."""
    write_archives(pages, path)
    return merge_indexes(saved(read_archives(pages.sparkSession, path), "capture-runs"))


def capture_history_table(spark: SparkSession, root: str) -> DataFrame:
    """Captures of all pages in order, read back from archives in the checkpoint folder."""
    return capture_history(table_scan(spark, root, "pages"), scratch_path(spark, "archives")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured",
        "archive", "offset", "length")

"""Loaders for staged files: CSV feeds, XML document files and JSON-lines files.

Every loader is one file scan: Spark lists the files on the driver and reads
them in parallel tasks. Good rows and rejected rows come from the same parsed
frame. Rows are stamped with their file's name and load time (lineage).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import json as OJ
from ledgerflow.operators import xml as OX
from ledgerflow.sources.records import (CORRUPT, NO_NULL_TEXT, file_name_col, files_with_line_breaks, parse_records,
                                        quoted_records)

# Ends each document of an XML file that holds several: the ASCII record separator, as in JSON text
# sequences. XML can't contain it, so documents may hold anything, empty lines included.
DOCUMENT_END = "\u001e"
# Positions of a file that are numbered together.
NUMBER_RUN = 4096


def has_files(spark: SparkSession, pattern: str) -> bool:
    """True when a path pattern matches at least one file (listed through Hadoop)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return found is not None and len(found) > 0


def stage_manifest(spark: SparkSession, paths: Sequence[str] | str,
                   glob: str | None = None) -> DataFrame:
    """Staged files as (file_name, size_bytes, modified_at); file contents are not read.

    Names differing only in case are separate files. Like every Spark file
    source, names starting with '_' or '.' are treated as hidden.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(paths if isinstance(paths, str) else list(paths))
    return files.select(file_name_col().alias("file_name"),
                        F.col("length").alias("size_bytes"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def ingest_lineage(df: DataFrame, load_times: DataFrame | None = None,
                   batch_ts: Column | None = None) -> DataFrame:
    """Stamp rows with ``ingested_at``: the file's load time, or one batch timestamp.

    ``load_times`` holds one row per file (file_name, ingested_at). It is no
    larger than the file listing the driver already holds, and the planner
    broadcasts it when its measured size allows.
    """
    if load_times is not None:
        times = load_times.select("file_name", F.col("ingested_at").cast("timestamp_ntz"))
        return df.join(times, "file_name", "left")
    ts = batch_ts if batch_ts is not None else F.localtimestamp()
    return df.withColumn("ingested_at", ts.cast("timestamp_ntz"))


def csv_reader(spark: SparkSession, columns: Sequence[str], options: dict | None = None):
    """A CSV reader of positional text columns that keeps malformed lines aside."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns]
                          + [T.StructField(CORRUPT, T.StringType())])
    opts = {"header": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
            "columnPruning": "false", "enforceSchema": "true", "escape": '"',
            "nullValue": NO_NULL_TEXT, "encoding": "UTF-8"}
    opts.update(options or {})
    return spark.read.schema(schema).options(**opts)


def parse_csv(spark: SparkSession, paths: Sequence[str] | str, columns: Sequence[str],
              options: dict | None = None, glob: str | None = None) -> DataFrame:
    """Records of CSV files by position: text ``columns``, ``_corrupt_record`` and ``file_name``.

    Spark's reader splits files at every line break. A first pass over the lines therefore finds the
    files in which a quoted field holds one; their records are put together by
    :func:`~ledgerflow.sources.records.quoted_records`, also in parallel. With the reader's own
    ``multiLine``, or in an encoding other than UTF-8, each file is read by one task instead.
    """
    paths, opts = [paths] if isinstance(paths, str) else list(paths), options or {}
    reader = csv_reader(spark, columns, opts | ({"pathGlobFilter": glob} if glob else {}))
    rows = reader.csv(paths).select(*columns, CORRUPT, file_name_col().alias("file_name"))
    if str(opts.get("multiLine", "")).lower() == "true" or opts.get("encoding", "UTF-8").upper() != "UTF-8":
        return rows
    quote = opts.get("quote", '"')
    broken = files_with_line_breaks(spark, paths, quote, glob)
    if not broken:
        return rows
    records = quoted_records(spark, paths, quote, glob, broken).where("record_no > 0 and trim(record) != ''")
    fields = {k: v for k, v in opts.items() if k in ("sep", "quote", "escape", "mode")}
    joined = parse_records(records, columns, options=fields).select(
        *columns, F.when(~F.col("is_valid"), F.col("record")).alias(CORRUPT), "file_name")
    return rows.where(~F.col("file_name").isin(broken)).unionByName(joined)


def ingest_csv(spark: SparkSession, paths: Sequence[str] | str, columns: Sequence[str],
               options: dict | None = None, load_times: DataFrame | None = None,
               batch_ts: Column | None = None) -> DataFrame:
    """Parse CSV files by position into text columns plus ``file_name`` and ``ingested_at``.

    The header of each file is skipped and every other record is a row, line breaks in quoted fields
    included. The result keeps ``_corrupt_record`` (the record's text when its field count is wrong);
    :func:`split_rejects` separates the two kinds of rows.
    """
    return ingest_lineage(parse_csv(spark, paths, columns, options), load_times, batch_ts)


def split_rejects(parsed: DataFrame, text_col: str = CORRUPT) -> tuple[DataFrame, DataFrame]:
    """(good rows without the reject column, rejects as file_name, ingested_at, record).

    Spark refuses a file query whose only data column is the reject column
    (as a bare count would be), so each filter also reads the first data
    column through a condition that always holds.
    """
    first = next(c for c in parsed.columns if c not in (text_col, "file_name", "ingested_at"))
    keep_first = F.length(F.coalesce(F.col(first), F.lit(""))) >= 0
    good = parsed.filter(F.col(text_col).isNull() & keep_first).drop(text_col)
    rejects = parsed.filter(F.col(text_col).isNotNull() & keep_first).select(
        "file_name", "ingested_at", F.col(text_col).alias("record"))
    return good, rejects


def ingest_skip_bad_rows(spark: SparkSession, paths: Sequence[str] | str,
                         columns: Sequence[str], on_error: str = "continue",
                         allow_ragged: bool = False, options: dict | None = None,
                         load_times: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Load CSV files past bad records: (good rows, rejects).

    ``on_error="continue"`` keeps going and returns the malformed lines as
    rejects; ``"abort"`` fails the load on the first malformed line. With
    ``allow_ragged`` a wrong field count is not an error: missing fields are
    NULL and extra fields are dropped.
    """
    if on_error not in ("continue", "abort"):
        raise ValueError(f"on_error must be 'continue' or 'abort', not {on_error!r}")
    opts = dict(options or {})
    if on_error == "abort":
        opts["mode"] = "FAILFAST"
    parsed = ingest_csv(spark, paths, columns, opts, load_times)
    if allow_ragged:
        empty = parsed.filter(F.lit(False)).select("file_name", "ingested_at",
                                                   F.col(CORRUPT).alias("record"))
        return parsed.drop(CORRUPT), empty
    return split_rejects(parsed)


def ingest_file_list(spark: SparkSession, directory: str, names: Sequence[str],
                     columns: Sequence[str], options: dict | None = None,
                     load_times: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Load exactly the named files of a directory (names are case-sensitive).

    Returns (parsed rows, missing names). Names are checked against the
    directory listing, so a listed name with no file is reported rather than
    failing the load.
    """
    listing = stage_manifest(spark, directory).select("file_name")
    wanted = spark.createDataFrame([(n,) for n in names], "file_name string")
    missing = wanted.join(listing, "file_name", "left_anti")
    glob = "{" + ",".join(_glob_escape(n) for n in names) + "}"
    return ingest_lineage(parse_csv(spark, directory, columns, options, glob), load_times), missing


def _glob_escape(name: str) -> str:
    return "".join("\\" + ch if ch in "{}[]*?,\\" else ch for ch in name)


def ingest_whole_text(spark: SparkSession, paths: Sequence[str] | str,
                      trim: bool = False) -> DataFrame:
    """Each file as one string: (content, file_name). A file must fit in one task."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    text = spark.read.text(paths, wholetext=True)
    content = F.trim(F.col("value")) if trim else F.col("value")
    return text.select(content.alias("content"), file_name_col().alias("file_name"))


def document_texts(pieces: DataFrame, end: str = DOCUMENT_END) -> DataFrame:
    """``src`` of each piece that the line reader cut at ``end``: (file_name, pos, value) -> (file_name, pos, src).

    If ``end`` consists of line breaks, further ones around a document don't belong to it, and pieces
    without text aren't documents. Otherwise every text is kept as it is.
    """
    if end.strip("\r\n"):
        return pieces.withColumnRenamed("value", "src")
    text = F.regexp_replace("value", r"^(\r?\n)+|(\r?\n)+$", "")
    return pieces.select("file_name", "pos", text.alias("src")).filter(F.col("src") != "")


def number_documents(pieces: DataFrame) -> DataFrame:
    """Document numbers from (file_name, pos, src): a verbatim repeat of the previous
    document is a resend of the same position and keeps its number.

    Documents are compared by hash within runs of ``NUMBER_RUN`` positions. Only one row per run is
    ordered over a whole file, so no task holds all documents of a large one.
    """
    in_run = Window.partitionBy("file_name", "_run").orderBy("pos")
    marked = pieces.withColumn("_run", F.floor(F.col("pos") / NUMBER_RUN)).withColumn("_hash", F.xxhash64("src"))
    changed = F.coalesce(F.lag("_hash").over(in_run) != F.col("_hash"), F.lit(False))
    marked = marked.withColumn("_new", changed.cast("int"))

    in_file = Window.partitionBy("file_name").orderBy("_run")
    runs = marked.groupBy("file_name", "_run").agg(
        F.sum("_new").alias("_inner"), F.min_by("_hash", "pos").alias("_head"), F.max_by("_hash", "pos").alias("_tail"))
    head_new = F.coalesce(F.lag("_tail").over(in_file) != F.col("_head"), F.lit(True)).cast("int")
    runs = runs.withColumn("_head_new", head_new).select(
        "file_name", "_run", (F.sum(F.col("_inner") + F.col("_head_new")).over(in_file) - F.col("_inner") - 1).alias("_first"))
    so_far = in_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.join(runs, ["file_name", "_run"]).withColumn(
        "doc_no", (F.col("_first") + F.sum("_new").over(so_far)).cast("int")).select(
        *[c for c in pieces.columns if c != "pos"], "doc_no")


def ingest_xml_flagged(spark: SparkSession, paths: Sequence[str] | str,
                       load_times: DataFrame | None = None,
                       batch_ts: Column | None = None, end: str = DOCUMENT_END) -> DataFrame:
    """Documents of XML files (any extension) with ``is_valid``: one well-formed element.

    A file holds one document, or several that each end with ``end`` (the last may go without).
    Files are read with the splittable reader, so a large file of many documents is read by many
    tasks. Senders that put an empty line between documents need ``end="\\n\\n"``.
    """
    pieces = document_texts(numbered_lines(spark, paths, line_sep=end), end)
    docs = ingest_lineage(number_documents(pieces), load_times, batch_ts)
    docs = docs.select("file_name", "doc_no", "ingested_at", "src")
    return OX.flag_valid(docs)


def ingest_xml(spark: SparkSession, paths: Sequence[str] | str,
               load_times: DataFrame | None = None,
               batch_ts: Column | None = None,
               end: str = DOCUMENT_END) -> tuple[DataFrame, DataFrame]:
    """Load XML document files, whatever their extension (.xml, .txt).

    Returns (good, quarantine), both (file_name, doc_no, ingested_at, src). A
    document is good when it is exactly one well-formed element.
    """
    flagged = ingest_xml_flagged(spark, paths, load_times, batch_ts, end)
    return (flagged.filter("is_valid").drop("is_valid"),
            flagged.filter(~F.col("is_valid")).drop("is_valid"))


def numbered_lines(spark: SparkSession, paths: Sequence[str] | str,
                   line_sep: str | None = None) -> DataFrame:
    """Records of text files with their 0-based position in the file: (file_name, pos, value).

    Files are read with Spark's splittable line reader, so a large file is
    read by many tasks. A record belongs to the block it starts in; its
    position is the number of records in earlier blocks of the same file (a
    small per-block count and a running sum over the blocks of each file)
    plus its index inside its own block.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    text = reader.text(paths).select(
        file_name_col().alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"), "value")
    return position_records(text)


def position_records(text: DataFrame) -> DataFrame:
    """Positions of records read by the line reader: (file_name, _block, value) -> pos.

    The input must come straight from a file scan (or a stream's batch of one),
    so that records keep their read order inside each task.
    """
    text = text.withColumn("_id", F.monotonically_increasing_id())
    blocks = text.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    w = Window.partitionBy("file_name").orderBy("_block")
    offsets = blocks.withColumn("_offset", F.sum("_n").over(w) - F.col("_n")).drop("_n")
    return text.join(offsets, ["file_name", "_block"]).select(
        "file_name", (F.col("_offset") + F.col("_id") - F.col("_first")).alias("pos"), "value")


def ingest_json_flagged(spark: SparkSession, paths: Sequence[str] | str,
                        load_times: DataFrame | None = None,
                        batch_ts: Column | None = None) -> DataFrame:
    """Lines of JSON-lines files (file_name, line_no, ingested_at, doc) with ``is_valid``."""
    lines = numbered_lines(spark, paths).select(
        "file_name", F.col("pos").alias("line_no"), F.col("value").alias("doc"))
    lines = ingest_lineage(lines, load_times, batch_ts).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "ingested_at", "doc")
    return lines.withColumn("is_valid", F.coalesce(OJ.is_json_object(F.col("doc")), F.lit(False)))


def ingest_json_lines(spark: SparkSession, paths: Sequence[str] | str,
                      load_times: DataFrame | None = None,
                      batch_ts: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Load JSON-lines files: (good, quarantine) as (file_name, line_no, ingested_at, doc).

    A line is good when it is one complete JSON object. Line numbers are
    0-based positions in the file.
    """
    flagged = ingest_json_flagged(spark, paths, load_times, batch_ts)
    return (flagged.filter("is_valid").drop("is_valid"),
            flagged.filter(~F.col("is_valid")).drop("is_valid"))


def ingest_csv_dialects(spark: SparkSession, feeds: Sequence[tuple[Sequence[str] | str, Sequence[str], dict]],
                        load_times: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Load feeds with their own delimiter, quoting and encoding; union by column name.

    ``feeds`` is a list of (paths, columns, reader options). Columns a feed
    lacks are NULL. Returns (good, rejects).
    """
    parts = [ingest_csv(spark, paths, cols, opts, load_times) for paths, cols, opts in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return split_rejects(out)


def check_expected_files(names: DataFrame, staged: DataFrame) -> DataFrame:
    """Whether each expected ``file_name`` is staged, and under what other name it may have come.

    ``other_name`` is the smallest staged name that differs in case or extension only; it is NULL
    for a file that was found. A name listed twice counts once.
    """
    def stem(name: str) -> Column:
        return F.lower(F.regexp_replace(name, r"\.[^.]*$", ""))

    exact = staged.select("file_name", F.lit(True).alias("staged")).distinct()
    alike = staged.groupBy(stem("file_name").alias("stem")).agg(F.min("file_name").alias("other_name"))
    return names.select("file_name", stem("file_name").alias("stem")).distinct().join(exact, "file_name", "left").join(
        alike, "stem", "left").select("file_name", F.col("staged").isNotNull().alias("found"),
                                      F.when(F.col("staged").isNull(), F.col("other_name")).alias("other_name"))


def reload_failed_files(spark: SparkSession, paths: Sequence[str] | str, failed: DataFrame) -> DataFrame:
    """The whole text of each file named in ``failed``, unparsed, for its sender."""
    return ingest_whole_text(spark, paths).join(failed.select("file_name").distinct(), "file_name", "left_semi").select(
        "content", "file_name")

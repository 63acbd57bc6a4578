"""Find out what unknown CSV files are: their feed, separator, quote and encoding.

The header tells feed and separator, since the columns of each feed are known. The quote is the one that first
opens a field: before it nothing is quoted, so it can't be part of a quoted text. A file is UTF-8 if all its
lines are, UTF-16 if it begins with a byte-order mark, and Windows-1252 otherwise. All of this comes from one
pass over the lines, which keeps one small row for each file.

Files are read in blocks by many tasks. Only UTF-16 files are read whole, each by one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.lake import materialize
from ledgerflow.sources.records import file_name_col, join_lines

SEPARATORS = (",", ";", "\t", "|")
UTF8, UTF16, WINDOWS = "UTF-8", "UTF-16", "windows-1252"
# Bytes 80 to 9F are control characters in ISO-8859-1 and mostly letters and marks in Windows-1252.
_CONTROLS = "".join(chr(b) for b in range(0x80, 0xA0))
_UNUSED = "\x81\x8d\x8f\x90\x9d"
_MARKS = "".join(bytes([ord(c)]).decode("cp1252") if c not in _UNUSED else c for c in _CONTROLS)


def _latin(value: str) -> Column:
    return F.decode(F.col(value).cast("binary"), "ISO-8859-1")


def _byte_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with the bytes that the files hold, whatever their encoding."""
    return spark.read.option("lineSep", "\n").text(folder).select(
        file_name_col().alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), "value")


def _utf16_lines(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Lines of the named files, which begin with a byte-order mark."""
    text = F.regexp_replace(F.decode("content", UTF16), r"\n\z", "")
    return spark.read.format("binaryFile").load(folder).where(file_name_col().isin(list(names))).select(
        file_name_col().alias("file_name"), F.lit(0).cast("long").alias("block"),
        F.posexplode(F.split(text, "\n")).alias("id", "value")).withColumn("id", F.col("id").cast("long"))


def _traits(lines: DataFrame) -> DataFrame:
    """One row for each file: its header, whether its bytes fit an encoding, and its quote for each separator."""
    place = F.struct("block", "id")

    def first_quote(sep: str) -> Column:
        quote = F.regexp_extract("value", f"""(?:^|[{sep}])(["'])""", 1)
        return F.min_by(quote, F.when(quote != "", place))

    return lines.groupBy("file_name").agg(
        F.min_by("value", place).alias("header"), F.every(F.is_valid_utf8("value")).alias("utf8"),
        F.every(~_latin("value").rlike(f"[{_UNUSED}]")).alias("windows"),
        F.map_from_arrays(F.array(*map(F.lit, SEPARATORS)), F.array(*map(first_quote, SEPARATORS))).alias("quotes"))


def recognise_files(spark: SparkSession, folder: str, layouts: Mapping[str, Sequence[str]]) -> DataFrame:
    """What each CSV file of a folder is: ``file_name, feed, separator, quote, encoding, readings``.

    ``layouts`` gives the columns of each feed. ``readings`` counts the feeds and separators that fit the header; a
    file that fits none or several has no ``feed`` and no ``separator``. ``quote`` is NULL where nothing is quoted, and
    ``encoding`` where the bytes fit none. Empty files aren't listed.
    """
    traits = materialize(_traits(_byte_lines(spark, folder)), "csv-traits")
    wide = F.hex(F.substring(F.col("header").cast("binary"), 1, 2)).isin("FFFE", "FEFF")
    encoding = F.when(F.col("utf8"), UTF8).when(F.col("windows"), WINDOWS)
    found = traits.where(~wide).withColumn("encoding", encoding)
    names = [row.file_name for row in traits.where(wide).select("file_name").collect()]
    if names:
        found = found.unionByName(_traits(_utf16_lines(spark, folder, names)).withColumn("encoding", F.lit(UTF16)))

    fitting: dict[str, list[tuple[str, str]]] = {}
    for feed, columns in layouts.items():
        for sep in SEPARATORS:
            fitting.setdefault(sep.join(columns), []).append((feed, sep))
    known = [(header, *(fits[0] if len(fits) == 1 else (None, None)), len(fits)) for header, fits in fitting.items()]
    readings = spark.createDataFrame(known, "header string, feed string, separator string, readings int")
    plain = F.regexp_replace("header", "[\"'\r]", "").alias("header")
    return found.select("file_name", plain, "quotes", "encoding").join(readings, "header", "left").select(
        "file_name", "feed", "separator", F.try_element_at("quotes", "separator").alias("quote"), "encoding",
        F.coalesce("readings", F.lit(0)).alias("readings"))


def read_recognised(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Records of the files that :func:`recognise_files` could read: ``feed, file_name, record_no, record, fields``.

    Headers are left out. An empty field is NULL, a quoted one is ''. ``fields`` is NULL for a record that isn't
    CSV, such as one with text after a closing quote. Empty lines between records are skipped.
    """
    readable = files.where("feed is not null and encoding is not null").select(
        "feed", "file_name", "separator", F.coalesce("quote", F.lit('"')).alias("quote"), "encoding")
    names = [row.file_name for row in readable.where(F.col("encoding") == UTF16).select("file_name").collect()]
    lines = _byte_lines(spark, folder).join(readable.where(F.col("encoding") != UTF16), "file_name")
    text = F.when(F.col("encoding") == WINDOWS, F.translate(_latin("value"), _CONTROLS, _MARKS)).otherwise(F.col("value"))
    lines = lines.withColumn("value", text)
    if names:
        lines = lines.unionByName(_utf16_lines(spark, folder, names).join(readable, "file_name"))
    quotes = F.length("value") - F.length(F.replace("value", "quote", F.lit("")))
    records = join_lines(lines.select("file_name", "block", "id", "value", quotes.alias("quotes")))
    records = records.where("record_no > 0 and record != ''").join(readable, "file_name")

    # With a separator before it, each field is one match of: separator, then quoted or plain text.
    whole = F.concat("separator", "record")
    pattern = F.format_string("[%1$s](?:%2$s(?:[^%2$s]|%2$s%2$s)*+%2$s|[^%1$s%2$s]*+)", "separator", "quote")

    def value(part: Column) -> Column:
        text, quote = F.substring(part, 2, 2_147_483_647), F.col("quote")
        inner = F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.concat(quote, quote), quote)
        return F.when(text == "", None).when(F.startswith(text, quote), inner).otherwise(text)

    parts = records.withColumn("parts", F.regexp_extract_all(whole, pattern, F.lit(0)))
    fields = F.when(F.array_join("parts", "") == whole, F.transform("parts", value))
    return parts.select("feed", "file_name", "record_no", "record", fields.alias("fields"))

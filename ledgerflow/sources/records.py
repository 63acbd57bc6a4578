"""CSV records whose quoted fields may hold line breaks, read by many tasks.

Spark's own reader takes such a file in one task. Here the splittable line reader is used, and a line
belongs to the record before it when it starts inside quotes. Whether it does follows from the number
of quotes before it: counted inside each block of a file, then carried from block to block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
# Character that never occurs in a feed; it lets the CSV reader tell an
# unquoted empty field (NULL) from a quoted empty one ('').
NO_NULL_TEXT = "\u0000"
# With multiLine, line breaks inside quotes stay as they are.
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "escape": '"', "nullValue": NO_NULL_TEXT,
            "multiLine": "true"}


def file_name_col() -> Column:
    """Name of the file a row was read from."""
    return F.col("_metadata.file_name")


def _lines(spark: SparkSession, paths: Sequence[str] | str, quote: str, glob: str | None) -> DataFrame:
    """Lines with their file, block, order and number of quotes."""
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text([paths] if isinstance(paths, str) else list(paths)).select(
        file_name_col().alias("file_name"), F.col("_metadata.file_block_start").alias("block"), "value",
        F.monotonically_increasing_id().alias("id"),
        (F.length("value") - F.length(F.replace("value", F.lit(quote), F.lit("")))).alias("quotes"))


def files_with_line_breaks(spark: SparkSession, paths: Sequence[str] | str, quote: str = '"',
                           glob: str | None = None) -> list[str]:
    """Names of CSV files in which a quoted field holds a line break.

    A record over several lines begins and ends with a line that has an odd number of quotes. A
    carriage return counts as a line break unless a line feed follows it.
    """
    odd = (F.col("quotes") % 2 == 1) | F.regexp_replace("value", r"\r$", "").contains("\r")
    return [r.file_name for r in _lines(spark, paths, quote, glob).where(odd).select("file_name").distinct().collect()]


def quoted_records(spark: SparkSession, paths: Sequence[str] | str, quote: str = '"', glob: str | None = None,
                   names: Sequence[str] | None = None) -> DataFrame:
    """``file_name``, ``record_no`` (0-based in its file) and the text ``record`` of every CSV record.

    Lines end with a line feed; a carriage return before the end of a record is dropped. A quote that
    is never closed makes the rest of its file one record, as in any CSV reader. ``glob`` and ``names``
    choose among the files of ``paths``.
    """
    lines = _lines(spark, paths, quote, glob)
    if names is not None:
        lines = lines.where(F.col("file_name").isin(list(names)))
    return join_lines(lines)


def join_lines(lines: DataFrame) -> DataFrame:
    """Records from lines: ``file_name``, ``block``, ``id`` (their order), ``value`` and ``quotes``, the number of them."""
    in_block = Window.partitionBy("file_name", "block").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("inside", F.pmod(F.sum("quotes").over(in_block) - F.col("quotes"), F.lit(2)))

    in_file = Window.partitionBy("file_name").orderBy("block")  # a row for each block
    blocks = lines.groupBy("file_name", "block").agg(
        F.sum("quotes").alias("quotes"), F.count_if(F.col("inside") == 0).alias("outer"),
        F.count_if(F.col("inside") == 1).alias("inner"))
    blocks = blocks.withColumn("carried", F.pmod(F.sum("quotes").over(in_file) - F.col("quotes"), F.lit(2)))
    begun = F.when(F.col("carried") == 0, F.col("outer")).otherwise(F.col("inner"))
    blocks = blocks.select("file_name", "block", "carried", (F.sum(begun).over(in_file) - begun).alias("before"))

    begins = F.when(F.col("inside") == F.col("carried"), 1).otherwise(0)
    numbered = lines.join(blocks, ["file_name", "block"]).withColumn(
        "record_no", F.col("before") + F.sum(begins).over(in_block) - 1)
    parts = F.array_sort(F.collect_list(F.struct("block", "id", "value")))
    return numbered.groupBy("file_name", "record_no").agg(parts.alias("parts")).select(
        "file_name", "record_no",
        F.regexp_replace(F.array_join(F.col("parts.value"), "\n"), r"\r$", "").alias("record"))


def parse_records(records: DataFrame, columns: Sequence[str], record: str = "record",
                  options: dict | None = None) -> DataFrame:
    """Add the text fields of each record by position, and ``is_valid``: as many fields as ``columns``.

    An empty unquoted field is NULL, a quoted one is ''.
    """
    schema = ", ".join(f"`{c}` string" for c in [*columns, CORRUPT])
    fields = records.withColumn("_fields", F.from_csv(record, schema, _OPTIONS | (options or {})))
    valid = F.col(f"_fields.{CORRUPT}").isNull() & (F.col(record) != "")
    return fields.select(*records.columns, *[F.col("_fields")[c].alias(c) for c in columns],
                         F.coalesce(valid, F.lit(False)).alias("is_valid"))

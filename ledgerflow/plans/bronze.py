"""Bronze layer: load staged feed files into tables, with lineage and a quarantine.

Every load is a full refresh of its target: the table is replaced, so running
a load twice leaves the same table. Malformed lines or documents are not
dropped; they go to the quarantine table with their file and text, so that
loaded plus rejected always equals what was read.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import xml as OX
from ledgerflow.plans import feeds
from ledgerflow.sources import dialects, exports, files, lake
from ledgerflow.sources.records import parse_records, quoted_records

# File names of each feed in the stage. Names are case-sensitive: client C's
# customer files differ from client A's only by the upper-case extension.
FEED_FILES = {
    "bronze_customers_a": "Customer_*.csv",
    "bronze_customers_c": "Customer_*.CSV",
    "bronze_orders_a": "Orders_*.csv",
    "bronze_orders_c": "Order_*.csv",
    "bronze_products": "{Product_*.csv,Products_*.csv}",
    "bronze_payments": "Payments_*.csv",
    "bronze_transactions_xml": "ClientA_Transactions_*",
    "bronze_transactions_json": "ClientB_Transactions_*.json",
}
QUARANTINE = "quarantine"
QUARANTINE_COLUMNS = ("source", "file_name", "position", "ingested_at", "record")


@dataclass
class LoadResult:
    """Where a load wrote its rows and its rejects."""
    table: str
    quarantine: str


def _glob_paths(stage_dir: str, bronze_name: str, patterns: dict | None = None) -> str:
    """Files of one feed in the stage: the feed's name pattern, or one given in ``patterns``."""
    return os.path.join(stage_dir, (patterns or FEED_FILES).get(bronze_name,
                                                                FEED_FILES[bronze_name]))


def parse_csv_feed(spark: SparkSession, stage_dir: str, bronze_name: str,
                   load_times: DataFrame | None = None, options: dict | None = None,
                   patterns: dict | None = None,
                   batch_ts=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(parsed lines, Bronze rows, quarantine rows) of one CSV feed in the stage."""
    _, layout, numeric = feeds.FEEDS[bronze_name]
    parsed = files.ingest_csv(spark, _glob_paths(stage_dir, bronze_name, patterns), layout,
                              options, load_times, batch_ts)
    good, rejects = files.split_rejects(parsed)
    good = feeds.ingest_try_cast(good.select(*layout, "file_name", "ingested_at"), numeric)
    quarantine = rejects.select(F.lit(bronze_name).alias("source"), "file_name",
                                F.lit(None).cast("int").alias("position"), "ingested_at",
                                "record")
    return parsed, good, quarantine


def parse_xml_feed(spark: SparkSession, stage_dir: str, load_times: DataFrame | None = None,
                   patterns: dict | None = None,
                   batch_ts=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(flagged documents, good documents, quarantine rows) of the XML transaction files."""
    flagged = files.ingest_xml_flagged(
        spark, _glob_paths(stage_dir, "bronze_transactions_xml", patterns), load_times, batch_ts)
    good = flagged.filter("is_valid").drop("is_valid")
    quarantine = flagged.filter(~F.col("is_valid")).select(
        F.lit("bronze_transactions_xml").alias("source"), "file_name",
        F.col("doc_no").alias("position"), "ingested_at", F.col("src").alias("record"))
    return flagged, good, quarantine


def parse_json_feed(spark: SparkSession, stage_dir: str, load_times: DataFrame | None = None,
                    patterns: dict | None = None,
                    batch_ts=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(flagged lines, valid lines, quarantine rows) of the JSON transaction files."""
    flagged = files.ingest_json_flagged(
        spark, _glob_paths(stage_dir, "bronze_transactions_json", patterns), load_times,
        batch_ts)
    good = flagged.filter("is_valid").drop("is_valid")
    quarantine = flagged.filter(~F.col("is_valid")).select(
        F.lit("bronze_transactions_json").alias("source"), "file_name",
        F.col("line_no").alias("position"), "ingested_at", F.col("doc").alias("record"))
    return flagged, good, quarantine


def parse_feed(spark: SparkSession, stage_dir: str, bronze_name: str,
               load_times: DataFrame | None = None, patterns: dict | None = None,
               batch_ts=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(parsed base, Bronze rows, quarantine rows) of one feed in the stage.

    Rows are stamped with their file's time from ``load_times`` when given,
    else with ``batch_ts`` (default: the time of the load).
    """
    if not files.has_files(spark, _glob_paths(stage_dir, bronze_name, patterns)):
        return _empty_feed(spark, bronze_name)
    if bronze_name == "bronze_transactions_xml":
        return parse_xml_feed(spark, stage_dir, load_times, patterns, batch_ts)
    if bronze_name == "bronze_transactions_json":
        return parse_json_feed(spark, stage_dir, load_times, patterns, batch_ts)
    return parse_csv_feed(spark, stage_dir, bronze_name, load_times, None, patterns, batch_ts)


def bronze_schema(bronze_name: str) -> str:
    """DDL schema of a Bronze table."""
    if bronze_name == "bronze_transactions_xml":
        return "file_name string, doc_no int, ingested_at timestamp_ntz, src string"
    if bronze_name == "bronze_transactions_json":
        return "file_name string, line_no int, ingested_at timestamp_ntz, doc string"
    _, layout, numeric = feeds.FEEDS[bronze_name]
    cols = ", ".join(f"{c} {'double' if c in numeric else 'string'}" for c in layout)
    return f"{cols}, file_name string, ingested_at timestamp_ntz"


QUARANTINE_SCHEMA = ("source string, file_name string, position int, "
                     "ingested_at timestamp_ntz, record string")


def _empty_feed(spark: SparkSession, bronze_name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    good = spark.createDataFrame([], bronze_schema(bronze_name))
    return good, good, spark.createDataFrame([], QUARANTINE_SCHEMA)


def load_feed(spark: SparkSession, stage_dir: str, lake_dir: str, bronze_name: str,
              load_times: DataFrame | None = None, patterns: dict | None = None,
              batch_ts=None) -> LoadResult:
    """Replace Bronze table ``bronze_name`` and its quarantine table.

    The parsed files are kept (memory, then disk) while both outputs are
    written, so each file is read once; a lost block is recomputed from the
    staged files.
    """
    base, good, quarantine = parse_feed(spark, stage_dir, bronze_name, load_times, patterns,
                                        batch_ts)
    base.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table = lake.table_replace(good, lake_dir, bronze_name)
        rejects = write_quarantine(quarantine, lake_dir, bronze_name)
    finally:
        base.unpersist()
    return LoadResult(table, rejects)


def write_quarantine(rejects: DataFrame, lake_dir: str, bronze_name: str) -> str:
    """Replace the quarantine table of one feed (an empty result empties it)."""
    return lake.table_replace(rejects.select(*QUARANTINE_COLUMNS), lake_dir,
                              f"{QUARANTINE}_{bronze_name}")


def read_quarantine(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All quarantined rows of every feed loaded into ``lake_dir``."""
    return spark.read.parquet(lake.table_path(lake_dir, f"{QUARANTINE}_*"))


def quarantine_report(quarantine: DataFrame) -> DataFrame:
    """Rejected records per feed and file, with the first position and the texts kept aside.

    Counts come from a partial-aggregated group-by; the texts stay in the
    quarantine table itself for the sender.
    """
    return quarantine.groupBy("source", "file_name").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.min("position").alias("first_position"),
        F.min("ingested_at").alias("ingested_at"))


def load_payment_notes(spark: SparkSession, paths: str, lake_dir: str,
                       load_times: DataFrame | None = None) -> LoadResult:
    """Replace ``bronze_payments_b`` with client B's payments, whose notes may hold line breaks.

    The first record of a file is its header. A record with a wrong number of fields goes to the
    quarantine as a whole.
    """
    name = "bronze_payments_b"
    records = quoted_records(spark, paths).filter("record_no > 0")
    parsed = lake.materialize(files.ingest_lineage(parse_records(records, feeds.PAYMENT_B), load_times), "records")
    good = feeds.ingest_try_cast(parsed.filter("is_valid").select(*feeds.PAYMENT_B, *feeds.LINEAGE), ("amount",))
    rejects = parsed.filter("not is_valid").select(
        F.lit(name).alias("source"), "file_name", F.col("record_no").cast("int").alias("position"), "ingested_at",
        "record")
    return LoadResult(lake.table_replace(good, lake_dir, name), write_quarantine(rejects, lake_dir, name))


def load_exports(spark: SparkSession, paths: str, lake_dir: str, load_times: DataFrame | None = None) -> str:
    """Load XML export files, each one document of any size, and shred their transactions into Silver.

    ``bronze_exports`` has a row for each file and ``bronze_export_children`` the text of each child of its root.
    Files that aren't complete documents, and children that aren't well-formed, stay out of Silver; they are listed
    in ``quarantine_exports``, children with their text. Returns the Silver table's path.
    """
    found, children = exports.read_exports(spark, paths)
    lake.table_replace(files.ingest_lineage(found, load_times), lake_dir, "bronze_exports")
    loaded = lake.table_scan(spark, lake_dir, "bronze_exports")
    lineage = loaded.select("file_name", "ingested_at", "complete")
    checked = OX.flag_valid(children.join(lineage, "file_name"))
    lake.table_replace(checked, lake_dir, "bronze_export_children")
    checked = lake.table_scan(spark, lake_dir, "bronze_export_children")
    failed = loaded.where("not complete").select("file_name", F.lit(None).cast("int").alias("child_pos"), "ingested_at",
                                                 F.lit(None).cast("string").alias("src"))
    lake.table_replace(failed.unionByName(checked.where("complete and not is_valid").select(failed.columns)), lake_dir,
                       "quarantine_exports")
    return lake.table_replace(exports.flatten_exports(checked.where("complete")), lake_dir, "silver_exports")


def load_unknown_files(spark: SparkSession, folder: str, lake_dir: str, load_times: DataFrame | None = None) -> LoadResult:
    """Load a folder of CSV files of any feed, separator, quoting and encoding into the feeds' Bronze tables.

    ``csv_files`` reports what each file turned out to be; files that fit no feed or several stay unloaded and have no
    ``feed`` there. ``csv_rows`` has the text fields of every row, whatever its feed. Records with a wrong number of
    fields go to the quarantine of their feed.
    """
    layouts = {raw: layout for raw, layout, _ in feeds.FEEDS.values()}
    lake.table_replace(dialects.recognise_files(spark, folder, layouts), lake_dir, "csv_files")
    records = dialects.read_recognised(spark, folder, lake.table_scan(spark, lake_dir, "csv_files"))
    width = F.create_map(*[F.lit(x) for raw, layout in layouts.items() for x in (raw, len(layout))])
    fits = F.coalesce(F.size("fields") == width[F.col("feed")], F.lit(False))
    records = lake.materialize(files.ingest_lineage(records.withColumn("is_valid", fits), load_times), "csv-records")
    rows = records.where("is_valid").select("feed", "file_name", "fields", "ingested_at")
    rejects = records.where("not is_valid").select(
        "feed", "file_name", F.col("record_no").cast("int").alias("position"), "ingested_at", "record")
    for name, (raw, layout, numeric) in feeds.FEEDS.items():
        table = rows.where(F.col("feed") == raw).select(
            *[F.col("fields")[i].alias(column) for i, column in enumerate(layout)], *feeds.LINEAGE)
        lake.table_replace(feeds.ingest_try_cast(table, numeric), lake_dir, name)
        write_quarantine(rejects.where(F.col("feed") == raw).withColumn("source", F.lit(name)), lake_dir, name)
    return LoadResult(lake.table_replace(rows, lake_dir, "csv_rows"), lake.table_path(lake_dir, f"{QUARANTINE}_*"))

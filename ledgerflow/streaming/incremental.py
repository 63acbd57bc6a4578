"""Restartable incremental loads and streaming jobs over staged feed files.

Every stream reads a staged folder with Structured Streaming's file source,
which records the files it has taken in its checkpoint: each file is read
once however often the job runs, a run with no new files adds nothing, and a
file rewritten under a name already seen is not read again. Batches are
written through ``foreachBatch`` into folders named by batch id, so a batch
that is retried after a failure (or after a stop during a write) replaces its
own output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions import clean
from ledgerflow.operators import dedup
from ledgerflow.operators import xml as OX
from ledgerflow.plans import bronze, feeds, silver
from ledgerflow.sources import files
from ledgerflow.streaming.batches import batch_path, latest_change, read_batches, read_merged, write_batch

BatchFn = Callable[[DataFrame, int], None]


def run_stream(stream: DataFrame, process: BatchFn, checkpoint: str, mode: str = "append") -> None:
    """Run a file stream over everything available now, then stop."""
    writer = (stream.writeStream.foreachBatch(process).outputMode(mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    writer.start().awaitTermination()


def xml_file_stream(spark: SparkSession, source_dir: str,
                    glob: str = bronze.FEED_FILES["bronze_transactions_xml"],
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """XML documents as their files land, each ended by ``files.DOCUMENT_END`` or its file.

    Columns: file_name, _block (the split a document starts in), value. Files
    are read in parallel splits; :func:`batch_documents` numbers them.
    """
    reader = (spark.readStream.format("text")
              .option("lineSep", files.DOCUMENT_END)
              .option("pathGlobFilter", glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir).select(files.file_name_col().alias("file_name"),
                                          F.col("_metadata.file_block_start").alias("_block"),
                                          "value")


def batch_documents(batch: DataFrame, load_times: DataFrame | None) -> DataFrame:
    """Documents of one stream batch: (file_name, doc_no, ingested_at, src)."""
    pieces = files.document_texts(files.position_records(batch))
    docs = files.ingest_lineage(files.number_documents(pieces), load_times)
    return docs.select("file_name", "doc_no", "ingested_at", "src")


def csv_file_stream(spark: SparkSession, source_dir: str, glob: str, columns: Sequence[str],
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """CSV records as they land, by position, with ``_corrupt_record`` and file_name.

    Quoted fields may hold line breaks, so one task reads a file; arrivals are many small files.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns]
                          + [T.StructField(files.CORRUPT, T.StringType())])
    reader = (spark.readStream.schema(schema).format("csv")
              .options(header="true", mode="PERMISSIVE", columnNameOfCorruptRecord=files.CORRUPT,
                       columnPruning="false", escape='"', multiLine="true", nullValue=files.NO_NULL_TEXT,
                       pathGlobFilter=glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir).select(*columns, files.CORRUPT,
                                          files.file_name_col().alias("file_name"))


# ------------------------------------------------------------ Bronze loads

DOCUMENT_SCHEMA = "file_name string, doc_no int, ingested_at timestamp_ntz, src string"


def xml_load_batch(lake_dir: str, load_times: DataFrame | None = None) -> BatchFn:
    """Batch writer of the incremental XML load: documents and their quarantine."""
    table = f"{lake_dir}/bronze_transactions_xml"
    rejects = f"{lake_dir}/quarantine_bronze_transactions_xml"

    def process(batch: DataFrame, batch_id: int) -> None:
        flagged = OX.flag_valid(batch_documents(batch, load_times)).persist()
        write_batch(flagged.filter("is_valid").drop("is_valid"), table, batch_id)
        write_batch(flagged.filter(~F.col("is_valid")).select(
            F.lit("bronze_transactions_xml").alias("source"), "file_name",
            F.col("doc_no").alias("position"), "ingested_at", F.col("src").alias("record")),
            rejects, batch_id)
        flagged.unpersist()
    return process


def incremental_xml_load(spark: SparkSession, source_dir: str, lake_dir: str, checkpoint: str,
                         load_times: DataFrame | None = None,
                         max_files_per_trigger: int | None = None) -> None:
    """Take each new XML file once into the Bronze documents table and the quarantine."""
    run_stream(xml_file_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger),
               xml_load_batch(lake_dir, load_times), checkpoint)


def csv_load_batch(lake_dir: str, bronze_name: str,
                   load_times: DataFrame | None = None) -> BatchFn:
    """Batch writer of the incremental load of one CSV feed: rows and their quarantine."""
    _, layout, numeric = feeds.FEEDS[bronze_name]
    table = f"{lake_dir}/{bronze_name}"
    rejects = f"{lake_dir}/quarantine_{bronze_name}"

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = files.ingest_lineage(batch, load_times).persist()
        good, bad = files.split_rejects(parsed)
        write_batch(feeds.ingest_try_cast(good.select(*layout, "file_name", "ingested_at"),
                                          numeric), table, batch_id)
        write_batch(bad.select(F.lit(bronze_name).alias("source"), "file_name",
                               F.lit(None).cast("int").alias("position"), "ingested_at",
                               "record"), rejects, batch_id)
        parsed.unpersist()
    return process


def feed_file_stream(spark: SparkSession, source_dir: str, bronze_name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream of one CSV feed of the stage."""
    _, layout, _ = feeds.FEEDS[bronze_name]
    return csv_file_stream(spark, source_dir, bronze.FEED_FILES[bronze_name], layout,
                           max_files_per_trigger)


def incremental_csv_load(spark: SparkSession, source_dir: str, lake_dir: str, checkpoint: str,
                         bronze_name: str, load_times: DataFrame | None = None,
                         max_files_per_trigger: int | None = None) -> None:
    """Take each new CSV file of a feed once into its Bronze table and the quarantine."""
    run_stream(feed_file_stream(spark, source_dir, bronze_name, max_files_per_trigger),
               csv_load_batch(lake_dir, bronze_name, load_times), checkpoint)


def read_bronze_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_batches(spark, f"{lake_dir}/bronze_transactions_xml", DOCUMENT_SCHEMA).drop("batch")


def read_bronze_csv(spark: SparkSession, lake_dir: str, bronze_name: str) -> DataFrame:
    _, layout, numeric = feeds.FEEDS[bronze_name]
    cols = ", ".join(f"{c} {'double' if c in numeric else 'string'}" for c in layout)
    return read_batches(spark, f"{lake_dir}/{bronze_name}",
                        f"{cols}, file_name string, ingested_at timestamp_ntz").drop("batch")


# ------------------------------------------------------------ Silver upserts

def upsert_transactions(spark: SparkSession, state_dir: str, version: int,
                        flat: DataFrame) -> None:
    """Merge newly shredded records into Silver transactions (merge on read).

    A record replaces the stored row with the same dedup key when it was
    ingested later and is inserted otherwise; replaying records changes
    nothing, temporary ids included, since their tokens are stable. The batch
    only writes its own prepared rows.
    """
    write_batch(silver.prepare_transactions(flat), state_dir, version)


def transactions_from_state(spark: SparkSession, state_dir: str) -> DataFrame:
    return silver.finish_transactions(
        read_merged(spark, state_dir, silver.dedup_transactions))


def stream_transactions_to_silver(spark: SparkSession, source_dir: str, lake_dir: str,
                                  checkpoint: str, load_times: DataFrame | None = None,
                                  daily_totals: bool = False) -> None:
    """Stream XML files into Silver transactions (upsert), quarantining broken documents.

    With ``daily_totals`` each batch also changes the running sales totals per
    load day and currency, by its own rows and those that they replace.
    """
    state_dir = f"{lake_dir}/silver_transactions_state"
    rejects = f"{lake_dir}/quarantine_bronze_transactions_xml"
    totals_dir = f"{lake_dir}/sales_by_load_day"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = OX.flatten_documents(batch_documents(batch, load_times), keep_broken=True).persist()
        write_batch(rows.filter("record_pos is null").select(
            F.lit("bronze_transactions_xml").alias("source"), "file_name",
            F.col("doc_no").alias("position"), "ingested_at", F.col("broken").alias("record")),
            rejects, batch_id)
        upsert_transactions(spark, state_dir, batch_id, rows.filter("record_pos is not null").drop("broken"))
        if daily_totals:
            new = spark.read.parquet(batch_path(state_dir, batch_id))
            write_batch(changed_day_totals(new, read_batches(spark, state_dir, before=batch_id)), totals_dir, batch_id)
        rows.unpersist()

    run_stream(xml_file_stream(spark, source_dir), process, checkpoint)


def changed_day_totals(new: DataFrame, stored: DataFrame | None) -> DataFrame:
    """What prepared transactions change in the totals per load day and currency.

    Only stored rows that share a key's hash with a new row are looked at.
    """
    key = F.xxhash64(*silver.TRANSACTION_DEDUP_KEY)
    rows = new.withColumn("_new", F.lit(True))
    if stored is not None:
        touched = stored.drop("batch").withColumn("_key", key).join(new.select(key.alias("_key")), "_key", "left_semi").drop("_key")
        rows = rows.unionByName(touched.withColumn("_new", F.lit(False)))
    order = [F.col("ingested_at").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in silver.TRANSACTION_TIEBREAK]]
    latest = F.row_number().over(Window.partitionBy(*silver.TRANSACTION_DEDUP_KEY).orderBy(*order)) == 1
    latest_of_side = F.row_number().over(Window.partitionBy(*silver.TRANSACTION_DEDUP_KEY, "_new").orderBy(*order)) == 1
    # The latest row counts; the one that was the latest before no longer does.
    sign = latest.cast("int") - (latest_of_side & ~F.col("_new")).cast("int")
    ok = F.col("amount_quality_status") == clean.AMOUNT_OK
    return merge_day_totals(rows.withColumn("sign", sign).filter("sign != 0").select(
        F.to_date("ingested_at").alias("load_day"), "currency", F.col("sign").cast("long").alias("transactions"),
        F.when(ok, F.col("amount").try_cast("decimal(28,6)") * F.col("sign")).cast("decimal(38,6)").alias("amount_ok"),
        F.when(ok, 0).otherwise(F.col("sign")).cast("long").alias("flagged")))


def merge_day_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("load_day", "currency").agg(
        *[F.sum(c).alias(c) for c in ("transactions", "amount_ok", "flagged")])


def sales_by_load_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Transactions, OK revenue to the cent and flagged rows per load day and currency."""
    totals = read_merged(spark, f"{lake_dir}/sales_by_load_day", merge_day_totals)
    return totals.filter("transactions > 0").withColumn(
        "amount_ok", F.coalesce(F.round("amount_ok", 2).try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)")))


CUSTOMER_KEY = ["customer_id", "email", "full_name"]


def latest_customers(rows: DataFrame) -> DataFrame:
    return dedup.dedup_latest(rows, CUSTOMER_KEY, "ingested_at",
                              tiebreak=["loyalty_tier", "signup_source", "is_active"]).drop("row_num")


def upsert_customers(spark: SparkSession, state_dir: str, version: int,
                     cust_a: DataFrame, cust_c: DataFrame) -> None:
    """Keep the latest row per raw customer key across loads; inactive rows are kept too."""
    new_rows = silver.customers_union(cust_a, cust_c).drop("file_name")
    write_batch(new_rows, state_dir, version)


def customers_from_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Silver customers from the kept rows: the key and active filters and the cleaning."""
    kept = read_merged(spark, state_dir, latest_customers).withColumn("row_num", F.lit(1))
    return silver.clean_customers(kept)


def load_days(tables: Sequence[DataFrame]) -> list[dt.date]:
    """Days on which rows of ``tables`` were loaded, oldest first (a short list)."""
    days = reduce(DataFrame.union, [t.select(F.to_date("ingested_at").alias("day")) for t in tables])
    return sorted(r.day for r in days.distinct().collect())


def loaded_between(table: DataFrame, first: dt.date | None, stop: dt.date | None) -> DataFrame:
    """Rows loaded from the start of ``first`` to the start of ``stop``; None leaves a side open.

    The range on ``ingested_at`` reaches the Parquet scan, which skips row groups outside it.
    """
    for day, compare in ((first, "__ge__"), (stop, "__lt__")):
        if day is not None:
            edge = F.lit(dt.datetime(day.year, day.month, day.day)).cast("timestamp_ntz")
            table = table.filter(getattr(F.col("ingested_at"), compare)(edge))
    return table


# ------------------------------------------------------------ order streams

ORDER_STREAM_FEEDS = ("bronze_orders_a", "bronze_orders_c")


def _order_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = []
    for name in ORDER_STREAM_FEEDS:
        _, layout, _ = feeds.FEEDS[name]
        s = csv_file_stream(spark, source_dir, bronze.FEED_FILES[name], layout)
        parts.append(silver.conform_orders(s.filter(F.col(files.CORRUPT).isNull())))
    return parts[0].unionByName(parts[1])


def stream_late_orders(spark: SparkSession, source_dir: str, lake_dir: str, checkpoint: str,
                       load_times: DataFrame | None = None, late_days: int = 7) -> None:
    """Split streamed orders into on-time rows and a side output of late rows.

    A row is late when its order date is more than ``late_days`` before the
    date it was loaded. Late rows are kept in their own table, never dropped.
    Rows without a real order date (the 1900-01-01 sentinel) are left out.
    """
    on_time_dir, late_dir = f"{lake_dir}/orders_on_time", f"{lake_dir}/orders_late"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = files.ingest_lineage(batch.drop("ingested_at"), load_times)
        cleaned = silver.clean_orders(rows).filter(
            F.col("order_date") != F.lit(clean.SENTINEL_DATE).cast("date"))
        lag = F.datediff(F.to_date("ingested_at"), F.col("order_date"))
        flagged = cleaned.withColumn("is_late", lag > late_days).persist()
        write_batch(flagged.filter(~F.col("is_late")).drop("is_late"), on_time_dir, batch_id)
        write_batch(flagged.filter("is_late").drop("is_late"), late_dir, batch_id)
        flagged.unpersist()

    run_stream(_order_stream(spark, source_dir), process, checkpoint)


ORDER_ROW_SCHEMA = ("order_id string, customer_id string, order_date date, order_status string, "
                    "channel string, ingested_at timestamp_ntz, file_name string")


def late_order_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Final on-time and late row counts per order date."""
    on_time = read_batches(spark, f"{lake_dir}/orders_on_time", ORDER_ROW_SCHEMA)
    late = read_batches(spark, f"{lake_dir}/orders_late", ORDER_ROW_SCHEMA)
    both = (on_time.select("order_date", F.lit(False).alias("is_late"))
            .unionByName(late.select("order_date", F.lit(True).alias("is_late"))))
    return both.groupBy("order_date").agg(F.count_if(~F.col("is_late")).alias("on_time"),
                                          F.count_if("is_late").alias("late"))


def latest_orders(rows: DataFrame) -> DataFrame:
    """Latest row per order (newest load first, then smallest columns) and its number of copies."""
    rest = ["customer_id", "order_date", "order_status", "channel"]
    order_key = F.struct((-clean.epoch_micros("ingested_at")).alias("_t"),
                         *[x for c in rest for x in (F.col(c).isNull().alias(f"_{c}"), F.col(c))])
    return rows.groupBy("order_id").agg(
        F.min_by(F.struct(*rest, "ingested_at"), order_key).alias("latest"), F.count(F.lit(1)).alias("copies"))


# Keeps a stream's state on disk. What it takes in memory is bounded for each executor.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk, unless the session has chosen a state store itself."""
    chosen = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    added = [] if chosen else [key for key in STATE_ON_DISK if spark.conf.get(key, None) is None]
    for key in added:
        spark.conf.set(key, STATE_ON_DISK[key])
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def stream_dedup_orders(spark: SparkSession, source_dir: str, lake_dir: str, checkpoint: str,
                        load_times: DataFrame | None = None) -> None:
    """Emit each order's latest row and its number of copies as order files stream in.

    What is known of an order lives in Spark's own state store, below ``checkpoint``, so a resent order is
    recognised across restarts and however late it comes. Each batch writes the orders that it changed.
    The state grows with the number of orders. It is kept on disk, so that a restart copies files instead of
    reading every order into memory again.
    """
    rows = _order_stream(spark, source_dir).drop("ingested_at")
    latest = latest_orders(silver.clean_orders(files.ingest_lineage(rows, load_times)))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("order_id", "latest.*", "copies", F.lit(False).alias("removed")),
                    f"{lake_dir}/orders_latest", batch_id)

    with state_on_disk(spark):
        run_stream(latest, process, checkpoint, "update")


def orders_latest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each order as its newest batch left it."""
    rows = latest_change(read_batches(spark, f"{lake_dir}/orders_latest"), ["order_id"])
    return rows.select(
        "order_id", "customer_id", "order_date",
        F.initcap(F.trim("order_status")).alias("order_status"),
        F.initcap(F.trim("channel")).alias("channel"), "ingested_at", "copies")

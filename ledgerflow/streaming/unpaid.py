"""Alerts for orders that are still unpaid some time after their first transaction.

Transactions and payments arrive as files of four feeds, and one stream takes them all. What is known of an order, its
first transaction and its first payment, lives in Spark's state store. Time passes with the load times of the files,
so an alert is due as soon as any file was loaded after the order's deadline, whether or not the order changed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import clean
from ledgerflow.operators import json as OJ
from ledgerflow.operators import xml as OX
from ledgerflow.plans import bronze, feeds
from ledgerflow.sources import files
from ledgerflow.streaming.batches import latest_change, read_batches, write_batch
from ledgerflow.streaming.incremental import csv_file_stream, run_stream, xml_file_stream

PAYMENT_B_FILES = "ClientB_Payments_*.csv"
PATTERNS = (bronze.FEED_FILES["bronze_transactions_xml"], bronze.FEED_FILES["bronze_transactions_json"],
            bronze.FEED_FILES["bronze_payments"], PAYMENT_B_FILES)
GRACE = dt.timedelta(days=7)

ORDERS, ALERTS, CLOCK = "order_payments", "unpaid_order_alerts", "unpaid_order_clock"
_ORDER = "order_id string, first_sale timestamp_ntz, first_paid timestamp_ntz, seen timestamp_ntz, removed boolean"
_ALERT = "order_id string, first_sale timestamp_ntz, paid_at timestamp_ntz, removed boolean"


def order_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """``file_name``, ``order_id`` and ``kind`` of every transaction and payment as files land.

    Each file also gives one row without an order, which tells that it was loaded even if nothing in it is valid.
    """
    nothing = F.lit(None).cast("timestamp_ntz").alias("ingested_at")
    xml = xml_file_stream(spark, source_dir).select("file_name", F.lit(0).alias("doc_no"), nothing, F.col("value").alias("src"))
    lines = spark.readStream.option("pathGlobFilter", bronze.FEED_FILES["bronze_transactions_json"]).text(source_dir).select(
        files.file_name_col().alias("file_name"), F.lit(0).alias("line_no"), nothing, F.col("value").alias("doc"))
    payments = [csv_file_stream(spark, source_dir, glob, layout).where(f"{files.CORRUPT} is null and payment_id is not null")
                for glob, layout in ((bronze.FEED_FILES["bronze_payments"], feeds.PAYMENT), (PAYMENT_B_FILES, feeds.PAYMENT_B))]
    # Only the listing of the files is read, not their content.
    loaded = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary").option(
        "pathGlobFilter", "{" + ",".join(PATTERNS) + "}").load(source_dir)

    def events(rows: DataFrame, order_id: Column, kind: str) -> DataFrame:
        return rows.select("file_name", clean.blank_to_null(order_id).alias("order_id"), F.lit(kind).alias("kind"))

    return reduce(DataFrame.unionByName, [
        *[events(flat, F.col("order_id"), "sale") for flat in (OX.flatten_documents(xml, fields=("order_id",)), OJ.flatten_json_lines(lines))],
        *[events(rows, F.col("order_id"), "payment") for rows in payments],
        events(loaded.select(files.file_name_col().alias("file_name")), F.lit(None).cast("string"), "file")])


def payment_state(events: DataFrame) -> DataFrame:
    """First transaction, first payment and latest load of each order, from events with ``ingested_at``."""
    def first(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.col("ingested_at")))
    return events.groupBy("order_id").agg(first("sale").alias("first_sale"), first("payment").alias("first_paid"),
                                          F.max("ingested_at").alias("seen"))


def judge_orders(orders: DataFrame, clock: dt.datetime, grace: dt.timedelta) -> DataFrame:
    """An alert for each order, ``removed`` unless it is overdue at ``clock``."""
    deadline = F.col("first_sale") + F.lit(grace)
    overdue = (deadline < F.lit(clock).cast("timestamp_ntz")) & (F.col("first_paid").isNull() | (F.col("first_paid") > deadline))
    return orders.select("order_id", "first_sale", F.col("first_paid").alias("paid_at"),
                         (~F.coalesce(overdue, F.lit(False))).alias("removed"))


def raise_alerts(spark: SparkSession, lake_dir: str, batch_id: int, grace: dt.timedelta) -> None:
    """Write what a batch changes: new alerts, late payments that close one, and alerts that a late file disproves.

    Looked at are orders that the batch changed and those whose deadline has passed since the batch before. The latter
    are found by the time of their first transaction, so only the changes since then are read.
    """
    times = spark.read.parquet(f"{lake_dir}/{CLOCK}").where(F.col("batch") <= batch_id)
    clock, before = times.agg(F.max("seen"), F.max(F.when(F.col("batch") < batch_id, F.col("seen")))).first()
    if clock is None:
        return
    state = read_batches(spark, f"{lake_dir}/{ORDERS}", _ORDER, before=batch_id + 1).where("order_id is not null")
    due = F.col("first_sale") < F.lit(clock - grace).cast("timestamp_ntz")
    if before is not None:
        due &= F.col("first_sale") >= F.lit(before - grace).cast("timestamp_ntz")
    touched = state.where(due | (F.col("batch") == batch_id)).select("order_id", "batch")
    oldest = touched.agg(F.min("batch")).first()[0]
    if oldest is None:
        oldest = batch_id
    recent = state.where(F.col("batch") >= oldest).join(touched.select("order_id").distinct(), "order_id", "left_semi")
    judged = judge_orders(latest_change(recent, ["order_id"]), clock, grace)

    known = read_batches(spark, f"{lake_dir}/{ALERTS}", _ALERT, before=batch_id)
    if known is None:
        new = judged.where("not removed")
    else:
        known = latest_change(known, ["order_id"]).select("order_id", F.struct("first_sale", "paid_at").alias("known"))
        same = F.col("known").eqNullSafe(F.struct("first_sale", "paid_at"))
        new = judged.join(known, "order_id", "left").where(
            (F.col("removed") & F.col("known").isNotNull()) | (~F.col("removed") & ~same)).drop("known")
    write_batch(new, f"{lake_dir}/{ALERTS}", batch_id)


def stream_unpaid_orders(spark: SparkSession, source_dir: str, lake_dir: str, checkpoint: str,
                         load_times: DataFrame | None = None, grace: dt.timedelta = GRACE) -> None:
    """Take all new files of ``source_dir`` and raise alerts for orders unpaid ``grace`` after their first transaction.

    Each batch writes its alerts to a folder of its own, where whoever acts on them finds each one once. A batch that
    runs again after a failure replaces its folder. The state grows with the number of orders: on a cluster, choose the
    RocksDB provider in ``spark.sql.streaming.stateStore.providerClass``, which keeps it on disk.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("removed", F.lit(False)), f"{lake_dir}/{ORDERS}", batch_id)
        written = read_batches(spark, f"{lake_dir}/{ORDERS}", _ORDER).where(F.col("batch") == batch_id)
        write_batch(written.agg(F.max("seen").alias("seen")), f"{lake_dir}/{CLOCK}", batch_id)
        raise_alerts(spark, lake_dir, batch_id, grace)

    run_stream(payment_state(files.ingest_lineage(order_events(spark, source_dir), load_times)), process, checkpoint, "update")


def unpaid_orders(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All alerts as they stand: ``order_id``, ``first_sale`` and ``paid_at``, NULL while nothing was paid."""
    alerts = read_batches(spark, f"{lake_dir}/{ALERTS}", _ALERT)
    if alerts is None:
        return spark.createDataFrame([], _ALERT).drop("removed")
    return latest_change(alerts, ["order_id"]).select("order_id", "first_sale", "paid_at")

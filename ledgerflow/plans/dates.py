"""Order dates written with slashes, read by finding out whether a file puts the day or the month first.

``03/04/2024`` alone says nothing, but a file is written by one system, and with ``25/04/2024`` in it the day comes
first. A file whose dates all work both ways, or that mixes both, stays unread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import clean
from ledgerflow.operators import relational
from ledgerflow.plans import feeds, silver
from ledgerflow.plans.store import write_tables

LAYOUTS = {"DMY": "d/M/yyyy", "MDY": "M/d/yyyy"}


def _slashed(c: str) -> Column:
    """The trimmed text, if it is a date with slashes."""
    text = F.trim(F.col(c))
    return F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), text)


def file_layouts(rows: DataFrame, file: tuple[str, ...] = ("file_name",), date: str = "order_date") -> DataFrame:
    """``layout`` of each file with slashed dates: the only one in which they all are real days, else NULL.

    Dates that are no day in either layout don't count.
    """
    real = {layout: F.try_to_date(_slashed(date), pattern).isNotNull() for layout, pattern in LAYOUTS.items()}
    dmy, mdy = (F.min(real[layout]) for layout in ("DMY", "MDY"))
    return rows.where(real["DMY"] | real["MDY"]).groupBy(*file).agg(
        F.when(dmy & ~mdy, "DMY").when(mdy & ~dmy, "MDY").alias("layout"))


def _read(date: str) -> Column:
    """The date in its file's layout, or NULL."""
    return F.coalesce(*[F.when(F.col("layout") == layout, F.try_to_date(_slashed(date), pattern)) for layout, pattern in LAYOUTS.items()])


def with_recovered_dates(rows: DataFrame, date: str = "order_date") -> DataFrame:
    """Bronze orders or shredded transactions with every readable slashed date as yyyy-MM-dd.

    Put before ``build_silver_orders`` or ``build_silver_transactions``, it brings these dates into the Silver tables.
    """
    found = rows.join(file_layouts(rows, date=date), "file_name", "left")
    return found.withColumn(date, F.coalesce(F.date_format(_read(date), "yyyy-MM-dd"), F.col(date))).select(rows.columns)


def recovered_dates(feed_rows: dict[str, DataFrame]) -> DataFrame:
    """Each row with a slashed date: feed, file, order, text, layout of the file and the date, 1900-01-01 if unread."""
    rows = relational.source_tag({feed: rows.select("file_name", "order_id", "order_date") for feed, rows in feed_rows.items()}, "feed")
    slashed = rows.where(_slashed("order_date").isNotNull())
    found = slashed.join(file_layouts(slashed, ("feed", "file_name")), ["feed", "file_name"], "left")
    return found.select("feed", "file_name", "order_id", _slashed("order_date").alias("date_text"), "layout",
                        F.coalesce(_read("order_date"), F.lit(clean.SENTINEL_DATE).cast("date")).alias("order_date"))


def order_dates_by_file_layout(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Write the recovered dates of both order feeds and both transaction feeds."""
    orders = {raw: relational.filter_control_rows(feeds.read_bronze(spark, root, name), "order_id")
              for name, raw in (("bronze_orders_a", "order_a_feed"), ("bronze_orders_c", "order_c_feed"))}
    return write_tables(spark, {"recovered_order_dates": recovered_dates(orders | {
        "txn_xml": silver.silver_xml_flatten_table(spark, root), "txn_json": silver.silver_json_flatten_table(spark, root)})}, lake_dir)

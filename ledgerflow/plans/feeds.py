"""Layouts of the raw sales feeds and the typing applied while loading them.

CSV fields map to columns by position, so each layout is an ordered tuple.
All fields stay text in Bronze except the two money columns, which are cast
while loading: a value that is not a plain decimal number becomes NULL and
the row stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import clean
from ledgerflow.sources import lake
from ledgerflow.sources.records import parse_records

CUSTOMER_A = ("customer_id", "first_name", "last_name", "email", "loyalty_tier",
              "signup_source", "is_active")
CUSTOMER_C = ("customer_id", "customer_name", "email", "segment", "is_active")
ORDER_A = ("order_id", "customer_id", "order_date", "order_status", "channel")
ORDER_C = ("order_id", "customer_id", "order_date", "order_status")
PRODUCT = ("sku", "product_name", "category", "unit_price", "currency", "is_active")
PAYMENT = ("payment_id", "order_id", "payment_method", "amount", "currency", "status")
PAYMENT_B = (*PAYMENT, "note")

# Bronze table name -> (raw table, layout, numeric columns cast on load).
FEEDS = {
    "bronze_customers_a": ("cust_a_feed", CUSTOMER_A, ()),
    "bronze_customers_c": ("cust_c_feed", CUSTOMER_C, ()),
    "bronze_orders_a": ("order_a_feed", ORDER_A, ()),
    "bronze_orders_c": ("order_c_feed", ORDER_C, ()),
    "bronze_products": ("product_feed", PRODUCT, ("unit_price",)),
    "bronze_payments": ("payment_feed", PAYMENT, ("amount",)),
}
LINEAGE = ("file_name", "ingested_at")


def ingest_try_cast(df: DataFrame, numeric: tuple[str, ...]) -> DataFrame:
    """Cast money text to double while loading; bad numbers become NULL, rows stay."""
    if not numeric:
        return df
    return df.withColumns({c: clean.parse_decimal(c) for c in numeric})


def bronze_from_raw(raw: DataFrame, bronze_name: str) -> DataFrame:
    """Bronze rows of a feed already held as a table of text columns."""
    _, layout, numeric = FEEDS[bronze_name]
    return ingest_try_cast(raw.select(*layout, *LINEAGE), numeric)


def read_bronze(spark: SparkSession, root: str, bronze_name: str) -> DataFrame:
    """Bronze table of a feed from the raw table under ``root``."""
    raw_name = FEEDS[bronze_name][0]
    return bronze_from_raw(lake.table_scan(spark, root, raw_name), bronze_name)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The raw XML documents (file_name, doc_no, ingested_at, src)."""
    return lake.table_scan(spark, root, "txn_xml").select(
        "file_name", F.col("doc_no").cast("int").alias("doc_no"), "ingested_at", "src")


def read_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw JSON transaction lines (file_name, line_no, ingested_at, doc)."""
    return lake.table_scan(spark, root, "txn_json").select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "ingested_at", "doc")


def read_payment_notes(spark: SparkSession, root: str) -> DataFrame:
    """Client B's payments from the raw records, headers and malformed records left out."""
    records = lake.table_scan(spark, root, "payment_b_text").where("record_no > 0")
    return ingest_try_cast(parse_records(records, PAYMENT_B).where("is_valid").select(*PAYMENT_B, *LINEAGE), ("amount",))

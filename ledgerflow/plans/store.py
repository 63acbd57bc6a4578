"""Jobs that build one table, write it to the lake and return what was written.

Each takes the folder of the raw feed tables. The lake is a new folder below the session's shared
checkpoint folder unless one is given. What could not be read is written beside the table, so that
nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import json as OJ
from ledgerflow.operators import xml as OX
from ledgerflow.plans import feeds, gold, items, reports, silver
from ledgerflow.session import scratch_path
from ledgerflow.sources import lake

# Load time of documents that are appended without one.
APPEND_TIME = "2025-06-01 00:00:00"


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], lake_dir: str | None = None) -> DataFrame:
    """Replace the named tables; returns the first as written."""
    lake_dir = lake_dir or scratch_path(spark, "lake")
    for name, table in tables.items():
        lake.table_replace(table, lake_dir, name)
    return lake.table_scan(spark, lake_dir, next(iter(tables)))


def silver_customers(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    return write_tables(spark, {"silver_customers": silver.silver_customers_table(spark, root)}, lake_dir)


def silver_orders(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    return write_tables(spark, {"silver_orders": silver.silver_orders_table(spark, root)}, lake_dir)


def silver_products(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    return write_tables(spark, {"silver_products": silver.silver_products_table(spark, root)}, lake_dir)


def silver_payments(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    return write_tables(spark, {"silver_payments": silver.silver_payments_table(spark, root)}, lake_dir)


def silver_xml_flatten(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    return write_tables(spark, {"silver_xml_flatten": silver.silver_xml_flatten_table(spark, root)}, lake_dir)


def silver_json_flatten(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Flattened JSON transactions; invalid lines go to ``quarantine_json_lines``."""
    lines = feeds.read_json_lines(spark, root)
    invalid = lines.filter(~F.coalesce(OJ.is_json_object(F.col("doc")), F.lit(False)))
    return write_tables(spark, {"silver_json_flatten": OJ.flatten_json_lines(lines),
                                "quarantine_json_lines": invalid}, lake_dir)


def silver_transactions(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    return write_tables(spark, {"silver_transactions": silver.silver_transactions_table(spark, root)}, lake_dir)


def transactions_all_sources(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    return write_tables(spark, {"transactions_all_sources": silver.transactions_all_sources_table(spark, root)}, lake_dir)


def fact_sales(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    return write_tables(spark, {"fact_sales": gold.fact_sales_table(spark, root)}, lake_dir)


def fact_sales_transaction_grain(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    fact = gold.fact_sales_transaction_grain_table(spark, root)
    return write_tables(spark, {"fact_sales_transaction_grain": fact}, lake_dir)


def dim_customers(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    return write_tables(spark, {"dim_customers": gold.dim_customers_table(spark, root)}, lake_dir)


def dim_products(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    return write_tables(spark, {"dim_products": gold.dim_products_table(spark, root)}, lake_dir)


def item_revenue(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    return write_tables(spark, {"item_revenue": items.item_revenue_table(spark, root)}, lake_dir)


def xml_quarantine_report(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Broken documents per file; their text goes to ``quarantine_documents``."""
    _, broken = OX.split_valid(feeds.read_documents(spark, root))
    return write_tables(spark, {"xml_quarantine_report": reports.xml_quarantine_report_table(spark, root),
                                "quarantine_documents": broken}, lake_dir)


def bronze_xml_recovery(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """What each broken document yields; the recovered pieces go to ``recovered_pieces``."""
    _, broken = OX.split_valid(feeds.read_documents(spark, root))
    return write_tables(spark, {"bronze_xml_recovery": reports.bronze_xml_recovery_table(spark, root),
                                "recovered_pieces": OX.recovered_pieces(broken)}, lake_dir)


def bronze_documents(spark: SparkSession, root: str, lake_dir: str | None = None,
                     appended_at: str = APPEND_TIME) -> DataFrame:
    """XML documents with their load times, then JSON documents appended without one.

    The omitted ``ingested_at`` takes the default of the append, the same for all its rows.
    """
    lake_dir = lake_dir or scratch_path(spark, "lake")
    good, _ = OX.split_valid(feeds.read_documents(spark, root))
    lake.table_replace(good.select("src", "file_name", "ingested_at"), lake_dir, "bronze_documents")
    lines = feeds.read_json_lines(spark, root).filter(OJ.is_json_object(F.col("doc")))
    lake.table_append(lines.select(F.col("doc").alias("src"), "file_name"), lake_dir, "bronze_documents",
                      {"ingested_at": F.lit(appended_at).cast("timestamp_ntz")})
    return lake.table_scan(spark, lake_dir, "bronze_documents").select("src", "file_name", "ingested_at")

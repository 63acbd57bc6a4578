"""Full medallion refresh: Bronze loads, then Silver tables, then Gold, in that order.

Every target is replaced, so a rerun yields identical tables. Each layer reads
the tables written by the layer before it, which also cuts the lineage: a
lost executor only recomputes from the last written layer. A failing step
raises, leaving earlier layers written and later ones untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import json as OJ
from ledgerflow.operators import xml as OX
from ledgerflow.plans import bronze, gold, silver
from ledgerflow.sources import lake

BRONZE_TABLES = tuple(bronze.FEED_FILES)


def rebuild(spark: SparkSession, lake_dir: str, write: Callable[[str, DataFrame], DataFrame]) -> None:
    """Build Silver, then Gold from the Bronze tables of ``lake_dir``; ``write`` stores each table and returns it."""
    def b(name: str) -> DataFrame:
        return lake.table_scan(spark, lake_dir, name)

    customers = write("silver_customers", silver.build_silver_customers(
        b("bronze_customers_a"), b("bronze_customers_c")))
    orders = write("silver_orders", silver.build_silver_orders(
        b("bronze_orders_a"), b("bronze_orders_c")))
    products = write("silver_products", silver.build_silver_products(b("bronze_products")))
    payments = write("silver_payments", silver.build_silver_payments(b("bronze_payments")))
    flat = write("silver_xml_flatten", OX.flatten_documents(b("bronze_transactions_xml")))
    lines = write("silver_json_flatten", OJ.flatten_json_lines(b("bronze_transactions_json")))
    txn = write("silver_transactions", silver.build_silver_transactions(flat))
    write("transactions_all_sources", silver.build_transactions_all_sources(flat, lines))

    write("fact_sales", gold.build_fact_sales(txn, customers, orders, products, payments))
    write("fact_sales_transaction_grain", gold.build_fact_sales(
        txn, customers, orders, products, payments, grain="transaction"))
    write("dim_customers", gold.build_dim_customers(customers))
    write("dim_products", gold.build_dim_products(products))


def refresh(spark: SparkSession, stage_dir: str, lake_dir: str,
            load_times: DataFrame | None = None, patterns: dict | None = None,
            batch_ts=None) -> DataFrame:
    """Rebuild every table from the staged files; one row per table with its row count.

    ``patterns`` overrides the file-name pattern of a feed (see ``bronze.FEED_FILES``);
    ``load_times`` or ``batch_ts`` set the load time stamped on Bronze rows.
    """
    counts: list[tuple[str, int]] = []

    def write(name: str, df: DataFrame) -> DataFrame:
        lake.table_replace(df, lake_dir, name)
        written = lake.table_scan(spark, lake_dir, name)
        counts.append((name, written.count()))
        return written

    for name in BRONZE_TABLES:
        bronze.load_feed(spark, stage_dir, lake_dir, name, load_times, patterns, batch_ts)
        counts.append((name, lake.table_scan(spark, lake_dir, name).count()))
    counts.append((bronze.QUARANTINE, bronze.read_quarantine(spark, lake_dir).count()))

    rebuild(spark, lake_dir, write)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")

"""Gold layer: the sales fact and its two dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import dedup, relational
from ledgerflow.plans import silver
from ledgerflow.sources import lake

FACT_COLUMNS = ("transaction_id", "order_id", "order_date", "amount", "currency",
                "customer_name", "email", "loyalty_tier", "customer_status", "order_status",
                "channel", "product_name", "category", "payment_method", "status",
                "amount_quality_status", "row_num")
# The order-grain fact keeps one row per these columns.
ORDER_GRAIN = ("order_id", "order_date", "customer_name")


def _transaction_side(txn: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return txn.select("transaction_id", "order_id", "order_date", "amount", "currency",
                      F.col("full_name").alias("customer_name"), "email",
                      "amount_quality_status", "customer_id", "sku", *extra)


def enrich(t: DataFrame, customers: DataFrame, orders: DataFrame, products: DataFrame,
           payments: DataFrame) -> DataFrame:
    """Transactions with the columns of the four Silver lookups; no join adds rows.

    Where a lookup repeats a key, the row that the fact's tie-break prefers is the smallest by
    that lookup's own columns, since these are adjacent in ``FACT_COLUMNS``. So each lookup is
    reduced to that row before it is joined. Orders and payments come first: both are joined by the
    order, so transactions stored by order need no shuffle for them.
    """
    customers = customers.withColumnRenamed("is_active", "customer_status")
    return relational.join_left_enrich(t, [
        (relational.smallest_per_key(lookup, key, cols), key) for lookup, key, cols in (
            (orders, "order_id", ["order_status", "channel"]),
            (payments, "order_id", ["payment_method", "status"]),
            (customers, "customer_id", ["loyalty_tier", "customer_status"]),
            (products, "sku", ["product_name", "category"]))])


def build_fact_sales(txn: DataFrame, customers: DataFrame, orders: DataFrame,
                     products: DataFrame, payments: DataFrame,
                     grain: str = "order", extra: tuple[str, ...] = ()) -> DataFrame:
    """Gold sales fact.

    ``grain="order"``: one row per (order_id, order_date, customer_name), the
    smallest transaction_id winning and ties going to the smallest remaining
    columns; further transactions of that order are dropped with their revenue.
    The winning id is found before the joins with a pre-aggregated minimum,
    so a sentinel group holding many rows never lands in one task and only
    candidate rows are enriched.

    ``grain="transaction"``: exactly one enriched row per Silver transaction
    row, with ``customer_id``, ``sku`` and any ``extra`` transaction columns added.
    """
    t = _transaction_side(txn, extra)
    if grain == "order":
        winners = t.groupBy(*ORDER_GRAIN).agg(F.min("transaction_id").alias("transaction_id"))
        cand = t.join(winners, list(ORDER_GRAIN) + ["transaction_id"], "left_semi")
        wide = enrich(cand, customers, orders, products, payments)
        return first_of_order(wide)
    if grain == "transaction":
        wide = enrich(t, customers, orders, products, payments).withColumn("row_num", F.lit(1).cast("bigint"))
        return wide.select(*FACT_COLUMNS, "customer_id", "sku", *extra)
    raise ValueError(f"unknown grain {grain!r}")


def first_of_order(wide: DataFrame) -> DataFrame:
    """The order-grain rows among enriched transactions: the smallest transaction id of each, then columns."""
    remaining = [c for c in FACT_COLUMNS if c not in ("transaction_id", "row_num", *ORDER_GRAIN)]
    return dedup.dedup_first_per_key(wide, list(ORDER_GRAIN), ["transaction_id", *remaining]).select(*FACT_COLUMNS)


def build_dim_customers(customers: DataFrame) -> DataFrame:
    """Customer dimension; the key is not unique (one row per Silver row)."""
    return customers.select("customer_id", "full_name", F.col("clean_email").alias("email"),
                            "loyalty_tier", "is_active")


def build_dim_products(products: DataFrame) -> DataFrame:
    """Product dimension; a SKU sent twice keeps both rows."""
    return products.select("sku", "product_name", "category", "unit_price", "currency",
                           "is_active")


def fact_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, ...]:
    """Silver inputs of the fact; transactions are materialized since the fact reads them twice."""
    return (lake.materialize(silver.silver_transactions_table(spark, root)),
            silver.silver_customers_table(spark, root),
            silver.silver_orders_table(spark, root),
            silver.silver_products_table(spark, root),
            silver.silver_payments_table(spark, root))


def fact_sales_table(spark: SparkSession, root: str) -> DataFrame:
    return build_fact_sales(*fact_inputs(spark, root))


def fact_sales_transaction_grain_table(spark: SparkSession, root: str) -> DataFrame:
    return build_fact_sales(*fact_inputs(spark, root), grain="transaction")


def dim_customers_table(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_customers(silver.silver_customers_table(spark, root))


def dim_products_table(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_products(silver.silver_products_table(spark, root))


# --------------------------------------------------------- SQL statements
# Plain-SQL statements (DuckDB dialect) of the two dimensions over the raw feeds.

DIM_CUSTOMERS_SQL = f"""
SELECT customer_id, full_name, clean_email AS email, loyalty_tier, is_active
FROM ({silver.SILVER_CUSTOMERS_SQL})
"""

DIM_PRODUCTS_SQL = f"""
SELECT sku, product_name, category, unit_price, currency, is_active
FROM ({silver.SILVER_PRODUCTS_SQL})
"""

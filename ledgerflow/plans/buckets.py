"""Transactions, orders and payments stored in buckets by order, for facts that are built again and again.

Tables with the same buckets join bucket by bucket, so building the fact shuffles no transactions for its order and
payment columns. A bucket is read by one task. Orders that hold more transactions than an average bucket, such as
the one that stands for unknown, are therefore kept in a plain table beside it; there are fewer of them than buckets.
The tables are registered in the session's catalog, which must be a lasting one for use by later sessions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.relational import smallest_per_key
from ledgerflow.plans import gold
from ledgerflow.sources import lake


def write_buckets(df: DataFrame, table: str, key: str, buckets: int) -> None:
    """Replace a catalog table, one sorted file for each bucket."""
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).mode("overwrite").saveAsTable(table)


def frequent_keys(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Values of ``key`` with more rows than an average bucket; fewer than ``buckets``."""
    return df.groupBy(key).count().where(F.col("count") > df.count() / buckets).select(key)


def store_by_order(transactions: DataFrame, orders: DataFrame, payments: DataFrame, name: str, buckets: int) -> None:
    """Write ``<name>_transactions``, ``_frequent``, ``_orders`` and ``_payments``.

    ``buckets`` should give files of some 100 MB. Orders and payments are reduced to the row that the fact uses, so
    no key is frequent in them. Transactions without an order id are among the frequent ones.
    """
    frequent = lake.materialize(frequent_keys(transactions, "order_id", buckets), "frequent")
    write_buckets(transactions.where("order_id is not null").join(frequent, "order_id", "left_anti"), f"{name}_transactions",
                  "order_id", buckets)
    transactions.where("order_id is null").unionByName(transactions.join(frequent, "order_id", "left_semi")).write.mode(
        "overwrite").saveAsTable(f"{name}_frequent")
    write_buckets(smallest_per_key(orders, "order_id", ["order_status", "channel"]), f"{name}_orders", "order_id", buckets)
    write_buckets(smallest_per_key(payments, "order_id", ["payment_method", "status"]), f"{name}_payments", "order_id", buckets)


def build_fact(spark: SparkSession, name: str, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The fact at transaction grain from the tables of :func:`store_by_order`."""
    common, frequent = (gold.build_fact_sales(
        spark.table(f"{name}_{part}"), customers, spark.table(f"{name}_orders"), products, spark.table(f"{name}_payments"),
        "transaction") for part in ("transactions", "frequent"))
    return common.unionByName(frequent)


def fact_sales_from_buckets(spark: SparkSession, root: str, name: str | None = None, buckets: int = 16) -> DataFrame:
    """Store Silver by order and build the fact from it."""
    name = name or f"sales_{uuid.uuid4().hex[:12]}"
    transactions, customers, orders, products, payments = gold.fact_inputs(spark, root)
    store_by_order(transactions, orders, payments, name, buckets)
    return build_fact(spark, name, customers, products)

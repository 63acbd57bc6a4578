"""Keep Silver, both sales facts and both dimensions current as feeds arrive, without a full rebuild.

A batch, usually one day's files, adds its rows to the Silver tables. What else it changes is found through
keys: an order, payment, product or customer row that arrives late changes the facts of all transactions that
refer to it, however old. Only these transactions are read again, enriched and written, as the newest version of
their fact rows. The order-grain fact follows from the transactions whose order, date or name occurs among the
changed rows, before or after the change; an order row that no transaction stands for any more is removed.

Every table is a folder of batches (see :mod:`ledgerflow.streaming.batches`). Give a batch an id that belongs to its
content, such as its date: run again, it replaces what it wrote and changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import xml as OX
from ledgerflow.plans import gold, silver
from ledgerflow.sources.lake import materialize
from ledgerflow.streaming.batches import latest_change, read_batches, write_batch
from ledgerflow.streaming.incremental import CUSTOMER_KEY, latest_customers

CUSTOMERS, ORDERS, PRODUCTS, PAYMENTS, TRANSACTIONS = (
    "silver_customers", "silver_orders", "silver_products", "silver_payments", "silver_transactions")
FACT, ORDER_FACT, CUSTOMER_DIMENSION = "fact_sales_transaction_grain", "fact_sales", "dim_customers"
SHORT_HASHES = 1 << 20
NO_ROWS = {
    CUSTOMERS: "customer_id string, full_name string, email string, loyalty_tier string, signup_source string, "
               "is_active string, ingested_at timestamp_ntz",
    ORDERS: "order_id string, customer_id string, order_date date, order_status string, channel string, ingested_at timestamp_ntz",
    PRODUCTS: "sku string, product_name string, category string, unit_price double, currency string, is_active string, "
              "file_name string, ingested_at timestamp_ntz",
    PAYMENTS: "payment_id string, order_id string, payment_method string, amount double, currency string, status string",
}


def row_hash(*columns: str) -> Column:
    """A hash that only rows equal in all ``columns`` share; NULL and '' differ."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def stored(spark: SparkSession, lake_dir: str, table: str, before: int | None = None) -> DataFrame:
    """Rows of all batches of a table; none before its first batch."""
    rows = read_batches(spark, f"{lake_dir}/{table}", before=before)
    return spark.createDataFrame([], NO_ROWS[table] + ", batch int") if rows is None else rows


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` whose values occur in ``keys``, a table with columns of ``rows``.

    First every task gets the keys' short hashes, ``SHORT_HASHES`` numbers at most. Where a batch has few keys, few rows
    of a large table pass these and are shuffled to be compared with the keys themselves.
    """
    keys = keys.distinct()
    short = F.pmod(F.xxhash64(*keys.columns), F.lit(SHORT_HASHES)).alias("_short")
    near = rows.select("*", short).join(F.broadcast(keys.select(short).distinct()), "_short", "left_semi").drop("_short")
    return near.join(keys, keys.columns, "left_semi")


def is_first(spark: SparkSession, lake_dir: str, batch_id: int) -> bool:
    """Whether no transactions came before this batch, so that it can't change any older facts."""
    earlier = read_batches(spark, f"{lake_dir}/{TRANSACTIONS}", before=batch_id)
    return earlier is None or earlier.isEmpty()


def add_to_silver(lake_dir: str, batch_id: int, new: Mapping[str, DataFrame]) -> None:
    """Write the new Bronze rows in the shape of the Silver tables; feeds without files write nothing."""
    def conformed(names: tuple[str, str], shape) -> list[DataFrame]:
        return [shape(new[name]) for name in names if name in new]

    tables = {
        CUSTOMERS: [customers.drop("file_name") for customers in (
            *conformed(("bronze_customers_a",), silver.conform_customers_a),
            *conformed(("bronze_customers_c",), silver.conform_customers_c))],
        ORDERS: [silver.clean_orders(orders).drop("file_name")
                 for orders in conformed(("bronze_orders_a", "bronze_orders_c"), silver.conform_orders)],
        PRODUCTS: conformed(("bronze_products",), silver.build_silver_products),
        PAYMENTS: conformed(("bronze_payments",), silver.build_silver_payments),
        TRANSACTIONS: conformed(("bronze_transactions_xml",), lambda docs: silver.prepare_transactions(
            OX.flatten_documents(docs)).withColumn("txn_key", row_hash(*silver.TRANSACTION_DEDUP_KEY))),
    }
    for table, parts in tables.items():
        if parts:
            write_batch(reduce(DataFrame.unionByName, parts), f"{lake_dir}/{table}", batch_id)


def changed_transactions(spark: SparkSession, lake_dir: str, batch_id: int) -> DataFrame:
    """Current rows of the transactions that a batch brought or whose customer, order, payment or product it touched."""
    def of_batch(table: str, key: str) -> DataFrame:
        return stored(spark, lake_dir, table).where(F.col("batch") == batch_id).select(key)

    rows = stored(spark, lake_dir, TRANSACTIONS)
    if is_first(spark, lake_dir, batch_id):
        return silver.dedup_transactions(rows.drop("batch"))
    keys = [of_batch(TRANSACTIONS, "txn_key")] + [
        matching(rows, of_batch(table, key)).select("txn_key")
        for table, key in ((CUSTOMERS, "customer_id"), (ORDERS, "order_id"), (PAYMENTS, "order_id"), (PRODUCTS, "sku"))]
    return silver.dedup_transactions(matching(rows, reduce(DataFrame.union, keys)).drop("batch"))


def update_facts(spark: SparkSession, lake_dir: str, batch_id: int) -> None:
    """Write the fact rows that a batch changes, at both grains."""
    changed = materialize(silver.finish_transactions(changed_transactions(spark, lake_dir, batch_id), ("txn_key",)), "changed")

    first_batch = is_first(spark, lake_dir, batch_id)

    def lookup(table: str, key: str) -> DataFrame:
        rows = stored(spark, lake_dir, table).drop("batch")
        return rows if first_batch else matching(rows, changed.select(key))

    fact = gold.build_fact_sales(
        changed, silver.clean_customers(latest_customers(lookup(CUSTOMERS, "customer_id")).withColumn("row_num", F.lit(1))),
        lookup(ORDERS, "order_id"), lookup(PRODUCTS, "sku"), lookup(PAYMENTS, "order_id"), "transaction", ("txn_key",))
    write_batch(fact.withColumn("removed", F.lit(False)), f"{lake_dir}/{FACT}", batch_id)

    rows = stored(spark, lake_dir, FACT).where(F.col("batch") <= batch_id)
    if first_batch:
        write_batch(gold.first_of_order(rows).withColumn("removed", F.lit(False)), f"{lake_dir}/{ORDER_FACT}", batch_id)
        return
    orders = materialize(matching(rows, changed.select("txn_key")).select(*gold.ORDER_GRAIN).distinct(), "changed_orders")
    current = latest_change(matching(rows, matching(rows, orders).select("txn_key")), ["txn_key"])
    first = gold.first_of_order(matching(current, orders))
    write_batch(orders.join(first, list(gold.ORDER_GRAIN), "left").select(
        *gold.FACT_COLUMNS, F.col("transaction_id").isNull().alias("removed")), f"{lake_dir}/{ORDER_FACT}", batch_id)


def update_customer_dimension(spark: SparkSession, lake_dir: str, batch_id: int) -> None:
    """Write the customers whose latest row a batch brought; those no longer active are removed."""
    rows = stored(spark, lake_dir, CUSTOMERS).where(F.col("batch") <= batch_id).withColumn("row_key", row_hash(*CUSTOMER_KEY))
    keys = rows.where(F.col("batch") == batch_id).select("row_key")
    latest = latest_customers(matching(rows, keys).drop("batch"))
    active = F.coalesce((F.col("is_active") == "true") & F.col("customer_id").isNotNull(), F.lit(False))
    write_batch(latest.withColumn("removed", ~active), f"{lake_dir}/{CUSTOMER_DIMENSION}", batch_id)


def update_gold(spark: SparkSession, lake_dir: str, batch_id: int, new: Mapping[str, DataFrame]) -> None:
    """Bring all tables up to date with the new rows of each Bronze table (by its name; any may be missing).

    Batches run in the order of their ids. Running the newest again changes nothing.
    """
    add_to_silver(lake_dir, batch_id, new)
    if read_batches(spark, f"{lake_dir}/{TRANSACTIONS}") is not None:
        update_facts(spark, lake_dir, batch_id)
    if {"bronze_customers_a", "bronze_customers_c"} & set(new):
        update_customer_dimension(spark, lake_dir, batch_id)


def fact_sales_transaction_grain(spark: SparkSession, lake_dir: str) -> DataFrame:
    return latest_change(stored(spark, lake_dir, FACT), ["txn_key"]).drop("txn_key")


def fact_sales(spark: SparkSession, lake_dir: str) -> DataFrame:
    return latest_change(stored(spark, lake_dir, ORDER_FACT), gold.ORDER_GRAIN)


def dim_customers(spark: SparkSession, lake_dir: str) -> DataFrame:
    rows = latest_change(stored(spark, lake_dir, CUSTOMER_DIMENSION), ["row_key"])
    return gold.build_dim_customers(silver.clean_customers(rows.withColumn("row_num", F.lit(1))))


def dim_products(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A catalogue row is never replaced, so the dimension is what Silver holds."""
    return gold.build_dim_products(stored(spark, lake_dir, PRODUCTS))

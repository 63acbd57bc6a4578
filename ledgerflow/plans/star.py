"""A star schema over all clients' sales and payments, whose dimensions have unique keys.

Every row of a fact finds exactly one row in each dimension, so joins neither lose nor double revenue. Rows whose
customer, order or product isn't known refer to a row for unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import clean
from ledgerflow.operators import dedup
from ledgerflow.plans import customers, feeds, identity, reports, silver
from ledgerflow.plans.store import write_tables
from ledgerflow.session import scratch_path
from ledgerflow.sources import lake


def with_unknown(dimension: DataFrame, key: str, unknown: str) -> DataFrame:
    """Add the row for unknown, all other columns NULL; it takes the place of one that has its key."""
    row = dimension.sparkSession.range(1).select(F.lit(unknown).alias(key))
    return dimension.where((F.col(key) != unknown) & F.col(key).isNotNull()).unionByName(row, allowMissingColumns=True)


def with_key(fact: DataFrame, column: str, members: DataFrame, name: str, unknown: str) -> DataFrame:
    """Look ``column`` up in the first column of ``members`` and add its key as ``name``, or that for unknown.

    ``members`` has unique ids, the key they stand for in ``key``, and attributes that are added as well.
    """
    found = members.withColumnRenamed(members.columns[0], "_member")
    return fact.join(found, F.col(column) == F.col("_member"), "left").withColumn(
        name, F.coalesce("key", F.lit(unknown))).drop("_member", "key")


def sales_star_schema(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Write the sales and payment facts and their three dimensions; returns the sales.

    Customers are the master records: an id leads to the record of its identity.
    """
    lake_dir = lake_dir or scratch_path(spark, "lake")
    xml = lake.materialize(silver.silver_xml_flatten_table(spark, root), "transactions")
    a = customers.keyed_customers(feeds.read_bronze(spark, root, "bronze_customers_a"))
    c = customers.keyed_customers(feeds.read_bronze(spark, root, "bronze_customers_c"))
    identities = lake.materialize(identity.build_identities(spark, a, c, xml), "identities")
    people = write_tables(spark, {"star_customers": with_unknown(customers.build_customer_master(
        silver.customers_union(a, c), identities), "identity", clean.UNKNOWN_CUSTOMER)}, lake_dir)
    orders = write_tables(spark, {"star_orders": with_unknown(
        reports.order_status_latest_table(spark, root), "order_id", clean.UNKNOWN_ORDER)}, lake_dir)
    products = write_tables(spark, {"star_products": with_unknown(dedup.dedup_latest(
        silver.silver_products_table(spark, root), ["sku"], "ingested_at").drop("row_num"), "sku", clean.UNKNOWN_SKU)}, lake_dir)

    members = identities.join(people.select("identity", "loyalty_tier"), "identity").select(
        "customer_id", F.col("identity").alias("key"), "loyalty_tier")
    order_keys = orders.select("order_id", F.col("order_id").alias("key"))
    sales = silver.build_transactions_all_sources(xml, silver.silver_json_flatten_table(spark, root)).select(
        "source", "transaction_id", "customer_id", "order_id", "sku", "order_date", "amount", "currency", "amount_quality_status")
    sales = with_key(sales, "customer_id", members, "customer_key", clean.UNKNOWN_CUSTOMER)
    sales = with_key(sales, "order_id", orders.select("order_id", F.col("order_id").alias("key"), "order_status", "channel"),
                     "order_key", clean.UNKNOWN_ORDER)
    sales = with_key(sales, "sku", products.select("sku", F.col("sku").alias("key"), "category"), "product_key", clean.UNKNOWN_SKU)
    payments = silver.silver_payments_table(spark, root).unionByName(
        silver.build_silver_payments(feeds.read_payment_notes(spark, root)))
    return write_tables(spark, {
        "star_sales": sales.select("source", "transaction_id", "customer_key", "order_key", "product_key", "order_date", "amount",
                                   "currency", "amount_quality_status", "loyalty_tier", "order_status", "channel", "category"),
        "star_payments": with_key(payments, "order_id", order_keys, "order_key", clean.UNKNOWN_ORDER).drop("order_id")}, lake_dir)

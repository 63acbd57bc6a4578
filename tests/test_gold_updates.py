"""Facts and dimensions kept current batch by batch equal a full rebuild after every batch."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import feeds, gold, silver
from ledgerflow.operators import xml as OX
from ledgerflow.streaming import gold_updates as updates

GOLD = ("fact_sales_transaction_grain", "fact_sales", "dim_customers", "dim_products")


def rebuilt(bronze):
    """The four Gold tables built from all rows at once."""
    customers = silver.build_silver_customers(bronze["bronze_customers_a"], bronze["bronze_customers_c"])
    products = silver.build_silver_products(bronze["bronze_products"])
    lookups = (customers, silver.build_silver_orders(bronze["bronze_orders_a"], bronze["bronze_orders_c"]), products,
               silver.build_silver_payments(bronze["bronze_payments"]))
    txn = silver.build_silver_transactions(OX.flatten_documents(bronze["bronze_transactions_xml"]))
    return (gold.build_fact_sales(txn, *lookups, grain="transaction"), gold.build_fact_sales(txn, *lookups),
            gold.build_dim_customers(customers), gold.build_dim_products(products))


def rows(table):
    return Counter(map(tuple, table.collect()))


@pytest.mark.parametrize("cuts", [("2024-04-01", "2024-09-15", "2024-09-16")])
def test_updates_equal_a_rebuild(spark, data_root, tmp_path, cuts):
    root, lake = f"{data_root}/odd", str(tmp_path)
    bronze = {name: feeds.read_bronze(spark, root, name) for name in feeds.FEEDS}
    bronze["bronze_transactions_xml"] = feeds.read_documents(spark, root)
    edges = [F.lit(day).cast("timestamp_ntz") for day in ("1900-01-01", *cuts, "2900-01-01")]
    for batch, (start, stop) in enumerate(zip(edges, edges[1:])):
        new = {name: table.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < stop)) for name, table in bronze.items()}
        if batch == 2:  # a day without files of some feeds
            new = {name: table for name, table in new.items() if not table.isEmpty()}
        updates.update_gold(spark, lake, batch, new)
        if batch == 1:
            updates.update_gold(spark, lake, batch, new)  # running a batch again changes nothing
        if batch in (1, 3):
            want = rebuilt({name: table.where(F.col("ingested_at") < stop) for name, table in bronze.items()})
            for name, table in zip(GOLD, want):
                assert rows(getattr(updates, name)(spark, lake).select(table.columns)) == rows(table), (batch, name)


def test_few_keys_shuffle_few_rows(spark):
    stored = spark.range(200_000).select(F.concat(F.lit("O"), "id").alias("order_id"), F.lit("x").alias("channel"))
    keys = stored.limit(20).select("order_id").localCheckpoint()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the keys were too many to be sent to every task
    try:
        found = updates.matching(stored, keys)
        assert found.count() == 20
        plan = found._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")  # the broadcast filter lies below the shuffled join

"""The fact built from buckets is the same fact, without a shuffle below its order and payment joins."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import buckets, gold


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_fact_from_buckets(spark, data_root, no_broadcast):
    root, name = f"{data_root}/odd", "bucket_test"
    transactions, customers, orders, products, payments = gold.fact_inputs(spark, root)
    unknown = F.crc32("transaction_id") % 3 == 0  # a third of all sales share one order id
    transactions = transactions.withColumn("order_id", F.when(unknown, "UNKNOWN_Order").otherwise(F.col("order_id")))
    try:
        buckets.store_by_order(transactions, orders, payments, name, 4)
        fact = buckets.build_fact(spark, name, customers, products)
        want = gold.build_fact_sales(transactions, customers, orders, products, payments, "transaction")
        assert Counter(map(tuple, fact.collect())) == Counter(map(tuple, want.collect()))
        assert spark.table(f"{name}_frequent").count() > 0

        def plan(transactions, orders, payments):
            rows = transactions.select("order_id", "amount", "customer_id", "sku")
            return gold.enrich(rows, customers, orders, products, payments)._jdf.queryExecution().executedPlan().toString()

        shuffle = "hashpartitioning(order_id"
        assert shuffle in plan(transactions, orders, payments)
        assert shuffle not in plan(*[spark.table(f"{name}_{part}") for part in ("transactions", "orders", "payments")])
    finally:
        for part in ("transactions", "frequent", "orders", "payments"):
            spark.sql(f"DROP TABLE IF EXISTS {name}_{part}")

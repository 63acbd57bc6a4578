"""Approximate reports stay within their stated error of exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from ledgerflow.plans import gold, reports, silver


def test_quantiles_rank_error(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    txn = silver.silver_transactions_table(spark, root).filter(F.col("amount").isNotNull())
    got = {r.currency: r for r in reports.build_approx_amount_quantiles(txn).collect()}
    values = {}
    for r in txn.select("currency", "amount").collect():
        values.setdefault(r.currency, []).append(r.amount)
    for cur, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cur].n == n
        for q, v in ((0.5, got[cur].p50), (0.95, got[cur].p95)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_customers_close_to_exact(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    fact = gold.fact_sales_table(spark, root)
    approx = {(r.channel, r.month): r.customers
              for r in reports.build_approx_distinct_customers(fact).collect()}
    exact = {(r.channel, r.month): r.n for r in fact.groupBy(
        "channel", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count_distinct("customer_name").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_heavy_hitters_exact_threshold(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    items = silver.silver_xml_flatten_all_items_table(spark, root)
    got = {r.sku: r.items for r in reports.build_heavy_hitter_skus(items).collect()}
    skus = [r.sku.strip(" ") for r in items.select("sku").collect() if r.sku is not None]
    total = len(skus)
    counts = {}
    for s in skus:
        counts[s] = counts.get(s, 0) + 1
    assert got == {s: c for s, c in counts.items() if c >= 0.01 * total}

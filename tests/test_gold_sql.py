"""Gold and report plans against plain-SQL statements over the same Silver tables."""

from __future__ import annotations

import itertools
import os
from collections import defaultdict

import duckdb
import pytest

from compare import assert_same, normalized, spark_rows
from ledgerflow.plans import gold, reports, silver


@pytest.fixture(scope="module")
def layers(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    txn, customers, orders, products, payments = gold.fact_inputs(spark, root)
    tables = {"silver_transactions": txn, "silver_customers": customers,
              "silver_orders": orders, "silver_products": products,
              "silver_payments": payments,
              "transactions_all_sources": silver.transactions_all_sources_table(spark, root)}
    tables = {k: v.cache() for k, v in tables.items()}
    tables["fact_sales"] = gold.build_fact_sales(txn, customers, orders, products, payments).cache()
    tables["dim_customers"] = gold.build_dim_customers(customers)
    con = duckdb.connect()
    for name, df in tables.items():
        con.register(f"_{name}", df.toPandas())
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM _{name}")
    return tables, con


def nulls_last(values) -> tuple:
    return tuple((v is None, v if v is not None else 0) for v in values)


def joined_rows(t) -> list[dict]:
    """Every match of each transaction with the four lookups, by plain dictionaries."""
    lookups = [("silver_customers", "customer_id", {"loyalty_tier": "loyalty_tier", "is_active": "customer_status"}),
               ("silver_products", "sku", {"product_name": "product_name", "category": "category"}),
               ("silver_orders", "order_id", {"order_status": "order_status", "channel": "channel"}),
               ("silver_payments", "order_id", {"payment_method": "payment_method", "status": "status"})]
    matches = []
    for table, key, names in lookups:
        found = defaultdict(set)
        for row in t[table].select(key, *names).collect():
            found[row[0]].add(tuple(row[1:]))
        matches.append((key, list(names.values()), found))
    out = []
    for number, row in enumerate(t["silver_transactions"].collect()):
        base = row.asDict() | {"customer_name": row.full_name, "number": number}
        options = [[dict(zip(names, m)) for m in found.get(base[key], ())] or [dict.fromkeys(names)]
                   for key, names, found in matches]
        out += [base | a | b | c | d for a, b, c, d in itertools.product(*options)]
    return out


@pytest.mark.parametrize("grain", ["order", "transaction"])
def test_fact_sales(layers, grain):
    t, _ = layers
    key = gold.ORDER_GRAIN if grain == "order" else ("number",)
    rest = [c for c in gold.FACT_COLUMNS if c not in (*gold.ORDER_GRAIN, "row_num")]
    best = {}
    for row in joined_rows(t):
        group, rank = tuple(row[c] for c in key), nulls_last(row[c] for c in rest)
        if group not in best or rank < best[group][0]:
            best[group] = rank, row
    columns = [*gold.FACT_COLUMNS[:-1], *(["customer_id", "sku"] if grain == "transaction" else [])]
    got = gold.build_fact_sales(t["silver_transactions"], t["silver_customers"], t["silver_orders"],
                                t["silver_products"], t["silver_payments"], grain=grain)
    assert got.filter("row_num <> 1").count() == 0
    assert normalized(spark_rows(got.select(columns))) == normalized(tuple(r[c] for c in columns) for _, r in best.values())


@pytest.mark.parametrize("build, sql, inputs", [
    (reports.build_sales_by_dimension, reports.SALES_BY_DIMENSION_FROM_FACT_SQL, ["fact_sales"]),
    (reports.build_sales_by_month_currency, reports.SALES_BY_MONTH_CURRENCY_FROM_FACT_SQL,
     ["fact_sales"]),
    (reports.build_channel_mix_by_tier, reports.CHANNEL_MIX_BY_TIER_FROM_FACT_SQL, ["fact_sales"]),
    (reports.build_quality_review, reports.QUALITY_REVIEW_FROM_SILVER_SQL,
     ["silver_transactions"]),
    (reports.build_guest_checkout_share, reports.GUEST_CHECKOUT_SHARE_FROM_SILVER_SQL,
     ["silver_transactions"]),
    (reports.build_revenue_lost_to_grain, reports.REVENUE_LOST_TO_GRAIN_FROM_SILVER_SQL,
     ["silver_transactions", "fact_sales"]),
    (reports.build_top_customers, reports.TOP_CUSTOMERS_FROM_SILVER_SQL,
     ["silver_transactions", "dim_customers"]),
    (reports.build_customer_summary, reports.CUSTOMER_SUMMARY_FROM_SILVER_SQL,
     ["transactions_all_sources"]),
    (reports.build_orphan_references, reports.ORPHAN_REFERENCES_FROM_SILVER_SQL,
     ["silver_transactions", "silver_customers", "silver_orders", "silver_products",
      "silver_payments"]),
    (reports.build_orders_without_transactions, reports.ORDERS_WITHOUT_TRANSACTIONS_FROM_SILVER_SQL,
     ["silver_orders", "transactions_all_sources"]),
])
def test_report(layers, build, sql, inputs):
    t, con = layers
    assert_same(build(*[t[n] for n in inputs]), con, sql)

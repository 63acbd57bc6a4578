"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os

import pytest

from ledgerflow.plans import gold, reports, silver


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("build", [
    silver.silver_customers_table, silver.silver_transactions_table, gold.fact_sales_table,
    reports.sales_by_dimension_table, reports.order_status_latest_table,
    reports.top_customers_by_revenue_table, silver.silver_json_flatten_table,
])
def test_no_python_evaluation(spark, root, build):
    plan = physical(build(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_latest_row_uses_partial_group_limit(spark, root):
    plan = physical(silver.silver_customers_table(spark, root))
    assert plan.count("WindowGroupLimit") >= 2  # partial before the shuffle, final after


def test_scans_are_pruned_and_filtered(spark, root):
    plan = physical(silver.silver_payments_table(spark, root))
    assert "PushedFilters: [IsNotNull(payment_id)]" in plan
    assert "file_name" not in plan.split("ReadSchema:")[1].split("\n")[0]
    orders = physical(silver.silver_orders_table(spark, root))
    assert "IsNotNull(order_id)" in orders


def test_order_grain_winners_are_pre_aggregated(spark, root):
    plan = physical(gold.fact_sales_table(spark, root))
    assert "partial_min(transaction_id" in plan


def test_top_k_is_limited_before_shuffle(spark, root):
    plan = physical(reports.top_customers_by_revenue_table(spark, root))
    assert plan.count("WindowGroupLimit") >= 2

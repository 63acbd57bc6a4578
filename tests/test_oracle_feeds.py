"""Feed-based tables and reports checked against their plain-SQL statements."""

from __future__ import annotations

import pytest

from compare import assert_same, duck_views
from ledgerflow.plans import gold, reports, silver

CASES = {
    "silver_customers": (silver.silver_customers_table, silver.SILVER_CUSTOMERS_SQL),
    "silver_orders": (silver.silver_orders_table, silver.SILVER_ORDERS_SQL),
    "silver_products": (silver.silver_products_table, silver.SILVER_PRODUCTS_SQL),
    "silver_payments": (silver.silver_payments_table, silver.SILVER_PAYMENTS_SQL),
    "silver_json_flatten": (silver.silver_json_flatten_table, silver.SILVER_JSON_FLATTEN_SQL),
    "dim_customers": (gold.dim_customers_table, gold.DIM_CUSTOMERS_SQL),
    "dim_products": (gold.dim_products_table, gold.DIM_PRODUCTS_SQL),
    "customer_duplicate_profile": (reports.customer_duplicate_profile_table,
                                   reports.CUSTOMER_DUPLICATE_PROFILE_SQL),
    "customer_source_tag": (reports.customer_source_tag_table, reports.CUSTOMER_SOURCE_TAG_SQL),
    "purge_header_rows": (reports.purge_header_rows_table, reports.PURGE_HEADER_ROWS_SQL),
    "customer_email_conflicts": (reports.customer_email_conflicts_table,
                                 reports.CUSTOMER_EMAIL_CONFLICTS_SQL),
    "customer_tier_changes": (reports.customer_tier_changes_table,
                              reports.CUSTOMER_TIER_CHANGES_SQL),
    "order_status_latest": (reports.order_status_latest_table, reports.ORDER_STATUS_LATEST_SQL),
    "product_price_changes": (reports.product_price_changes_table,
                              reports.PRODUCT_PRICE_CHANGES_SQL),
    "late_arrivals": (reports.late_arrivals_table, reports.LATE_ARRIVALS_SQL),
    "file_quality_scorecard": (reports.file_quality_scorecard_table,
                               reports.FILE_QUALITY_SCORECARD_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    path = f"{data_root}/{folder}"
    import os
    if not os.path.isdir(path):
        path = f"{data_root}/sf0.01"
    assert_same(fn(spark, path), duck_views(path), sql)

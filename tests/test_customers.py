"""Customer master, tiers at purchase and item revenue against plain SQL over the same rows."""

from __future__ import annotations

import pytest

from compare import assert_same, duck_views
from ledgerflow.plans import items, silver


@pytest.fixture(params=["odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def test_item_revenue(spark, root, tmp_path):
    con = duck_views(root)
    silver.silver_xml_flatten_all_items_table(spark, root).write.parquet(str(tmp_path / "items"))
    con.execute(f"CREATE VIEW items AS SELECT * FROM '{tmp_path}/items/*.parquet'")
    rows = items.item_revenue_table(spark, root)
    assert_same(rows.drop("transaction_id"), con, items.ITEM_REVENUE_SQL)
    made_up = rows.filter("transaction_id like 'TEMP-%'").select("transaction_id").distinct()
    silver_ids = silver.silver_transactions_table(spark, root).select("transaction_id")
    assert made_up.count() > 0 == made_up.join(silver_ids, "transaction_id", "left_anti").count()

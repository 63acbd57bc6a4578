"""Slashed order dates by the layout of their file, against a plain walk over the same rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from ledgerflow.plans import dates, silver


def day(text, layout):
    a, b, year = map(int, text.split("/"))
    try:
        return dt.date(year, b, a) if layout == "DMY" else dt.date(year, a, b)
    except ValueError:
        return None


def plain(rows):
    """(feed, file, order, text) rows with their layout and date."""
    files = defaultdict(list)
    rows = [(feed, file, order, text.strip(" ")) for feed, file, order, text in rows
            if text and re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", text.strip(" "), re.ASCII)]
    for feed, file, _, text in rows:
        real = [day(text, layout) is not None for layout in ("DMY", "MDY")]
        if any(real):
            files[feed, file].append(real)
    layouts = {}
    for key, found in files.items():
        fits = [all(x) for x in zip(*found)]
        layouts[key] = {(True, False): "DMY", (False, True): "MDY"}.get(tuple(fits))
    return Counter((*row, layout := layouts.get(row[:2]), (layout and day(row[3], layout)) or dt.date(1900, 1, 1)) for row in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dates_of_all_feeds(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows = []
    for name in ("order_a_feed", "order_c_feed"):
        rows += [(name, r.file_name, r.order_id, r.order_date) for r in spark.read.parquet(f"{root}/{name}.parquet").collect()
                 if r.order_id is not None and not r.order_id.startswith("---") and "END OF FILE" not in r.order_id]
    for name, flat in (("txn_xml", silver.silver_xml_flatten_table(spark, root)), ("txn_json", silver.silver_json_flatten_table(spark, root))):
        rows += [(name, r.file_name, r.order_id, r.order_date) for r in flat.select("file_name", "order_id", "order_date").collect()]
    got = dates.order_dates_by_file_layout(spark, root).collect()
    assert Counter(map(tuple, got)) == plain(rows)
    assert any(r.layout for r in got)


def test_recovered_dates_reach_silver(spark):
    # Made-up orders: file a puts the day first, b the month, c is ambiguous and d mixes both.
    rows = [("a", "25/04/2024"), ("a", " 3/4/2024 "), ("b", "04/25/2024"), ("b", "03/04/2024"), ("c", "03/04/2024"),
            ("d", "25/04/2024"), ("d", "04/25/2024"), ("a", "2024-01-02"), ("a", "40/40/2024"), ("a", None)]
    bronze = spark.createDataFrame([(str(n), None, text, None, None, file) for n, (file, text) in enumerate(rows)],
                                   "order_id string, customer_id string, order_date string, order_status string, channel string, "
                                   "file_name string").selectExpr("*", "timestamp_ntz'2024-05-01' as ingested_at")
    orders = silver.clean_orders(dates.with_recovered_dates(bronze))
    got = [str(r.order_date) for r in sorted(orders.collect(), key=lambda r: int(r.order_id))]
    unread = "1900-01-01"
    assert got == ["2024-04-25", "2024-04-03", "2024-04-25", "2024-03-04", unread, unread, unread, "2024-01-02", unread, unread]

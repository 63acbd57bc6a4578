"""Jobs write their table, and what they could not read, to the lake."""

from __future__ import annotations

import pytest

from ledgerflow.plans import store
from ledgerflow.sources import files, lake


@pytest.mark.parametrize("job, aside", [
    (store.silver_orders, None), (store.silver_transactions, None), (store.dim_products, None),
    (store.silver_json_flatten, "quarantine_json_lines"), (store.xml_quarantine_report, "quarantine_documents"),
    (store.bronze_xml_recovery, "recovered_pieces")])
def test_tables_are_written(spark, data_root, tmp_path, job, aside):
    rows = job(spark, f"{data_root}/sf0.01", str(tmp_path))
    assert lake.table_scan(spark, str(tmp_path), job.__name__).count() == rows.count() > 0
    if aside:
        assert lake.table_scan(spark, str(tmp_path), aside).count() > 0


def test_append_takes_the_default(spark, data_root, tmp_path):
    rows = store.bronze_documents(spark, f"{data_root}/sf0.001", str(tmp_path))
    appended = rows.filter("src like '{%'")
    assert appended.count() > 0 and rows.filter("src like '%<%'").count() > 0
    assert [str(r[0]) for r in appended.select("ingested_at").distinct().collect()] == [store.APPEND_TIME]


def test_expected_files(spark):
    staged = spark.createDataFrame([("a.csv",), ("B.CSV",), ("c.txt",), ("C.xml",)], "file_name string")
    names = spark.createDataFrame([("a.csv",), ("a.csv",), ("b.csv",), ("c.csv",), ("d.csv",)], "file_name string")
    assert sorted(map(tuple, files.check_expected_files(names, staged).collect())) == [
        ("a.csv", True, None), ("b.csv", False, "B.CSV"), ("c.csv", False, "C.xml"), ("d.csv", False, None)]

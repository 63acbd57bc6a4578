"""The review sample is reproducible, covers every file and carries Silver's ids."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerflow.plans import reports, silver


def test_review_sample(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    first = sorted(tuple(r) for r in reports.review_sample_per_file_table(spark, root).collect())
    again = sorted(tuple(r) for r in reports.review_sample_per_file_table(spark, root).collect())
    assert first == again
    flat = silver.silver_xml_flatten_table(spark, root).filter(F.col("trans_id").isNotNull())
    files_with_records = {r.file_name for r in flat.select("file_name").distinct().collect()}
    assert {r[0] for r in first} == files_with_records
    ids = {r.transaction_id for r in silver.silver_transactions_table(spark, root).collect()}
    assert all(r[3] in ids for r in first)
    records = flat.count()
    # about one percent drawn, plus at most one forced pick per file
    assert len(first) <= records * 0.02 + len(files_with_records)


def test_positions_are_unique(spark, data_root):
    for size in ("sf0.01", "odd"):
        sample = reports.review_sample_per_file_table(spark, f"{data_root}/{size}")
        assert sample.count() == sample.select("file_name", "doc_no", "record_pos").distinct().count()

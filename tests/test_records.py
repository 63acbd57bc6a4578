"""CSV records with line breaks in quotes, against Python's csv module, in blocks of any size."""

from __future__ import annotations

import csv
import random

import pytest

from ledgerflow.plans import bronze
from ledgerflow.sources import lake
from ledgerflow.sources.records import parse_records, quoted_records

FIELDS = ["plain", "", "a,b", "two\nlines", "\n\n", 'say "no"', " spaced ", "é晨", '"\n"', "three\n\nlines, \"x\"", "dos\r\nline", "old\rline"]


@pytest.mark.parametrize("block", [64, 1000, 1 << 20])
def test_records_match_csv_module(spark, tmp_path, block):
    rng = random.Random(block)
    want = {}
    for name in ("a.csv", "b.csv"):
        rows = [[rng.choice(FIELDS) for _ in range(rng.choice([3, 3, 3, 2, 4]))] for _ in range(200)]
        with open(tmp_path / name, "w", newline="") as out:
            csv.writer(out, lineterminator="\n").writerows(rows)
        want |= {(name, n): row for n, row in enumerate(rows)}
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        got = parse_records(quoted_records(spark, str(tmp_path)), ["x", "y", "z"]).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(got) == len(want)
    for row in got:
        expected = want[row.file_name, row.record_no]
        assert next(csv.reader([row.record], strict=True) if "\n" not in row.record else
                    csv.reader(row.record.splitlines(keepends=True))) == expected
        assert row.is_valid == (len(expected) == 3)
        if row.is_valid:
            assert [row.x or "", row.y or "", row.z or ""] == expected


def test_payment_load_keeps_or_quarantines_whole_records(spark, tmp_path):
    # Made-up payments: an empty and a quoted empty field, a bad amount, a short record over two lines.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "p.csv").write_text(
        'payment_id,order_id,payment_method,amount,currency,status,note\n'
        'P1,O1,Card, 1.50 ,USD,"",\n'
        'P2,O2,Card,"1,000",USD,ok,"line one\nline two"\n'
        'P3,"short\nrecord"\n'
        '--- END OF FILE ---\n')
    result = bronze.load_payment_notes(spark, str(tmp_path / "in"), str(tmp_path / "lake"))
    rows = sorted(spark.read.parquet(result.table).drop("file_name", "ingested_at").collect())
    assert [tuple(r) for r in rows] == [("P1", "O1", "Card", 1.5, "USD", "", None),
                                        ("P2", "O2", "Card", None, "USD", "ok", "line one\nline two")]
    rejects = lake.table_scan(spark, str(tmp_path / "lake"), "quarantine_bronze_payments_b")
    assert sorted((r.position, r.record) for r in rejects.collect()) == [
        (3, 'P3,"short\nrecord"'), (4, "--- END OF FILE ---")]

"""Edge cases of the column rules and small operators, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.functions import clean
from ledgerflow.operators import dedup, relational
from ledgerflow.operators import xml as OX


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


def test_name_concat_null_side(spark):
    df = spark.createDataFrame([("Bo", None), ("Ana", "Ruiz"), ("", "X")], "a string, b string")
    assert [r.n for r in df.select(clean.name_concat("a", "b").alias("n")).collect()] == \
        [None, "Ana Ruiz", " X"]


def test_blank_to_default(spark):
    for v in (None, "", "   "):
        assert one(spark, clean.blank_to_default("v", "S"), v) == "S"
    assert one(spark, clean.blank_to_default("v", "S"), "\t") == "\t"
    assert one(spark, clean.blank_to_default("v", "S"), " x ") == "x"


def test_email_rules(spark):
    assert one(spark, clean.email_validate("v"), "A@@b..c") == "a@@b..c"
    assert one(spark, clean.email_validate("v"), "a.b@c") is None
    assert one(spark, clean.email_repair("v"), "A...b@@@c..d") == "a.b@c.d"
    assert one(spark, clean.email_repair("v"), "junk") == "junk"


def test_synthetic_id(spark):
    df = spark.createDataFrame([(" ", None), ("", ""), (" T1 ", "O1")], "t string, o string")
    ids = [r.i for r in df.select(clean.synthetic_id("t", "o", F.lit("tok")).alias("i")).collect()]
    assert ids == ["TEMP-UNK-tok", "TEMP--tok", "T1"]


def test_dates(spark):
    sentinel = dt.date(1900, 1, 1)
    for v in ("2024-02-30", "2024", "", None, "01/05/2024", "2024-1-5"):
        assert one(spark, clean.date_try_default("v"), v) == sentinel
    assert one(spark, clean.date_try_default("v"), " 2024-01-05 ") == dt.date(2024, 1, 5)
    assert one(spark, clean.date_null_default("v"), None) == sentinel


def test_numbers(spark):
    assert one(spark, clean.parse_quantity("v"), "-2") == 2
    assert one(spark, clean.parse_quantity("v"), "2.5") == 3
    assert one(spark, clean.parse_quantity("v"), "two") is None
    assert one(spark, clean.parse_decimal("v"), " -4.50 ") == -4.5
    for bad in ("n/a", "", "1,234.50", "NaN", "1e3", None):
        assert one(spark, clean.parse_decimal("v"), bad) is None


def test_amount_flag(spark):
    df = spark.createDataFrame([(None,), (0.0,), (0.01,), (-3.0,)], "a double")
    got = [r.f for r in df.select(clean.amount_quality_flag("a").alias("f")).collect()]
    assert got == [clean.MISSING_REVENUE, clean.NON_POSITIVE, clean.AMOUNT_OK, clean.NON_POSITIVE]


def test_dedup_latest_keeps_newest_and_null_keys_group(spark):
    ts1, ts2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    df = spark.createDataFrame(
        [("k", "old", ts1), ("k", "new", ts2), (None, "a", ts1), (None, "b", ts1)],
        "k string, v string, ts timestamp_ntz")
    got = sorted((r.k or "", r.v) for r in dedup.dedup_latest(df, ["k"], "ts").collect())
    assert got == [("", "a"), ("k", "new")]


def test_purge_header_rows_keeps_null(spark):
    df = spark.createDataFrame([("customer_id", "x"), (None, "email"), ("C1", None)],
                               "customer_id string, email string")
    got = relational.purge_header_rows(df, ["customer_id", "email"]).collect()
    assert [tuple(r) for r in got] == [("C1", None)]


def test_control_rows(spark):
    df = spark.createDataFrame([("--- END OF FILE ---",), ("*** END OF FILE ***",), (None,),
                                ("O1",), ("x END OF FILE",)], "order_id string")
    got = [r.order_id for r in relational.filter_control_rows(df, "order_id").collect()]
    assert got == ["O1"]


# Made-up documents for the test, covering both layouts and broken text.
DOCS = [
    ("f.xml", 0, "<Transaction><TransactionID>T1</TransactionID><Order><OrderID>O1</OrderID>"
                 "</Order><Items><Item><SKU>a</SKU></Item><Item><SKU>b</SKU></Item></Items>"
                 "<X></X></Transaction>"),
    ("f.xml", 1, "<SalesData><Order><OrderID>R</OrderID></Order>"
                 "<Entry><TransactionID></TransactionID><Order><OrderID>E</OrderID></Order>"
                 "<Items><Item><SKU>s</SKU></Item></Items></Entry>"
                 "<Transaction><TransactionID>T2</TransactionID></Transaction></SalesData>"),
    ("f.xml", 2, "EXPORT START\n<Transaction><TransactionID>T3</TransactionID></Transaction>"),
    ("f.xml", 3, "<Transaction><TransactionID>T4</TransactionID></Transaction>\n--- END ---"),
    ("f.xml", 4, "<Transaction><TransactionID>T5</TransactionID><Order></Transaction>"),
]


def docs_frame(spark):
    return spark.createDataFrame(
        [(f, d, dt.datetime(2024, 1, 1), s) for f, d, s in DOCS],
        "file_name string, doc_no int, ingested_at timestamp_ntz, src string")


def test_flatten_layouts(spark):
    flat = OX.flatten_documents(docs_frame(spark)).orderBy("doc_no", "record_pos").collect()
    got = [(r.doc_no, r.record_pos, r.trans_id, r.order_id, r.sku) for r in flat]
    # the root Order wins for order ids; empty TransactionID is '', absent SKU is NULL
    assert got == [(0, 0, "T1", "O1", "a"), (1, 0, "", "R", "s"), (1, 1, "T2", "R", None)]


def test_flatten_all_items(spark):
    flat = OX.flatten_documents(docs_frame(spark), all_items=True).filter("doc_no = 0")
    assert sorted((r.item_pos, r.sku) for r in flat.collect()) == [(0, "a"), (1, "b")]


def test_salvage(spark):
    _, broken = OX.split_valid(docs_frame(spark))
    got = {r.doc_no: r.recovered for r in OX.recovery_report(broken).collect()}
    assert got == {2: 1, 3: 1, 4: 0}


def test_child_tags(spark):
    good, _ = OX.split_valid(docs_frame(spark))
    got = sorted((r.doc_no, r.child_pos, r.tag) for r in OX.child_tags(good).collect())
    assert (1, 0, "Order") in got and (1, 1, "Entry") in got and (1, 2, "Transaction") in got
    assert (0, 0, "TransactionID") in got


def test_money_is_rounded_after_summing(spark):
    rows = spark.createDataFrame([("a", .004)] * 3 + [("b", 1e17), ("b", 1.0), ("c", None)], "k string, v double")
    got = {r.k: r.total for r in rows.groupBy("k").agg(clean.sum_cents("v").alias("total")).collect()}
    assert (str(got["a"]), got["b"], got["c"]) == ("0.01", None, None)

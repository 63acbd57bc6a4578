"""Children of a document's root, against ElementTree, for markup that plain patterns misread."""

from __future__ import annotations

import xml.etree.ElementTree as ET

from ledgerflow.operators import xml as OX

DEEP = "<a>" * 30 + "x" + "</a>" * 30
DOCUMENTS = [
    "<SalesData><!-- <Entry> --><Transaction><TransactionID>1</TransactionID></Transaction><Entry/></SalesData>",
    "<SalesData><Transaction note=\"a > b\"><Entry>inner</Entry></Transaction><![CDATA[<Entry>]]><Entry></Entry ></SalesData >",
    f"<SalesData>{DEEP}<Transaction>{DEEP}</Transaction></SalesData>",
    "<?xml version=\"1.0\"?>\n<SalesData><Entry><TransactionID>2</TransactionID></Entry></SalesData>",
    "<SalesData></SalesData>", "<Transaction/>",
]


def test_children_agree_with_elementtree(spark):
    docs = spark.createDataFrame(list(enumerate(DOCUMENTS)), "doc_no int, src string")
    parsed = OX.parse_documents(docs)
    assert parsed.filter("is_valid").count() == len(DOCUMENTS)
    got = sorted((r.doc_no, r.child_pos, r.tag) for r in OX.child_tags(docs).collect())
    assert got == [(i, k, child.tag) for i, text in enumerate(DOCUMENTS) for k, child in enumerate(ET.fromstring(text))]
    records = sorted((r.doc_no, r.record_pos) for r in OX.explode_records(parsed).collect())
    want = [(i, k) for i, text in enumerate(DOCUMENTS) for k, _ in enumerate(
        [c for c in ET.fromstring(text) if c.tag in OX.RECORD_TAGS])] + [(5, 0)]
    assert records == want


def test_records_in_other_case_are_no_records(spark):
    texts = ["<SalesData><entry><TransactionID>1</TransactionID></entry><Entry><TransactionID>2</TransactionID></Entry></SalesData>",
             "<SalesData><Entry><TransactionID>3</TransactionID></Entry><Entry/></SalesData >\n",
             "<SalesData><Entry><TransactionID>4</TransactionID></Entry><Transaction/><Entry><TransactionID>5</TransactionID></Entry></SalesData>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_no int, src string")
    records = OX.explode_records(OX.parse_documents(docs), only_valid="is_valid")
    assert sorted((r.doc_no, r.record_pos) for r in records.collect()) == [(0, 0), (1, 0), (1, 1), (2, 0), (2, 1), (2, 2)]


def test_good_and_broken_documents_from_one_parse(spark):
    # Made-up documents, one of them cut off on purpose.
    texts = ["<SalesData><Entry><TransactionID>T1</TransactionID></Entry><Entry/></SalesData>",
             "<Transaction><TransactionID>T2", "<Other/>", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_no int, src string").selectExpr(
        "'a.xml' file_name", "doc_no", "timestamp_ntz'2024-01-01' ingested_at", "src")
    rows = OX.flatten_documents(docs, keep_broken=True)
    assert sorted(rows.filter("record_pos is not null").drop("broken").collect()) == sorted(OX.flatten_documents(docs).collect())
    assert [(r.doc_no, r.broken) for r in rows.filter("record_pos is null").collect()] == [(1, texts[1])]
    assert rows.filter("broken is not null").count() == 1


def test_validity_is_told_without_building_fields(spark):
    # Made-up documents; the broken ones are broken on purpose.
    good = ["<a/>", " <a>x</a> \n", "<a></a >", "<?xml version='1.0'?><a>1</a>", "<ab><a></a></ab>",
            "<a>" + "<b>x</b>" * 200_000 + "</a>"]
    broken = ["", "x", "<a>", "<a></a>x", "<a></a><b>", "<ab></ab><a></a>", "<a></a ><a></a>", "<a><b></a></b>",
              "<a><b>&foo;</b></a>", "<a><b x=1/></a>", "<a></a>\u2028"]
    docs = spark.createDataFrame([(text,) for text in good + broken], "src string")
    assert [r.is_valid for r in OX.flag_valid(docs).collect()] == [True] * len(good) + [False] * len(broken)
    for part in OX.split_valid(docs):
        assert "TransactionID" not in part._jdf.queryExecution().executedPlan().toString()

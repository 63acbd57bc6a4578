"""Export files, each one XML document, against ElementTree."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pytest

from ledgerflow.plans import bronze
from ledgerflow.sources import lake
from ledgerflow.sources.exports import read_exports

EXPORT = """<?xml version="1.0" encoding="UTF-8"?>
<!-- not an <Entry> -->
<Export note="a > b">
  <Transaction><TransactionID>T1</TransactionID></Transaction >

  text <!-- <Transaction/> --> <Empty/><Empty></Empty><Empty a="/"></Empty><Slash>/></Slash>
  <SalesData><Entry><TransactionID>é2</TransactionID></Entry><Transaction><TransactionID>T3</TransactionID></Transaction>
  <![CDATA[<Entry>]]></SalesData><Export><Export/></Export>
</Export>
"""


@pytest.mark.parametrize("block", [13, 40, 333, 1 << 20])
def test_children_match_element_tree(spark, tmp_path, block):
    """Blocks may begin inside comments, CDATA sections, attribute values and children."""
    texts = {"a.xml": EXPORT, "b.xml": EXPORT.replace("T1", "x" * 500), "empty.xml": "<a>text</a>\n", "leaf.xml": '<a b=">/"/>'}
    for name, text in texts.items():
        (tmp_path / name).write_text(text, newline="")
    settings = {"spark.sql.files.maxPartitionBytes": str(block), "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        files, children = (table.collect() for table in read_exports(spark, str(tmp_path)))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for name, text in texts.items():
        want = list(ET.fromstring(text.split("?>", 1)[-1]))
        got = sorted((r.child_pos, r.src) for r in children if r.file_name == name)
        assert [pos for pos, _ in got] == list(range(len(want)))
        for (_, child), element in zip(got, want):
            element.tail = None
            assert ET.canonicalize(child) == ET.canonicalize(ET.tostring(element, encoding="unicode"))
        assert [(r.children, r.complete) for r in files if r.file_name == name] == [(len(want), True)]


def test_files_that_are_not_one_document(spark, tmp_path):
    texts = ["<a><b></a>", "<a/><b/>", "text", "<a/>text", "x<a/>", "</a><a>", "<a></a></a><a>", "<!-- <a/>", "<a b='>", "<a/>\n<!-- x -->\n"]
    for n, text in enumerate(texts):
        (tmp_path / f"{n}.xml").write_text(text)
    files, _ = read_exports(spark, str(tmp_path))
    assert {int(r.file_name[0]) for r in files.collect() if r.complete} == {9}


def test_load(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.txt").write_text(EXPORT)
    (tmp_path / "in" / "cut.xml").write_text(EXPORT[:300])
    lake_dir = str(tmp_path / "lake")
    rows = spark.read.parquet(bronze.load_exports(spark, str(tmp_path / "in"), lake_dir)).collect()
    assert sorted((r.file_name, r.child_pos, r.record_pos, r.trans_id) for r in rows) == [
        ("good.txt", 0, 0, "T1"), ("good.txt", 5, 0, "é2"), ("good.txt", 5, 1, "T3")]
    assert lake.table_scan(spark, lake_dir, "bronze_exports").count() == 2
    assert [r.file_name for r in lake.table_scan(spark, lake_dir, "quarantine_exports").collect()] == ["cut.xml"]


def test_children_are_cut_once(spark, tmp_path):
    (tmp_path / "a.xml").write_text(EXPORT)
    _, children = read_exports(spark, str(tmp_path))
    assert "MapInArrow" not in children._jdf.queryExecution().executedPlan().toString()

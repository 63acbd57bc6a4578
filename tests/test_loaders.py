"""File loaders on small files written by the tests (all contents made up)."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerflow.sources import files


def write(folder, name, text, encoding="utf-8"):
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def test_bad_rows_skip_ragged_abort(spark):
    d = tempfile.mkdtemp()
    write(d, "a.csv", 'x,y\n1,2\n3\n4,5,6\n"",\n')
    good, rejects = files.ingest_skip_bad_rows(spark, d, ["x", "y"])
    assert sorted(tuple(r) for r in good.select("x", "y").collect()) == [("", None), ("1", "2")]
    assert sorted(r.record for r in rejects.collect()) == ["3", "4,5,6"]
    ragged, none = files.ingest_skip_bad_rows(spark, d, ["x", "y"], allow_ragged=True)
    assert ragged.count() == 4 and none.count() == 0
    with pytest.raises(Exception):
        files.ingest_skip_bad_rows(spark, d, ["x", "y"], on_error="abort")[0].collect()


def test_named_files_case_sensitive_and_missing_reported(spark):
    d = tempfile.mkdtemp()
    write(d, "Customer_1.csv", "id\nA\n")
    write(d, "Customer_1.CSV", "id\nC\n")
    parsed, missing = files.ingest_file_list(spark, d, ["Customer_1.CSV", "Customer_9.CSV"], ["id"])
    good, _ = files.split_rejects(parsed)
    assert [r.id for r in good.collect()] == ["C"]
    assert [r.file_name for r in missing.collect()] == ["Customer_9.CSV"]


def test_manifest_lists_without_reading(spark):
    d = tempfile.mkdtemp()
    write(d, "a.csv", "x\n1\n")
    write(d, "A.CSV", "x\n")
    got = sorted((r.file_name, r.size_bytes) for r in files.stage_manifest(spark, d).collect())
    assert got == [("A.CSV", 2), ("a.csv", 4)]


def test_documents_split_and_resends_keep_position(spark):
    d = tempfile.mkdtemp()
    doc_a = "<Transaction>\n  <TransactionID>1</TransactionID>\n</Transaction>"
    doc_b = "<Transaction><TransactionID>2</TransactionID></Transaction>"
    write(d, "x.txt", "\n\n".join([doc_a, doc_a, doc_b, "<Transaction><Cut>"]) + "\n")
    good, bad = files.ingest_xml(spark, d, end="\n\n")
    assert sorted((r.doc_no, r.src) for r in good.collect()) == [(0, doc_a), (0, doc_a), (1, doc_b)]
    assert [(r.doc_no, r.src) for r in bad.collect()] == [(2, "<Transaction><Cut>")]


def test_json_lines(spark):
    d = tempfile.mkdtemp()
    write(d, "b.json", '{"TransactionID":"J1"}\n{"TransactionID":\n[1]\n')
    good, bad = files.ingest_json_lines(spark, d)
    assert [(r.line_no, r.doc) for r in good.collect()] == [(0, '{"TransactionID":"J1"}')]
    assert sorted(r.line_no for r in bad.collect()) == [1, 2]


def test_dialects(spark):
    d1, d2 = tempfile.mkdtemp(), tempfile.mkdtemp()
    write(d1, "a.csv", 'id,name\n1,"x, ""y"""\n')
    write(d2, "c.csv", "id;name;extra\n2;'a;b';z\n", encoding="utf-16")
    good, rejects = files.ingest_csv_dialects(spark, [
        (d1, ["id", "name"], {}),
        (d2, ["id", "name", "extra"], {"sep": ";", "quote": "'", "escape": "'",
                                       "encoding": "UTF-16", "multiLine": "true"})])
    got = sorted(tuple(r) for r in good.select("id", "name", "extra").collect())
    assert got == [("1", 'x, "y"', None), ("2", "a;b", "z")]
    assert rejects.count() == 0


def test_line_numbers_across_blocks(spark):
    d = tempfile.mkdtemp()
    lines = [f'{{"k": {i}, "pad": "{"x" * (i % 37)}"}}' for i in range(3000)]
    write(d, "big.json", "\n".join(lines) + "\n")
    write(d, "small.json", '{"k": 0}\n{"k": 1}\n')
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = files.numbered_lines(spark, d).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = sorted((r.pos, r.value) for r in got if r.file_name == "big.json")
    assert big == list(enumerate(lines))
    assert sorted((r.pos, r.value) for r in got if r.file_name == "small.json") == [
        (0, '{"k": 0}'), (1, '{"k": 1}')]


def test_document_numbers_across_runs(spark, monkeypatch):
    # Made-up documents: repeats inside a run, across its border and over a whole run, and gaps.
    monkeypatch.setattr(files, "NUMBER_RUN", 3)
    texts = "aab bbbbbcaa  a d".replace(" ", "-")
    rows = [("f", pos, text) for pos, text in enumerate(texts) if text != "-"] + [("g", 7, "a")]
    want, last, number = [], None, -1
    for _, pos, text in rows[:-1]:
        number += text != last
        last = text
        want.append(("f", text, number))
    got = files.number_documents(spark.createDataFrame(rows, "file_name string, pos long, src string"))
    assert sorted(tuple(r) for r in got.select("file_name", "src", "doc_no").collect()) == sorted([*want, ("g", "a", 0)])


@pytest.fixture
def small_blocks(spark):
    """Files are cut into blocks of a few bytes, so that records cross their borders."""
    sizes = {"spark.sql.files.maxPartitionBytes": "50", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in sizes}
    for k, v in sizes.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_documents_may_hold_any_line_breaks(spark, small_blocks):
    d = tempfile.mkdtemp()
    docs = ["<Transaction>\n\n<A>x\r\n\r\ny</A>\n</Transaction>", "\n\n<Transaction/>\r", "<Transaction>\r\r", "", "banner\n\n<Transaction/>"]
    write(d, "many.xml", "".join(doc + files.DOCUMENT_END for doc in docs))
    write(d, "one.txt", docs[0])
    good, bad = files.ingest_xml(spark, d)
    assert sorted((r.file_name, r.doc_no, r.src) for r in good.collect()) == [
        ("many.xml", 0, docs[0]), ("many.xml", 1, docs[1]), ("one.txt", 0, docs[0])]
    assert sorted((r.doc_no, r.src) for r in bad.collect()) == [(2, docs[2]), (3, docs[3]), (4, docs[4])]


def test_csv_fields_may_hold_line_breaks(spark, small_blocks):
    # Made-up customers; one file has line breaks in quotes, the other doesn't.
    d = tempfile.mkdtemp()
    write(d, "a.csv", 'id,name\n1,"Ann\nLee"\n\n2,"Bo\r\nKay"\n3,"C\rD"\n4,"x""y"\n5,"too\nmany",z\n6,\n')
    write(d, "b.csv", 'id,name\r\n7,plain\r\n8,""\r\n')
    good, bad = files.split_rejects(files.ingest_csv(spark, d, ["id", "name"]))
    assert sorted((r.id, r.name) for r in good.collect()) == [
        ("1", "Ann\nLee"), ("2", "Bo\r\nKay"), ("3", "C\rD"), ("4", 'x"y'), ("6", None), ("7", "plain"), ("8", "")]
    assert [(r.file_name, r.record) for r in bad.collect()] == [("a.csv", '5,"too\nmany",z')]
    named, _ = files.ingest_file_list(spark, d, ["a.csv"], ["id", "name"])
    assert named.count() == 6

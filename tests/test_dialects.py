"""Unknown CSV files are recognised and read as their rows were written."""

from __future__ import annotations

from ledgerflow.plans import bronze
from ledgerflow.sources import dialects

LAYOUTS = {"people": ("id", "name", "note"), "stock": ("sku", "amount"), "returns": ("sku", "amount")}
# Made-up file contents: text, encoding, and the rows or None where a file can't be read.
FILES = {
    "a.csv": ("id,name,note\n1,\"O'Neil, Ann\",\n2,\"\",\"two\nlines\"\n", "utf-8", [["1", "O'Neil, Ann", None], ["2", "", "two\nlines"]]),
    "b.csv": ("id;name;note\r\n1;'say \"hi\"; ''you''';é\r\n", "cp1252", [["1", 'say "hi"; \'you\'', "é"]]),
    "c.csv": ("id|name|note\n1|Žižek ‘x’ €|\n", "cp1252", [["1", "Žižek ‘x’ €", None]]),
    "d.csv": ("id\tname\tnote\n1\t'a\tb'\tਅĀ\n\n1\t\t\n", "utf-16", [["1", "a\tb", "ਅĀ"], ["1", None, None]]),
    "e.csv": ("id,name,note\nid,name,note\n1,2\n", "utf-8-sig", [["id", "name", "note"], ["1", "2"]]),
    "f.csv": ("id,name,note\n1,\"a\"b,c\n", "utf-8", [None]),
    "g.csv": ("sku,amount\n1,2\n", "utf-8", []),
    "h.csv": ("what,is,this\n1,2,3\n", "utf-8", []),
    "i.csv": ("", "utf-8", []),
}


def test_separators_quotes_and_encodings(spark, tmp_path):
    for name, (text, encoding, _) in FILES.items():
        (tmp_path / name).write_bytes(text.encode(encoding))
    found = dialects.recognise_files(spark, str(tmp_path), LAYOUTS)
    assert {r.file_name: tuple(r)[1:] for r in found.collect()} == {
        "a.csv": ("people", ",", '"', "UTF-8", 1), "b.csv": ("people", ";", "'", "windows-1252", 1),
        "c.csv": ("people", "|", None, "windows-1252", 1), "d.csv": ("people", "\t", "'", "UTF-16", 1),
        "e.csv": ("people", ",", None, "UTF-8", 1), "f.csv": ("people", ",", '"', "UTF-8", 1),
        "g.csv": (None, None, None, "UTF-8", 2), "h.csv": (None, None, None, "UTF-8", 0)}
    rows = {}
    for r in dialects.read_recognised(spark, str(tmp_path), found).orderBy("file_name", "record_no").collect():
        rows.setdefault(r.file_name, []).append(r.fields)
    assert rows == {name: want for name, (_, _, want) in FILES.items() if want}


def test_feeds_reach_their_tables(spark, tmp_path):
    stage, lake = tmp_path / "stage", str(tmp_path / "lake")
    stage.mkdir()
    (stage / "x.csv").write_text("payment_id;order_id;payment_method;amount;currency;status\np1;o1;'a;b';4.50;EUR;\np2;o2\n")
    result = bronze.load_unknown_files(spark, str(stage), lake)
    assert [tuple(r.fields) for r in spark.read.parquet(result.table).collect()] == [("p1", "o1", "a;b", "4.50", "EUR", None)]
    assert [r.amount for r in spark.read.parquet(f"{lake}/bronze_payments.parquet").collect()] == [4.5]
    assert [(r.source, r.record) for r in spark.read.parquet(result.quarantine).collect()] == [("bronze_payments", "p2;o2")]
    assert spark.read.parquet(f"{lake}/bronze_products.parquet").count() == 0

"""Secrets found through the ledger against a plain scan of every text. All credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace

from pyspark.sql import functions as F

from ledgerflow.llm import secret_scan
from ledgerflow.llm.secret_scan import RULES, Rule, as_text, find_secrets, read_ledger

TEXTS = [
    None, "", "nothing here", 'PassWord = "hunter22"', "token: abc", "api_key='k-1234_56' secret:token:abcdefgh", "password==abc.de",
    "é password=geheim1 é token=zweites", "AKIA" + "Z9" * 8, "AKIA" + "Z9" * 7 + "Z", "xAKIAAKIA" + "A" * 15, "f" * 23, "f" * 24,
    "g" + "0123456789abcdef" * 3 + "G", "Key toKen=abcdefgh", "toſecret=abcdefgh", "secret=" + "ab12" * 10,
    "-----BEGIN RSA PRIVATE KEY-----\nAbC=\n-----END RSA PRIVATE KEY-----", "see https://user:pass1@host/x", "a " * 100_000 + "secret=abcdefgh",
]


def plain_scan(text):
    """Findings of the three general rules by their definition."""
    text, found = text or "", []
    general = [(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
               (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24)]
    for place, (pattern, group, least) in enumerate(general):
        for m in re.finditer(pattern, text, re.ASCII | (re.IGNORECASE if place == 0 else 0)):
            if len(m.group(group)) >= least:
                found.append((m.start(), place, ("assign", "access", "hex")[place], m.end()))
    return ",".join(f"{kind}:{start}:{stop}" for start, _, kind, stop in sorted(found))


def test_findings_equal_a_plain_scan(spark, tmp_path):
    rows = [(f"path{i % 4}", i, text, "x") for i, text in enumerate(TEXTS * 3)]
    versions = spark.createDataFrame(rows, "path string, version int, text string, blob string")
    got = find_secrets(versions, str(tmp_path / "ledger"), rules=RULES[:3])
    assert got.columns == ["path", "version", "text", "blob", "secrets"]
    found = {r.version: r.found for r in got.select("version", as_text(F.col("secrets")).alias("found")).collect()}
    assert found == {i: plain_scan(text) for _, i, text, _ in rows}


def test_each_text_is_read_once_by_each_rule_version(spark, tmp_path, monkeypatch):
    ledger = str(tmp_path / "ledger")

    def run(texts, rules):
        table = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "id int, text string")
        rows = find_secrets(table, ledger, rules=rules).select("id", as_text(F.col("secrets"))).collect()
        reads = [(r.blob, name) for r in read_ledger(spark, ledger).collect() for name in r.rules]
        assert len(reads) == len(set(reads))  # no pair of text and rule was read twice
        return dict(map(tuple, rows)), len(reads)

    word, digits = Rule("word", "key[0-9]+", 5), Rule("digits", "[0-9]+", 3)
    assert run(["key12 key345", "key12 key345", "no"], [word]) == ({0: "word:0:5,word:6:12", 1: "word:0:5,word:6:12", 2: ""}, 2)
    assert run(["no", "key12 key345"], [word])[1] == 2  # nothing new
    assert run(["no", "key12 key345", "key99"], [word, digits]) == ({0: "", 1: "word:0:5,word:6:12,digits:9:12", 2: "word:0:5"}, 6)
    # A new version of a rule reads all texts at hand again, and what the old one found no longer counts.
    longer = replace(word, least=6, version=2)
    assert run(["no", "key12 key345"], [longer, digits]) == ({0: "", 1: "word:6:12,digits:9:12"}, 8)


def test_more_rules_and_an_empty_table(spark, tmp_path):
    table = spark.createDataFrame([(x,) for x in TEXTS], "text string")
    kinds = {x.kind for r in find_secrets(table, str(tmp_path / "a")).collect() for x in r.secrets}
    assert kinds == {"assign", "access", "hex", "private_key", "url_login"}
    assert find_secrets(table.limit(0), str(tmp_path / "b")).count() == 0
    assert set(secret_scan.BASE) == {rule.kind for rule in RULES[:3]}


def test_summary_of_documents(spark, tmp_path):
    rows = [(i, text) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in secret_scan.secrets_table(spark, str(tmp_path)).collect():
        want = plain_scan(TEXTS[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(want.count(kind) for kind in secret_scan.BASE)
        assert set(filter(None, want.split(","))) <= set(r.spans.split(","))

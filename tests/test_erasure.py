"""Erased people are gone from every stored table, and all else is as before."""

from __future__ import annotations

import json
import re
from collections import Counter
from pathlib import Path

import pytest

from ledgerflow.operators import erase
from ledgerflow.operators import json as OJ
from ledgerflow.operators import xml as OX
from ledgerflow.plans import erasure, feeds
from ledgerflow.sources import lake

# Made-up customers in markup that plain patterns misread.
PERSON = "<Customer type='a>b'><CustomerID>{0}</CustomerID ><Name><FirstName/><LastName>{0}</LastName></Name><Tier>1</Tier><Email/></Customer>"


def test_records_of_a_document():
    text = ("<?xml version=\"1.0\"?><SalesData><!-- <Entry><Customer><Email> --><Transaction><Order>" + PERSON.format("x") + "</Order></Transaction>\n"
            "<Note><Email>shop</Email></Note><Entry><Order>" + PERSON.format("y") + "</Order><![CDATA[<Customer><Email>]]></Entry></SalesData>")
    gone = "<Customer type='a>b'><Tier>1</Tier></Customer>"
    assert erase.erase_records(text, [1]) == text.replace(PERSON.format("y"), gone)
    assert erase.erase_records(text, [0]) == text.replace(PERSON.format("x"), gone)
    assert erase.erase_records(text, []) == text
    single = "<Transaction><Order>" + PERSON.format("é") + "</Order></Transaction>"
    assert erase.erase_records(single, [0]) == single.replace(PERSON.format("é"), gone)


def test_values_of_a_line():
    text = r'{"a": [1.50, {"Email": "x"}, []], "Order": {"Customer": {"CustomerID": "1", "Name": {"n": ["{", "\"}"]}, "Tier": 1e3, "Email": null}}, "Customer": "Email"}'
    got = erase.erase_values(text)
    assert got == text.replace('"1"', "null").replace(r'{"n": ["{", "\"}"]}', "null")
    assert json.loads(got)["Order"]["Customer"] == {"CustomerID": None, "Name": None, "Tier": 1000.0, "Email": None}
    assert erase.erase_values("{}") == "{}"


def normalised(email: str | None) -> str | None:
    email = re.sub("@+", "@", re.sub(r"\.+", ".", (email or "").lower().strip(" ")))
    return email if re.fullmatch(r"[^@]*@.*\..*", email, re.S) else None


def people(rows: list[tuple[str | None, str | None]]) -> dict[str, set[str]]:
    """Ids and emails of each identity, by plain merging of sets."""
    group: dict[str, set] = {}
    for pair in rows:
        keys = [("id", (pair[0] or "").strip(" ")), ("email", normalised(pair[1]))]
        if not keys[0][1] or keys[0][1] == "customer_id" or keys[0][1].startswith("---"):
            continue
        merged = set().union(*[group.get(k, {k}) for k in keys if k[1]])
        for key in merged:
            group[key] = merged
    return {min(v for kind, v in keys if kind == "id"): {v for _, v in keys} for keys in group.values()}


@pytest.fixture(scope="module")
def erased(spark, data_root, tmp_path_factory):
    """The old and new lake, and the ids and emails of some people who bought something."""
    root, old, new = f"{data_root}/sf0.001", *(str(tmp_path_factory.mktemp("lakes") / x) for x in ("old", "new"))
    erasure.store_feeds(spark, root, old)
    flat = OX.flatten_documents(feeds.read_documents(spark, root)).select("customer_id", "email")
    tables = [feeds.read_bronze(spark, root, name) for name in erasure.CUSTOMER_FEEDS]
    feed_rows = [tuple(r) for table in tables for r in table.select("customer_id", "email").collect()]
    found = people(feed_rows + [tuple(r) for r in flat.collect()])
    chosen = sorted(found)[1::7]
    keys = set().union(*[found[identity] for identity in chosen])
    members, _ = erasure.stored_identities(spark, old, erasure.shredded_customers(lake.table_scan(spark, old, "bronze_transactions_xml")))
    ids = members.where(members.identity.isin(chosen)).select("customer_id")
    assert {r.customer_id for r in ids.collect()} == {k for k in keys if "@" not in k}
    erasure.erase_customers(spark, old, ids, new)
    return root, new, keys, ids


def test_transactions_stay_without_their_customer(spark, erased):
    root, new, keys, _ = erased
    for name, flat in (("silver_xml_flatten", OX.flatten_documents(feeds.read_documents(spark, root))),
                       ("silver_json_flatten", OJ.flatten_json_lines(feeds.read_json_lines(spark, root)))):
        want, hits = Counter(), 0
        for row in flat.collect():
            theirs = (row.customer_id or "").strip(" ") in keys or normalised(row.email) in keys
            hits += theirs
            want[tuple(None if theirs and c in ("customer_id", "full_name", "email") else row[c] for c in flat.columns)] += 1
        assert hits and Counter(map(tuple, lake.table_scan(spark, new, name).select(*flat.columns).collect())) == want


def test_no_table_names_them(spark, erased):
    _, new, keys, _ = erased
    tables = sorted(path.name.removesuffix(".parquet") for path in Path(new).iterdir())
    assert {"bronze_customers_a", "quarantine_bronze_transactions_xml", "dim_customers", "fact_sales"} <= set(tables)
    for table in tables:
        for text in lake.table_scan(spark, new, table).toJSON().collect():
            words = set(re.split(r"[\s<>,;|\"'=:(){}\[\]\\]+", text))
            assert not (words | {normalised(w) for w in words}) & keys, table


def test_erasing_again_changes_nothing(spark, erased, tmp_path):
    _, new, _, ids = erased
    again = str(tmp_path / "again")
    erasure.erase_customers(spark, new, ids, again)
    for table in ("bronze_customers_a", "bronze_orders_a", "bronze_transactions_xml", "bronze_transactions_json", "silver_transactions", "fact_sales"):
        before, after = (Counter(map(tuple, lake.table_scan(spark, x, table).collect())) for x in (new, again))
        assert before == after, table

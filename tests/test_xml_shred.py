"""The Spark XML shredder against a plain ElementTree walk, row for row."""

from __future__ import annotations

import os

import pytest

from compare import normalized
from ledgerflow.operators import xml as OX
from ledgerflow.plans import feeds
from xml_walk import parse, shred

COLUMNS = ["file_name", "doc_no", "record_pos", "trans_id", "order_id", "order_date",
           "customer_id", "full_name", "email", "sku", "description", "quantity",
           "unit_price", "currency", "payment_method", "amount", "ingested_at"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flatten_matches_tree_walk(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = feeds.read_documents(spark, path)
    got = OX.flatten_documents(docs).select(*COLUMNS)
    want = []
    for r in docs.collect():
        for row in shred(r.file_name, r.doc_no, r.ingested_at, r.src):
            want.append(tuple(row[c] for c in COLUMNS))
    assert normalized([tuple(r) for r in got.collect()]) == normalized(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validity_matches_tree_walk(spark, data_root, folder):
    docs = feeds.read_documents(spark, os.path.join(data_root, folder))
    good, broken = OX.split_valid(docs)
    want_broken = sum(1 for r in docs.select("src").collect() if parse(r.src) is None)
    assert broken.count() == want_broken
    assert good.count() + broken.count() == docs.count()


@pytest.mark.parametrize("fields", [("order_id",), ("customer_id", "email"), ("amount", "trans_id")])
def test_chosen_fields_equal_those_of_all(spark, data_root, fields):
    docs = feeds.read_documents(spark, os.path.join(data_root, "odd"))
    some = OX.flatten_documents(docs, fields=fields)
    assert set(some.columns) == {"file_name", "doc_no", "record_pos", "ingested_at", *fields}
    assert "SKU" not in some._jdf.queryExecution().executedPlan().toString()
    every = OX.flatten_documents(docs).select(*some.columns)
    assert normalized([tuple(r) for r in some.collect()]) == normalized([tuple(r) for r in every.collect()])

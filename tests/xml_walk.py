"""A slow, obvious shredder for XML transaction documents.

It walks each document with the standard library's ElementTree, so the
Spark shredder can be checked row for row on small inputs.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def parse(src: str):
    try:
        return ET.fromstring(src)
    except ET.ParseError:
        return None


def first(node, path):
    cur = node
    for step in path:
        if cur is None:
            return None
        cur = cur.find(step)
    return cur


def text(node, path):
    el = first(node, path)
    if el is None:
        return None
    return (el.text or "").strip()


def number(t):
    if t is None:
        return None
    t = t.strip(" ")
    if not NUMBER.match(t):
        return None
    return float(t)


def quantity(t):
    if t is None or not NUMBER.match(t.strip(" ")):
        return None
    try:
        return int(abs(Decimal(t.strip(" ")).quantize(Decimal(1), rounding=ROUND_HALF_UP)))
    except InvalidOperation:
        return None


def records(root):
    if root.tag == "Transaction":
        return [(0, root)]
    if root.tag == "SalesData":
        recs = [c for c in root if c.tag in ("Transaction", "Entry")]
        return list(enumerate(recs))
    return []


def shred(file_name, doc_no, ingested_at, src, all_items=False):
    root = parse(src)
    if root is None:
        return []
    out = []
    for pos, rec in records(root):
        def fb(path, root_first=False):
            a, b = text(rec, path), text(root, path)
            if root_first:
                return b if b is not None else a
            return a if a is not None else b
        name = ("Order", "Customer", "Name")
        fn = fb(name + ("FirstName",))
        ln = None
        for node, tag in ((rec, "LastLastName"), (rec, "LastName"),
                          (root, "LastLastName"), (root, "LastName")):
            ln = text(node, name + (tag,))
            if ln is not None:
                break
        full = None if fn is None or ln is None else f"{fn} {ln}"
        common = dict(
            file_name=file_name, doc_no=doc_no, record_pos=pos,
            trans_id=fb(("TransactionID",)),
            order_id=fb(("Order", "OrderID"), True), order_date=fb(("Order", "OrderDate"), True),
            customer_id=fb(("Order", "Customer", "CustomerID")), full_name=full,
            email=fb(("Order", "Customer", "Email")),
            payment_method=fb(("Payment", "Method")), amount=number(fb(("Payment", "Amount"))),
            ingested_at=ingested_at)
        if not all_items:
            def item_field(f):
                return fb(("Items", "Item", f))
            up_r, up_o = first(rec, ("Items", "Item", "UnitPrice")), first(root, ("Items", "Item", "UnitPrice"))
            price = None
            for up in (up_r, up_o):
                if up is not None and (up.text or "").strip() != "":
                    price = (up.text or "").strip()
                    break
            cur = None
            for up in (up_r, up_o):
                if up is not None and up.get("currency") is not None:
                    cur = up.get("currency")
                    break
            p = number(price)
            out.append(dict(common, sku=item_field("SKU"), description=item_field("Description"),
                            quantity=quantity(item_field("Quantity")),
                            unit_price=None if p is None else abs(p), currency=cur))
    return out

"""Orders against their payments, compared with a plain walk over the same rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerflow.plans import reports, silver


def plain(txn, payments):
    """order_id -> (txn_amount, paid_amount, status)."""
    sold, paid, out = defaultdict(list), defaultdict(list), {}
    for rows, into in ((txn, sold), (payments, paid)):
        for r in rows:
            if r.order_id not in (None, "UNKNOWN_Order"):
                into[r.order_id].append((r.amount, r.currency))

    def total(rows):
        if rows:
            return sum((Decimal(str(a)) for a, _ in rows if a is not None), Decimal(0)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    for order in {*sold, *paid}:
        currencies = {c for _, c in sold[order]} - {None}
        counted = [row for row in paid[order] if not currencies or row[1] is None or row[1] in currencies]
        a, b = total(sold[order]), total(counted)
        out[order] = a, b, ("no_transaction" if a is None else "unpaid" if b is None else
                            "match" if a == b else "over" if b > a else "under")
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payment_reconciliation(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    txn = silver.transactions_all_sources_table(spark, root).select("order_id", "amount", "currency")
    payments = silver.silver_payments_table(spark, root)
    got = {r.order_id: tuple(r)[1:] for r in reports.payment_reconciliation_table(spark, root).collect()}
    assert got == plain(txn.collect(), payments.collect())


def test_orders_without_currency_or_amount(spark):
    # Made-up orders: A has no currency, B a payment in another one, C no amounts, D no transaction.
    columns = "order_id string, amount double, currency string"
    txn = spark.createDataFrame([("A", 5.0, None), ("B", 5.0, "EUR"), ("C", None, "EUR"), ("UNKNOWN_Order", 1.0, None)], columns)
    payments = spark.createDataFrame([("A", 5.0, "EUR"), ("B", 5.0, "USD"), ("C", None, None), ("D", 1.0, "USD"), (None, 1.0, None)], columns)
    got = {r.order_id: (float(r.txn_amount) if r.txn_amount is not None else None,
                        float(r.paid_amount) if r.paid_amount is not None else None, r.status)
           for r in reports.build_payment_reconciliation(txn, payments).collect()}
    assert got == {"A": (5, 5, "match"), "B": (5, None, "unpaid"), "C": (0, 0, "match"), "D": (None, 1, "no_transaction")}

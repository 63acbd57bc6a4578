"""Alerts for unpaid orders are raised once, closed by late payments and withdrawn if a late file disproves them."""

from __future__ import annotations

import datetime as dt
import json

from ledgerflow.streaming import unpaid


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, 2) + dt.timedelta(days=n)


# Made-up files: name -> (load time, text). Each list arrives together.
HEAD = "payment_id,order_id,payment_method,amount,currency,status"


def sale(order: str) -> str:
    return json.dumps({"TransactionID": "T", "Order": {"OrderID": order}}) + "\n"


def xml_sale(order: str) -> str:
    return f"<Transaction><Order><OrderID>{order}</OrderID></Order></Transaction>\x1e"


ARRIVALS = [
    [("ClientB_Transactions_0.json", day(0), sale("paid") + sale(" late ") + sale("never") + sale("disproved") + sale(" ") + "{cut\n"),
     ("Payments_0.csv", day(0), f"{HEAD}\nP1,paid ,Card,1,EUR,Settled\n,never,Card,1,EUR,Settled\n")],
    [("ClientA_Transactions_1.xml", day(3), xml_sale("never") + xml_sale("young") + "<Transaction><Order>\x1e")],
    [("Payments_2.csv", day(7), f"{HEAD}\n")],  # exactly at the deadline, and without a payment
    [("Payments_3.csv", day(8), f"{HEAD}\n")],  # a file without rows lets time pass
    [("ClientB_Payments_4.csv", day(9), f"{HEAD},note\nP2,late,Card,1,EUR,Failed,\"two\nlines\"\n"),
     ("ClientB_Transactions_4.json", day(9), sale("never"))],
    [("Payments_5.csv", day(6), f"{HEAD}\nP3,disproved,Card,x,EUR,Open\n")],  # delivered late
    [("Payments_6.csv", day(10) + dt.timedelta(microseconds=1), f"{HEAD}\n")],
]
# What each arrival writes: order, day of its first sale, day of its late payment, withdrawn.
RAISED = [set(), set(), set(), {("late", 0, None, False), ("never", 0, None, False), ("disproved", 0, None, False)},
          {("late", 0, 9, False)}, {("disproved", 0, 6, True)}, {("young", 3, None, False)}]


def test_nothing_arrived(spark, tmp_path):
    assert unpaid.unpaid_orders(spark, str(tmp_path / "none")).collect() == []

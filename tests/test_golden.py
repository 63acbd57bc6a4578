"""A tiny staged file set run from Bronze to Gold, with results worked out by hand.

Every file below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import bronze, refresh
from ledgerflow.sources import lake

FILES = {
    "Customer.csv": "customer_id,first_name,last_name,email,loyalty_tier,signup_source,is_active\n"
                    "A1,Ana,Ruiz,Ana@Example.com,VIP,Web,true\n"
                    "A1,Ana,Ruiz,Ana@Example.com,VIP,Web,true\n"
                    "A2,Bo,,bo-at-example,Regular,Mobile,true\n"
                    "A3,Cy,Lee,cy@example.com,Premier,Web,TRUE\n"
                    ",No,Key,no@example.com,Regular,Web,true\n"
                    "--- END OF FILE ---\n",
    "Customer.CSV": "customer_id,customer_name,email,segment,is_active\n"
                    "C1,Di Fox,di@example.com,Premier,true\n"
                    "C2,Ed Kim,ed@example.com,Regular,false\n",
    "Orders.csv": "order_id,customer_id,order_date,order_status,channel\n"
                  "O1,A1,2024-01-05,Complete,Web\n"
                  "O2,A2,,Pending,Mobile\n"
                  "--- END OF FILE ---,,,,\n",
    "Order.csv": "order_id,customer_id,order_date,order_status\n"
                 "O3,C1,2024-01-07,Complete\n"
                 ",C1,2024-01-08,Pending\n",
    "Product.csv": "sku,product_name,category,unit_price,currency,is_active\n"
                   "P1,Anvil,Tools,-10.00,USD,TRUE\n"
                   "P2,Bolt,Tools,n/a,USD,true\n",
    "Products.csv": "sku,product_name,category,unit_price,currency,is_active\n"
                    "P3,Cog,Parts,5.00,USD,false\n",
    "Payments.csv": "payment_id,order_id,payment_method,amount,currency,status\n"
                    "Y1,O3,Card,30.00,USD,Settled\n"
                    "Y2,O3,Cash,5.00,USD,Settled\n"
                    ",O1,Card,20.00,USD,Settled\n",
    "single.xml": """<Transaction>
  <TransactionID>T1</TransactionID>
  <Order>
    <OrderID>O1</OrderID><OrderDate>2024-01-05</OrderDate>
    <Customer>
      <CustomerID>A1</CustomerID>
      <Name><FirstName>Ana</FirstName><LastName>Ruiz</LastName></Name>
      <Email>Ana..R@@Example.com</Email>
    </Customer>
  </Order>
  <Items>
    <Item><SKU>P1</SKU><Description>Anvil</Description><Quantity>-2</Quantity><UnitPrice currency="USD">10.00</UnitPrice></Item>
    <Item><SKU>P2</SKU></Item>
  </Items>
  <Payment><Method>Card</Method><Amount>20.00</Amount></Payment>
</Transaction>""",
    "broken.txt": "EXPORT START\n<Transaction><TransactionID>T6</TransactionID><Order></Transaction>\n"
                  "<Transaction><TransactionID>T7</TransactionID></Transaction>\n"
                  "--- END OF FILE ---",
}


def _txn(tid, order, date, cust, first, last_tag, last, sku, amount):
    parts = ["<Transaction>"]
    if tid is not None:
        parts.append(f"<TransactionID>{tid}</TransactionID>")
    if order is not None:
        order_xml = f"<OrderID>{order}</OrderID>"
        if date is not None:
            order_xml += f"<OrderDate>{date}</OrderDate>"
        if cust is not None:
            order_xml += (f"<Customer><CustomerID>{cust}</CustomerID><Name><FirstName>{first}"
                          f"</FirstName><{last_tag}>{last}</{last_tag}></Name></Customer>")
        parts.append(f"<Order>{order_xml}</Order>")
    if sku is not None:
        parts.append(f"<Items><Item><SKU>{sku}</SKU><Quantity>1</Quantity>"
                     f'<UnitPrice currency="USD">1.00</UnitPrice></Item></Items>')
    if amount is not None:
        parts.append(f"<Payment><Amount>{amount}</Amount></Payment>")
    parts.append("</Transaction>")
    return "".join(parts)


FILES["batch.xml"] = "<SalesData>\n" + "\n".join([
    _txn("T2", "O2", "2024-02-30", "A2", "Bo", "LastLastName", "Diaz", "P2", "-4.00"),
    _txn("T2", "O2", "2024-02-30", "A2", "Bo", "LastLastName", "Diaz", "P2", "-4.00"),
    _txn("", "O3", "2024-01-07", "C1", "Di", "LastName", "Fox", "P3", "35.00"),
    _txn("T4", "O1", "2024-01-05", "A1", "Ana", "LastName", "Ruiz", "P2", "7.00"),
    _txn(None, "O9", None, None, None, None, None, None, "9.00"),
    _txn("T5", None, None, None, None, None, None, None, None),
]) + "\n</SalesData>"

PATTERNS = {
    "bronze_customers_a": "Customer.csv", "bronze_customers_c": "Customer.CSV",
    "bronze_orders_a": "Orders.csv", "bronze_orders_c": "Order.csv",
    "bronze_products": "{Product.csv,Products.csv}", "bronze_payments": "Payments.csv",
    "bronze_transactions_xml": "{*.xml,*.txt}", "bronze_transactions_json": "*.json",
}


@pytest.fixture(scope="module")
def lake_dir(spark):
    stage = tempfile.mkdtemp(prefix="golden-stage-")
    for name, text in FILES.items():
        with open(os.path.join(stage, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    out = tempfile.mkdtemp(prefix="golden-lake-")
    ts = F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz")
    counts = refresh.refresh(spark, stage, out, patterns=PATTERNS, batch_ts=ts)
    return out, {r.table_name: r.row_count for r in counts.collect()}


def test_counts(lake_dir):
    _, counts = lake_dir
    assert counts["quarantine"] == 2
    assert counts["silver_customers"] == 3
    assert counts["silver_orders"] == 3
    assert counts["silver_products"] == 2
    assert counts["silver_payments"] == 2
    assert counts["silver_xml_flatten"] == 7
    assert counts["silver_transactions"] == 5
    assert counts["fact_sales"] == 4
    assert counts["dim_customers"] == 3 and counts["dim_products"] == 2


def test_amount_totals(spark, lake_dir):
    out, _ = lake_dir
    silver_total = lake.table_scan(spark, out, "silver_transactions").agg(F.sum("amount")).first()[0]
    fact_total = lake.table_scan(spark, out, "fact_sales").agg(F.sum("amount")).first()[0]
    assert round(silver_total, 2) == 58.0 and round(fact_total, 2) == 51.0


def test_fact_rows(spark, lake_dir):
    out, _ = lake_dir
    fact = {r.order_id: r for r in lake.table_scan(spark, out, "fact_sales").collect()}
    t1, t2, t5, tmp = fact["O1"], fact["O2"], fact["UNKNOWN_Order"], fact["O3"]
    assert (t1.transaction_id, t1.email, t1.loyalty_tier, t1.channel, t1.product_name,
            t1.payment_method, t1.amount_quality_status) == (
        "T1", "ana.r@example.com", "VIP", "Web", "Anvil", None, "OK")
    assert (t2.customer_name, t2.order_date, t2.email, t2.loyalty_tier, t2.channel,
            t2.product_name, t2.amount_quality_status) == (
        "Bo Diaz", dt.date(1900, 1, 1), "ivalid_email", "Regular", "Mobile", "Bolt",
        "WARNING: Zero or Negative Value")
    assert (t5.transaction_id, t5.customer_name, t5.amount, t5.amount_quality_status) == (
        "T5", "UNKNOWN_NAME", None, "ERROR: Missing Revenue")
    assert tmp.transaction_id.startswith("TEMP-O3-")
    assert (tmp.customer_name, tmp.loyalty_tier, tmp.channel, tmp.product_name,
            tmp.payment_method) == ("Di Fox", "Premier", None, None, "Card")


def test_salvage_of_broken_file(spark, lake_dir):
    out, _ = lake_dir
    rejects = bronze.read_quarantine(spark, out).filter(F.col("source") == "bronze_transactions_xml")
    from ledgerflow.operators import xml as OX
    report = OX.recovery_report(rejects.select("file_name", F.col("position").alias("doc_no"),
                                               F.col("record").alias("src"))).collect()
    assert [r.recovered for r in report] == [1]

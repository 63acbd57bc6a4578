"""Item revenue of transactions, set against the amount that was paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import clean
from ledgerflow.plans import silver

RECORD = ("file_name", "doc_no", "record_pos")


def build_item_revenue(items: DataFrame) -> DataFrame:
    """Revenue per record, SKU and currency of the latest copy of each transaction.

    ``items`` has one row per item, or one without item fields for a record that has none. Copies of a
    record at one place count once. ``difference`` is the amount paid minus the revenue of all the
    record's items, in any currency. Money is rounded once, after summing.
    """
    once = items.filter("trans_id is not null").dropDuplicates([*RECORD, "item_pos"])
    # The same temporary id as in Silver transactions, where the copies of a record are numbered from 1.
    own_id = clean.synthetic_id("trans_id", "order_id", clean.record_token(*RECORD, F.lit(1)))
    latest = Window.partitionBy("transaction_id").orderBy(*[F.col(c).desc() for c in ("ingested_at", *RECORD)])
    # All items of a record share its rank.
    kept = once.withColumn("transaction_id", own_id).withColumn("rank", F.rank().over(latest)).filter("rank = 1")
    revenue = (F.col("quantity") * F.col("unit_price")).try_cast("decimal(28,6)")
    grouped = kept.groupBy(*RECORD, "transaction_id", clean.blank_to_default("sku", clean.UNKNOWN_SKU).alias("sku"),
                           "currency").agg(
        F.count("item_pos").alias("items"), F.sum(revenue).alias("revenue"), F.first("amount").alias("amount"))
    total = F.sum("revenue").over(Window.partitionBy(*RECORD))
    amount = F.col("amount").try_cast("decimal(28,6)")

    def cents(money):
        return F.round(money, 2).try_cast("decimal(18,2)")

    return grouped.select(*RECORD, "transaction_id", "sku", "currency", "items", cents(F.col("revenue")).alias("item_revenue"),
                          cents(amount).alias("amount"), cents(amount - total).alias("difference"))


def item_revenue_table(spark: SparkSession, root: str) -> DataFrame:
    return build_item_revenue(silver.silver_xml_flatten_all_items_table(spark, root))


# The same in plain SQL (DuckDB) over a table ``items``, without the ids made up for blank ones.
ITEM_REVENUE_SQL = """
WITH once AS (SELECT DISTINCT * FROM items WHERE trans_id IS NOT NULL),
records AS (
    SELECT DISTINCT file_name, doc_no, record_pos, ingested_at,
           coalesce(nullif(trim(trans_id), ''), concat_ws('|', file_name, doc_no, record_pos)) AS id FROM once),
kept AS (
    SELECT file_name, doc_no, record_pos FROM records QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY ingested_at DESC, file_name DESC, doc_no DESC, record_pos DESC) = 1),
priced AS (
    SELECT *, CAST(quantity * unit_price AS DECIMAL(28, 6)) AS revenue,
           sum(revenue) OVER (PARTITION BY file_name, doc_no, record_pos) AS total
    FROM once SEMI JOIN kept USING (file_name, doc_no, record_pos))
SELECT file_name, doc_no, record_pos, coalesce(nullif(trim(sku), ''), 'UNKNOWN_SKU') AS sku, currency,
       count(item_pos) AS items, round(sum(revenue), 2) AS item_revenue,
       round(CAST(any_value(amount) AS DECIMAL(28, 6)), 2) AS amount,
       round(CAST(any_value(amount) AS DECIMAL(28, 6)) - any_value(total), 2) AS difference
FROM priced GROUP BY ALL
"""

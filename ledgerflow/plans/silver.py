"""Silver layer: cleaned, flagged and deduplicated tables built from Bronze.

Each ``build_*`` function takes Bronze DataFrames and returns a plan; each
``*_table`` function reads the raw tables under a lake root and builds the
same plan, for jobs and reports that start from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import clean
from ledgerflow.operators import dedup, relational
from ledgerflow.operators import json as OJ
from ledgerflow.operators import xml as OX
from ledgerflow.plans import feeds

TRANSACTION_COLUMNS = ("transaction_id", "order_id", "order_date", "customer_id", "full_name",
                       "email", "sku", "description", "quantity", "unit_price", "currency",
                       "payment_method", "amount", "ingested_at", "amount_quality_status",
                       "row_num")
# Raw columns that, with the cleaned id, identify one transaction copy.
TRANSACTION_KEY = ("customer_id", "email", "full_name", "sku", "description", "quantity",
                   "unit_price", "currency", "payment_method", "amount")


# ---------------------------------------------------------------- customers

def conform_customers_a(cust_a: DataFrame) -> DataFrame:
    """Client A customers in the common shape: full_name is first, a space, last."""
    return relational.project_conform(cust_a, {
        "customer_id": "customer_id",
        "full_name": clean.name_concat("first_name", "last_name"),
        "email": "email", "loyalty_tier": "loyalty_tier", "signup_source": "signup_source",
        "is_active": "is_active", "file_name": "file_name", "ingested_at": "ingested_at"})


def conform_customers_c(cust_c: DataFrame) -> DataFrame:
    """Client C customers in the common shape: segment is the tier, no signup source."""
    return relational.project_conform(cust_c, {
        "customer_id": "customer_id", "full_name": "customer_name", "email": "email",
        "loyalty_tier": "segment", "signup_source": None, "is_active": "is_active",
        "file_name": "file_name", "ingested_at": "ingested_at"})


def customers_union(cust_a: DataFrame, cust_c: DataFrame) -> DataFrame:
    """Both customer feeds in one shape (UNION ALL)."""
    return relational.union_feeds([conform_customers_a(cust_a), conform_customers_c(cust_c)])


def clean_customers(latest: DataFrame) -> DataFrame:
    """Active keyed customers with cleaned name and email, from the latest rows per key."""
    kept = relational.filter_active(
        relational.filter_required_key(latest, ["customer_id"]), "is_active")
    return kept.select(
        "customer_id",
        clean.blank_to_default("full_name", "Unknown").alias("full_name"),
        clean.email_validate("email").alias("clean_email"),
        "loyalty_tier", "signup_source", "is_active", "ingested_at",
        F.col("row_num").cast("bigint").alias("row_num"))


def build_silver_customers(cust_a: DataFrame, cust_c: DataFrame) -> DataFrame:
    """Latest row per raw (customer_id, email, full_name), then active keyed customers.

    The active filter runs after the dedup on purpose: a newer inactive row
    hides an older active one.
    """
    u = customers_union(cust_a, cust_c).drop("file_name")
    latest = dedup.dedup_latest(u, ["customer_id", "email", "full_name"], "ingested_at",
                                tiebreak=["loyalty_tier", "signup_source", "is_active"])
    return clean_customers(latest)


def silver_customers_table(spark: SparkSession, root: str) -> DataFrame:
    return build_silver_customers(feeds.read_bronze(spark, root, "bronze_customers_a"),
                                  feeds.read_bronze(spark, root, "bronze_customers_c"))


# ------------------------------------------------------------------- orders

ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "order_status", "channel",
                 "file_name", "ingested_at")


def conform_orders(orders: DataFrame) -> DataFrame:
    """An order feed in the common shape; a feed without channel gets NULL."""
    return relational.project_conform(orders, {
        c: (c if c in orders.columns else None) for c in ORDER_COLUMNS})


def clean_orders(orders: DataFrame, lenient_dates: bool = True) -> DataFrame:
    """Drop keyless and control rows and give every order a date.

    Dates are read as yyyy-MM-dd after trimming; anything else is 1900-01-01.
    ``lenient_dates=False`` only replaces NULL and fails on malformed text.
    """
    kept = relational.filter_control_rows(orders, "order_id")
    date = (clean.date_try_default("order_date") if lenient_dates
            else clean.date_null_default("order_date"))
    extra = [c for c in orders.columns if c not in ORDER_COLUMNS]
    return kept.select("order_id", "customer_id", date.alias("order_date"), "order_status",
                       "channel", "ingested_at", *extra)


def build_silver_orders(orders_a: DataFrame, orders_c: DataFrame,
                        lenient_dates: bool = True) -> DataFrame:
    """Both order feeds (UNION ALL), cleaned, without deduplication."""
    u = relational.union_feeds([conform_orders(orders_a), conform_orders(orders_c)])
    return clean_orders(u, lenient_dates)


def silver_orders_table(spark: SparkSession, root: str) -> DataFrame:
    return build_silver_orders(feeds.read_bronze(spark, root, "bronze_orders_a"),
                               feeds.read_bronze(spark, root, "bronze_orders_c"))


# ----------------------------------------------------------------- products

def build_silver_products(products: DataFrame) -> DataFrame:
    """Active catalogue rows with a SKU, unit price made positive; no dedup."""
    kept = relational.filter_active(relational.filter_required_key(products, ["sku"]),
                                    "is_active", ignore_case=True)
    return kept.select("sku", "product_name", "category",
                       F.abs("unit_price").alias("unit_price"), "currency", "is_active",
                       "file_name", "ingested_at")


def silver_products_table(spark: SparkSession, root: str) -> DataFrame:
    return build_silver_products(feeds.read_bronze(spark, root, "bronze_products"))


# ----------------------------------------------------------------- payments

def build_silver_payments(payments: DataFrame) -> DataFrame:
    """Payments with a payment id; signed amount kept, lineage dropped; no dedup."""
    return relational.filter_required_key(payments, ["payment_id"]).select(
        "payment_id", "order_id", "payment_method", "amount", "currency", "status")


def silver_payments_table(spark: SparkSession, root: str) -> DataFrame:
    return build_silver_payments(feeds.read_bronze(spark, root, "bronze_payments"))


# ------------------------------------------------------------- transactions

def silver_xml_flatten_table(spark: SparkSession, root: str) -> DataFrame:
    return OX.flatten_documents(feeds.read_documents(spark, root))


def silver_xml_flatten_all_items_table(spark: SparkSession, root: str) -> DataFrame:
    return OX.flatten_documents(feeds.read_documents(spark, root), all_items=True)


def silver_json_flatten_table(spark: SparkSession, root: str) -> DataFrame:
    return OJ.flatten_json_lines(feeds.read_json_lines(spark, root))


def fill_sentinels(flat: DataFrame, transaction_id, extra: tuple[str, ...]) -> DataFrame:
    """Sentinel-filled columns next to the raw key columns (prefixed ``raw_``)."""
    return flat.select(
        transaction_id.alias("transaction_id"),
        clean.blank_to_default("order_id", clean.UNKNOWN_ORDER).alias("order_id"),
        clean.date_try_default("order_date").alias("order_date"),
        clean.blank_to_default("customer_id", clean.UNKNOWN_CUSTOMER).alias("customer_id"),
        clean.blank_to_default("full_name", clean.UNKNOWN_NAME).alias("full_name"),
        clean.blank_to_default("email", clean.INVALID_EMAIL).alias("email"),
        clean.blank_to_default("sku", clean.UNKNOWN_SKU).alias("sku"),
        clean.blank_to_default("description", clean.NO_DESCRIPTION).alias("description"),
        "quantity", "unit_price", "currency", "payment_method", "amount", "ingested_at",
        clean.amount_quality_flag("amount").alias("amount_quality_status"),
        *[F.col(k).alias(f"raw_{k}") for k in RAW_KEY_COLUMNS],
        *extra)


# Key columns that the cleaning overwrites; the dedup uses their raw values.
RAW_KEY_COLUMNS = ("customer_id", "email", "full_name", "sku", "description")
# Dedup key of a prepared transaction row: the cleaned id plus the raw key values.
TRANSACTION_DEDUP_KEY = ["transaction_id"] + [
    f"raw_{k}" if k in RAW_KEY_COLUMNS else k for k in TRANSACTION_KEY]
TRANSACTION_TIEBREAK = ["order_id", "order_date"]
_LINEAGE = ("file_name", "doc_no", "record_pos")


def keyed_transactions(flat: DataFrame, keep_missing_ids: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned rows with the columns that identify a transaction, all its copies still there.

    ``_temp`` marks records without an id. They get one from their file and position, so only copies of
    one record share it.
    """
    src = flat if keep_missing_ids else flat.filter(F.col("trans_id").isNotNull())
    is_temp = clean.blank_to_null("trans_id").isNull()
    base_id = F.when(is_temp, F.concat(F.lit("TEMP-"), F.coalesce("order_id", F.lit("UNK")),
                                       F.lit("-"), clean.record_token(*_LINEAGE)))
    base_id = base_id.otherwise(clean.blank_to_null("trans_id"))
    return fill_sentinels(src.withColumn("_temp", is_temp).withColumn("raw_order_id", F.col("order_id")),
                          base_id, extra + ("_temp", "raw_order_id") + _LINEAGE)


def prepare_transactions(flat: DataFrame, keep_missing_ids: bool = False,
                         extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned rows, latest copy per transaction key, raw key columns kept.

    Records without a TransactionID element are dropped unless
    ``keep_missing_ids``. A blank or missing id becomes
    ``TEMP-<raw order id or UNK>-<token>``, the token hashing the record's
    file, position and copy number, so it is one per record and the same on
    every run. One window does both jobs: over the dedup key, it keeps the
    newest row of a keyed transaction, and numbers the copies of a record
    that has no id (copies share the key, distinct records never do).
    """
    rows = keyed_transactions(flat, keep_missing_ids, extra)
    w = Window.partitionBy(*TRANSACTION_DEDUP_KEY).orderBy(
        F.col("ingested_at").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in TRANSACTION_TIEBREAK])
    ranked = rows.withColumn("_rn", F.row_number().over(w)).filter(
        (F.col("_rn") == 1) | F.col("_temp"))
    temp_id = F.concat(F.lit("TEMP-"), F.coalesce("raw_order_id", F.lit("UNK")), F.lit("-"),
                       clean.record_token(*_LINEAGE, "_rn"))
    final_id = F.when(F.col("_temp"), temp_id).otherwise(F.col("transaction_id"))
    return ranked.withColumn("transaction_id", final_id).drop(
        "_rn", "_temp", "raw_order_id", *_LINEAGE)


def dedup_transactions(rows: DataFrame) -> DataFrame:
    """Latest ingested row per transaction key (ties: smallest order id, then date)."""
    return dedup.dedup_latest(rows, TRANSACTION_DEDUP_KEY, "ingested_at",
                              tiebreak=TRANSACTION_TIEBREAK).drop("row_num")


def finish_transactions(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Output shape of Silver transactions: email repaired after the dedup, row_num 1."""
    return rows.select(
        *TRANSACTION_COLUMNS[:5],
        clean.email_repair("email").alias("email"),
        *TRANSACTION_COLUMNS[6:-1], F.lit(1).cast("bigint").alias("row_num"), *extra)


def build_silver_transactions(flat: DataFrame, keep_missing_ids: bool = False,
                              extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean shredded transactions: sentinels, amount flag, latest copy per key, email repair."""
    return finish_transactions(prepare_transactions(flat, keep_missing_ids, extra), extra)


def silver_transactions_table(spark: SparkSession, root: str) -> DataFrame:
    return build_silver_transactions(silver_xml_flatten_table(spark, root))


def silver_transactions_keep_missing_table(spark: SparkSession, root: str) -> DataFrame:
    return build_silver_transactions(silver_xml_flatten_table(spark, root),
                                     keep_missing_ids=True)


def build_transactions_all_sources(xml_flat: DataFrame, json_flat: DataFrame) -> DataFrame:
    """Transactions of both feeds cleaned together, labelled 'XML' or 'JSON'."""
    u = (xml_flat.withColumn("source", F.lit("XML"))
         .unionByName(json_flat.withColumn("source", F.lit("JSON"))))
    return build_silver_transactions(u, extra=("source",))


def transactions_all_sources_table(spark: SparkSession, root: str) -> DataFrame:
    return build_transactions_all_sources(silver_xml_flatten_table(spark, root),
                                          silver_json_flatten_table(spark, root))


# --------------------------------------------------------- SQL statements
# The same tables stated in plain SQL over the raw feeds (DuckDB dialect),
# used by the tests as an independent statement of each result.

DECIMAL_SQL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"

CUSTOMERS_UNION_SQL = """
    SELECT customer_id, first_name || ' ' || last_name AS full_name, email, loyalty_tier,
           signup_source, is_active, file_name, ingested_at
    FROM cust_a_feed
    UNION ALL
    SELECT customer_id, customer_name, email, segment, CAST(NULL AS VARCHAR), is_active,
           file_name, ingested_at
    FROM cust_c_feed
"""

SILVER_CUSTOMERS_SQL = f"""
WITH u AS ({CUSTOMERS_UNION_SQL}),
r AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, email, full_name
        ORDER BY ingested_at DESC, loyalty_tier ASC NULLS LAST, signup_source ASC NULLS LAST,
                 is_active ASC NULLS LAST) AS rn
    FROM u)
SELECT customer_id, coalesce(nullif(trim(full_name), ''), 'Unknown') AS full_name,
       CASE WHEN email LIKE '%@%.%' THEN lower(trim(email)) END AS clean_email,
       loyalty_tier, signup_source, is_active, ingested_at, CAST(rn AS BIGINT) AS row_num
FROM r
WHERE rn = 1 AND customer_id IS NOT NULL AND is_active = 'true'
"""

ISO_DATE_OR_SENTINEL_SQL = r"""coalesce(
    CASE WHEN regexp_matches(trim({c}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN CAST(try_strptime(trim({c}), '%Y-%m-%d') AS DATE) END,
    DATE '1900-01-01')"""

SILVER_ORDERS_SQL = f"""
WITH u AS (
    SELECT order_id, customer_id, order_date, order_status, channel, ingested_at FROM order_a_feed
    UNION ALL
    SELECT order_id, customer_id, order_date, order_status, CAST(NULL AS VARCHAR), ingested_at
    FROM order_c_feed)
SELECT order_id, customer_id, {ISO_DATE_OR_SENTINEL_SQL.format(c="order_date")} AS order_date,
       order_status, channel, ingested_at
FROM u
WHERE order_id IS NOT NULL AND order_id NOT LIKE '---%' AND order_id NOT LIKE '%END OF FILE%'
"""


def decimal_sql(c: str) -> str:
    """SQL text reading column ``c`` as a signed decimal number, else NULL."""
    return (f"CASE WHEN regexp_matches(trim({c}), {DECIMAL_SQL}) "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) END")


SILVER_PRODUCTS_SQL = f"""
SELECT sku, product_name, category, abs({decimal_sql("unit_price")}) AS unit_price, currency,
       is_active, file_name, ingested_at
FROM product_feed
WHERE sku IS NOT NULL AND lower(is_active) = 'true'
"""

SILVER_PAYMENTS_SQL = f"""
SELECT payment_id, order_id, payment_method, {decimal_sql("amount")} AS amount, currency, status
FROM payment_feed
WHERE payment_id IS NOT NULL
"""


def _json_text(path: str) -> str:
    return (f"regexp_replace(json_extract_string(doc, '{path}'), '^\\s+|\\s+$', '', 'g')")


def _json_quantity(path: str) -> str:
    t = _json_text(path)
    return (f"CASE WHEN regexp_matches(trim({t}), {DECIMAL_SQL}) THEN "
            f"CAST(abs(round(TRY_CAST(trim({t}) AS DECIMAL(38,6)), 0)) AS BIGINT) END")


SILVER_JSON_FLATTEN_SQL = f"""
SELECT file_name, CAST(line_no AS INTEGER) AS doc_no, CAST(0 AS INTEGER) AS record_pos,
       {_json_text('$.TransactionID')} AS trans_id,
       {_json_text('$.Order.OrderID')} AS order_id,
       {_json_text('$.Order.OrderDate')} AS order_date,
       {_json_text('$.Order.Customer.CustomerID')} AS customer_id,
       {_json_text('$.Order.Customer.Name.FirstName')} || ' ' ||
         coalesce({_json_text('$.Order.Customer.Name.LastLastName')},
                  {_json_text('$.Order.Customer.Name.LastName')}) AS full_name,
       {_json_text('$.Order.Customer.Email')} AS email,
       {_json_text('$.Items.Item[0].SKU')} AS sku,
       {_json_text('$.Items.Item[0].Description')} AS description,
       {_json_quantity('$.Items.Item[0].Quantity')} AS quantity,
       abs({decimal_sql(_json_text('$.Items.Item[0].UnitPrice.value'))}) AS unit_price,
       {_json_text('$.Items.Item[0].UnitPrice.currency')} AS currency,
       {_json_text('$.Payment.Method')} AS payment_method,
       {decimal_sql(_json_text('$.Payment.Amount'))} AS amount,
       ingested_at
FROM txn_json
WHERE json_valid(doc) AND ltrim(doc) LIKE '{{%'
"""

"""Erase people from all layers on request, while their sales stay in every report.

Who a person is follows from the customer identities: all their ids, and all emails seen with these. Transactions lose
the customer's id, names and email in the stored documents themselves, so that no later rebuild brings them back.
The result is a new lake beside the old one, which can go as soon as readers have moved: an erasure that fails leaves
the old tables as they were, and can simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import erase
from ledgerflow.operators import json as OJ
from ledgerflow.operators import xml as OX
from ledgerflow.plans import bronze, customers, identity, silver
from ledgerflow.plans.recall import store_feeds
from ledgerflow.plans.refresh import rebuild
from ledgerflow.session import scratch_path
from ledgerflow.sources import lake

CUSTOMER_FEEDS = ("bronze_customers_a", "bronze_customers_c")
ORDER_FEEDS = ("bronze_orders_a", "bronze_orders_c")


def shredded_customers(docs: DataFrame) -> DataFrame:
    """Customer id and email of every record, with its position and the digest of its document's text."""
    flat = OX.flatten_documents(docs.withColumn("digest", F.sha2("src", 256)), extra=("digest",), fields=("customer_id", "email"))
    return lake.materialize(flat.select("digest", "record_pos", "customer_id", "email"), "record_customers")


def stored_identities(spark: SparkSession, lake_dir: str, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The identity of each customer id and the master record of each identity, from Bronze tables."""
    a, c = (customers.keyed_customers(lake.table_scan(spark, lake_dir, name)) for name in CUSTOMER_FEEDS)
    identities = lake.materialize(identity.build_identities(spark, a, c, records), "identities")
    return identities, customers.build_customer_master(silver.customers_union(a, c), identities)


def personal_keys(spark: SparkSession, lake_dir: str, records: DataFrame, ids: DataFrame) -> DataFrame:
    """One column ``key``: the given ``customer_id`` values and the normalised emails that rows carry with them."""
    a, c = (lake.table_scan(spark, lake_dir, name) for name in CUSTOMER_FEEDS)
    emails = identity.id_email_pairs(a, c, records).join(ids, "customer_id", "left_semi").select("email").where("email is not null")
    return lake.materialize(ids.select("customer_id").union(emails).toDF("key").distinct(), "personal_keys")


def keys_of(customer_id: Column, email: Column) -> Column:
    """What a row could be found by: its trimmed id and its normalised email."""
    return F.array_compact(F.array(F.trim(customer_id), identity.normalised_email(email)))


def words_of(text: Column) -> Column:
    """What could be an id or email in a text that can't be parsed: its fields and their words, as they are and normalised."""
    fields = F.transform(F.split(text, r"[<>,;|\"'\t\r\n=]"), lambda field: F.trim(field))
    words = F.array_distinct(F.concat(fields, F.split(text, r"[\s<>,;|\"'=:(){}\[\]]+")))
    return F.array_compact(F.array_distinct(F.concat(words, F.transform(words, identity.normalised_email))))


def split_rows(rows: DataFrame, found_by: Column, keys: DataFrame) -> DataFrame:
    """``rows`` with ``theirs``: whether any value in the array ``found_by`` is among the ``keys``.

    Rows are matched by a digest of these values, so only distinct ones reach the join.
    """
    marked = rows.withColumn("_values", found_by).withColumn("_digest", F.sha2(F.to_json("_values"), 256))
    hits = marked.select("_digest", F.explode("_values").alias("key")).join(keys, "key", "left_semi").select(
        "_digest").distinct().withColumn("_hit", F.lit(True))
    return marked.join(hits, "_digest", "left").select(*rows.columns, F.col("_hit").isNotNull().alias("theirs"))


def without_rows(rows: DataFrame, found_by: Column, keys: DataFrame) -> DataFrame:
    return split_rows(rows, found_by, keys).where("not theirs").drop("theirs")


def erase_from_documents(docs: DataFrame, records: DataFrame, keys: DataFrame) -> DataFrame:
    """XML documents whose records with one of the ``keys`` have lost their customer; only these are rewritten."""
    theirs = split_rows(records, keys_of(F.col("customer_id"), F.col("email")), keys).where("theirs").groupBy("digest").agg(
        F.collect_set("record_pos").alias("positions"))
    found = docs.withColumn("digest", F.sha2("src", 256)).join(theirs, "digest", "left")
    hit = F.when(F.col("positions").isNotNull(), F.col("src"))
    return found.withColumn("src", F.coalesce(erase.erased_xml(hit, "positions"), "src")).select(*docs.columns)


def erase_from_lines(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """JSON transactions, those with one of the ``keys`` without their customer."""
    customer = F.from_json("doc", OJ.TRANSACTION)["Order"]["Customer"]
    found = split_rows(lines, keys_of(customer["CustomerID"], customer["Email"]), keys)
    return found.withColumn("doc", F.coalesce(erase.erased_json(F.when(F.col("theirs"), F.col("doc"))), "doc")).drop("theirs")


def erase_customers(spark: SparkSession, lake_dir: str, ids: DataFrame, new_dir: str, records: DataFrame | None = None) -> None:
    """Write the lake without the people who have the ``customer_id`` values in ``ids`` to ``new_dir``.

    Their rows leave the customer feeds, and rejected texts that name them leave the quarantine. Their orders and
    transactions stay without a customer. Silver and Gold are rebuilt. Ids that nobody has change nothing. In rejected
    texts, ids and emails are found as they are written, not behind character references such as ``&#64;``.
    """
    def stored(name: str) -> DataFrame:
        return lake.table_scan(spark, lake_dir, name)

    docs = stored("bronze_transactions_xml")
    records = shredded_customers(docs) if records is None else records
    keys = personal_keys(spark, lake_dir, records, ids)
    for name in bronze.FEED_FILES:
        rows = stored(name)
        if name in CUSTOMER_FEEDS:
            rows = without_rows(rows, keys_of(F.col("customer_id"), F.col("email")), keys)
        elif name in ORDER_FEEDS:
            rows = split_rows(rows, F.array_compact(F.array(F.trim("customer_id"))), keys).withColumn(
                "customer_id", F.when(~F.col("theirs"), F.col("customer_id"))).drop("theirs")
        elif name == "bronze_transactions_xml":
            rows = erase_from_documents(docs, records, keys)
        elif name == "bronze_transactions_json":
            rows = erase_from_lines(rows, keys)
        lake.table_replace(rows, new_dir, name)
        rejects = f"{bronze.QUARANTINE}_{name}"
        lake.table_replace(without_rows(stored(rejects), words_of(F.col("record")), keys), new_dir, rejects)

    def write(name: str, table: DataFrame) -> DataFrame:
        lake.table_replace(table, new_dir, name)
        return lake.table_scan(spark, new_dir, name)

    rebuild(spark, new_dir, write)


def customer_erasure(spark: SparkSession, root: str, identities: DataFrame | None = None, new_dir: str | None = None) -> DataFrame:
    """Load all feeds, erase ``identities`` (by default all inactive ones) and return the transactions of both sources."""
    lake_dir, new_dir = scratch_path(spark, "lake"), new_dir or scratch_path(spark, "erased")
    store_feeds(spark, root, lake_dir)
    records = shredded_customers(lake.table_scan(spark, lake_dir, "bronze_transactions_xml"))
    members, master = stored_identities(spark, lake_dir, records)
    chosen = master.where("not active") if identities is None else identities
    erase_customers(spark, lake_dir, members.join(chosen, "identity", "left_semi").select("customer_id"), new_dir, records)
    tables = [lake.table_scan(spark, new_dir, f"silver_{kind}_flatten").select(
        F.lit(kind.upper()).alias("source"), *OX.FLAT_COLUMNS) for kind in ("xml", "json")]
    return tables[0].unionByName(tables[1])

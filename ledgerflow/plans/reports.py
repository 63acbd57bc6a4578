"""Analytic reports over the Silver and Gold tables.

Every report is a plan of built-in aggregates: hash aggregation with
map-side partial results, so a hot group (a sentinel value, the guest
account) is pre-summed in every task before the shuffle. Several measures
over one input are computed in a single pass and unpivoted afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import clean
from ledgerflow.operators import dedup, relational
from ledgerflow.operators import xml as OX
from ledgerflow.plans import feeds, gold, silver
from ledgerflow.session import scratch_path
from ledgerflow.sources import lake

GUEST_CUSTOMER = "A00000000"


def _sentinel_date() -> Column:
    return F.lit(clean.SENTINEL_DATE).cast("date")


def _count() -> Column:
    return F.count(F.lit(1))


def _zero_cents(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("decimal(18,2)"))


def _unpivot(one_row: DataFrame, name_col: str, names: Sequence[str],
             value_cols: Sequence[str]) -> DataFrame:
    """Turn columns ``<name>__<value>`` of a one-row frame into one row per name."""
    structs = [F.struct(F.lit(n).alias(name_col),
                        *[F.col(f"{n}__{v}").alias(v) for v in value_cols]) for n in names]
    return one_row.select(F.inline(F.array(*structs)))


# ---------------------------------------------------------------- Gold-based

def build_sales_by_dimension(fact: DataFrame,
                             dims: Sequence[str] = ("channel", "order_status", "loyalty_tier")
                             ) -> DataFrame:
    """Sales count, amount and flagged count per dimension value and currency.

    Each fact row is expanded once per dimension and aggregated in one
    shuffle, instead of one scan and aggregate per dimension.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("dim_value"))
                      for d in dims])
    expanded = fact.select(F.inline(pairs), "currency", "amount", "amount_quality_status")
    return expanded.groupBy("dimension", "dim_value", "currency").agg(
        _count().alias("sales_count"),
        clean.sum_cents("amount").alias("amount_total"),
        F.count_if(~F.col("amount_quality_status").eqNullSafe(clean.AMOUNT_OK))
        .alias("flagged_count"))


def sales_by_dimension_table(spark: SparkSession, root: str) -> DataFrame:
    return build_sales_by_dimension(gold.fact_sales_table(spark, root))


def build_sales_by_month_currency(fact: DataFrame) -> DataFrame:
    ok = F.col("amount_quality_status") == clean.AMOUNT_OK
    return fact.groupBy(clean.month_of("order_date").alias("month"), "currency").agg(
        _count().alias("sales_count"),
        _zero_cents(clean.sum_cents(F.when(ok, F.col("amount")))).alias("amount_ok"),
        _zero_cents(clean.sum_cents(F.when(~ok, F.col("amount")))).alias("amount_flagged"))


def sales_by_month_currency_table(spark: SparkSession, root: str) -> DataFrame:
    return build_sales_by_month_currency(gold.fact_sales_table(spark, root))


def build_channel_mix_by_tier(fact: DataFrame) -> DataFrame:
    """Sales count per (tier, channel) and its share of the tier's sales.

    The share window runs over the already aggregated (tier, channel) rows.
    """
    counts = fact.groupBy("loyalty_tier", "channel").agg(_count().alias("sales_count"))
    tier_total = F.sum("sales_count").over(Window.partitionBy("loyalty_tier"))
    return counts.withColumn("tier_share", F.col("sales_count") / tier_total)


def channel_mix_by_tier_table(spark: SparkSession, root: str) -> DataFrame:
    return build_channel_mix_by_tier(gold.fact_sales_table(spark, root))


def build_approx_distinct_customers(fact: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct customer names per (channel, month) with an HLL sketch.

    The sketch keeps exact coupons while a group is small, so groups of a few
    hundred names are counted exactly; larger ones have about 1.6% error.
    Sketches merge map-side, so no name list ever reaches one task.
    """
    return fact.groupBy("channel", clean.month_of("order_date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_name", lg_k)).alias("customers"))


def approx_distinct_customers_by_channel_table(spark: SparkSession, root: str) -> DataFrame:
    return build_approx_distinct_customers(gold.fact_sales_table(spark, root))


def build_revenue_lost_to_grain(txn: DataFrame, fact: DataFrame) -> DataFrame:
    """Per currency, Silver revenue against what the order-grain fact keeps."""
    s = txn.groupBy(F.col("currency").alias("_s_cur")).agg(
        _count().alias("silver_rows"), clean.sum_cents("amount").alias("silver_amount"))
    f = fact.groupBy(F.col("currency").alias("_f_cur")).agg(
        _count().alias("fact_rows"), clean.sum_cents("amount").alias("fact_amount"))
    j = s.join(f, F.col("_s_cur").eqNullSafe(F.col("_f_cur")), "full")
    silver_amount = _zero_cents(F.col("silver_amount"))
    fact_amount = _zero_cents(F.col("fact_amount"))
    return j.select(
        F.coalesce("_s_cur", "_f_cur").alias("currency"),
        F.coalesce(F.col("silver_rows"), F.lit(0)).cast("bigint").alias("silver_rows"),
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
        silver_amount.alias("silver_amount"), fact_amount.alias("fact_amount"),
        (silver_amount - fact_amount).cast("decimal(18,2)").alias("lost"))


def revenue_lost_to_grain_table(spark: SparkSession, root: str) -> DataFrame:
    inputs = gold.fact_inputs(spark, root)
    return build_revenue_lost_to_grain(inputs[0], gold.build_fact_sales(*inputs))


# -------------------------------------------------------------- Silver-based

def build_quality_review(txn: DataFrame) -> DataFrame:
    """Rows and revenue per data-quality check, in one pass over the table."""
    checks = {
        "sentinel_date": F.col("order_date") == _sentinel_date(),
        "temp_id": F.col("transaction_id").startswith("TEMP-"),
        "unknown_order": F.col("order_id") == clean.UNKNOWN_ORDER,
        "missing_revenue": F.col("amount_quality_status") == clean.MISSING_REVENUE,
        "zero_or_negative": F.col("amount_quality_status") == clean.NON_POSITIVE,
        "all": F.lit(True),
    }
    aggs = []
    for name, cond in checks.items():
        cond = F.coalesce(cond, F.lit(False))
        aggs.append(F.count_if(cond).alias(f"{name}__row_count"))
        aggs.append(clean.sum_cents(F.when(cond, F.col("amount"))).alias(f"{name}__amount_total"))
    return _unpivot(txn.agg(*aggs), "check_name", list(checks), ["row_count", "amount_total"])


def quality_review_table(spark: SparkSession, root: str) -> DataFrame:
    return build_quality_review(silver.silver_transactions_table(spark, root))


def build_guest_checkout_share(txn: DataFrame, guest: str = GUEST_CUSTOMER) -> DataFrame:
    dated = txn.filter(F.col("order_date") != _sentinel_date())
    is_guest = F.col("customer_id") == guest
    return (dated.groupBy(clean.month_of("order_date").alias("month")).agg(
        _count().alias("transactions"),
        F.count_if(is_guest).alias("guest_transactions"),
        _zero_cents(clean.sum_cents(F.when(is_guest, F.col("amount")))).alias("guest_amount"))
        .select("month", "transactions", "guest_transactions",
                (F.col("guest_transactions") / F.col("transactions")).alias("guest_share"),
                "guest_amount"))


def guest_checkout_share_table(spark: SparkSession, root: str) -> DataFrame:
    return build_guest_checkout_share(silver.silver_transactions_table(spark, root))


def build_approx_amount_quantiles(txn: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of amount per currency.

    ``percentile_approx`` keeps a mergeable summary per task; its rank error
    is at most 1/accuracy of the group's rows.
    """
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    return (txn.filter(F.col("amount").isNotNull())
            .groupBy("currency").agg(_count().alias("n"), q.alias("_q"))
            .select("currency", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def approx_amount_quantiles_table(spark: SparkSession, root: str) -> DataFrame:
    return build_approx_amount_quantiles(silver.silver_transactions_table(spark, root))


def build_top_customers(txn: DataFrame, dim_customers: DataFrame, k: int = 20,
                        guest: str = GUEST_CUSTOMER) -> DataFrame:
    """Top-k customers by revenue per currency, guest account and sentinel excluded.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so each task ships at most k rows per currency.
    """
    ok = txn.filter((F.col("amount_quality_status") == clean.AMOUNT_OK)
                    & ~F.col("customer_id").isin(clean.UNKNOWN_CUSTOMER, guest))
    per = ok.groupBy("currency", "customer_id").agg(
        clean.sum_cents("amount").alias("revenue"), _count().alias("transactions"))
    w = Window.partitionBy("currency").orderBy(F.col("revenue").desc_nulls_last(),
                                               F.col("customer_id").asc_nulls_last())
    top = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    tiers = dim_customers.groupBy("customer_id").agg(F.min("loyalty_tier").alias("loyalty_tier"))
    return top.join(tiers, "customer_id", "left").select(
        "currency", F.col("rank").cast("int").alias("rank"), "customer_id", "loyalty_tier",
        "revenue", "transactions")


def top_customers_by_revenue_table(spark: SparkSession, root: str) -> DataFrame:
    customers = silver.silver_customers_table(spark, root)
    return build_top_customers(silver.silver_transactions_table(spark, root),
                               gold.build_dim_customers(customers))


def build_top_products(items: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    """Top-k SKUs by item revenue per currency, one row per latest (id, item_pos)."""
    tid = clean.blank_to_null("trans_id")
    keyed = items.withColumn("trans_id", tid).filter(F.col("trans_id").isNotNull())
    latest = dedup.dedup_latest(keyed, ["trans_id", "item_pos"], "ingested_at")
    revenue = F.col("quantity") * F.col("unit_price").cast("decimal(24,6)")
    priced = latest.select("currency", "sku", revenue.alias("revenue")).filter(
        F.col("revenue").isNotNull() & F.col("sku").isNotNull())
    per = priced.groupBy("currency", "sku").agg(
        F.round(F.sum("revenue"), 2).cast("decimal(18,2)").alias("revenue"),
        _count().alias("items"))
    w = Window.partitionBy("currency").orderBy(F.col("revenue").desc_nulls_last(),
                                               F.col("sku").asc_nulls_last())
    top = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    names = dim_products.groupBy("sku").agg(F.min("product_name").alias("product_name"))
    return top.join(names, "sku", "left").select(
        "currency", F.col("rank").cast("int").alias("rank"), "sku", "product_name",
        "revenue", "items")


def top_products_by_revenue_table(spark: SparkSession, root: str) -> DataFrame:
    return build_top_products(silver.silver_xml_flatten_all_items_table(spark, root),
                              gold.build_dim_products(silver.silver_products_table(spark, root)))


def build_heavy_hitter_skus(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """SKUs on at least ``min_share`` of all items, with exact counts and shares.

    Counts come from one partial-aggregated group-by; the total is a scalar
    subquery, so nothing is joined against a cross product.
    """
    skus = items.select(F.trim("sku").alias("sku")).filter(F.col("sku").isNotNull())
    total = skus.select(_count().alias("n")).scalar()
    counts = skus.groupBy("sku").agg(_count().alias("items"))
    return (counts.withColumn("share", F.col("items") / total)
            .filter(F.col("share") >= min_share))


def heavy_hitter_skus_table(spark: SparkSession, root: str) -> DataFrame:
    return build_heavy_hitter_skus(silver.silver_xml_flatten_all_items_table(spark, root))


def build_customer_summary(txn: DataFrame) -> DataFrame:
    dated = F.when(F.col("order_date") != _sentinel_date(), F.col("order_date"))
    usd_ok = (F.col("amount_quality_status") == clean.AMOUNT_OK) & (F.col("currency") == "USD")
    return txn.groupBy("customer_id").agg(
        _count().alias("transactions"),
        F.count_distinct(F.when(F.col("order_id") != clean.UNKNOWN_ORDER, F.col("order_id")))
        .alias("orders"),
        _zero_cents(clean.sum_cents(F.when(usd_ok, F.col("amount")))).alias("revenue_usd"),
        F.min(dated).alias("first_order"), F.max(dated).alias("last_order"))


def customer_summary_table(spark: SparkSession, root: str) -> DataFrame:
    return build_customer_summary(silver.transactions_all_sources_table(spark, root))


def build_payment_reconciliation(txn: DataFrame, payments: DataFrame) -> DataFrame:
    """Transaction revenue per order against the payments that count for it.

    If any of an order's transactions has a currency, a payment counts when its currency is NULL or
    equals one of theirs; otherwise every payment counts. Amounts are 0 where rows count but none
    carries an amount, and NULL where no row counts.
    """
    def known(orders: DataFrame) -> DataFrame:
        return orders.filter(F.col("order_id") != clean.UNKNOWN_ORDER)

    def paid(sum_of: Column) -> Column:
        return F.round(F.coalesce(sum_of, F.lit(0)), 2).try_cast("decimal(18,2)")

    amount = F.col("amount").try_cast("decimal(28,6)")
    sold = known(txn).groupBy("order_id").agg(
        paid(F.sum(amount)).alias("txn_amount"), F.collect_set("currency").alias("currencies"))
    payments = known(payments).groupBy("order_id", "currency").agg(F.sum(amount).alias("amount"), F.lit(True).alias("is_payment"))
    counts = F.col("is_payment") & F.coalesce(
        F.col("currency").isNull() | (F.size("currencies") == 0) | F.array_contains("currencies", F.col("currency")), F.lit(True))
    both = sold.join(payments, "order_id", "full").groupBy("order_id").agg(
        F.max("txn_amount").alias("txn_amount"),
        F.when(F.max(counts), paid(F.sum(F.when(counts, F.col("amount"))))).alias("paid_amount"))
    status = (F.when(F.col("txn_amount").isNull(), "no_transaction").when(F.col("paid_amount").isNull(), "unpaid")
              .when(F.col("paid_amount") == F.col("txn_amount"), "match")
              .when(F.col("paid_amount") > F.col("txn_amount"), "over").otherwise("under"))
    return both.withColumn("status", status)


def payment_reconciliation_table(spark: SparkSession, root: str) -> DataFrame:
    return build_payment_reconciliation(silver.transactions_all_sources_table(spark, root),
                                        silver.silver_payments_table(spark, root))


def build_orders_without_transactions(orders: DataFrame, txn: DataFrame) -> DataFrame:
    """Orders no transaction refers to, with their row count, latest status and date."""
    latest_key = F.struct((-clean.epoch_micros("ingested_at")).alias("t"),
                          F.col("order_status").isNull().alias("n"), F.col("order_status"))
    per = orders.groupBy("order_id").agg(
        _count().alias("order_rows"),
        F.min_by("order_status", latest_key).alias("latest_status"),
        F.min("order_date").alias("order_date"))
    used = txn.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    return per.join(used, "order_id", "left_anti")


def orders_without_transactions_table(spark: SparkSession, root: str) -> DataFrame:
    return build_orders_without_transactions(silver.silver_orders_table(spark, root),
                                             silver.transactions_all_sources_table(spark, root))


def build_orphan_references(txn: DataFrame, customers: DataFrame, orders: DataFrame,
                            products: DataFrame, payments: DataFrame) -> DataFrame:
    """Transactions whose reference finds no Silver row, per kind of reference.

    Each lookup is reduced to its distinct keys first, so the left joins never
    multiply rows; all four counts come from one aggregate.
    """
    refs = [("customer", "customer_id", customers, "customer_id", clean.UNKNOWN_CUSTOMER),
            ("order", "order_id", orders, "order_id", clean.UNKNOWN_ORDER),
            ("payment", "order_id", payments, "order_id", clean.UNKNOWN_ORDER),
            ("product", "sku", products, "sku", clean.UNKNOWN_SKU)]
    t = txn.select("customer_id", "order_id", "sku", "amount")
    for name, tcol, right, rcol, _ in refs:
        keys = right.select(F.col(rcol).alias(f"_{name}_key")).filter(
            F.col(f"_{name}_key").isNotNull()).distinct()
        t = t.join(keys, t[tcol] == keys[f"_{name}_key"], "left")
    aggs = []
    for name, tcol, _, _, sentinel in refs:
        miss = F.col(f"_{name}_key").isNull()
        aggs += [F.count_if(miss).alias(f"{name}__unmatched"),
                 F.count_if(miss & (F.col(tcol) == sentinel)).alias(f"{name}__sentinel"),
                 _zero_cents(clean.sum_cents(F.when(miss, F.col("amount"))))
                 .alias(f"{name}__amount_total")]
    return _unpivot(t.agg(*aggs), "reference", [r[0] for r in refs],
                    ["unmatched", "sentinel", "amount_total"])


def orphan_references_table(spark: SparkSession, root: str) -> DataFrame:
    return build_orphan_references(*gold.fact_inputs(spark, root))


def build_negative_values_report(payments: DataFrame, txn: DataFrame,
                                 bronze_products: DataFrame) -> DataFrame:
    values = relational.union_feeds([
        payments.select(F.lit("payment").alias("source"), "currency", F.col("amount").alias("v")),
        txn.select(F.lit("transaction").alias("source"), "currency", F.col("amount").alias("v")),
        bronze_products.select(F.lit("product").alias("source"), "currency",
                               F.col("unit_price").alias("v")),
    ])
    return values.groupBy("source", "currency").agg(
        _count().alias("row_count"),
        F.count_if(F.col("v") < 0).alias("negatives"),
        F.count_if(F.col("v") == 0).alias("zeros"),
        clean.sum_cents(F.when(F.col("v") < 0, F.col("v"))).alias("negative_total"))


def negative_values_report_table(spark: SparkSession, root: str) -> DataFrame:
    return build_negative_values_report(silver.silver_payments_table(spark, root),
                                        silver.silver_transactions_table(spark, root),
                                        feeds.read_bronze(spark, root, "bronze_products"))


def build_email_repair_audit(flat: DataFrame) -> DataFrame:
    """How transaction emails change under repair, counted by kind of change."""
    e = F.col("email")
    repaired = clean.email_repair(e)
    normalised = F.lower(F.trim(e))
    kind = (F.when(e.isNull() | (F.trim(e) == ""), "missing")
            .when(~repaired.like("%@%.%") | (F.length(repaired)
                                             - F.length(F.regexp_replace(repaired, "@", "")) > 1),
                  "invalid")
            .when(repaired != normalised, "collapsed")
            .when(normalised != e, "case_or_space")
            .otherwise("unchanged"))
    return (flat.filter(F.col("trans_id").isNotNull())
            .groupBy(kind.alias("kind")).agg(_count().alias("row_count")))


def email_repair_audit_table(spark: SparkSession, root: str) -> DataFrame:
    return build_email_repair_audit(silver.silver_xml_flatten_table(spark, root))


def build_transaction_duplicate_profile(flat: DataFrame, txn: DataFrame) -> DataFrame:
    """Copies, files and distinct variants per transaction id, next to what Silver kept."""
    keyed = flat.withColumn("trans_id", clean.blank_to_null("trans_id")).filter(
        F.col("trans_id").isNotNull())
    variant = F.struct(*silver.TRANSACTION_KEY)
    prof = keyed.groupBy("trans_id").agg(
        _count().alias("copies"),
        F.count_distinct("file_name").alias("files"),
        F.count_distinct(variant).alias("variants"))
    kept = (txn.filter(~F.col("transaction_id").startswith("TEMP-"))
            .groupBy(F.col("transaction_id").alias("trans_id")).agg(_count().alias("kept")))
    return prof.join(kept, "trans_id", "left").select(
        "trans_id", "copies", "files", "variants",
        F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"))


def transaction_duplicate_profile_table(spark: SparkSession, root: str) -> DataFrame:
    flat = lake.materialize(silver.silver_xml_flatten_table(spark, root))
    return build_transaction_duplicate_profile(flat, silver.build_silver_transactions(flat))


def build_review_sample(flat: DataFrame, rate: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Reproducible ~1% sample of cleaned transactions per file, at least one per file.

    Each record is kept when a seeded hash of its position falls under the
    rate, so reruns give the same sample. A file with no record drawn gets
    its record with the smallest hash, found by a per-file partial aggregate.
    """
    position = ["file_name", "doc_no", "record_pos"]
    others = [c for c in flat.columns if c not in position]
    rows = flat.filter(F.col("trans_id").isNotNull()).select(
        *position, F.struct(*others).alias("_row"), F.xxhash64(F.lit(seed), *position).alias("_h"))
    buckets = 1_000_000
    draw = F.pmod(F.col("_h"), F.lit(buckets)) < F.lit(int(rate * buckets))
    # Copies at one position are drawn together, and the smallest stands for them.
    drawn = rows.filter(draw).groupBy(*position).agg(F.min("_row").alias("_row"))
    per_file = rows.groupBy("file_name").agg(
        F.count_if(draw).alias("_n"),
        F.min(F.struct("_h", "doc_no", "record_pos", "_row")).alias("_pick"))
    forced = per_file.filter(F.col("_n") == 0).select("file_name", "_pick.doc_no", "_pick.record_pos", "_pick._row")
    # Silver numbers the copies of a record without id from 1, so this temporary id is there too.
    token = clean.record_token(*position, F.lit(1))
    return drawn.unionByName(forced).select(
        *position, clean.synthetic_id("_row.trans_id", "_row.order_id", token).alias("transaction_id"),
        clean.amount_quality_flag("_row.amount").alias("amount_quality_status"))


def review_sample_per_file_table(spark: SparkSession, root: str) -> DataFrame:
    return build_review_sample(silver.silver_xml_flatten_table(spark, root))


# ------------------------------------------------------------ feed profiles

def build_customer_duplicate_profile(cust_a: DataFrame, cust_c: DataFrame) -> DataFrame:
    u = silver.customers_union(cust_a, cust_c)
    return dedup.duplicate_profile(u, ["customer_id", "email", "full_name"])


def customer_duplicate_profile_table(spark: SparkSession, root: str) -> DataFrame:
    return build_customer_duplicate_profile(
        feeds.read_bronze(spark, root, "bronze_customers_a"),
        feeds.read_bronze(spark, root, "bronze_customers_c"))


def build_customer_source_tag(cust_a: DataFrame, cust_c: DataFrame) -> DataFrame:
    """Both customer feeds in one shape, each row labelled with its source system."""
    tagged = relational.source_tag({"CLIENT_A": silver.conform_customers_a(cust_a),
                                    "CLIENT_C": silver.conform_customers_c(cust_c)})
    return tagged.select("source_system", "customer_id", "full_name", "email", "loyalty_tier",
                         "signup_source", "is_active", "file_name", "ingested_at")


def customer_source_tag_table(spark: SparkSession, root: str) -> DataFrame:
    return build_customer_source_tag(feeds.read_bronze(spark, root, "bronze_customers_a"),
                                     feeds.read_bronze(spark, root, "bronze_customers_c"))


def build_customer_email_conflicts(customers: DataFrame) -> DataFrame:
    return (customers.groupBy("customer_id").agg(
        F.count_distinct("clean_email").alias("emails"),
        F.count_distinct("full_name").alias("names"),
        _count().alias("row_count"),
        F.min("clean_email").alias("first_email"))
        .filter(F.col("emails") >= 2))


def customer_email_conflicts_table(spark: SparkSession, root: str) -> DataFrame:
    return build_customer_email_conflicts(silver.silver_customers_table(spark, root))


def build_customer_tier_changes(cust_a: DataFrame, cust_c: DataFrame) -> DataFrame:
    """Consecutive changes of tier or active flag per customer across resent files."""
    u = silver.customers_union(cust_a, cust_c).filter(F.col("customer_id").isNotNull())
    states = u.select("customer_id", "ingested_at",
                      F.upper(F.trim("loyalty_tier")).alias("tier"),
                      (F.lower(F.trim("is_active")) == "true").alias("active")).distinct()
    w = Window.partitionBy("customer_id").orderBy(
        F.col("ingested_at").asc(), F.col("tier").asc_nulls_last(),
        F.col("active").asc_nulls_last())
    paired = states.select(
        "customer_id", F.col("ingested_at").alias("changed_at"),
        F.lag("tier").over(w).alias("old_tier"), F.col("tier").alias("new_tier"),
        F.lag("active").over(w).alias("old_active"), F.col("active").alias("new_active"),
        F.lag("ingested_at").over(w).alias("_prev"))
    changed = ~F.col("old_tier").eqNullSafe(F.col("new_tier")) | \
        ~F.col("old_active").eqNullSafe(F.col("new_active"))
    return paired.filter(F.col("_prev").isNotNull() & changed).drop("_prev")


def customer_tier_changes_table(spark: SparkSession, root: str) -> DataFrame:
    return build_customer_tier_changes(feeds.read_bronze(spark, root, "bronze_customers_a"),
                                       feeds.read_bronze(spark, root, "bronze_customers_c"))


def build_order_status_latest(orders: DataFrame) -> DataFrame:
    """Latest row per order with normalised status and channel, and its copy count.

    One partial-aggregated group-by: the latest row is a ``min_by`` over an
    ordering struct (newest first, then smallest columns with NULLs last).
    """
    rest = ["customer_id", "order_date", "order_status", "channel"]
    order_key = F.struct((-clean.epoch_micros("ingested_at")).alias("_t"),
                         *[x for c in rest for x in (F.col(c).isNull(), F.col(c))])
    per = orders.groupBy("order_id").agg(
        F.min_by(F.struct(*rest, "ingested_at"), order_key).alias("_r"),
        _count().alias("copies"))
    return per.select(
        "order_id", "_r.customer_id", "_r.order_date",
        F.initcap(F.trim("_r.order_status")).alias("order_status"),
        F.initcap(F.trim("_r.channel")).alias("channel"),
        "_r.ingested_at", "copies")


def order_status_latest_table(spark: SparkSession, root: str) -> DataFrame:
    return build_order_status_latest(silver.silver_orders_table(spark, root))


def build_product_price_changes(products: DataFrame) -> DataFrame:
    per = products.groupBy("sku").agg(
        F.count_distinct("unit_price").alias("prices"),
        F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"),
        F.max_by("unit_price", F.struct("ingested_at", F.col("unit_price").isNotNull(),
                                        "unit_price")).alias("latest_price"))
    spread = F.when(F.col("min_price") != 0,
                    (F.col("max_price") - F.col("min_price")) / F.col("min_price"))
    return per.filter(F.col("prices") >= 2).withColumn("spread", spread)


def product_price_changes_table(spark: SparkSession, root: str) -> DataFrame:
    return build_product_price_changes(silver.silver_products_table(spark, root))


def build_late_arrivals(orders_a: DataFrame, orders_c: DataFrame, late_days: int = 7) -> DataFrame:
    """Lag in days from order date to file load, per feed and order month."""
    tagged = relational.union_feeds([
        silver.conform_orders(orders_a).withColumn("feed", F.lit("A")),
        silver.conform_orders(orders_c).withColumn("feed", F.lit("C"))])
    dated = silver.clean_orders(tagged).filter(F.col("order_date") != _sentinel_date())
    lag = F.datediff(F.to_date("ingested_at"), F.col("order_date"))
    return (dated.withColumn("lag_days", lag)
            .groupBy("feed", clean.month_of("order_date").alias("order_month")).agg(
                _count().alias("orders"),
                F.count_if(F.col("lag_days") > late_days).alias("late"),
                F.max("lag_days").cast("int").alias("max_lag_days"))
            .withColumn("share_late", F.col("late") / F.col("orders")))


def late_arrivals_table(spark: SparkSession, root: str) -> DataFrame:
    return build_late_arrivals(feeds.read_bronze(spark, root, "bronze_orders_a"),
                               feeds.read_bronze(spark, root, "bronze_orders_c"))


def build_file_quality(raw: DataFrame, feed: str, columns: Sequence[str]) -> DataFrame:
    """Per-file row, key, control, header, repeat and blank-field counts of one feed.

    Rows are first collapsed to distinct rows with their multiplicity (a
    partial aggregate), and every measure is summed from those.
    """
    first = columns[0]
    distinct_rows = raw.groupBy(*columns, "file_name", "ingested_at").agg(_count().alias("_n"))
    n = F.col("_n")
    control = (F.col(first).startswith("---") | F.col(first).startswith("***")
               | F.col(first).contains("END OF FILE"))
    header = F.lit(True)
    for c in columns:
        header = header & F.col(c).eqNullSafe(F.lit(c))
    blanks = sum((F.when(F.col(c).isNull() | (F.trim(F.col(c)) == ""), 1).otherwise(0)
                  for c in columns), F.lit(0))
    return distinct_rows.groupBy("file_name").agg(
        F.sum(n).alias("row_count"),
        F.sum(F.when(F.col(first).isNull(), n).otherwise(0)).alias("null_keys"),
        F.sum(F.when(F.coalesce(control, F.lit(False)), n).otherwise(0)).alias("control_rows"),
        F.sum(F.when(header, n).otherwise(0)).alias("header_rows"),
        F.sum(n - 1).alias("repeated_rows"),
        F.sum(blanks * n).alias("blank_fields"),
    ).select(F.lit(feed).alias("feed"), "file_name",
             *[F.col(c).cast("bigint").alias(c) for c in
               ("row_count", "null_keys", "control_rows", "header_rows", "repeated_rows",
                "blank_fields")])


def file_quality_scorecard_table(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for _, (raw_name, layout, _) in feeds.FEEDS.items():
        parts.append(build_file_quality(lake.table_scan(spark, root, raw_name), raw_name, layout))
    return relational.union_feeds(parts)


def purge_header_rows_table(spark: SparkSession, root: str) -> DataFrame:
    """Client C customers without repeated header lines, written to a new location.

    The source table is left untouched; the cleaned copy goes to a fresh
    folder below the shared checkpoint folder and is read back from there.
    """
    raw = feeds.read_bronze(spark, root, "bronze_customers_c")
    purged = relational.purge_header_rows(raw, ["customer_id", "customer_name", "email"])
    target = scratch_path(spark, "purge_header_rows")
    purged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# ------------------------------------------------------------- XML diagnostics

def build_xml_record_tag_filter(docs: DataFrame,
                                tags: Sequence[str] = ("SalesData", "Transaction", "Entry")
                                ) -> DataFrame:
    good, _ = OX.split_valid(docs)
    children = OX.child_tags(good.select("file_name", "doc_no", "src"))
    return children.filter(F.col("tag").isin(*tags)).select(
        "file_name", F.col("doc_no").cast("int").alias("doc_no"), "child_pos", "tag")


def xml_record_tag_filter_table(spark: SparkSession, root: str) -> DataFrame:
    return build_xml_record_tag_filter(feeds.read_documents(spark, root))


def build_xml_quarantine_report(docs: DataFrame) -> DataFrame:
    """Documents, rejects and recoverable rejects per file, in one pass over the documents."""
    parsed = OX.flag_valid(docs)
    rejected = ~F.col("is_valid")
    recoverable = rejected & (F.size(OX.salvage_pieces(F.col("src"))) > 0)
    return parsed.groupBy("file_name").agg(
        _count().alias("documents"),
        F.count_if(rejected).alias("rejected"),
        F.count_if(recoverable).alias("recoverable"),
        F.min(F.when(rejected, F.col("doc_no"))).cast("int").alias("first_rejected_doc"))


def xml_quarantine_report_table(spark: SparkSession, root: str) -> DataFrame:
    return build_xml_quarantine_report(feeds.read_documents(spark, root))


def bronze_xml_recovery_table(spark: SparkSession, root: str) -> DataFrame:
    _, broken = OX.split_valid(feeds.read_documents(spark, root))
    return OX.recovery_report(broken)


# --------------------------------------------------------- SQL statements
# Plain-SQL statements (DuckDB dialect, raw feeds as views) of the reports
# that need no XML parsing; the tests compare each report with its statement.

CUSTOMER_DUPLICATE_PROFILE_SQL = f"""
WITH u AS ({silver.CUSTOMERS_UNION_SQL})
SELECT customer_id, email, full_name, count(*) AS copies, count(*) = 1 AS singles
FROM u GROUP BY customer_id, email, full_name
"""

CUSTOMER_SOURCE_TAG_SQL = """
SELECT 'CLIENT_A' AS source_system, customer_id, first_name || ' ' || last_name AS full_name,
       email, loyalty_tier, signup_source, is_active, file_name, ingested_at
FROM cust_a_feed
UNION ALL
SELECT 'CLIENT_C', customer_id, customer_name, email, segment, CAST(NULL AS VARCHAR), is_active,
       file_name, ingested_at
FROM cust_c_feed
"""

PURGE_HEADER_ROWS_SQL = """
SELECT * FROM cust_c_feed
WHERE NOT (coalesce(customer_id = 'customer_id', false)
           OR coalesce(customer_name = 'customer_name', false)
           OR coalesce(email = 'email', false))
"""

CUSTOMER_EMAIL_CONFLICTS_SQL = f"""
WITH s AS ({silver.SILVER_CUSTOMERS_SQL})
SELECT customer_id, count(DISTINCT clean_email) AS emails, count(DISTINCT full_name) AS names,
       count(*) AS row_count, min(clean_email) AS first_email
FROM s GROUP BY customer_id HAVING count(DISTINCT clean_email) >= 2
"""

CUSTOMER_TIER_CHANGES_SQL = f"""
WITH u AS ({silver.CUSTOMERS_UNION_SQL}),
st AS (
    SELECT DISTINCT customer_id, ingested_at, upper(trim(loyalty_tier)) AS tier,
           lower(trim(is_active)) = 'true' AS active
    FROM u WHERE customer_id IS NOT NULL),
p AS (
    SELECT customer_id, ingested_at AS changed_at,
           lag(tier) OVER w AS old_tier, tier AS new_tier,
           lag(active) OVER w AS old_active, active AS new_active,
           lag(ingested_at) OVER w AS prev
    FROM st
    WINDOW w AS (PARTITION BY customer_id
                 ORDER BY ingested_at, tier ASC NULLS LAST, active ASC NULLS LAST))
SELECT customer_id, changed_at, old_tier, new_tier, old_active, new_active
FROM p
WHERE prev IS NOT NULL
  AND (old_tier IS DISTINCT FROM new_tier OR old_active IS DISTINCT FROM new_active)
"""

ORDER_STATUS_LATEST_SQL = f"""
WITH o AS ({silver.SILVER_ORDERS_SQL}),
r AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingested_at DESC, customer_id ASC NULLS LAST, order_date ASC NULLS LAST,
                 order_status ASC NULLS LAST, channel ASC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY order_id) AS copies
    FROM o)
SELECT order_id, customer_id, order_date,
       CASE WHEN order_status IS NOT NULL THEN
         upper(substr(trim(order_status), 1, 1)) || lower(substr(trim(order_status), 2)) END
         AS order_status,
       CASE WHEN channel IS NOT NULL THEN
         upper(substr(trim(channel), 1, 1)) || lower(substr(trim(channel), 2)) END AS channel,
       ingested_at, copies
FROM r WHERE rn = 1
"""

PRODUCT_PRICE_CHANGES_SQL = f"""
WITH p AS ({silver.SILVER_PRODUCTS_SQL}),
latest AS (
    SELECT sku, unit_price AS latest_price, row_number() OVER (
        PARTITION BY sku ORDER BY ingested_at DESC, unit_price DESC NULLS LAST) AS rn
    FROM p),
agg AS (
    SELECT sku, count(DISTINCT unit_price) AS prices, min(unit_price) AS min_price,
           max(unit_price) AS max_price
    FROM p GROUP BY sku HAVING count(DISTINCT unit_price) >= 2)
SELECT agg.sku, prices, min_price, max_price, latest_price,
       CASE WHEN min_price <> 0 THEN (max_price - min_price) / min_price END AS spread
FROM agg JOIN latest ON agg.sku = latest.sku AND latest.rn = 1
"""

LATE_ARRIVALS_SQL = f"""
WITH u AS (
    SELECT 'A' AS feed, order_id, order_date, ingested_at FROM order_a_feed
    UNION ALL
    SELECT 'C', order_id, order_date, ingested_at FROM order_c_feed),
o AS (
    SELECT feed, {silver.ISO_DATE_OR_SENTINEL_SQL.format(c="order_date")} AS d, ingested_at
    FROM u
    WHERE order_id IS NOT NULL AND order_id NOT LIKE '---%' AND order_id NOT LIKE '%END OF FILE%'),
l AS (
    SELECT feed, strftime(d, '%Y-%m') AS order_month,
           date_diff('day', d, CAST(ingested_at AS DATE)) AS lag_days
    FROM o WHERE d <> DATE '1900-01-01')
SELECT feed, order_month, count(*) AS orders, count(*) FILTER (WHERE lag_days > 7) AS late,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE lag_days > 7) / count(*) AS share_late
FROM l GROUP BY feed, order_month
"""


def _scorecard_sql(table: str, columns: Sequence[str]) -> str:
    first = columns[0]
    header = " AND ".join(f"{c} IS NOT DISTINCT FROM '{c}'" for c in columns)
    blanks = " + ".join(f"CASE WHEN {c} IS NULL OR trim({c}) = '' THEN 1 ELSE 0 END"
                        for c in columns)
    cols = ", ".join(columns)
    return f"""
    SELECT '{table}' AS feed, file_name, CAST(count(*) AS BIGINT) AS row_count,
           CAST(count(*) FILTER (WHERE {first} IS NULL) AS BIGINT) AS null_keys,
           CAST(count(*) FILTER (WHERE {first} LIKE '---%' OR {first} LIKE '***%'
                                 OR {first} LIKE '%END OF FILE%') AS BIGINT) AS control_rows,
           CAST(count(*) FILTER (WHERE {header}) AS BIGINT) AS header_rows,
           CAST(count(*) - count(DISTINCT ({cols}, file_name, ingested_at)) AS BIGINT)
             AS repeated_rows,
           CAST(sum({blanks}) AS BIGINT) AS blank_fields
    FROM {table} GROUP BY file_name"""


FILE_QUALITY_SCORECARD_SQL = "\nUNION ALL\n".join(
    _scorecard_sql(raw, layout) for raw, layout, _ in feeds.FEEDS.values())

# Reports over Gold and Silver, stated in plain SQL (DuckDB dialect) over views named
# fact_sales, silver_transactions, transactions_all_sources, silver_orders,
# silver_customers, silver_products, silver_payments and dim_customers.

_CENTS = "CAST(sum(CAST({c} AS DECIMAL(18,2))) AS DECIMAL(18,2))"
_ZERO_CENTS = "coalesce(" + _CENTS + ", CAST(0 AS DECIMAL(18,2)))"

SALES_BY_DIMENSION_FROM_FACT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{d}' AS dimension, {d} AS dim_value, currency, count(*) AS sales_count,
       {_CENTS.format(c="amount")} AS amount_total,
       count(*) FILTER (WHERE amount_quality_status IS DISTINCT FROM 'OK') AS flagged_count
FROM fact_sales GROUP BY {d}, currency""" for d in ("channel", "order_status", "loyalty_tier"))

SALES_BY_MONTH_CURRENCY_FROM_FACT_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS month, currency, count(*) AS sales_count,
       {_ZERO_CENTS.format(c="CASE WHEN amount_quality_status = 'OK' THEN amount END")} AS amount_ok,
       {_ZERO_CENTS.format(c="CASE WHEN amount_quality_status <> 'OK' THEN amount END")}
         AS amount_flagged
FROM fact_sales GROUP BY 1, 2"""

CHANNEL_MIX_BY_TIER_FROM_FACT_SQL = """
SELECT loyalty_tier, channel, count(*) AS sales_count,
       count(*) / sum(count(*)) OVER (PARTITION BY loyalty_tier) AS tier_share
FROM fact_sales GROUP BY 1, 2"""

QUALITY_REVIEW_FROM_SILVER_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS check_name, count(*) FILTER (WHERE {cond}) AS row_count,
       {_CENTS.format(c=f"CASE WHEN {cond} THEN amount END")} AS amount_total
FROM silver_transactions""" for name, cond in (
    ("sentinel_date", "order_date = DATE '1900-01-01'"),
    ("temp_id", "transaction_id LIKE 'TEMP-%'"),
    ("unknown_order", "order_id = 'UNKNOWN_Order'"),
    ("missing_revenue", "amount_quality_status = 'ERROR: Missing Revenue'"),
    ("zero_or_negative", "amount_quality_status = 'WARNING: Zero or Negative Value'"),
    ("all", "true")))

GUEST_CHECKOUT_SHARE_FROM_SILVER_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS transactions,
       count(*) FILTER (WHERE customer_id = 'A00000000') AS guest_transactions,
       count(*) FILTER (WHERE customer_id = 'A00000000') / count(*) AS guest_share,
       {_ZERO_CENTS.format(c="CASE WHEN customer_id = 'A00000000' THEN amount END")}
         AS guest_amount
FROM silver_transactions WHERE order_date <> DATE '1900-01-01' GROUP BY 1"""

REVENUE_LOST_TO_GRAIN_FROM_SILVER_SQL = f"""
WITH s AS (SELECT currency, count(*) AS n, {_CENTS.format(c="amount")} AS amt
           FROM silver_transactions GROUP BY currency),
f AS (SELECT currency, count(*) AS n, {_CENTS.format(c="amount")} AS amt
      FROM fact_sales GROUP BY currency)
SELECT coalesce(s.currency, f.currency) AS currency, CAST(coalesce(s.n, 0) AS BIGINT) AS silver_rows,
       CAST(coalesce(f.n, 0) AS BIGINT) AS fact_rows,
       coalesce(s.amt, 0)::DECIMAL(18,2) AS silver_amount,
       coalesce(f.amt, 0)::DECIMAL(18,2) AS fact_amount,
       (coalesce(s.amt, 0) - coalesce(f.amt, 0))::DECIMAL(18,2) AS lost
FROM s FULL JOIN f ON s.currency IS NOT DISTINCT FROM f.currency"""

TOP_CUSTOMERS_FROM_SILVER_SQL = f"""
WITH per AS (
    SELECT currency, customer_id, {_CENTS.format(c="amount")} AS revenue, count(*) AS transactions
    FROM silver_transactions
    WHERE amount_quality_status = 'OK' AND customer_id NOT IN ('UNKNOWN_CUSTID', 'A00000000')
    GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY currency
                                   ORDER BY revenue DESC NULLS LAST, customer_id) AS rank
      FROM per)
SELECT currency, CAST(rank AS INTEGER) AS rank, r.customer_id,
       (SELECT min(loyalty_tier) FROM dim_customers d WHERE d.customer_id = r.customer_id)
         AS loyalty_tier, revenue, transactions
FROM r WHERE rank <= 20"""

CUSTOMER_SUMMARY_FROM_SILVER_SQL = f"""
SELECT customer_id, count(*) AS transactions,
       count(DISTINCT CASE WHEN order_id <> 'UNKNOWN_Order' THEN order_id END) AS orders,
       {_ZERO_CENTS.format(c="CASE WHEN amount_quality_status = 'OK' AND currency = 'USD' THEN amount END")}
         AS revenue_usd,
       min(CASE WHEN order_date <> DATE '1900-01-01' THEN order_date END) AS first_order,
       max(CASE WHEN order_date <> DATE '1900-01-01' THEN order_date END) AS last_order
FROM transactions_all_sources GROUP BY customer_id"""

ORPHAN_REFERENCES_FROM_SILVER_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS reference,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {tbl} x WHERE x.{rcol} = t.{tcol}))
         AS unmatched,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {tbl} x WHERE x.{rcol} = t.{tcol})
                        AND t.{tcol} = '{sentinel}') AS sentinel,
       {_ZERO_CENTS.format(c=f"CASE WHEN NOT EXISTS (SELECT 1 FROM {tbl} x WHERE x.{rcol} = t.{tcol}) THEN amount END")}
         AS amount_total
FROM silver_transactions t""" for name, tcol, tbl, rcol, sentinel in (
    ("customer", "customer_id", "silver_customers", "customer_id", "UNKNOWN_CUSTID"),
    ("order", "order_id", "silver_orders", "order_id", "UNKNOWN_Order"),
    ("payment", "order_id", "silver_payments", "order_id", "UNKNOWN_Order"),
    ("product", "sku", "silver_products", "sku", "UNKNOWN_SKU")))

ORDERS_WITHOUT_TRANSACTIONS_FROM_SILVER_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY order_id
                                        ORDER BY ingested_at DESC, order_status NULLS LAST) AS rn
           FROM silver_orders)
SELECT order_id, (SELECT count(*) FROM silver_orders o WHERE o.order_id = r.order_id) AS order_rows,
       order_status AS latest_status,
       (SELECT min(order_date) FROM silver_orders o WHERE o.order_id = r.order_id) AS order_date
FROM r
WHERE rn = 1 AND order_id NOT IN (SELECT order_id FROM transactions_all_sources
                                  WHERE order_id IS NOT NULL)"""

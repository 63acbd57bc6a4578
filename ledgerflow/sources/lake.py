"""Reading and writing layer tables stored as Parquet under one root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw feeds as they land, one table each.
RAW_TABLES = ("cust_a_feed", "cust_c_feed", "order_a_feed", "order_c_feed",
              "product_feed", "payment_feed", "txn_xml", "txn_json")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def table_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; projections and filters prune the scan."""
    return spark.read.parquet(table_path(root, name))


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    For an intermediate that a plan uses more than once (so the costly work
    behind it runs once) and to cut long lineage: a lost executor recomputes
    from the written copy, not from the raw files. Being Parquet, later scans
    of it read only the columns they need.
    """
    from ledgerflow.session import scratch_path
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_replace(df: DataFrame, root: str, name: str) -> str:
    """Replace a table with a query result (full refresh). Returns its path.

    The result is written to its own location, so a query must not read the
    table it replaces.
    """
    path = table_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def table_append(df: DataFrame, root: str, name: str,
                 defaults: dict | None = None) -> str:
    """Append rows, filling omitted columns from ``defaults`` (name -> Column)."""
    if defaults:
        df = df.withColumns({k: v for k, v in defaults.items() if k not in df.columns})
    path = table_path(root, name)
    df.write.mode("append").parquet(path)
    return path

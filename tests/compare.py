"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from ledgerflow.sources.lake import RAW_TABLES


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 6))
    if isinstance(v, decimal.Decimal):
        return (1, round(float(v), 6))
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    return (4, str(v))


def normalized(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, duck_con, sql: str, columns: list[str] | None = None):
    """Same columns, same row count, same multiset of rows (floats to 1e-6)."""
    rel = duck_con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck = rel.fetchall()
    if columns is not None:
        assert spark_df.columns == columns, (spark_df.columns, columns)
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    got = normalized(spark_rows(spark_df))
    want = normalized(duck)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")


def duck_views(path: str):
    import duckdb
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con

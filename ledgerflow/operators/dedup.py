"""Keep-one-row-per-key operators and duplicate profiling.

Both keepers filter ``row_number() == 1`` over a window, which Spark plans
as a partial ``WindowGroupLimit`` before the shuffle and a final one after
it: every task keeps only its best row per key before sending anything, so a
key that holds a third of all rows still ships one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def rank_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column],
               row_num: str = "row_num") -> DataFrame:
    """Rows ranked first per key under ``order``; adds ``row_num`` (always 1, bigint)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(row_num, F.row_number().over(w))
              .filter(F.col(row_num) == 1)
              .withColumn(row_num, F.col(row_num).cast("bigint")))


def dedup_latest(df: DataFrame, keys: Sequence[str | Column], ts: str,
                 tiebreak: Sequence[str] | None = None, row_num: str = "row_num") -> DataFrame:
    """Keep the most recently ingested row per key; NULL keys group together.

    Ties on ``ts`` go to the smallest ``tiebreak`` columns, ascending with NULLs
    last (default: every other column in order), so the result is repeatable.
    """
    key_names = {k for k in keys if isinstance(k, str)}
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c != ts and c not in key_names]
    order = [F.col(ts).desc_nulls_last()] + [_asc(c) for c in tiebreak]
    return rank_first(df, keys, order, row_num)


def dedup_first_per_key(df: DataFrame, keys: Sequence[str | Column],
                        order: Sequence[str], row_num: str = "row_num") -> DataFrame:
    """Keep the row with the smallest ``order`` columns per key (ascending, NULLs last)."""
    return rank_first(df, keys, [_asc(c) for c in order], row_num)


def duplicate_profile(df: DataFrame, keys: Sequence[str], singles_only: bool = False) -> DataFrame:
    """Copies per key (NULLs form one value) and whether the key was seen once.

    A hash aggregate with map-side partial counts, so hot keys are pre-summed
    before the shuffle.
    """
    out = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
             .withColumn("singles", F.col("copies") == 1))
    return out.filter("singles") if singles_only else out

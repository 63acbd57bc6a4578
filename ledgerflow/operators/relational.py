"""Projection, filter, union and join operators shared by the table pipelines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Control-row markers: a key starting with '---' or containing 'END OF FILE'.
CONTROL_PATTERNS = ("---%", "%END OF FILE%")


def project_conform(df: DataFrame, mapping: Mapping[str, Column | str | None],
                    types: Mapping[str, str] | None = None) -> DataFrame:
    """Select, rename and NULL-pad a feed to a common shape.

    ``mapping`` is output name -> source column (name or Column), or None for
    a typed NULL (``types[name]``, string by default).
    """
    types = types or {}
    cols = []
    for name, source in mapping.items():
        if source is None:
            cols.append(F.lit(None).cast(types.get(name, "string")).alias(name))
        elif isinstance(source, str):
            cols.append(F.col(source).alias(name))
        else:
            cols.append(source.alias(name))
    return df.select(*cols)


def filter_required_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows whose key columns are NULL; blank keys pass."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def filter_active(df: DataFrame, col: str, ignore_case: bool = False) -> DataFrame:
    """Keep rows whose flag is exactly 'true' (any case with ``ignore_case``; spaces count)."""
    c = F.lower(F.col(col)) if ignore_case else F.col(col)
    return df.filter(c == "true")


def filter_control_rows(df: DataFrame, col: str,
                        patterns: Sequence[str] = CONTROL_PATTERNS) -> DataFrame:
    """Drop control rows (key LIKE any pattern, case-sensitive) and NULL keys."""
    cond = F.col(col).isNotNull()
    for p in patterns:
        cond = cond & ~F.col(col).like(p)
    return df.filter(cond)


def union_feeds(dfs: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns missing from a feed become NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def source_tag(feeds: Mapping[str, DataFrame], col: str = "source_system") -> DataFrame:
    """Union feeds labelled with their source, e.g. {'CLIENT_A': a, 'CLIENT_C': c}."""
    tagged = [df.select(F.lit(label).alias(col), *df.columns) for label, df in feeds.items()]
    return union_feeds(tagged)


def purge_header_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows where any checked column equals its own name; NULLs never remove a row."""
    is_header = F.lit(False)
    for c in cols:
        is_header = is_header | F.col(c).eqNullSafe(F.lit(c))
    return df.filter(~is_header)


def sort_output(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sort ascending with NULLs last (a range shuffle; use only for presentation)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def smallest_per_key(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: its smallest ``cols`` in order, NULLs last."""
    order = F.struct(*[part for c in cols for part in (F.col(c).isNull().alias(f"_{c}"), F.col(c))])
    best = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias("_best"))
    return best.select(key, *[F.col("_best")[c].alias(c) for c in cols])


def join_left_enrich(df: DataFrame, lookups: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Chain of left equi-joins adding the columns of each ``(lookup, key)``.

    Unmatched rows stay with NULLs and repeated lookup keys multiply rows. No broadcast is
    forced: the planner chooses by measured sizes, and adaptive execution splits the
    partitions of frequent keys.
    """
    for lookup, key in lookups:
        df = df.join(lookup, key, "left")
    return df

"""Aggregate and join-back helpers that replace windows over students, sittings and items.

A single shared login or stuck client can produce a third of all rows, which a window would send to
one task. An aggregation reduces them before the shuffle, and a skewed join can be split across tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def derive_columns(df: DataFrame, /, **columns: str | Column) -> DataFrame:
    """Add or replace columns in a single projection, from SQL expressions or Columns."""
    return df.withColumns(
        {
            name: F.expr(expr) if isinstance(expr, str) else expr
            for name, expr in columns.items()
        }
    )


def summarize(
    df: DataFrame, group_by: Sequence[str], /, **agg_exprs: str | Column
) -> DataFrame:
    """Compute the named aggregates per group, from SQL expressions or Columns."""
    aggregates = [
        F.expr(f"{expr} AS {name}") if isinstance(expr, str) else expr.alias(name)
        for name, expr in agg_exprs.items()
    ]
    return df.groupBy(*group_by).agg(*aggregates)


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using a predicate that can be pushed down."""
    return df.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in columns) or "true"
    )


def attach(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    hot_keys: bool = True,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with few rows per key. Key filters push down to both sides.

    Spark broadcasts the lookup if it is small enough. Otherwise AQE splits skewed partitions, but
    only if both sides read directly from a shuffle and nothing downstream relies on the join's
    partitioning. An upstream or downstream aggregate or join on the same keys would prevent that,
    so a tag unique to the inputs is added as an extra join key. Set ``hot_keys=False`` for facts
    without skew to omit the tag and allow reuse of existing partitioning or buckets.
    """
    aliases = {key: f"_lookup_{key}" for key in on}
    equality_op = "<=>" if match_nulls else "="
    conditions = [f"{key} {equality_op} {alias}" for key, alias in aliases.items()]
    if hot_keys:
        tag = 2**32 + zlib.crc32(repr((facts.columns, lookup.columns, how)).encode())
        # Always evaluates to the tag, which exceeds any hash. A literal would be constant-folded.
        tag_expr = f"greatest(hash({{}}), {tag})".format
        conditions.append(f"{tag_expr(on[0])} = {tag_expr(aliases[on[0]])}")
    joined = facts.join(
        lookup.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def flag_listed(
    facts: DataFrame, listed: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add a flag column that is true if the row's key exists in ``listed``, and null otherwise."""
    return attach(
        facts, listed.selectExpr(*on, f"true AS {name}").distinct(), on, "left"
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def sort_key(*columns: str) -> str:
    """Build a SQL sort key that orders rows by ``columns``, ascending with nulls last."""
    fields = (
        f"'null{i}', {column} IS NULL, 'value{i}', {column}"
        for i, column in enumerate(columns)
    )
    return f"named_struct({', '.join(fields)})"

"""Data profiling before cleaning: correlations, value types, join cardinality and timings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if
from pyspark.sql.types import NumericType, StringType

from examsieve.functions import digits_to_long, is_digit_string, pearson
from examsieve.operators.grouping import attach, derive_columns, summarize
from examsieve.operators.ranking import RangePartitionedGroups
from examsieve.schemas import ITEM_KEY
from examsieve.sources.scratch import stage

QUARTILES = {"q1_ms": 0.25, "median_ms": 0.5, "q3_ms": 0.75}
JOINED_ROWS_AS_BIGINT = """coalesce(
    try_cast(joined_rows AS BIGINT),
    raise_error(concat('A join has ', joined_rows, ' rows, which needs as_decimal.')))"""


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, over pairwise-complete rows.

    Rows with the same null pattern contribute to the same pairs, so moments are computed once per
    pattern. Each pair's correlation is then pooled from the within-pattern and between-pattern
    variation.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    name_literals = ", ".join(f"'{name}'" for name in columns)
    # Look up the product of columns i <= j by its index in ``pairs``.
    product_expr = (
        f"products[{{0}} * ({2 * len(columns) - 1} - {{0}}) DIV 2 + {{1}}]".format
    )
    ab = product_expr("least(i, j)", "greatest(i, j)")
    moments_struct = f"""struct(size, spans[i] AS a, spans[j] AS b,
                         {ab} AS ab, {product_expr("i", "i")} AS aa, {product_expr("j", "j")} AS bb)"""
    pair_moments = (
        _append_null_row(_compute_moments_by_null_pattern(df, columns, pairs))
        .selectExpr("*", f"posexplode(array({name_literals})) AS (i, column_a)")
        .selectExpr("*", f"posexplode(array({name_literals})) AS (j, column_b)")
        .selectExpr(
            "column_a", "column_b", f"if({ab} IS NULL, NULL, {moments_struct}) AS part"
        )
        .selectExpr("column_a", "column_b", "part.*")
    )
    pair_window = "OVER (PARTITION BY column_a, column_b)"
    mean_offset = (
        f"{{0}}.mean - sum(size * {{0}}.mean) {pair_window} / sum(size) {pair_window}"
    )
    return summarize(
        derive_columns(
            pair_moments, da=mean_offset.format("a"), db=mean_offset.format("b")
        ),
        ["column_a", "column_b"],
        pair_rows="coalesce(sum(size), 0)",
        correlation="""
            if(min(a.low) < max(a.high) AND min(b.low) < max(b.high),
               try_divide(sum(ab + size * da * db),
                          sqrt(sum(aa + size * da * da) * sum(bb + size * db * db))),
               NULL)""",
    )


def point_biserial(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Compute each feature's correlation with a binary (0/1) ``target``, and its mean per class."""
    feature_exprs = ", ".join(f"double({feature})" for feature in features)
    feature_values = _append_null_row(df.filter(f"{target} IN (0, 1)")).selectExpr(
        f"{target} AS target", f"posexplode(array({feature_exprs})) AS (place, value)"
    )
    feature_stats = summarize(
        derive_columns(feature_values, target="if(value IS NULL, NULL, target)"),
        ["place"],
        pair_rows="count(value)",
        mean_correct="avg(if(target = 1, value, NULL))",
        mean_wrong="avg(if(target = 0, value, NULL))",
        correlation=pearson("value", "target"),
    )
    name_literals = ", ".join(f"'{feature}'" for feature in features)
    return feature_stats.selectExpr(
        f"array({name_literals})[place] AS feature", "* EXCEPT (place)"
    )


def value_type_profile(df: DataFrame) -> DataFrame:
    """Count null, numeric and text values per column. Digit-only strings count as numeric."""
    agg_exprs = {"size": "count(*)"}
    for i, field in enumerate(df.schema):
        column = f"`{field.name}`"
        agg_exprs[f"filled{i}"] = f"count({column})"
        if isinstance(field.dataType, StringType):
            agg_exprs[f"numeric{i}"] = count_if(is_digit_string(column))
        else:
            is_numeric = isinstance(field.dataType, NumericType)
            agg_exprs[f"numeric{i}"] = f"count({column})" if is_numeric else "0L"
    stack_args = ", ".join(
        f"{name!r}, size - filled{i}, numeric{i}, filled{i} - numeric{i}"
        for i, name in enumerate(df.columns)
    )
    return summarize(df, [], **agg_exprs).selectExpr(
        f"""stack({len(df.columns)}, {stack_args})
            AS (column_name, null_values, numeric_values, text_values)"""
    )


def coerce_digit_strings(
    df: DataFrame, column: str, number_column: str, text_column: str
) -> DataFrame:
    """Parse digit strings into ``number_column`` and put unparsed values in ``text_column``."""
    parsed = derive_columns(df, **{number_column: digits_to_long(column)})
    return parsed.selectExpr(
        "*", f"if({number_column} IS NULL, {column}, NULL) AS {text_column}"
    )


def join_cardinality(
    left: DataFrame, right: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Compute the exact row count for each join type without running the join.

    ``on`` maps left to right join keys. Counts are reported both with null keys dropped and with
    null-safe matching. They are decimals, since a large join on a skewed key can overflow 64 bits.
    """
    keys = [f"key{i}" for i in range(len(on))]
    left_keys = left.selectExpr(*on.keys(), "true").toDF(*keys, "is_left")
    right_keys = right.selectExpr(*on.values(), "false").toDF(*keys, "is_left")
    key_counts = summarize(
        left_keys.unionByName(right_keys),
        keys,
        lefts="count_if(is_left)",
        rights="count_if(NOT is_left)",
    )
    # An unmatched row on the preserved side of an outer join still produces one output row.
    count_factors = {
        "inner": ("lefts", "rights"),
        "left": ("lefts", "greatest(rights, 1)"),
        "right": ("greatest(lefts, 1)", "rights"),
        "outer": ("greatest(lefts, 1)", "greatest(rights, 1)"),
    }
    null_key_filters = {
        "true": " AND ".join(f"{key} IS NOT NULL" for key in keys),
        "false": "true",
    }
    result_structs = ", ".join(
        f"""struct('{how}' AS join_type, {drop_nulls} AS drop_null_keys, coalesce(
                sum(CAST({left_count} AS DECIMAL(19, 0)) * {right_count}) FILTER (WHERE {condition}), 0
            ) AS joined_rows)"""
        for how, (left_count, right_count) in count_factors.items()
        for drop_nulls, condition in null_key_filters.items()
    )
    return summarize(key_counts, [], sizes=f"array({result_structs})").selectExpr(
        "inline(sizes)"
    )


def timing_profile(responses: DataFrame, min_milliseconds: float) -> DataFrame:
    """Profile response times per item and overall (null item name), with exact quartiles.

    ``would_recode`` counts the rows at or below ``min_milliseconds``. Quartiles are derived from
    running totals because the built-in ``percentile`` collects a group's distinct values in one task.
    """
    group_names = "if(content_item_name IS NULL, array(string(NULL)), array(NULL, content_item_name))"
    timings = responses.filter("milliseconds_used IS NOT NULL").selectExpr(
        f"explode({group_names}) AS content_item_name",
        "milliseconds_used AS ms",
        "response",
    )
    counts = summarize(
        _append_null_row(timings),
        [*ITEM_KEY, "ms"],
        seen="count(ms)",
        answers="count(response)",
    )
    ordered = RangePartitionedGroups(counts, ITEM_KEY, ["ms"])
    totals = summarize(
        ordered.rows,
        ITEM_KEY,
        answered="sum(answers)",
        mean_ms="try_divide(sum(double(ms) * answers), sum(answers))",
    )
    ranked = attach(
        ordered.with_total_before("answers", "below"),
        totals,
        ITEM_KEY,
        match_nulls=True,
    )
    profile = summarize(
        ranked,
        [*ITEM_KEY, "answered", "mean_ms"],
        squares="sum(answers * pow(ms - mean_ms, 2))",
        min_ms="min(ms) FILTER (WHERE answers > 0)",
        **{
            name: _interpolated_quantile(quantile)
            for name, quantile in QUARTILES.items()
        },
        max_ms="max(ms) FILTER (WHERE answers > 0)",
        non_positive="sum(if(ms <= 0, answers, 0))",
        would_recode=f"sum(if(ms <= {min_milliseconds}, seen, 0))",
    )
    stddev_expr = "if(answered > 1, sqrt(squares / (answered - 1)), NULL)"
    return derive_columns(profile, squares=stddev_expr).withColumnRenamed(
        "squares", "stddev_ms"
    )


def _compute_moments_by_null_pattern(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute the row count, column mean/min/max and sums of products for each null pattern.

    Values are centred on their pattern's means from a first pass, avoiding catastrophic cancellation.
    """
    not_null_flags = ", ".join(f"nvl2({name}, '1', '0')" for name in columns)
    pattern_expr = f"concat({not_null_flags})"
    values = df.selectExpr(
        f"{pattern_expr} AS pattern",
        *(f"double({name}) AS x{i}" for i, name in enumerate(columns)),
    )
    indices = range(len(columns))
    stats_exprs = (
        f"struct(avg(x{i}) AS mean, min(x{i}) AS low, max(x{i}) AS high)"
        for i in indices
    )
    pattern_stats = summarize(
        values, ["pattern"], size="count(*)", spans=f"array({', '.join(stats_exprs)})"
    )
    pattern_stats = stage(pattern_stats, "null-patterns")
    centred = attach(values, pattern_stats, ["pattern"], "left").selectExpr(
        "pattern", *(f"x{i} - spans[{i}].mean AS x{i}" for i in indices)
    )
    product_exprs = ", ".join(f"sum(x{i} * x{j})" for i, j in pairs)
    return summarize(centred, ["pattern"], products=f"array({product_exprs})").join(
        pattern_stats, "pattern"
    )


def _interpolated_quantile(quantile: float) -> str:
    rank = f"{quantile}D * (answered - 1)"
    low, high = (
        f"max(double(ms)) FILTER (WHERE {round_func}({rank}) BETWEEN below AND below + answers - 1)"
        for round_func in ("floor", "ceil")
    )
    return f"{low} + ({high} - {low}) * ({rank} - floor({rank}))"


def _append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so empty input still yields result rows. Statistics are unaffected."""
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    return df.unionByName(null_row, allowMissingColumns=True)

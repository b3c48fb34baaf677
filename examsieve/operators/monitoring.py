"""Lightweight metrics on raw data, for monitoring items between full cleaning runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from examsieve.functions import canonical_answer
from examsieve.operators.content import lowercase_item_names
from examsieve.operators.events import IS_SUBMISSION
from examsieve.operators.grouping import (
    attach,
    derive_columns,
    summarize,
    filter_not_null,
)
from examsieve.schemas import ITEM_KEY

TIMING_PERCENTILES = (5, 25, 50, 75, 95)
# The quantile sketch has a relative rank error of about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2^13 HyperLogLog registers estimate a distinct count with a standard error of about 1%.
REACH_PRECISION = 13


def estimate_timing_quantiles(events: DataFrame) -> DataFrame:
    """Compute the submission count and approximate response time percentiles for each item."""
    submissions = filter_not_null(
        events.filter(IS_SUBMISSION), ["item_name", "time_test_total"]
    )
    timings = submissions.selectExpr(
        "event_id", "lower(item_name) AS item_name", "time_test_total"
    )
    quantiles = ", ".join(str(percentile / 100) for percentile in TIMING_PERCENTILES)
    item_stats = summarize(
        timings.distinct(),
        ["item_name"],
        submissions="count(*)",
        times=f"percentile_approx(time_test_total, array({quantiles}), {QUANTILE_ACCURACY})",
    )
    percentile_exprs = (
        f"times[{i}] AS p{percentile:02d}_ms"
        for i, percentile in enumerate(TIMING_PERCENTILES)
    )
    return item_stats.selectExpr("item_name", "submissions", *percentile_exprs)


def estimate_item_reach(responses: DataFrame) -> DataFrame:
    """Estimate how many distinct students answered each item, per month and overall ('all').

    Only fixed-size HLL sketches are shuffled; an item's total is the union of its monthly sketches.
    """
    submitted = filter_not_null(
        responses, ["student_id", *ITEM_KEY, "item_submitted_timestamp"]
    )
    monthly_sketches = summarize(
        derive_columns(
            lowercase_item_names(submitted),
            month="trunc(date(item_submitted_timestamp), 'month')",
        ),
        [*ITEM_KEY, "month"],
        sketch=f"hll_sketch_agg(student_id, {REACH_PRECISION})",
    )
    month_label = "format_string('%04d-%02d', year(month), month(month))"
    period_sketches = monthly_sketches.selectExpr(
        "*", f"explode(array({month_label}, 'all')) AS period"
    )
    return summarize(
        period_sketches,
        [*ITEM_KEY, "period"],
        students="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def frequent_wrong_answers(responses: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Find answers making up at least ``min_share`` of an item's wrong answers, by exact count."""
    incorrect = filter_not_null(
        responses.filter("item_score = 0"), [*ITEM_KEY, "raw_response"]
    ).distinct()
    raw_counts = summarize(
        lowercase_item_names(incorrect), [*ITEM_KEY, "raw_response"], given="count(*)"
    )
    answer_counts = summarize(
        derive_columns(raw_counts, response=canonical_answer("raw_response")),
        [*ITEM_KEY, "response"],
        frequency="sum(given)",
    )
    # Both sides of this join reuse the shuffle that produces raw_counts.
    totals = summarize(raw_counts, ITEM_KEY, wrong_answers="sum(given)")
    with_totals = attach(answer_counts, totals, ITEM_KEY, match_nulls=True)
    return with_totals.filter(f"frequency / wrong_answers >= {float(min_share)}D")

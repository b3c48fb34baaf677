"""Section, sitting and student scores, based on question counts.

``p_total`` is the score per question offered, and ``p_plus`` is the score per question attempted.
Both may exceed 1, since an item can be worth several points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from examsieve.cleaning.facts import duration_aggregates
from examsieve.operators.grouping import attach, derive_columns, summarize
from examsieve.operators.ranking import RangePartitionedGroups
from examsieve.schemas import SITTING_KEY

SECTION_SCORES = (
    "num_attempted",
    "num_omitted",
    "num_scored",
    "raw_correct",
    "perc_attempted",
    "p_total",
    "p_plus",
)
STUDENT_SCORES = (
    "overall_correct",
    "overall_attempted",
    "overall_p_total",
    "overall_p_plus",
)


def attempt_aggregates(condition: str = "true") -> dict[str, str]:
    """Return SQL aggregates for attempt counts and raw score over rows matching ``condition``."""
    return {
        "num_attempted": f"count_if({condition} AND attempted)",
        "num_omitted": f"count_if({condition} AND NOT attempted)",
        "raw_correct": f"coalesce(sum(item_score) FILTER (WHERE {condition}), 0)",
    }


def with_rates(totals: DataFrame, offered_col: str) -> DataFrame:
    """Add the attempt rate and both scores to :func:`attempt_aggregates`; null if undefined."""
    return totals.selectExpr(
        "*",
        f"try_divide(num_attempted, {offered_col}) AS perc_attempted",
        f"try_divide(raw_correct, {offered_col}) AS p_total",
        "try_divide(raw_correct, num_attempted) AS p_plus",
    )


def aggregate_section_totals(
    responses: DataFrame, keys: Sequence[str] = SITTING_KEY
) -> DataFrame:
    """Aggregate attempts, score and duration by sitting and section."""
    return summarize(
        responses,
        [*keys, "section_title"],
        **attempt_aggregates(),
        num_scored="coalesce(sum(is_scored), 0)",
        section_minutes=duration_aggregates()["total_minutes"],
    )


def score_sections(sections: DataFrame, section_map: DataFrame) -> DataFrame:
    """Join section totals to their limits in the section map and add rates; drop unmapped rows."""
    mapped = attach(sections, section_map, ["template_name", "section_title"])
    return with_rates(mapped, "section_questions")


def score_students(
    responses: DataFrame, scope: Sequence[str] = (), *, pooled: bool
) -> DataFrame:
    """Compute each student's overall scores across all their responses.

    The number offered is the count of distinct items seen by the student or, if ``pooled``, by
    any student.
    """
    student_keys = [*scope, "student_id"]
    item_count_expr = "count(DISTINCT content_item_name)"
    aggregates = {
        "overall_correct": "coalesce(sum(item_score), 0)",
        "overall_attempted": "count_if(attempted)",
    }
    if not pooled:
        totals = summarize(
            responses, student_keys, **aggregates, offered=item_count_expr
        )
    elif scope:
        pool_sizes = summarize(responses, scope, offered=item_count_expr)
        totals = attach(
            summarize(responses, student_keys, **aggregates), pool_sizes, scope
        )
    else:
        pool_size = summarize(responses, [], offered=item_count_expr).scalar()
        totals = derive_columns(
            summarize(responses, student_keys, **aggregates), offered=pool_size
        )
    return totals.selectExpr(
        "* EXCEPT (offered)",
        "try_divide(overall_correct, offered) AS overall_p_total",
        "try_divide(overall_correct, overall_attempted) AS overall_p_plus",
    )


def session_order(sittings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Number each student's sittings from 1 by creation time, excluding null timestamps."""
    keys = [*scope, "student_id"]
    order_by = ["timestamp_created", "activity_id"]
    dated = sittings.filter("timestamp_created IS NOT NULL").selectExpr(
        *keys, *order_by
    )
    ranked = RangePartitionedGroups(dated, keys, order_by).with_total_before(
        "1", "earlier"
    )
    return ranked.selectExpr(*scope, "activity_id", "int(earlier + 1) AS session_order")

"""Item, sitting and student reports built from cleaned responses.

All reports exclude repeat exposures, which add no information about an item. Lists are built with a
two-stage aggregation, so they are collected from a few distinct values instead of every response.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from examsieve.operators.content import get_current_versions
from examsieve.operators.grouping import attach, derive_columns, summarize
from examsieve.schemas import ITEM_KEY, SITTING_KEY, VERSION_KEY

IS_SEEN = "NOT item_status <=> 'not-reached'"
_TOTAL_SCORE_EXPR = "coalesce(sum(item_score), 0)"
_ITEM_AGGREGATIONS = {
    "count_seen": f"count_if({IS_SEEN})",
    "count_att": "count_if(attempted)",
    "total_score": _TOTAL_SCORE_EXPR,
    "first_date": "min(timestamp_created)",
    "last_date": "max(timestamp_created)",
}


def first_exposures(cleaned: DataFrame) -> DataFrame:
    """Filter cleaned responses to each student's first exposure to an item version."""
    return cleaned.filter("NOT repeat_omitted")


def item_statistics(
    cleaned: DataFrame, versions: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute exposure counts, attempt counts and difficulty per item, pooled across versions.

    ``p_value`` is the mean score per attempt divided by the current version's maximum points.
    """
    position_keys = [*scope, *ITEM_KEY, "template_name", "item_section_position"]
    stats = summarize(
        summarize(first_exposures(cleaned), position_keys, **_ITEM_AGGREGATIONS),
        [*scope, *ITEM_KEY],
        forms="array_join(sort_array(collect_set(template_name)), ',')",
        positions="sort_array(collect_set(item_section_position))",
        count_seen="sum(count_seen)",
        count_att="sum(count_att)",
        total_score="sum(total_score)",
        first_date="min(first_date)",
        last_date="max(last_date)",
    )
    return attach(
        stats, get_current_versions(versions), ITEM_KEY, "left", hot_keys=False
    ).selectExpr(
        *scope,
        *ITEM_KEY,
        "forms",
        "array_join(CAST(positions AS ARRAY<STRING>), ',') AS display_positions",
        "interaction_tags",
        "count_seen",
        "count_att",
        "total_score",
        "try_divide(total_score, count_att) AS avg_score",
        "try_divide(try_divide(total_score, count_att), max_points) AS p_value",
        "correct_answer",
        "max_points",
        "count_choices",
        "first_date",
        "last_date",
    )


def item_statistics_by_form(
    cleaned: DataFrame, inferred_keys: DataFrame, versions: DataFrame
) -> DataFrame:
    """Aggregate attempts and scores per item and form, and join each item's inferred answer key.

    Items without an inferred key are dropped.
    """
    group_cols = [*ITEM_KEY, "template_name", "template_id"]
    stats = summarize(first_exposures(cleaned), group_cols, **_ITEM_AGGREGATIONS)
    keys_with_metadata = attach(
        inferred_keys, versions, VERSION_KEY, "left", hot_keys=False
    )
    return attach(stats, keys_with_metadata, ITEM_KEY, hot_keys=False).selectExpr(
        *group_cols,
        "count_att",
        "count_seen",
        "total_score AS num_correct",
        "first_date",
        "last_date",
        "content_item_id",
        "item_section_position",
        "inferred_key",
        "interaction_tags",
        "count_choices",
    )


def activity_summary(cleaned: DataFrame) -> DataFrame:
    """Summarize each sitting's score relative to the points offered and the points attempted."""
    sitting_cols = [
        "template_name",
        "timestamp_created",
        "timestamp_completed",
        "num_attempted",
    ]
    return _aggregate_sitting_totals(cleaned, sitting_cols).selectExpr(
        "activity_id",
        "student_id",
        *sitting_cols,
        "score AS raw_correct",
        "points_offered",
        "points_attempted",
        "try_divide(score, points_offered) AS p_total",
        "try_divide(score, points_attempted) AS p_plus",
    )


def student_summary(cleaned: DataFrame, test_map: DataFrame | None) -> DataFrame:
    """Return each student's points-weighted score across all forms taken, and their ``form_list``.

    ``total_panel`` is the question count across all forms in the test map. Practice banks have no
    fixed count, so without a map it falls back to the count across the student's own sittings.
    """
    sitting_cols = (
        ["template_name", "row_count"] if test_map is None else ["template_name"]
    )
    panel_agg = {"total_panel": "sum(row_count)"} if test_map is None else {}
    students = summarize(
        _aggregate_sitting_totals(cleaned, sitting_cols),
        ["student_id"],
        form_list="sort_array(collect_set(template_name))",
        total_seen="sum(points_seen)",
        total_att="sum(points_attempted)",
        total_correct="sum(score)",
        **panel_agg,
    )
    if test_map is not None:
        question_count = summarize(
            test_map, [], questions="coalesce(sum(num_questions), 0)"
        )
        students = derive_columns(students, total_panel=question_count.scalar())
    return students.selectExpr(
        "student_id",
        "bigint(size(form_list)) AS forms_taken",
        "array_join(form_list, ',') AS forms",
        "total_panel",
        "total_seen",
        "total_att",
        "total_correct",
        "try_divide(total_correct, total_seen) AS panel_p_total",
        "try_divide(total_correct, total_att) AS panel_p_plus",
        "form_list",
    )


def student_item_totals(cleaned: DataFrame) -> DataFrame:
    """Return each student's question counts, per-question score and date range across all forms."""
    return summarize(
        _aggregate_sitting_totals(cleaned, ["template_name", "timestamp_created"]),
        ["student_id"],
        forms_taken="bigint(size(collect_set(template_name)))",
        test_seen="sum(answers)",
        test_att="sum(attempts)",
        test_correct="sum(score)",
        first_test_date="min(timestamp_created)",
        last_test_date="max(timestamp_created)",
        test_p_total="try_divide(sum(score), sum(answers))",
        test_p_plus="try_divide(sum(score), sum(attempts))",
    )


def _aggregate_sitting_totals(
    cleaned: DataFrame, sitting_cols: Sequence[str]
) -> DataFrame:
    points_template = "coalesce(sum(max_points) FILTER (WHERE {}), 0)"
    return summarize(
        first_exposures(cleaned),
        [*SITTING_KEY, *sitting_cols],
        answers="count(*)",
        attempts="count_if(attempted)",
        score=_TOTAL_SCORE_EXPR,
        points_offered=points_template.format("true"),
        points_seen=points_template.format(IS_SEEN),
        points_attempted=points_template.format("item_status = 'responded'"),
    )

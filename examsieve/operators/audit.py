"""Data quality checks on responses and content, for analysts to review before using a report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from examsieve.operators.content import get_current_versions, build_version_history
from examsieve.operators.grouping import attach, flag_listed, summarize
from examsieve.operators.matrices import gather_cells, collect_pivot_values, pivot_cells
from examsieve.schemas import ITEM_KEY, SITTING_KEY, VERSION_KEY


def no_response_students(responses: DataFrame) -> DataFrame:
    """Return students who were given items but never ``attempted`` any."""
    sittings = summarize(
        responses, SITTING_KEY, answers="count(*)", attempts="count_if(attempted)"
    )
    students = summarize(
        sittings,
        ["student_id"],
        sittings="count(*)",
        response_rows="sum(answers)",
        attempts="sum(attempts)",
    )
    return students.filter("attempts = 0").drop("attempts")


def status_violations(
    responses: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return responses whose status contradicts their answer, score or ``attempted`` flag."""
    is_violation = """
        CASE item_status
            WHEN 'responded' THEN response IS NULL OR item_score IS NULL OR NOT attempted
            WHEN 'not-reached' THEN response IS NOT NULL OR item_score IS NOT NULL OR attempted
            WHEN 'omitted' THEN response != '0' OR item_score = 1 OR attempted
        END"""
    output_cols = [
        "item_position",
        "content_item_id",
        "item_status",
        "response",
        "item_score",
    ]
    return responses.filter(is_violation).selectExpr(
        *SITTING_KEY, *output_cols, *extra_cols
    )


def check_item_list_coverage(item_list: DataFrame, versions: DataFrame) -> DataFrame:
    """Flag whether each listed item ``matched`` a prepared version."""
    flagged = flag_listed(item_list, versions, ITEM_KEY, "is_known")
    return flagged.selectExpr("* EXCEPT (is_known)", "is_known IS NOT NULL AS matched")


def item_version_audit(prepared: DataFrame, versions: DataFrame) -> DataFrame:
    """Return grading eligibility and student counts for each used version of a multi-version item.

    All versions are eligible if they share one answer key, only the current one if keys differ,
    and none if there is no key.
    """
    revised = (
        build_version_history(versions)
        .filter("version_count > 1")
        .selectExpr(
            *VERSION_KEY,
            "correct_answer",
            "last_modified",
            "declared_keys = 1 OR (declared_keys > 1 AND is_current) AS considered_for_grading",
        )
    )
    exposures = attach(
        prepared.selectExpr(*VERSION_KEY, "student_id"), revised, VERSION_KEY
    )
    return summarize(exposures, revised.columns, students="count(DISTINCT student_id)")


def item_change_flags(versions: DataFrame) -> DataFrame:
    """Return each item's current version, with flags for answer key, version and choice changes."""
    return get_current_versions(versions).selectExpr(
        *ITEM_KEY,
        "content_item_id",
        "correct_answer",
        "count_choices",
        "interaction_tags",
        "version_count",
        "version_count > 1 AS multi_version",
        "key_changed",
        "choices_changed",
    )


def item_sample_sizes(prepared: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Count students per item before cleaning, and attempts per item and form after cleaning."""
    before = summarize(prepared, ITEM_KEY, initial_count="count(DISTINCT student_id)")
    after = summarize(
        cleaned, [*ITEM_KEY, "template_id"], after_cleaning="count_if(attempted)"
    )
    sizes = attach(after, before, ITEM_KEY, hot_keys=False)
    return sizes.selectExpr(*ITEM_KEY, "template_id", "initial_count", "after_cleaning")


def score_frequencies(cleaned: DataFrame) -> DataFrame:
    """Count students per item and score, with separate omitted and not-reached buckets."""
    return _count_frequencies(cleaned, "item_score", "scored", "score")


def response_frequencies(cleaned: DataFrame) -> DataFrame:
    """Count students per item and response, with separate omitted and not-reached buckets."""
    return _count_frequencies(cleaned, "response", "answered", "response")


def pivot_frequencies(frequencies: DataFrame, value_col: str) -> DataFrame:
    """Pivot score or response frequencies to one row per item and one column per value or bucket."""
    labelled = frequencies.selectExpr(
        "*", f"coalesce(string({value_col}), bucket) AS label"
    )
    cells = summarize(labelled, [*ITEM_KEY, "label"], frequency="sum(frequency)")
    labels = collect_pivot_values(labelled, "label", [value_col])
    gathered = gather_cells(cells, *ITEM_KEY, "label", labels, ["frequency"])
    return pivot_cells(gathered, *ITEM_KEY, labels, "frequency", 0)


def build_item_overview(audit_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate the audit tables into one row of counts per listed or cleaned item."""
    bucket_expr = "if(bucket = '{0}', frequency, 0) AS {0}".format
    projections = {
        "matched_items": ["matched"],
        "unmatched_items": ["matched"],
        "item_sample_sizes": ["true AS matched", "initial_count", "after_cleaning"],
        "score_frequencies": [bucket_expr("scored"), bucket_expr("omitted")],
        "response_frequencies": ["int(bucket = 'answered') AS distinct_answers"],
        "status_violations": ["1 AS violations"],
        "item_version_audit": ["1 AS audited_versions"],
    }
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (
            audit_tables[name].selectExpr(*ITEM_KEY, *exprs)
            for name, exprs in projections.items()
        ),
    )
    aggs = {"matched": "bool_and(matched)", "initial_count": "max(initial_count)"}
    sums = {
        name: f"coalesce(sum({name}), 0)"
        for name in unioned.drop(*ITEM_KEY, *aggs).columns
    }
    return summarize(unioned, ITEM_KEY, **aggs, **sums).filter("matched IS NOT NULL")


def _count_frequencies(
    cleaned: DataFrame, column: str, bucket: str, name: str
) -> DataFrame:
    has_value = "coalesce(item_status, 'omitted') NOT IN ('omitted', 'not-reached')"
    combinations = (
        cleaned.filter(f"{column} IS NOT NULL OR NOT {has_value}")
        .selectExpr("student_id", *ITEM_KEY, column, "item_status")
        .distinct()
        .selectExpr(
            *ITEM_KEY,
            f"if({has_value}, '{bucket}', coalesce(item_status, 'omitted')) AS bucket",
            f"if({has_value}, {column}, NULL) AS {name}",
        )
    )
    return summarize(combinations, [*ITEM_KEY, "bucket", name], frequency="count(*)")

"""Helpers to format and sort reports for export, and to compute totals for the written tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, lit

from examsieve.cleaning import CleaningRun
from examsieve.cleaning.ledger import count_before_and_after
from examsieve.operators import lists, matrices
from examsieve.operators.grouping import flag_listed, stack, summarize
from examsieve.operators.reports import first_exposures
from examsieve.plans.parameters import LoadingOptions
from examsieve.schemas import CLEANED_RESPONSES, ITEM_KEY, SCORED_RESPONSES, SITTING_KEY
from examsieve.sources.scratch import stage


def item_list_effect(cleaned: DataFrame, item_order: DataFrame | None) -> DataFrame:
    """Count rows, items, students and sittings before and after filtering by the item list."""
    if item_order is None:
        return count_before_and_after(cleaned, "true")
    return count_before_and_after(
        flag_listed(cleaned, item_order, ITEM_KEY, "is_listed"), "is_listed"
    )


def get_export_columns(
    cleaned: DataFrame, options: LoadingOptions = LoadingOptions()
) -> list[str]:
    """Return the cleaned response columns to export.

    Standard columns come first, then requested columns, then any bank and section scores.
    """
    requested_cols = [*options.extra_columns, *options.item_info_columns]
    export_cols = [*CLEANED_RESPONSES.names, *requested_cols]
    if "overall_correct" in cleaned.columns:
        export_cols += SCORED_RESPONSES.names
    return [name for name in dict.fromkeys(export_cols) if name in cleaned.columns]


def format_responses_for_export(
    cleaned: DataFrame, options: LoadingOptions = LoadingOptions()
) -> DataFrame:
    """Select the export columns and sort by student, sitting and display position."""
    # The last two keys avoid skew by letting the sort split a very large sitting across tasks.
    sort_cols = [
        *SITTING_KEY,
        "item_section_position",
        "item_position",
        "content_item_id",
    ]
    return cleaned.selectExpr(*get_export_columns(cleaned, options)).orderBy(*sort_cols)


def sort_rejects_for_export(rejects: DataFrame) -> DataFrame:
    """Sort rejects by student, form ID, enrollment and reason."""
    return rejects.orderBy("student_id", "template_id", "enrollment_id", "reason")


def sort_funnel_for_export(funnel: DataFrame) -> DataFrame:
    """Coalesce the funnel (one row per rule) for single-file output and sort it in rule order."""
    return funnel.coalesce(1).sortWithinPartitions("step")


def sort_by_item_list(
    item_report: DataFrame, item_order: DataFrame | None
) -> DataFrame:
    """Filter an item report to the listed items and sort by list position, then by name."""
    filtered = lists.restrict_to_items(item_report, item_order)
    return filtered.orderBy(asc_nulls_last("ordinal"), *ITEM_KEY).drop("ordinal")


def build_funnel_and_rejects(run: CleaningRun) -> dict[str, DataFrame]:
    """Return a run's funnel and rejects, sorted for export."""
    return {
        "cleaning_funnel": sort_funnel_for_export(run.funnel()),
        "reject_ledger": sort_rejects_for_export(run.rejects()),
    }


def pivot_student_summary(students: DataFrame) -> DataFrame:
    """Pivot the student summary to one column per form taken by any student."""
    forms = matrices.collect_pivot_values(
        students.selectExpr("explode(form_list) AS form"), "form"
    )
    return matrices.with_form_columns(students, forms)


def build_wide_matrices(
    cleaned: DataFrame,
    item_order: DataFrame | None,
    style: matrices.MatrixStyle,
    columns: Mapping[str, str] = matrices.MATRIX_VALUE_COLUMNS,
) -> dict[str, DataFrame]:
    """Build a wide student-by-item matrix for each entry in ``columns``.

    Uses the items in ``item_order`` if provided, otherwise all items sorted by name.
    """
    if item_order is None:
        items = matrices.collect_pivot_values(first_exposures(cleaned), *ITEM_KEY)
    else:
        items = matrices.collect_pivot_values(item_order, *ITEM_KEY, ["ordinal"])
    cells = matrices.build_matrix_cells(
        cleaned, style, {column: column for column in columns.values()}
    )
    cell_cols = {name: f"{column}_cell" for name, column in columns.items()}
    grouped = matrices.gather_cells(
        cells, "student_id", *ITEM_KEY, items, sorted({*cell_cols.values()})
    )
    staged = stage(grouped, "matrix-rows")
    sorted_rows = {
        col: matrices.sort_by_key(staged, "student_id", col)
        for col in cell_cols.values()
    }
    return {
        name: matrices.pivot_cells(
            sorted_rows[col], "student_id", items, col, style.not_seen_code
        )
        for name, col in cell_cols.items()
    }


def compute_table_totals(
    tables: Mapping[str, DataFrame], score_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each table's ``row_count`` and ``score_sum`` (null if it has no score column)."""
    score_exprs = {name: (score_columns or {}).get(name, "NULL") for name in tables}
    tagged_dfs = []
    for name, df in tables.items():
        default_score = "NULL" if score_exprs[name] == "NULL" else 0
        metrics = df.selectExpr("1 AS size", f"double({score_exprs[name]}) AS score")
        padded = metrics.union(
            df.sparkSession.sql(f"VALUES (0, double({default_score}))")
        )
        tagged_dfs.append(padded.withColumn("table_name", lit(name)))
    return summarize(
        stack(tagged_dfs), ["table_name"], row_count="sum(size)", score_sum="sum(score)"
    )

"""Jobs that clean the responses and report on items, sittings and students."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examsieve.cleaning import PROJECT, CleaningSettings
from examsieve.operators import keys, lists, matrices, reports
from examsieve.operators.matrices import MatrixStyle
from examsieve.plans import exports, steps
from examsieve.schemas import ITEM_KEY, SITTING_KEY
from examsieve.sources.bundle import ReportFolder
from examsieve.sources.scratch import stage, temporary_stages
from examsieve.sources.tables import Tables


@temporary_stages()
def item_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CleaningSettings = PROJECT,
) -> DataFrame:
    """Return each question's seen count, attempt count and difficulty. Also writes CSV."""
    tables = Tables(spark, data_dir)
    versions_df = steps.versions(tables)
    cleaned_df = steps.start_scoring_run(
        tables, settings, item_versions=versions_df
    ).cleaned()
    return _write_report(
        "item_statistics", reports.item_statistics(cleaned_df, versions_df), output_dir
    )


@temporary_stages()
def item_statistics_by_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CleaningSettings = PROJECT,
) -> DataFrame:
    """Return each question's inferred key and per-form attempts and score. Also writes CSV."""
    tables = Tables(spark, data_dir)
    versions_df = steps.versions(tables)
    run = steps.start_run(tables, settings, item_versions=versions_df)
    inferred_keys_df = keys.infer_keys(run.prepared_rows())
    report_df = reports.item_statistics_by_form(
        run.cleaned(), inferred_keys_df, versions_df
    )
    return _write_report("item_statistics_by_form", report_df, output_dir)


@temporary_stages()
def activity_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CleaningSettings = PROJECT,
) -> DataFrame:
    """Return the points-weighted score of each cleaned sitting. Also writes CSV."""
    cleaned_df = steps.start_scoring_run(Tables(spark, data_dir), settings).cleaned()
    return _write_report(
        "activity_summary", reports.activity_summary(cleaned_df), output_dir
    )


@temporary_stages()
def student_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CleaningSettings = PROJECT,
) -> DataFrame:
    """Return each student's points-weighted score across all forms.

    Also writes CSV, with an ``incl_<form>`` column for each form.
    """
    run = steps.start_scoring_run(Tables(spark, data_dir), settings)
    test_map = None if settings.question_bank else run.test_map
    summary_df = stage(
        reports.student_summary(run.cleaned(), test_map), "student-summary", keep=True
    )
    ReportFolder(spark, output_dir).write(
        student_summary=exports.pivot_student_summary(summary_df)
    )
    return summary_df.drop("form_list")


def student_item_totals(
    spark: SparkSession, data_dir: str, settings: CleaningSettings = PROJECT
) -> DataFrame:
    """Return each student's question counts after cleaning, with first and last test dates."""
    cleaned_df = steps.start_scoring_run(Tables(spark, data_dir), settings).cleaned()
    return reports.student_item_totals(cleaned_df)


def student_item_matrix(
    spark: SparkSession,
    data_dir: str,
    settings: CleaningSettings = PROJECT,
    style: MatrixStyle = MatrixStyle(),
) -> DataFrame:
    """Return each student's score, answer and time for every item administered to them.

    Omitted and not-reached items are coded as such.
    """
    cleaned_df = steps.start_run(Tables(spark, data_dir), settings).cleaned()
    return matrices.build_matrix_cells(cleaned_df, style)


@temporary_stages()
def export_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CleaningSettings = PROJECT,
    style: MatrixStyle = MatrixStyle(),
) -> DataFrame:
    """Write the three wide matrices in item list order and return cell counts per column."""
    tables = Tables(spark, data_dir)
    cleaned_df = steps.start_run(tables, settings).cleaned()
    wide_matrices = exports.build_wide_matrices(
        cleaned_df, steps.item_list(tables), style
    )
    report_folder = ReportFolder(spark, output_dir)
    report_folder.write(**wide_matrices)
    exported_matrices = {name: report_folder.read(name) for name in wide_matrices}
    return matrices.count_cells(
        exported_matrices, wide_matrices["score"].columns[1:], style
    )


def restrict_to_item_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CleaningSettings = PROJECT,
    list_name: str = steps.REPORT_LIST_NAME,
) -> DataFrame:
    """Return the cleaned responses filtered to the item list, with each item's list position.

    Writes 'item_list_effect': the row, item, student and sitting counts before and after filtering.
    """
    tables = Tables(spark, data_dir)
    item_list_df = steps.item_list(tables, list_name)
    cleaned_df = steps.start_scoring_run(tables, settings).cleaned()
    ReportFolder(spark, output_dir).write(
        item_list_effect=exports.item_list_effect(cleaned_df, item_list_df)
    )
    return lists.restrict_to_items(cleaned_df, item_list_df).selectExpr(
        *SITTING_KEY,
        "item_position",
        *ITEM_KEY,
        "ordinal",
        "item_score",
        "attempted",
        "num_attempted",
        "raw_correct",
    )


def _write_report(name: str, report_df: DataFrame, output_dir: str | None) -> DataFrame:
    report_df = stage(report_df, "report", keep=True)
    ReportFolder(report_df.sparkSession, output_dir).write(**{name: report_df})
    return report_df

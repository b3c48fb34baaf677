"""Jobs that select cohorts and reconstruct responses from the warehouse and the event log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from examsieve.operators import cohort, events
from examsieve.plans import steps
from examsieve.plans.parameters import LoadingOptions, read_parameters
from examsieve.schemas import INSTANCE_KEY, SITTING_KEY, VERSION_KEY
from examsieve.sources.tables import Tables
from examsieve.sources.warehouse import WarehouseTable, fetch_item_keys


def read_warehouse(
    spark: SparkSession,
    data_dir: str,
    source_format: str = "parquet",
    source_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fetch warehouse answer keys and points for the item IDs and names in the content extract.

    Accepts any Spark data source format and options. Defaults to the catalogue in ``data_dir``.
    """
    tables = Tables(spark, data_dir)
    options = source_options or {"path": tables.path("item_catalogue")}
    return fetch_item_keys(
        WarehouseTable(source_format, options), tables["content_info"]
    )


def non_test_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude staff and test accounts, based on each person's latest email address."""
    return cohort.exclude_test_accounts(Tables(spark, data_dir)["contacts"])


def select_cohort(
    spark: SparkSession, data_dir: str, parameter_file: str | None = None
) -> DataFrame:
    """Select a project's sittings by date, source system, form, program and account type."""
    cohort_filters = read_parameters(spark, parameter_file, "nursing_cohort").cohort
    return steps.load_cohort_sittings(
        Tables(spark, data_dir), cohort_filters
    ).selectExpr(
        "activity_id",
        "student_id",
        "history_db_id",
        "enrollment_id",
        "person_id",
        "template_name",
        "timestamp_completed",
    )


def excluded_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the free-trial, companion and repeat-purchase enrollments excluded from analysis."""
    tables = Tables(spark, data_dir)
    return cohort.excluded_enrollments(tables["enrollments"], tables["products"])


def latest_item_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event and the latest submission for each item instance."""
    return events.latest_events(Tables(spark, data_dir)["item_events"]).selectExpr(
        *INSTANCE_KEY,
        "last_event.event_id AS last_event_id",
        "last_event.event_type AS last_event_type",
        "last_event.time_test_total AS last_milliseconds",
        "last_event.time_review_total",
        "submission.event_id AS submission_event_id",
        "submission.event_timestamp AS submitted_timestamp",
        "submission.choice_native_position AS raw_response",
        "submission.item_score",
    )


def rebuild_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each student's final answer, time and status per item from the raw event log."""
    tables = Tables(spark, data_dir)
    return events.rebuild_responses(
        tables["item_events"], steps.build_log_context(tables)
    )


def rescore_rationale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses with rationale items rescored from the event log."""
    rescored = steps.load_complete_responses(
        Tables(spark, data_dir), LoadingOptions(rescore_rationale=True)
    )
    score_cols = ["extract_score", "item_score", "rescored"]
    return rescored.selectExpr(
        *SITTING_KEY, "item_position", *VERSION_KEY, "item_status", *score_cols
    )


def extract_log_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row, status, score and timing mismatches between the extract and the event log."""
    tables = Tables(spark, data_dir)
    event_log = tables["item_events"]
    context = steps.build_log_context(tables)
    rebuilt = events.rebuild_responses(event_log, context, keep_copies=True)
    return events.find_extract_log_mismatches(tables["responses"], rebuilt)


def answer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize resubmissions and the resulting score gains and losses per item version."""
    return events.summarize_answer_changes(Tables(spark, data_dir)["item_events"])

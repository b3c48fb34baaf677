"""Streaming jobs that process all available input in a data folder and return the result.

Reuse the same ``state_dir`` to resume from the last checkpoint. If it is omitted, the job starts
with empty state in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examsieve.operators.events import LogContext
from examsieve.operators.grouping import summarize
from examsieve.sources.tables import Tables
from examsieve.streaming.answers import (
    LatestSubmissions,
    LiveItemStatistics,
    LiveResponses,
)
from examsieve.streaming.extracts import ExtractIngestion, RepeatExposures
from examsieve.streaming.traffic import (
    AnswersAfterCompletion,
    HourlySubmissions,
    WorkSessions,
)


def stream_latest_submissions(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Keep each item instance's latest submitted answer up to date."""
    return LatestSubmissions(
        Tables(spark, data_dir).stream("item_events"), state_dir
    ).catch_up()


def stream_rebuild_responses(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain the response table from the item log, so cleaning can run without a data pull."""
    tables = Tables(spark, data_dir)
    context = LogContext.of(
        tables["activities"], tables["activity_events"], tables["item_catalogue"]
    )
    return LiveResponses(tables.stream("item_events"), context, state_dir).catch_up()


def stream_item_statistics(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update attempts and p-value (easiness) per item version as answers arrive or change."""
    tables = Tables(spark, data_dir)
    events_df = tables.stream("item_events")
    return LiveItemStatistics(events_df, tables["item_catalogue"], state_dir).catch_up()


def stream_hourly_submissions(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count total, too-fast and late-arriving submissions per form and hour."""
    tables = Tables(spark, data_dir)
    events_df = tables.stream("item_events")
    return HourlySubmissions(events_df, tables["activities"], state_dir).catch_up()


def stream_work_sessions(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Sessionize each sitting's events to reveal interruptions and stuck clients."""
    return WorkSessions(
        Tables(spark, data_dir).stream("item_events"), state_dir
    ).catch_up()


def stream_answers_after_completion(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Flag answers submitted after their sitting was completed."""
    tables = Tables(spark, data_dir)
    streams = tables.stream("item_events"), tables.stream("activity_events")
    return AnswersAfterCompletion(*streams, state_dir).catch_up()


def stream_repeat_exposures(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Track which students were shown the same item version in multiple sittings."""
    tables = Tables(spark, data_dir)
    return RepeatExposures(
        tables.stream("responses"), tables["activities"], state_dir
    ).catch_up()


def stream_extract_intake(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Ingest arriving response files and return each sitting's record count and total score."""
    records_df = ExtractIngestion(
        Tables(spark, data_dir).stream("extract_lines"), state_dir
    ).catch_up()
    return summarize(
        records_df,
        ["activity_id", "pull_id"],
        records="count(*)",
        total_score="coalesce(sum(item_score), 0)",
    )

"""Jobs that profile the raw tables before cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from examsieve.cleaning import CleaningSettings
from examsieve.operators import monitoring, profiling
from examsieve.operators.grouping import stack
from examsieve.operators.prepare import conform_raw_responses
from examsieve.schemas import SITTING_KEY
from examsieve.sources.tables import Tables

_POSITION_COLUMNS = ("item_position", "item_section_position")
_REVIEW_COLUMNS = (
    "is_reviewed",
    "milliseconds_review_total",
    "milliseconds_review_explanation",
)
_SCORING_COLUMNS = ("is_scored", "scored_response", "field_test", "item_score")

# Joins that analysts run on the responses, as name -> (right table, join key mapping).
_JOINS = {
    "sitting": ("activities", {"activity_id": "activity_id"}),
    "student": ("activities", {"student_id": "student_id"}),
    "item": ("item_events", {"content_item_id": "item_id"}),
}


def correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (
        *_POSITION_COLUMNS,
        "milliseconds_used",
        *_SCORING_COLUMNS,
        *_REVIEW_COLUMNS,
    ),
) -> DataFrame:
    """Compute pairwise correlations between numeric response columns."""
    return profiling.correlation_matrix(Tables(spark, data_dir)["responses"], columns)


def point_biserial(
    spark: SparkSession,
    data_dir: str,
    target: str = "scored_response",
    features: Sequence[str] = (
        "milliseconds_used",
        *_POSITION_COLUMNS,
        *_REVIEW_COLUMNS,
    ),
) -> DataFrame:
    """Compute point-biserial correlations of correctness with time, position and review columns."""
    return profiling.point_biserial(
        Tables(spark, data_dir)["responses"], target, features
    )


def value_type_profile(
    spark: SparkSession, data_dir: str, table: str = "responses"
) -> DataFrame:
    """Profile the null, numeric and text values in each column to detect mixed-type columns."""
    return profiling.value_type_profile(Tables(spark, data_dir)[table])


def coerce_digit_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw response into an integer column and a column of remaining text."""
    output_columns = "response_number", "response_text"
    responses_df = Tables(spark, data_dir)["responses"]
    parsed_df = profiling.coerce_digit_strings(
        responses_df, "raw_response", *output_columns
    )
    return parsed_df.selectExpr(*SITTING_KEY, "item_position", *output_columns)


def join_cardinality(
    spark: SparkSession, data_dir: str, as_decimal: bool = False
) -> DataFrame:
    """Compute the exact row counts of three joins on the responses without executing them.

    The job fails if a count overflows 64 bits, unless ``as_decimal`` is set.
    """
    tables = Tables(spark, data_dir)
    return stack(
        profiling.join_cardinality(
            tables["responses"], tables[right_table], join_keys
        ).selectExpr(
            f"'{name}' AS join_name",
            "join_type",
            "drop_null_keys",
            (
                "joined_rows"
                if as_decimal
                else f"{profiling.JOINED_ROWS_AS_BIGINT} AS joined_rows"
            ),
        )
        for name, (right_table, join_keys) in _JOINS.items()
    )


def timing_profile(
    spark: SparkSession,
    data_dir: str,
    min_milliseconds: float = CleaningSettings.min_milliseconds,
) -> DataFrame:
    """Profile response times overall and per question.

    Also counts the rows that the ``min_milliseconds`` threshold would recode.
    """
    responses_df = conform_raw_responses(
        Tables(spark, data_dir)["responses"].distinct()
    )
    return profiling.timing_profile(responses_df, min_milliseconds)


def approx_timing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response time quantiles per question over the full event log."""
    return monitoring.estimate_timing_quantiles(Tables(spark, data_dir)["item_events"])


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct students answered each question, per month and overall."""
    return monitoring.estimate_item_reach(Tables(spark, data_dir)["responses"])


def frequent_wrong_answers(
    spark: SparkSession, data_dir: str, min_share: float = 0.1
) -> DataFrame:
    """Find frequent wrong answers per question, which may indicate an incorrect answer key."""
    return monitoring.frequent_wrong_answers(
        Tables(spark, data_dir)["responses"], min_share
    )

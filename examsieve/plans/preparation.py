"""Jobs that prepare responses and content for cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from examsieve.cleaning import CleaningSettings, facts
from examsieve.cleaning.ledger import count_before_and_after
from examsieve.functions import canonical_answer
from examsieve.operators import content, prepare
from examsieve.operators.grouping import attach, derive_columns, flag_listed
from examsieve.plans import steps
from examsieve.schemas import SITTING_KEY, VERSION_KEY
from examsieve.sources.bundle import ReportFolder
from examsieve.sources.scratch import stage
from examsieve.sources.tables import Tables


def canonical_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each answer in canonical form, both with sorted choices and in the original order."""
    responses_df = prepare.load_responses(Tables(spark, data_dir)["responses"])
    return derive_columns(
        responses_df.selectExpr(
            *SITTING_KEY, "item_position", "content_item_id", "raw_response"
        ),
        response=canonical_answer("raw_response"),
        ordered_response=canonical_answer("raw_response", keep_order=True),
    )


def prepare_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item versions with recomputed points, merged tags and a canonical answer key.

    Break screens are excluded.
    """
    return steps.versions(Tables(spark, data_dir))


def prepare_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the cleaning input: deduplicated canonical answers joined to sittings and versions.

    Writes 'join_row_counts', the row counts before and after each of the two joins.
    """
    tables = Tables(spark, data_dir)
    responses_df = stage(
        prepare.load_responses(tables["responses"], required_columns), "loaded"
    )
    inputs = responses_df, tables["activities"], steps.versions(tables)
    ReportFolder(spark, output_dir).write(
        join_row_counts=prepare.join_row_counts(*inputs)
    )
    columns = [
        *prepare.ANSWER_COLUMNS,
        *prepare.SITTING_COLUMNS,
        *prepare.VERSION_COLUMNS,
    ]
    return prepare.prepare(*inputs).joined().selectExpr(*SITTING_KEY, *columns)


def form_lengths(
    spark: SparkSession,
    data_dir: str,
    threshold: float = CleaningSettings.derived_threshold,
) -> DataFrame:
    """Return each form's question count (based on completed sittings) and attempt threshold."""
    responses = steps.prepare_without_dedup(Tables(spark, data_dir))
    sittings_df = responses.with_sitting(
        facts.count_items(responses.answers, responses.match_on)
    )
    return derive_columns(
        facts.compute_form_length_stats(sittings_df),
        response_threshold=f"{float(threshold)}D",
    )


def reconcile_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item versions present in the responses but missing from the content, or vice versa."""
    tables = Tables(spark, data_dir)
    responses_df = prepare.load_responses(tables["responses"])
    return prepare.reconcile_content(responses_df, tables["content_info"])


def attach_item_info(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = ("interaction_tag", "count_choices", "correct_answer"),
    tags: Sequence[str] = ("multiple-choice", "multiple-select"),
) -> DataFrame:
    """Join content ``columns`` to the responses, keeping only questions with one of ``tags``.

    Writes 'join_losses': the row, item, student and sitting counts before and after the join.
    """
    tables = Tables(spark, data_dir)
    item_info_df = content.select_item_info(tables["content_info"], columns, tags)
    response_columns = [
        *SITTING_KEY,
        "item_position",
        *VERSION_KEY,
        "raw_response",
        "item_score",
    ]
    responses_df = content.lowercase_item_names(
        prepare.load_responses(tables["responses"])
    )
    answers_df = stage(responses_df.selectExpr(*response_columns), "answers")
    join_counts_df = count_before_and_after(
        flag_listed(answers_df, item_info_df, VERSION_KEY, "has_info"), "has_info"
    )
    ReportFolder(spark, output_dir).write(join_losses=join_counts_df)
    return attach(answers_df, item_info_df, VERSION_KEY)

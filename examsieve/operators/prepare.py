"""Transform raw extracts into the prepared responses used as input for cleaning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from examsieve.functions import canonical_answer
from examsieve.operators.buckets import NO_BUCKETS, SittingBuckets
from examsieve.operators.content import lowercase_item_names
from examsieve.operators.grouping import (
    attach,
    derive_columns,
    flag_listed,
    summarize,
    filter_not_null,
)
from examsieve.schemas import SITTING_KEY, VERSION_KEY

SITTING_DATABASE_KEY = (*SITTING_KEY, "history_db_id")
ANSWER_COLUMNS = (
    "item_position",
    "section_title",
    "item_section_position",
    *VERSION_KEY,
    "milliseconds_used",
    "is_scored",
    "response",
    "item_status",
    "item_score",
)
SITTING_COLUMNS = (
    "enrollment_id",
    "template_id",
    "template_name",
    "timestamp_created",
    "timestamp_completed",
    "tutor_mode",
    "activity_status",
)
VERSION_COLUMNS = ("max_points", "correct_answer")


@dataclass(frozen=True)
class ResponseSet:
    """Answers and their sittings, stored separately to keep sitting columns out of large shuffles.

    ``sittings`` has one row per ``activity_id``. The set represents the inner join of answers and
    sittings on ``match_on``. ``buckets`` describes how the answers are bucketed.
    """

    answers: DataFrame
    sittings: DataFrame
    match_on: Sequence[str] = SITTING_KEY
    buckets: SittingBuckets = NO_BUCKETS

    def joined(self) -> DataFrame:
        """Return the answers joined to their sittings."""
        return self.with_sitting(self.answers)

    def with_sitting(self, df: DataFrame) -> DataFrame:
        """Join the sitting columns to answers or answer aggregates."""
        return self.buckets.attach(df, self.sittings, self.match_on)


def load_responses(
    responses: DataFrame,
    required_columns: Sequence[str] = (),
    *,
    keep_copies: bool = False,
    buckets: SittingBuckets = NO_BUCKETS,
) -> DataFrame:
    """Deduplicate responses and drop those with a null student, sitting or required column.

    Set ``keep_copies`` when duplicates cannot affect the result, to avoid shuffling every column.
    """
    valid_responses = filter_not_null(responses, [*SITTING_KEY, *required_columns])
    return valid_responses if keep_copies else buckets.distinct(valid_responses)


def load_sittings(
    activities: DataFrame,
    columns: Sequence[str] = SITTING_COLUMNS,
    buckets: SittingBuckets = NO_BUCKETS,
) -> DataFrame:
    """Return one row per sitting, with its student and ``columns``. Null enrollments become 0."""
    conformed = derive_columns(activities, enrollment_id="coalesce(enrollment_id, 0)")
    return buckets.distinct(conformed.selectExpr(*SITTING_KEY, *columns))


def drop_unused_columns(
    responses: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Keep the columns that :func:`prepare` reads. The rest are only needed for deduplication."""
    used_columns = [
        *SITTING_DATABASE_KEY,
        *ANSWER_COLUMNS,
        "raw_response",
        "interaction_type",
    ]
    used_columns += map(str.lower, extra_columns)
    return responses.drop(
        *(name for name in responses.columns if name.lower() not in used_columns)
    )


def conform_raw_responses(responses: DataFrame) -> DataFrame:
    """Conform loaded responses to the schema the rules expect, without canonicalising answers."""
    return _conform_responses(responses, "raw_response").selectExpr(
        *SITTING_KEY, *ANSWER_COLUMNS, "attempted"
    )


def canonicalise_answer_by_type(
    answer_column: str, ordered_types: Sequence[str]
) -> Column:
    """Canonicalise an answer, preserving choice order if its ``interaction_type`` is ordered."""
    if not ordered_types:
        return canonical_answer(answer_column)
    is_ordered = col("interaction_type").isin(*ordered_types)
    ordered_answer = canonical_answer(answer_column, keep_order=True)
    return when(is_ordered, ordered_answer).otherwise(canonical_answer(answer_column))


def prepare(
    responses: DataFrame,
    activities: DataFrame,
    versions: DataFrame,
    *,
    ordered_types: Sequence[str] = (),
    extra_columns: Sequence[str] = (),
    buckets: SittingBuckets = NO_BUCKETS,
) -> ResponseSet:
    """Build a response set of canonical answers to known ``versions``, with max points and keys.

    Choice order is preserved for the interaction types in ``ordered_types``. ``extra_columns`` are
    passed through from ``responses`` or ``activities``, with ``activities`` taking precedence.
    ``buckets`` must match the bucketing used to load the responses.
    """
    base_columns = {
        *SITTING_DATABASE_KEY,
        *ANSWER_COLUMNS,
        *SITTING_COLUMNS,
        *VERSION_COLUMNS,
    }
    extras = [name for name in extra_columns if name not in base_columns]
    sitting_extras = [name for name in extras if name in activities.columns]
    answer_extras = [name for name in extras if name not in sitting_extras]
    answers = _conform_responses(
        responses, canonicalise_answer_by_type("raw_response", ordered_types)
    )
    return ResponseSet(
        attach(
            answers.selectExpr(
                *SITTING_DATABASE_KEY, *ANSWER_COLUMNS, "attempted", *answer_extras
            ),
            versions.selectExpr(*VERSION_KEY, *VERSION_COLUMNS),
            VERSION_KEY,
        ),
        load_sittings(
            activities, ["history_db_id", *SITTING_COLUMNS, *sitting_extras], buckets
        ),
        SITTING_DATABASE_KEY,
        buckets,
    )


def join_row_counts(
    responses: DataFrame,
    activities: DataFrame,
    versions: DataFrame,
    buckets: SittingBuckets = NO_BUCKETS,
) -> DataFrame:
    """Count the loaded responses before and after each of the two joins in :func:`prepare`."""
    flagged = flag_listed(
        lowercase_item_names(responses), versions, VERSION_KEY, "has_version"
    )
    sitting_counts = summarize(
        flagged, SITTING_DATABASE_KEY, answers="count(*)", known="count(has_version)"
    )
    sittings = activities.selectExpr(*SITTING_DATABASE_KEY, "true AS has_sitting")
    joined = buckets.attach(
        sitting_counts,
        buckets.distinct(sittings),
        SITTING_DATABASE_KEY,
        "left",
        hot_keys=False,
    )
    totals = summarize(
        joined,
        [],
        loaded="coalesce(sum(answers), 0)",
        with_sitting="coalesce(sum(answers) FILTER (WHERE has_sitting), 0)",
        with_version="coalesce(sum(known) FILTER (WHERE has_sitting), 0)",
    )
    return totals.selectExpr(
        """stack(2, 'sittings', loaded, with_sitting, 'content', with_sitting, with_version)
           AS (joined_to, rows_before, rows_after)"""
    )


def reconcile_content(responses: DataFrame, content: DataFrame) -> DataFrame:
    """Find versions present only in the responses or only in the content, labelled by ``side``."""
    response_versions = responses.selectExpr(*VERSION_KEY, "true AS answered")
    content_versions = filter_not_null(content, VERSION_KEY).selectExpr(
        *VERSION_KEY, "false AS answered"
    )
    versions = summarize(
        lowercase_item_names(response_versions.unionByName(content_versions)),
        VERSION_KEY,
        side="""CASE WHEN bool_and(answered) THEN 'responses_only'
                     WHEN bool_and(NOT answered) THEN 'content_only' END""",
        response_rows="count_if(answered)",
    )
    return versions.filter("side IS NOT NULL")


def _conform_responses(responses: DataFrame, response_expr: str | Column) -> DataFrame:
    return derive_columns(
        responses,
        content_item_name="lower(content_item_name)",
        response=response_expr,
        attempted="raw_response IS NOT NULL",
    )

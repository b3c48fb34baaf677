"""Rebuilding responses from the item event log, and reconciling the delivered extract with them.

An *instance* is one placement of an item in a sitting. Its latest events are found by taking the
maximum of a struct that starts with the event timestamp and id. This allows partial aggregation
before the shuffle, so each task reduces millions of events from a stuck client to a few rows, and
duplicate deliveries do not affect the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from examsieve.concurrency import run_concurrently
from examsieve.functions import truncate_time
from examsieve.operators.content import lowercase_item_names
from examsieve.operators.grouping import (
    attach,
    derive_columns,
    flag_listed,
    summarize,
    filter_not_null,
)
from examsieve.operators.pruning import covering_ranges
from examsieve.schemas import (
    INSTANCE_KEY,
    ITEM_KEY,
    RESPONSES,
    SITTING_KEY,
    VERSION_KEY,
)
from examsieve.sources.scratch import stage

IS_SUBMISSION = "(event_type = 'interact' AND is_submitted = 1)"
# An unanswered item counts as seen, and therefore omitted, only above this many milliseconds.
GLIMPSE_MILLISECONDS = 100
# The source system whose sittings are logged, and its history database id in exports.
LOGGED_SYSTEM, LOGGED_DATABASE = "platform", "200"

PLACEMENT_COLUMNS = (
    *INSTANCE_KEY,
    "activity_id",
    "section_id",
    "item_name",
    "item_position",
    "scorable",
)
REBUILT_COLUMNS = tuple(
    name
    for name in RESPONSES.names
    if name not in ("source_system", "history_db_id", "item_section_position")
)
_SLOT_KEY = ("activity_id", "item_position", "content_item_id")
_COMPARED_COLUMNS = {
    "status": "item_status",
    "score": "item_score",
    "time": "milliseconds_used",
}
_PRESENCE_AGGREGATES = {
    "in_log": "bool_or(in_log)",
    "in_extract": "bool_or(in_extract)",
}


def submissions(events: DataFrame) -> DataFrame:
    """Return the submission events that have a non-null instance key."""
    return filter_not_null(events.filter(IS_SUBMISSION), INSTANCE_KEY)


def placements(events: DataFrame) -> DataFrame:
    """Return the item placements recorded by ``add_content`` events."""
    return events.filter("event_type = 'add_content'").selectExpr(*PLACEMENT_COLUMNS)


def latest_events(events: DataFrame) -> DataFrame:
    """Return each instance's ``last_event`` of any type and latest ``submission``, as structs."""
    return merge_latest_events(
        filter_not_null(events, INSTANCE_KEY).selectExpr(
            *INSTANCE_KEY,
            """struct(event_timestamp, event_id, event_type, activity_id, time_test_total,
                      is_reviewed, time_review_total, time_explanation_total) AS last_event""",
            f"""if({IS_SUBMISSION},
                   struct(event_timestamp, event_id, section_id, time_test_total,
                          item_scored_response, choice_native_position, item_score),
                   NULL) AS submission""",
        )
    )


def merge_latest_events(partial_results: DataFrame) -> DataFrame:
    """Merge partial :func:`latest_events` results into one row per instance."""
    return summarize(
        partial_results,
        INSTANCE_KEY,
        last_event="max(last_event)",
        submission="max(submission)",
    )


@dataclass(frozen=True)
class LogContext:
    """Lookup tables that enrich a placement with its student, section and item type."""

    sections: DataFrame
    item_types: DataFrame

    @classmethod
    def of(
        cls, activities: DataFrame, activity_events: DataFrame, catalogue: DataFrame
    ) -> LogContext:
        """Build the context for the titled sections of logged ``activities`` that were started."""
        logged = activities.filter(f"source_system = '{LOGGED_SYSTEM}'").selectExpr(
            *SITTING_KEY
        )
        started = activity_events.filter("event_type = 'start'").selectExpr(
            "activity_id"
        )
        sittings = logged.distinct().join(
            started.distinct(), "activity_id", "left_semi"
        )
        titles = filter_not_null(
            activity_events, ["section_id", "section_title"]
        ).selectExpr("activity_id", "section_id", "section_title")
        items = summarize(
            catalogue,
            ["item_id"],
            field_test="max(if(array_contains(tag_names, 'fieldtest'), 1, NULL))",
            types="collect_set(if(item_type = 'question', struct(interaction_type), NULL))",
        )
        return cls(
            stage(
                attach(titles.distinct(), sittings, ["activity_id"], hot_keys=False),
                "sections",
            ),
            items.selectExpr("item_id", "field_test", "inline_outer(types)"),
        )

    def responses(self, item_placements: DataFrame, latest: DataFrame) -> DataFrame:
        """Derive the response for each placement, keeping the placement's own columns.

        A submission counts only if it matches the placement's section, and a last event only if it
        matches the placement's sitting.
        """
        df = attach(item_placements, self.sections, ["activity_id", "section_id"])
        df = attach(df, latest, INSTANCE_KEY, "left")
        df = derive_columns(
            attach(df, self.item_types, ["item_id"], "left"),
            submission="if(submission.section_id = section_id, submission, NULL)",
            last_event="if(last_event.activity_id = activity_id, last_event, NULL)",
        )
        return derive_columns(
            df,
            content_item_id="item_id",
            content_item_name="item_name",
            is_scored="scorable",
            milliseconds_used="coalesce(submission.time_test_total, last_event.time_test_total)",
            item_status=f"""
                CASE WHEN submission IS NOT NULL THEN 'responded'
                     WHEN last_event.time_test_total > {GLIMPSE_MILLISECONDS} THEN 'omitted'
                     ELSE 'not-reached' END""",
            raw_response="submission.choice_native_position",
            scored_response="submission.item_scored_response",
            item_score="submission.item_score",
            item_submitted_timestamp=truncate_time(
                "submission.event_timestamp", "second"
            ),
            is_reviewed="last_event.is_reviewed",
            milliseconds_review_total="last_event.time_review_total",
            milliseconds_review_explanation="last_event.time_explanation_total",
        ).drop("submission", "last_event")


def rebuild_responses(
    events: DataFrame, context: LogContext, *, keep_copies: bool = False
) -> DataFrame:
    """Rebuild every student's final answer, time and status for each item placed in a sitting.

    Callers that are unaffected by duplicate placements should set ``keep_copies`` to save a shuffle.
    """
    responses = context.responses(placements(events), latest_events(events))
    rebuilt = responses.selectExpr(*REBUILT_COLUMNS)
    return rebuilt if keep_copies else rebuilt.distinct()


def rebuild_response_subset(
    events: DataFrame, context: LogContext, item_placements: DataFrame
) -> DataFrame:
    """Rebuild responses for a small subset of placements, such as a cohort's, keeping duplicates.

    Placements are filtered to the context's sitting id ranges, and the log to the placements' item
    and instance id ranges; both filters are pushed down to the scan. A lookup table the size of the
    item bank then narrows the log to the placed versions and their instance ranges, so the raw log
    is never shuffled. Sitting ids and item names cannot be used for this, since they may be wrong
    on an instance's latest event.
    """
    item_placements = stage(
        item_placements.filter(covering_ranges(context.sections, "activity_id")),
        "placements",
    )
    ranges_by_item = summarize(
        item_placements,
        ["item_id"],
        low="min(parent_instance_id)",
        high="max(parent_instance_id)",
    )
    instance_ranges, *filters = run_concurrently(
        events.sparkSession,
        [
            partial(stage, ranges_by_item, "instance-ranges"),
            *(
                partial(covering_ranges, item_placements, column)
                for column in INSTANCE_KEY
            ),
        ],
    )
    pruned_events = events.filter(
        " AND ".join(f"({condition})" for condition in filters)
    )
    item_events = attach(pruned_events, instance_ranges, ["item_id"])
    latest = latest_events(
        item_events.filter("parent_instance_id BETWEEN low AND high")
    )
    return context.responses(item_placements, latest).selectExpr(*REBUILT_COLUMNS)


def to_extract_schema(rebuilt: DataFrame) -> DataFrame:
    """Deduplicate rebuilt responses and conform them to the schema of a delivered extract."""
    return derive_columns(
        rebuilt.distinct(),
        source_system=f"'{LOGGED_SYSTEM}'",
        history_db_id=f"'{LOGGED_DATABASE}'",
        item_section_position="item_position",
    ).selectExpr(*RESPONSES.names)


def rescore_rationale(
    responses: DataFrame, content: DataFrame, events: DataFrame, context: LogContext
) -> DataFrame:
    """Replace the extract's unreliable scores on rationale questions with those in the log.

    Rationale rows with no match in the log are dropped. Every row gets a ``rescored`` flag and
    keeps its original score as ``extract_score``. Item names are lowercased.
    """
    rationale_items = content.filter("contains(lower(interaction_tag), 'rationale')")
    rationale_names = rationale_items.selectExpr(
        "lower(content_item_name) AS content_item_name"
    ).distinct()
    item_placements = placements(events).selectExpr(
        "*", "lower(item_name) AS content_item_name"
    )
    rationale_placements = attach(
        item_placements, rationale_names, ITEM_KEY, "left_semi"
    ).drop(*ITEM_KEY)
    join_keys = [*SITTING_KEY, "item_position", *VERSION_KEY, "item_status"]
    logged_scores = (
        lowercase_item_names(
            rebuild_response_subset(events, context, rationale_placements)
        )
        .selectExpr(*join_keys, "item_score", "true AS rescored")
        .distinct()
    )
    df = lowercase_item_names(responses).withColumnRenamed(
        "item_score", "extract_score"
    )
    df = flag_listed(df, rationale_names, ITEM_KEY, "is_rationale")
    # Join only the rationale rows, to avoid shuffling the rest.
    rescored = attach(
        df.filter("is_rationale"), logged_scores, join_keys, match_nulls=True
    )
    non_rationale = df.filter("is_rationale IS NULL")
    unchanged = derive_columns(
        non_rationale, item_score="extract_score", rescored="false"
    )
    return unchanged.unionByName(rescored).drop("is_rationale")


def find_extract_log_mismatches(responses: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Find mismatches between the extract and the log, for sittings present in both.

    A *slot* is an item version at a position in a sitting. Its ``kind`` of mismatch is
    'only_extract' or 'only_log', or 'status', 'score' or 'time' if one side has such a value that
    the other lacks. Value sets are compared one value at a time, so they are never collected.
    """
    columns = [*_SLOT_KEY, *_COMPARED_COLUMNS.values()]
    combined = responses.selectExpr(*columns, "false AS logged").unionByName(
        rebuilt.selectExpr(*columns, "true AS logged")
    )
    source_flags = {"in_log": "bool_or(logged)", "in_extract": "bool_or(NOT logged)"}
    records = stage(
        summarize(filter_not_null(combined, _SLOT_KEY), columns, **source_flags),
        "compared-records",
    )
    # A slot can mismatch only if one of its records is missing from one side, which is rare.
    candidate_slots = (
        records.filter("in_log != in_extract").selectExpr(*_SLOT_KEY).distinct()
    )
    mismatches = _find_slot_mismatches(
        attach(records, candidate_slots, _SLOT_KEY, "left_semi")
    )
    common_sittings = summarize(
        records, ["activity_id"], **_PRESENCE_AGGREGATES
    ).filter("in_log AND in_extract")
    return attach(mismatches, common_sittings, ["activity_id"], "left_semi")


def _find_slot_mismatches(records: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN grouping({c}) = 0 THEN '{kind}'" for kind, c in _COMPARED_COLUMNS.items()
    )
    grouping_sets = [[*_SLOT_KEY, column] for column in _COMPARED_COLUMNS.values()]
    value_presence = records.groupingSets(
        grouping_sets, *_SLOT_KEY, *_COMPARED_COLUMNS.values()
    ).agg(
        expr(f"CASE {when_clauses} END AS kind"),
        *(expr(f"{sql} AS {name}") for name, sql in _PRESENCE_AGGREGATES.items()),
    )
    mismatch_exprs = ", ".join(
        f"if(bool_or(kind = '{kind}' AND in_log != in_extract), '{kind}', NULL)"
        for kind in _COMPARED_COLUMNS
    )
    kinds_expr = f"""CASE WHEN NOT bool_or(in_log) THEN array('only_extract')
                     WHEN NOT bool_or(in_extract) THEN array('only_log')
                     ELSE array({mismatch_exprs}) END"""
    slots = summarize(value_presence, _SLOT_KEY, kinds=kinds_expr)
    return slots.selectExpr(*_SLOT_KEY, "explode(kinds) AS kind").filter(
        "kind IS NOT NULL"
    )


def summarize_answer_changes(events: DataFrame) -> DataFrame:
    """Summarize resubmitted answers and the resulting score changes for each item version."""
    score_struct = "struct(event_timestamp, event_id, item_score)"
    instances = summarize(
        submissions(events),
        INSTANCE_KEY,
        resubmitted="min(event_id) < max(event_id)",
        change=f"max({score_struct}).item_score - min({score_struct}).item_score",
    )
    return summarize(
        instances,
        ["item_id"],
        instances="count(*)",
        resubmitted="count_if(resubmitted)",
        gained="count_if(change > 0)",
        lost="count_if(change < 0)",
        net_points="coalesce(sum(change), 0)",
    )

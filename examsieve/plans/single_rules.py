"""Jobs that apply a single group of cleaning rules to the raw responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examsieve.cleaning import CleaningSettings, Lookups, facts, omit, tag
from examsieve.cleaning.ledger import reject_ledger
from examsieve.operators import lists, prepare
from examsieve.operators.grouping import attach, summarize
from examsieve.plans import steps
from examsieve.schemas import SITTING_KEY, VERSION_KEY
from examsieve.sources.bundle import ParquetBundle, ReportFolder
from examsieve.sources.scratch import stage
from examsieve.sources.tables import Tables

_RESPONSE_KEY_COLUMNS = (*SITTING_KEY, "item_position", "content_item_id")
_RECODED_COLUMNS = (
    "omit_reason",
    "response",
    "item_score",
    "item_status",
    "attempted",
    "orig_response",
    "orig_score",
)


def drop_unwanted_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop staged, field-test and unscored responses, and write the count removed per rule."""
    tables = Tables(spark, data_dir)
    rules = ["staged", "field_test", "unscored"]
    lookups = Lookups(
        field_test_items=lists.get_list_entries(tables["analyst_lists"], "field_test")
    )
    output_columns = [
        *SITTING_KEY,
        "item_position",
        *VERSION_KEY,
        "item_status",
        "item_score",
    ]
    tagged = tag(steps.load_raw_responses(tables), rules, lookups=lookups)
    tagged = stage(tagged.selectExpr(*output_columns, "reason"), "tagged-answers")
    counts = summarize(
        tagged, [], **{rule: f"count_if(reason = '{rule}')" for rule in rules}
    )
    removed_counts = counts.unpivot([], rules, "rule", "response_rows")
    ReportFolder(spark, output_dir).write(removed_rows=removed_counts)
    return tagged.filter("reason IS NULL").drop("reason")


def omit_old_versions(
    spark: SparkSession, data_dir: str, after_cutoff: bool = False
) -> DataFrame:
    """Return all responses, recoding those before their item's cutoff or on a listed version."""
    tables = Tables(spark, data_dir)
    lookups = Lookups(
        cutoffs=lists.get_list_entries(tables["analyst_lists"], "cutoff"),
        old_versions=lists.get_list_entries(tables["analyst_lists"], "old_version"),
    )
    rules = ["after_cutoff" if after_cutoff else "before_cutoff", "listed_version"]
    recoded = omit(steps.load_raw_response_set(tables).joined(), rules, lookups=lookups)
    return recoded.selectExpr(*_RESPONSE_KEY_COLUMNS, *_RECODED_COLUMNS)


def omit_by_timing(
    spark: SparkSession, data_dir: str, settings: CleaningSettings | None = None
) -> DataFrame:
    """Return all responses, recoding those whose response time is too short or too long."""
    responses = steps.load_raw_responses(Tables(spark, data_dir))
    recoded = omit(responses, ["too_fast", "too_slow"], settings)
    return recoded.selectExpr(
        *_RESPONSE_KEY_COLUMNS, "milliseconds_used", *_RECODED_COLUMNS
    )


def drop_repeat_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep each student's first exposure per item version; write a reject ledger for repeats."""
    output_columns = [
        *_RESPONSE_KEY_COLUMNS,
        "timestamp_created",
        "item_status",
        "item_score",
    ]
    joined = steps.load_raw_response_set(Tables(spark, data_dir)).joined()
    exposures = stage(
        joined.selectExpr(*output_columns, "enrollment_id", "template_id"), "exposures"
    )
    tagged = tag(facts.flag_repeats(exposures), ["repeat_removed"])
    ReportFolder(spark, output_dir).write(reject_ledger=reject_ledger(tagged))
    return tagged.filter("reason IS NULL").selectExpr(*output_columns)


def screen_slow_sittings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CleaningSettings | None = None,
) -> DataFrame:
    """Return each sitting's durations and any exceeded time limit; write the passing responses."""
    tables = Tables(spark, data_dir)
    responses = prepare.ResponseSet(
        stage(prepare.load_responses(tables["responses"]), "loaded"),
        prepare.load_sittings(tables["activities"], ["template_name"]),
    )
    sittings = tag(
        responses.with_sitting(facts.aggregate_sitting_minutes(responses.answers)),
        ["over_time", "slow_item", "slow_section", "slow_sitting"],
        settings,
        Lookups(test_map=lists.get_form_limits(tables["test_maps"])),
    )
    duration_columns = ["total_minutes", "max_section_minutes", "max_item_minutes"]
    sittings = stage(
        sittings.selectExpr("activity_id", "student_id", *duration_columns, "reason"),
        "timed",
    )
    _write_passing_responses(
        responses.answers, sittings, ParquetBundle(spark, output_dir)
    )
    return sittings


def screen_void_sittings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all sittings, tagged if deleted, incomplete or excluded; write passing responses."""
    tables = Tables(spark, data_dir)
    excluded = lists.get_list_entries(tables["analyst_lists"], "excluded_activity")
    sittings = tag(
        prepare.load_sittings(
            tables["activities"], ["template_name", "activity_status"]
        ),
        ["deleted", "incomplete", "listed"],
        lookups=Lookups(excluded_sittings=excluded),
    )
    responses = stage(
        tables["responses"].filter("activity_id IS NOT NULL").distinct(), "loaded"
    )
    _write_passing_responses(responses, sittings, ParquetBundle(spark, output_dir))
    response_counts = summarize(responses, ["activity_id"], answers="count(*)")
    return sittings.join(response_counts, "activity_id", "left").selectExpr(
        "activity_id", "student_id", "reason", "coalesce(answers, 0) AS response_rows"
    )


def keep_first_administration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep first-sitting responses per student and form; write a reject ledger for retakes."""
    tables = Tables(spark, data_dir)
    sitting_keys = tables["responses"].selectExpr(*SITTING_KEY).distinct()
    sittings = attach(
        prepare.load_sittings(tables["activities"]), sitting_keys, SITTING_KEY
    )
    tagged = stage(tag(facts.flag_retakes(sittings), ["retake"]), "administrations")
    ReportFolder(spark, output_dir).write(reject_ledger=reject_ledger(tagged))
    responses = prepare.load_responses(tables["responses"])
    return attach(responses, tagged.filter("reason IS NULL"), SITTING_KEY).selectExpr(
        *SITTING_KEY,
        "template_name",
        "timestamp_created",
        "item_position",
        "content_item_id",
        "item_score",
    )


def _write_passing_responses(
    responses: DataFrame, sittings: DataFrame, bundle: ParquetBundle
) -> None:
    passing = attach(
        responses, sittings.filter("reason IS NULL"), ["activity_id"], "left_semi"
    )
    bundle.write({"passing_responses": passing})

"""Shared pipeline steps for loading input tables and setting up a cleaning run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from examsieve.cleaning import PROJECT, CleaningRun, CleaningSettings, Lookups
from examsieve.cleaning.rules import get_ordered_rules
from examsieve.operators import content, lists, prepare
from examsieve.operators.buckets import NO_BUCKETS, SittingBuckets
from examsieve.operators.cohort import (
    IS_BANK,
    Cohort,
    excluded_enrollments,
    select_cohort,
)
from examsieve.operators.events import LogContext, rescore_rationale
from examsieve.operators.grouping import attach, derive_columns
from examsieve.operators.prepare import ResponseSet
from examsieve.plans.parameters import LoadingOptions, ProjectParameters
from examsieve.sources.extracts import read_item_list
from examsieve.sources.tables import Tables

REPORT_LIST_NAME = "report_order"


def versions(tables: Tables) -> DataFrame:
    """Return the prepared item versions."""
    return content.prepare_content(tables["content_info"], tables["item_catalogue"])


def build_log_context(tables: Tables) -> LogContext:
    """Build the context needed to reconstruct responses from the item event log."""
    return LogContext.of(
        tables["activities"], tables["activity_events"], tables["item_catalogue"]
    )


def load_cohort_sittings(
    tables: Tables, cohort: Cohort | None, *, keep_copies: bool = False
) -> DataFrame:
    """Load the sittings of ``cohort`` (all if None), deduplicated unless ``keep_copies`` is set."""
    activities = tables["activities"]
    if cohort is None:
        sittings = activities if keep_copies else activities.distinct()
        return sittings.selectExpr("*", "bigint(NULL) AS person_id")
    contacts = None if cohort.include_test_accounts else tables["contacts"]
    return select_cohort(
        activities,
        tables["enrollments"],
        tables["products"],
        contacts,
        cohort,
        keep_copies=keep_copies,
    )


def load_complete_responses(
    tables: Tables, loading: LoadingOptions, buckets: SittingBuckets = NO_BUCKETS
) -> DataFrame:
    """Load complete, deduplicated responses, optionally rescoring rationale items from the log."""
    responses = tables["responses"]
    required_columns = loading.required_columns
    if not loading.rescore_rationale:
        return prepare.load_responses(responses, required_columns, buckets=buckets)
    # Deduplicate last so the output stays bucketed. Rows still carry their original name and score
    # at that point, so rows that differ in the raw input remain distinct.
    complete = prepare.load_responses(responses, required_columns, keep_copies=True)
    with_raw_name = derive_columns(complete, delivered_name="content_item_name")
    rescored = rescore_rationale(
        with_raw_name,
        tables["content_info"],
        tables["item_events"],
        build_log_context(tables),
    )
    restored = derive_columns(rescored, content_item_name="delivered_name").drop(
        "delivered_name"
    )
    return content.lowercase_item_names(buckets.distinct(restored))


def load_raw_responses(
    tables: Tables, buckets: SittingBuckets = NO_BUCKETS
) -> DataFrame:
    """Load deduplicated raw responses for rules that run without content metadata."""
    return prepare.conform_raw_responses(
        prepare.load_responses(tables["responses"], buckets=buckets)
    )


def load_raw_response_set(
    tables: Tables, buckets: SittingBuckets = NO_BUCKETS
) -> ResponseSet:
    """Return the responses from :func:`load_raw_responses` together with their sittings."""
    sittings = prepare.load_sittings(tables["activities"], buckets=buckets)
    return ResponseSet(load_raw_responses(tables, buckets), sittings, buckets=buckets)


def prepare_without_dedup(
    tables: Tables, item_versions: DataFrame | None = None
) -> ResponseSet:
    """Prepare responses without the cost of deduplication, for jobs unaffected by duplicates."""
    responses = prepare.load_responses(tables["responses"], keep_copies=True)
    item_versions = versions(tables) if item_versions is None else item_versions
    return prepare.prepare(responses, tables["activities"], item_versions)


def start_run(
    tables: Tables,
    settings: CleaningSettings = PROJECT,
    *,
    item_versions: DataFrame | None = None,
    loaded: DataFrame | None = None,
    buckets: SittingBuckets = NO_BUCKETS,
    loading: LoadingOptions = LoadingOptions(),
    scope: Sequence[str] = (),
    keep_answer_text: bool = True,
) -> CleaningRun:
    """Prepare responses and create a run, reusing ``loaded`` and its ``buckets`` if provided."""
    item_versions = versions(tables) if item_versions is None else item_versions
    if loaded is None:
        buckets = SittingBuckets.for_rows(tables["responses"])
    responses = prepare.prepare(
        load_complete_responses(tables, loading, buckets) if loaded is None else loaded,
        tables["activities"],
        item_versions,
        ordered_types=loading.ordered_types,
        extra_columns=[*loading.extra_columns, *scope],
        buckets=buckets,
    )
    lookup_tables = lookups(tables, item_versions, settings, loading)
    return CleaningRun(
        responses, settings, lookup_tables, scope, keep_answer_text, loaded is None
    )


def start_scoring_run(
    tables: Tables, settings: CleaningSettings, **options
) -> CleaningRun:
    """Like :func:`start_run`, for jobs that need scores and rule outcomes but not answer text."""
    return start_run(tables, settings, keep_answer_text=False, **options)


def start_bank_run(
    tables: Tables,
    settings: CleaningSettings,
    loading: LoadingOptions = LoadingOptions(),
) -> CleaningRun:
    """Create a cleaning run restricted to practice-bank sessions."""
    sessions = tables["activities"].filter(IS_BANK)
    # Filter first to avoid deduplicating responses from fixed-form tests.
    activity_ids = sessions.selectExpr("activity_id").distinct()
    responses = attach(tables["responses"], activity_ids, ["activity_id"], "left_semi")
    bank_tables = tables.replace(activities=sessions, responses=responses)
    return start_run(bank_tables, settings.change(question_bank=True), loading=loading)


def start_section_run(tables: Tables, settings: CleaningSettings) -> CleaningRun:
    """Create a run over the mapped sections of the raw responses, without content metadata."""
    responses = load_raw_response_set(
        tables, SittingBuckets.for_rows(tables["responses"])
    )
    return CleaningRun(responses, settings, lookups(tables, None, settings))


def lookups(
    tables: Tables,
    item_versions: DataFrame | None,
    settings: CleaningSettings,
    loading: LoadingOptions = LoadingOptions(),
) -> Lookups:
    """Load the lookup tables required by the settings. Unused source tables are never opened."""

    def get_analyst_list(name: str) -> DataFrame:
        return lists.get_list_entries(tables["analyst_lists"], name)

    loaders = {
        "test_map": lambda: lists.get_form_limits(tables["test_maps"]),
        "section_map": lambda: lists.get_section_limits(tables["test_maps"]),
        "field_test_items": lambda: get_analyst_list("field_test"),
        "cutoffs": lambda: get_analyst_list("cutoff"),
        "old_versions": lambda: get_analyst_list("old_version"),
        "superseded_versions": lambda: content.superseded_versions(
            versions(tables) if item_versions is None else item_versions
        ),
        "excluded_enrollments": lambda: excluded_enrollments(
            tables["enrollments"], tables["products"]
        ),
        "excluded_sittings": lambda: get_analyst_list("excluded_activity"),
        "item_info": lambda: content.select_item_info(
            tables["content_info"], loading.item_info_columns, loading.item_info_tags
        ),
    }
    required = {rule.needs for rule in get_ordered_rules(settings.rules)} - {
        None,
        "section_map",
    }
    if settings.by_section:
        required.add("section_map")
    if settings.derive_test_map:
        required.discard("test_map")
    elif settings.sections_use_form_threshold:
        required.add("test_map")
    return Lookups(**{name: loaders[name]() for name in required})


def item_list(tables: Tables, name: str = REPORT_LIST_NAME) -> DataFrame | None:
    """Return the analysts' ordered list of items to report on, or None if it is empty."""
    item_order = lists.build_item_order(
        lists.get_list_entries(tables["analyst_lists"], name)
    )
    return None if item_order.isEmpty() else item_order


def load_project_item_list(
    tables: Tables, parameters: ProjectParameters
) -> DataFrame | None:
    """Load the ordered item list specified in the project parameters, if any."""
    if parameters.item_list_file:
        item_order = lists.build_item_order(
            read_item_list(tables.spark, parameters.item_list_file)
        )
        return None if item_order.isEmpty() else item_order
    return item_list(tables, parameters.item_list) if parameters.item_list else None

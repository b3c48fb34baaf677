"""Data quality jobs, run individually or together as the audit pack for a cleaning run."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from examsieve.cleaning import PROJECT, CleaningSettings
from examsieve.operators import audit, lists, prepare
from examsieve.operators.grouping import attach
from examsieve.plans import exports, steps
from examsieve.schemas import CLEANED_RESPONSES, ITEM_KEY
from examsieve.sources import files
from examsieve.sources.bundle import ParquetBundle
from examsieve.sources.scratch import stage, temporary_stages
from examsieve.sources.tables import Tables

MANIFEST_FILENAME = "_manifest.json"

_log = logging.getLogger(__name__)


def status_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw responses whose status is inconsistent with their answer or score."""
    return audit.status_violations(steps.load_raw_responses(Tables(spark, data_dir)))


def no_response_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who were presented with items but attempted none."""
    responses = prepare.load_responses(
        Tables(spark, data_dir)["responses"], keep_copies=True
    )
    # Nearly all students have a response, so exclude them first and deduplicate only the rest.
    respondents = (
        responses.filter("raw_response IS NOT NULL").selectExpr("student_id").distinct()
    )
    unmatched = attach(
        responses.filter("raw_response IS NULL"),
        respondents,
        ["student_id"],
        "left_anti",
    )
    return audit.no_response_students(
        prepare.conform_raw_responses(unmatched.distinct())
    )


def item_list_coverage(
    spark: SparkSession, data_dir: str, list_name: str = steps.REPORT_LIST_NAME
) -> DataFrame:
    """Check which items in an analyst's list exist in the prepared content."""
    tables = Tables(spark, data_dir)
    item_order = lists.build_item_order(
        lists.get_list_entries(tables["analyst_lists"], list_name)
    )
    return audit.check_item_list_coverage(item_order, steps.versions(tables))


def item_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report grading eligibility and exposure counts per version for multi-version items."""
    tables = Tables(spark, data_dir)
    versions = steps.versions(tables)
    return audit.item_version_audit(
        steps.prepare_without_dedup(tables, versions).joined(), versions
    )


def item_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's current version with flags for answer key, version and choice changes."""
    return audit.item_change_flags(steps.versions(Tables(spark, data_dir)))


def item_sample_sizes(
    spark: SparkSession, data_dir: str, settings: CleaningSettings = PROJECT
) -> DataFrame:
    """Compare each item's student count before cleaning with its retained attempts per form."""
    run = steps.start_scoring_run(Tables(spark, data_dir), settings)
    return audit.item_sample_sizes(run.prepared_rows(), run.cleaned())


def score_frequencies(
    spark: SparkSession,
    data_dir: str,
    settings: CleaningSettings = PROJECT,
    wide: bool = False,
) -> DataFrame:
    """Count students per item and score; ``wide`` pivots the scores into columns."""
    cleaned = steps.start_scoring_run(Tables(spark, data_dir), settings).cleaned()
    counts = audit.score_frequencies(cleaned)
    return (
        audit.pivot_frequencies(stage(counts, "frequencies"), "score")
        if wide
        else counts
    )


def response_frequencies(
    spark: SparkSession,
    data_dir: str,
    settings: CleaningSettings = PROJECT,
    wide: bool = False,
) -> DataFrame:
    """Count students per item and response; ``wide`` pivots the responses into columns."""
    cleaned = steps.start_run(Tables(spark, data_dir), settings).cleaned()
    counts = audit.response_frequencies(cleaned)
    return (
        audit.pivot_frequencies(stage(counts, "frequencies"), "response")
        if wide
        else counts
    )


@temporary_stages()
def audit_pack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CleaningSettings = PROJECT,
    skip: Collection[str] = (),
) -> DataFrame:
    """Write a cleaning run's ten audit tables, except those in ``skip``, and return row counts.

    Students with no attempts are reported separately and excluded from the response-based tables.
    The manifest lists the latest run's tables and records whether it found any status violations.
    """
    tables = Tables(spark, data_dir)
    versions = stage(steps.versions(tables), "versions")
    run = steps.start_run(tables, settings, item_versions=versions)
    cleaned = stage(run.cleaned().selectExpr(*CLEANED_RESPONSES.names), "cleaned")
    item_order = steps.item_list(tables)
    audit_tables = build_audit_tables(
        cleaned, run.funnel(), run.prepared_rows(), versions, item_order
    )
    written = write_audit(ParquetBundle(spark, output_dir), audit_tables, skip)
    return exports.compute_table_totals(written).drop("score_sum")


def write_audit(
    bundle: ParquetBundle, tables: Mapping[str, DataFrame], skip: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Write the audit tables and their manifest, and return the tables read back from storage."""
    if unknown := set(skip) - tables.keys():
        raise ValueError(
            f"Unknown audit tables {sorted(unknown)}; choose from {list(tables)}."
        )
    selected = {name: df for name, df in tables.items() if name not in skip}
    if not selected:
        raise ValueError("Every audit table is switched off.")

    # Truncate skipped tables left over from a previous run, since their contents are stale.
    truncated = {name: tables[name].limit(0) for name in bundle.names() if name in skip}
    bundle.write({**selected, **truncated})
    written = {name: bundle.read(name, df.schema) for name, df in selected.items()}
    has_violations = not {**tables, **written}["status_violations"].isEmpty()
    if has_violations:
        _log.warning(
            "Some cleaned responses have a status that contradicts their answer or score."
        )
    manifest = {"tables": list(selected), "status_violations_found": has_violations}
    files.write_text(
        bundle.spark,
        f"{bundle.folder}/{MANIFEST_FILENAME}",
        json.dumps(manifest, indent=2),
    )
    return written


def build_audit_tables(
    cleaned: DataFrame,
    funnel: DataFrame,
    prepared: DataFrame,
    versions: DataFrame,
    item_order: DataFrame | None,
) -> dict[str, DataFrame]:
    """Build the ten audit tables from a run's input, output and optional item list."""
    nonrespondents = stage(audit.no_response_students(cleaned), "silent-students")
    respondent_rows = attach(cleaned, nonrespondents, ["student_id"], "left_anti")
    if item_order is None:
        item_order = lists.build_item_order(
            versions.selectExpr("*", "bigint(NULL) AS ordinal").limit(0)
        )
    coverage = audit.check_item_list_coverage(item_order, versions)
    return {
        "cleaning_funnel": funnel,
        "no_response_students": nonrespondents,
        "status_violations": audit.status_violations(respondent_rows, ITEM_KEY),
        "matched_items": coverage.filter("matched"),
        "unmatched_items": coverage.filter("NOT matched"),
        "item_version_audit": audit.item_version_audit(prepared, versions),
        "item_change_flags": audit.item_change_flags(versions),
        "item_sample_sizes": audit.item_sample_sizes(prepared, respondent_rows),
        "score_frequencies": audit.score_frequencies(respondent_rows),
        "response_frequencies": audit.response_frequencies(respondent_rows),
    }

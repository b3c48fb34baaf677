"""Jobs for item and form quality analysis, and for linking forms and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from examsieve.cleaning import PROJECT, CleaningSettings
from examsieve.operators import (
    classical_statistics,
    copying,
    equating,
    fairness,
    item_pairs,
    linking,
    topics,
)
from examsieve.operators.cohort import IS_BANK
from examsieve.operators.prepare import load_sittings
from examsieve.plans import steps
from examsieve.plans.parameters import LoadingOptions
from examsieve.sources.tables import Tables


def item_discrimination(
    spark: SparkSession, data_dir: str, settings: CleaningSettings = PROJECT
) -> DataFrame:
    """Measure how well each item on each form discriminates between high and low scorers."""
    cleaned = steps.start_scoring_run(Tables(spark, data_dir), settings).cleaned()
    return classical_statistics.item_discrimination(cleaned)


def distractor_analysis(
    spark: SparkSession, data_dir: str, settings: CleaningSettings = PROJECT
) -> DataFrame:
    """Report how often each option is selected and the ability of the students who select it."""
    tables = Tables(spark, data_dir)
    versions = steps.versions(tables)
    cleaned = steps.start_run(tables, settings, item_versions=versions).cleaned()
    return classical_statistics.distractor_analysis(cleaned, versions)


def form_reliability(
    spark: SparkSession, data_dir: str, settings: CleaningSettings = PROJECT
) -> DataFrame:
    """Compute the internal consistency (Cronbach's alpha) of each fixed form."""
    return classical_statistics.form_reliability(
        _get_fixed_form_responses(Tables(spark, data_dir), settings)
    )


def equate_forms(
    spark: SparkSession, data_dir: str, settings: CleaningSettings = PROJECT
) -> DataFrame:
    """Equate each sitting's total score to every fixed form that shares items with its own form."""
    return equating.equate_forms(
        _get_fixed_form_responses(Tables(spark, data_dir), settings)
    )


def topic_scores(
    spark: SparkSession, data_dir: str, settings: CleaningSettings = PROJECT
) -> DataFrame:
    """Compare each student's points per topic with the overall mean on the same items."""
    tables = Tables(spark, data_dir)
    cleaned = steps.start_scoring_run(tables, settings).cleaned()
    return topics.topic_scores(cleaned, tables["item_catalogue"])


def answer_copying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sitting to another student's concurrent sitting with the most shared errors."""
    tables = Tables(spark, data_dir)
    return copying.find_most_similar_concurrent_sittings(
        tables["responses"], tables["activities"]
    )


def inter_item_correlations(
    spark: SparkSession, data_dir: str, settings: CleaningSettings = PROJECT
) -> DataFrame:
    """Compute pairwise item score correlations to detect redundant or dependent items."""
    cleaned = steps.start_scoring_run(Tables(spark, data_dir), settings).cleaned()
    return item_pairs.compute_inter_item_correlations(cleaned)


def score_norms(
    spark: SparkSession, data_dir: str, settings: CleaningSettings = PROJECT
) -> DataFrame:
    """Compute each retained sitting's percentile rank and T-score within its form."""
    sittings = steps.start_scoring_run(Tables(spark, data_dir), settings).sittings()
    return classical_statistics.score_norms(sittings.filter("reason IS NULL"))


def item_drift(
    spark: SparkSession, data_dir: str, settings: CleaningSettings = PROJECT
) -> DataFrame:
    """Compare each item's monthly difficulty to its history to detect leaked or outdated items."""
    cleaned = steps.start_scoring_run(Tables(spark, data_dir), settings).cleaned()
    return classical_statistics.item_drift(cleaned)


def item_system_bias(
    spark: SparkSession,
    data_dir: str,
    settings: CleaningSettings = PROJECT,
    source_system: str = "legacy",
) -> DataFrame:
    """Test each item for differential item functioning (DIF) on ``source_system``.

    Data for an item that is harder on one system should not be pooled across systems.
    """
    options = LoadingOptions(extra_columns=["source_system"])
    cleaned = steps.start_scoring_run(
        Tables(spark, data_dir), settings, loading=options
    ).cleaned()
    return fairness.compute_differential_item_functioning(
        cleaned, expr("source_system") == source_system
    )


def form_speededness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the completed sittings that reached the end of each form to detect speeded forms."""
    tables = Tables(spark, data_dir)
    sitting_cols = ["template_name", "activity_status", "activity_type"]
    sittings = load_sittings(tables["activities"], sitting_cols)
    return fairness.compute_form_speededness(
        tables["responses"], sittings, steps.versions(tables)
    )


def cleaning_effect(
    spark: SparkSession, data_dir: str, settings: CleaningSettings = PROJECT
) -> DataFrame:
    """Compare item difficulty before and after cleaning to measure its sensitivity to the rules."""
    run = steps.start_scoring_run(Tables(spark, data_dir), settings)
    return fairness.compute_cleaning_effect(run.prepared_rows(), run.cleaned())


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group student IDs that may belong to the same person.

    The cleaning rules do not detect repeats across separate accounts.
    """
    tables = Tables(spark, data_dir)
    return linking.group_linked_accounts(
        tables["activities"], tables["enrollments"], tables["contacts"]
    )


def form_linking_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group forms that are connected by common items and can therefore share a scale."""
    tables = Tables(spark, data_dir)
    return linking.group_linked_forms(tables["responses"], tables["activities"])


def _get_fixed_form_responses(tables: Tables, settings: CleaningSettings) -> DataFrame:
    options = LoadingOptions(extra_columns=["activity_type"])
    cleaned = steps.start_scoring_run(tables, settings, loading=options).cleaned()
    return cleaned.filter(f"NOT {IS_BANK}")

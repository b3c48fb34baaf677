"""Jobs that infer and validate answer keys and track item versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from examsieve.operators import content, keys, prepare
from examsieve.plans import steps
from examsieve.schemas import VERSION_KEY
from examsieve.sources.tables import Tables


def key_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each item version is current and whether an answer key change supersedes it."""
    return content.build_version_history(
        steps.versions(Tables(spark, data_dir))
    ).selectExpr(
        *VERSION_KEY,
        "correct_answer",
        "last_modified",
        "is_current",
        "key_changed",
        "is_superseded",
    )


def infer_keys(
    spark: SparkSession, data_dir: str, credited: str = keys.IS_CREDITED
) -> DataFrame:
    """Return each item's latest credited response, as a fallback for missing declared keys."""
    return keys.infer_keys(
        steps.prepare_without_dedup(Tables(spark, data_dir)).joined(), credited
    )


def key_catalogue(
    spark: SparkSession, data_dir: str, credited: str = keys.IS_CREDITED
) -> DataFrame:
    """List the declared and observed answer keys in use per item and version, flagging conflicts."""
    prepared = steps.prepare_without_dedup(Tables(spark, data_dir)).joined()
    return keys.build_key_catalogue(prepared, credited)


def describe_key_conflicts(
    spark: SparkSession, data_dir: str, credited: str = keys.IS_CREDITED
) -> DataFrame:
    """Report student counts and dates per credited answer for items with multiple answer keys."""
    prepared = steps.prepare_without_dedup(Tables(spark, data_dir)).joined()
    return keys.describe_key_conflicts(prepared, credited)


def key_scoring_conflicts(
    spark: SparkSession,
    data_dir: str,
    ordered_types: Sequence[str] = ("order-interaction",),
) -> DataFrame:
    """Find item versions whose raw scores contradict the declared key, with conflict counts."""
    tables = Tables(spark, data_dir)
    raw_responses = prepare.load_responses(tables["responses"])
    responses = prepare.prepare(
        raw_responses,
        tables["activities"],
        steps.versions(tables),
        ordered_types=ordered_types,
        extra_columns=["interaction_type"],
    )
    return keys.find_key_scoring_conflicts(responses.joined(), ordered_types)

"""Infer answer keys from responses, as a fallback for declared keys or to validate them.

Inputs are prepared responses joined to their sittings. Duplicate rows do not affect key inference.
By default, an answer counts as credited if it scored exactly 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from examsieve.operators.grouping import (
    attach,
    derive_columns,
    sort_key,
    summarize,
    filter_not_null,
)
from examsieve.operators.prepare import canonicalise_answer_by_type
from examsieve.schemas import ITEM_KEY, VERSION_KEY
from examsieve.sources.scratch import stage

IS_CREDITED = "item_score = 1"


def infer_keys(prepared: DataFrame, credit_condition: str = IS_CREDITED) -> DataFrame:
    """Return the most recently credited answer for each item.

    Ties are broken by highest version id, then lowest display position, then smallest answer.
    """
    # Invert the timestamp and id so that a single ascending sort covers all four criteria.
    order_key = sort_key(
        "TIMESTAMP_NTZ '1970-01-01' - timestamp_created",
        "~content_item_id",
        "item_section_position",
        "response",
    )
    key_struct = """struct(content_item_id, item_section_position,
                    response AS inferred_key, timestamp_created AS last_seen)"""
    candidates = filter_not_null(
        prepared.filter(credit_condition), ["response", "timestamp_created"]
    )
    return summarize(
        candidates, ITEM_KEY, key=f"min_by({key_struct}, {order_key})"
    ).selectExpr(*ITEM_KEY, "key.*")


def build_key_catalogue(
    prepared: DataFrame, credit_condition: str = IS_CREDITED
) -> DataFrame:
    """List every 'declared' and 'observed' answer key, by item 'name' and by version 'id'."""
    distinct_keys = prepared.selectExpr(
        "content_item_name AS name",
        "string(content_item_id) AS id",
        "correct_answer AS declared",
        f"if({credit_condition}, response, NULL) AS observed",
    ).distinct()
    by_source = distinct_keys.unpivot(
        ["name", "id"], ["declared", "observed"], "key_source", "answer_key"
    )
    by_level = by_source.filter("answer_key IS NOT NULL").unpivot(
        ["key_source", "answer_key"], ["name", "id"], "item_level", "item"
    )
    answer_keys = stage(by_level.distinct(), "keys")
    group_columns = ["key_source", "item_level", "item"]
    with_counts = attach(
        answer_keys,
        summarize(answer_keys, group_columns, key_count="count(*)"),
        group_columns,
    )
    return with_counts.selectExpr(
        *group_columns, "answer_key", "key_count", "key_count > 1 AS conflicting"
    )


def describe_key_conflicts(
    prepared: DataFrame, credit_condition: str = IS_CREDITED
) -> DataFrame:
    """Return the student count and date range per credited answer for items with conflicting keys.

    Conflicts are detected from declared keys. If any item has none, all items use observed keys.
    """
    responses = prepared.selectExpr(
        *ITEM_KEY,
        "correct_answer",
        "timestamp_created",
        f"coalesce({credit_condition}, false) AS is_credited",
        f"if({credit_condition}, response, NULL) AS response",
        f"if({credit_condition}, student_id, NULL) AS student_id",
    )
    answer_stats = summarize(
        responses,
        [*ITEM_KEY, "is_credited", "response"],
        students="count(DISTINCT student_id)",
        first_date="min(timestamp_created)",
        last_date="max(timestamp_created)",
        least_key="min(correct_answer)",
        greatest_key="max(correct_answer)",
    )
    answer_stats = stage(answer_stats, "credited-answers")
    item_flags = summarize(
        answer_stats,
        ITEM_KEY,
        declared_differ="min(least_key) != max(greatest_key)",
        observed_differ="count_if(is_credited) > 1",
    )
    any_undeclared = summarize(
        item_flags, [], undeclared="bool_or(declared_differ IS NULL)"
    )
    conflicts = derive_columns(item_flags, undeclared=any_undeclared.scalar()).filter(
        "if(undeclared, observed_differ, declared_differ)"
    )
    return attach(
        answer_stats.filter("is_credited"), conflicts, ITEM_KEY, "left_semi"
    ).selectExpr(*ITEM_KEY, "response", "students", "first_date", "last_date")


def find_key_scoring_conflicts(
    prepared: DataFrame, ordered_types: Sequence[str] = ()
) -> DataFrame:
    """Find item versions whose scores are inconsistent with their declared answer key.

    ``denied`` counts answers that match the key without full points; ``granted`` counts other
    answers with full points. High counts mean the content and the scoring engine disagree. The key
    is canonicalised like the answers, so ``ordered_types`` must match those used in preparation.
    """
    scored = filter_not_null(prepared, ["response", "correct_answer", "item_score"])
    canonical_key = canonicalise_answer_by_type("correct_answer", ordered_types)
    version_counts = summarize(
        derive_columns(
            scored.filter("max_points > 0"), is_key=col("response") == canonical_key
        ),
        [*VERSION_KEY, "correct_answer"],
        answers="count(*)",
        denied="count_if(is_key AND item_score < max_points)",
        granted="count_if(NOT is_key AND item_score >= max_points)",
    )
    conflicts = version_counts.filter("denied + granted > 0")
    return conflicts.selectExpr("*", "(denied + granted) / answers AS conflict_share")

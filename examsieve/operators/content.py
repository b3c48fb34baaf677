"""Item versions and their declared answer keys.

These tables scale with the item bank, not with the number of sittings. They are shuffled once, by
item, and their window functions run over each item's deduplicated versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from examsieve.functions import canonical_answer, strip_white_space
from examsieve.operators.grouping import derive_columns, summarize, filter_not_null
from examsieve.schemas import ITEM_KEY, VERSION_KEY

# Interaction tags of questions in which the order of the choices does not matter.
ORDER_INSENSITIVE_TAGS = (
    "bowtie",
    "cloze-drag-drop",
    "cloze-dropdown",
    "cloze-dropdown-rationale",
    "cloze-dropdown-table",
    "drag-drop-rationale",
    "hot-text",
    "hot-text-table",
    "matrix-multiple-select",
    "multi-select",
    "multiple-response-grouping",
    "multiple-select",
    "multiple-select-n",
    "multiple-select-sata",
)

_PER_ITEM = "OVER (PARTITION BY content_item_name)"


def lowercase_item_names(df: DataFrame) -> DataFrame:
    """Lowercase item names for case-insensitive matching. Whitespace is significant and is kept."""
    return derive_columns(df, content_item_name="lower(content_item_name)")


def prepare_content(content: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per catalogued version, with its item's tags and a canonical answer key.

    An item is excluded as a break screen if any of its rows has no tag, key, points or choices.
    """
    items = refresh_max_points(content, catalogue).selectExpr(
        "* EXCEPT (tags, is_blank)",
        f"sort_array(array_distinct(flatten(collect_set(tags) {_PER_ITEM}))) AS tags",
        f"bool_or(is_blank AND max_points IS NULL) {_PER_ITEM} AS is_break",
    )
    return derive_columns(
        items.filter("NOT is_break"), correct_answer=_canonical_key()
    ).selectExpr(
        *VERSION_KEY,
        "if(size(tags) > 0, array_join(tags, ', '), NULL) AS interaction_tags",
        "count_choices",
        "correct_answer",
        "max_points",
        "last_modified",
    )


def refresh_max_points(content: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate the extract to one row per version, replacing stale points with the catalogue's.

    Versions missing from either table are dropped. Both tables contain duplicate versions, so they
    are matched by aggregating their union, which avoids join fan-out.
    """
    catalogue_rows = catalogue.selectExpr(
        "item_id AS content_item_id",
        "item_name AS content_item_name",
        "max_score AS max_points",
        "true AS from_catalogue",
    )
    extract_rows = content.selectExpr(
        "* EXCEPT (max_points)", "false AS from_catalogue"
    )
    combined = lowercase_item_names(
        extract_rows.unionByName(catalogue_rows, allowMissingColumns=True)
    )
    versions = summarize(
        filter_not_null(combined, VERSION_KEY).repartition(*ITEM_KEY),
        VERSION_KEY,
        in_both="bool_or(from_catalogue) AND bool_or(NOT from_catalogue)",
        is_blank="""bool_or(NOT from_catalogue AND interaction_tag IS NULL
                            AND correct_answer IS NULL AND coalesce(count_choices, 0) = 0)""",
        tags="collect_set(interaction_tag)",
        count_choices="max(count_choices)",
        correct_answer="max(correct_answer)",
        max_points="max(max_points)",
        last_modified="max(last_modified)",
    )
    return versions.filter("in_both").drop("in_both")


def build_version_history(versions: DataFrame) -> DataFrame:
    """Add history columns to prepared versions by comparing all versions of each item.

    The latest version is current, with ties broken by highest id. If an item's answer key has ever
    changed, all other versions are superseded, even those with the current key. A null key counts
    as a change.
    """
    order_by_latest = "ORDER BY last_modified DESC NULLS LAST, content_item_id DESC"
    return versions.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY content_item_name {order_by_latest}) = 1 AS is_current",
        f"count(*) {_PER_ITEM} AS version_count",
        f"size(collect_set(correct_answer) {_PER_ITEM}) AS declared_keys",
        f"size(collect_set(array(correct_answer)) {_PER_ITEM}) > 1 AS key_changed",
        f"size(collect_set(count_choices) {_PER_ITEM}) > 1 AS choices_changed",
    ).selectExpr("*", "key_changed AND NOT is_current AS is_superseded")


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the :func:`build_version_history` row for each item's current version."""
    return build_version_history(versions).filter("is_current")


def superseded_versions(versions: DataFrame) -> DataFrame:
    """Return the versions whose responses are not comparable with the current version's."""
    return build_version_history(versions).filter("is_superseded")


def select_item_info(
    content: DataFrame, columns: Sequence[str], tags: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct values of ``columns`` per version, optionally filtered by ``tags``."""
    if tags:
        content = content.filter(col("interaction_tag").isin(*tags))
    return lowercase_item_names(content).selectExpr(*VERSION_KEY, *columns).distinct()


def _canonical_key() -> Column:
    tag_literals = ", ".join(f"'{tag}'" for tag in ORDER_INSENSITIVE_TAGS)
    return (
        when(
            expr(f"arrays_overlap(tags, array({tag_literals}))"),
            canonical_answer("correct_answer"),
        )
        .when(expr("size(tags) > 0"), strip_white_space("correct_answer"))
        .otherwise(expr("correct_answer"))
    )

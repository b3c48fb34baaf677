"""Analyst-maintained lists and limits, deduplicated to one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from examsieve.operators.content import lowercase_item_names
from examsieve.operators.grouping import attach, summarize, filter_not_null
from examsieve.schemas import ITEM_KEY


def get_list_entries(analyst_lists: DataFrame, name: str) -> DataFrame:
    """Return the entries of the named list, with item names lowercased."""
    return lowercase_item_names(analyst_lists.filter(expr("list_name") == name))


def build_item_order(entries: DataFrame) -> DataFrame:
    """Return one row per listed item, with its minimum ``ordinal`` and occurrence count."""
    valid_entries = filter_not_null(lowercase_item_names(entries), ITEM_KEY)
    return summarize(
        valid_entries, ITEM_KEY, ordinal="min(ordinal)", times_listed="count(*)"
    )


def restrict_to_items(df: DataFrame, item_order: DataFrame | None) -> DataFrame:
    """Filter to the listed items and add their ``ordinal``. Keep all rows if no list is given."""
    if item_order is None:
        return df.selectExpr("*", "bigint(NULL) AS ordinal")
    return attach(df, item_order.selectExpr(*ITEM_KEY, "ordinal"), ITEM_KEY)


def get_form_limits(test_maps: DataFrame) -> DataFrame:
    """Return form-level limits from the test map, taking the maximum across duplicate entries."""
    return summarize(
        test_maps.filter("section_title IS NULL"),
        ["template_name"],
        num_questions="max(num_questions)",
        response_threshold="max(response_threshold)",
        minutes_allowed="max(minutes_allowed)",
    )


def get_section_limits(test_maps: DataFrame) -> DataFrame:
    """Return section-level limits, along with the sum of minimum attempts for each form."""
    sections = summarize(
        test_maps.filter("section_title IS NOT NULL"),
        ["template_name", "section_title"],
        section_questions="max(num_questions)",
        section_threshold="max(response_threshold)",
        section_minutes_allowed="max(minutes_allowed)",
        section_min_attempts="max(min_items)",
    )
    return sections.selectExpr(
        "*",
        "sum(section_min_attempts) OVER (PARTITION BY template_name) AS form_min_attempts",
    )

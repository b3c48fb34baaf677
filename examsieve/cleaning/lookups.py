"""Lookup tables and the joins that supply the columns used in rule conditions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from examsieve.cleaning.rules import Rule
from examsieve.operators.grouping import attach, flag_listed, summarize
from examsieve.schemas import ITEM_KEY, VERSION_KEY

FORM_LIMITS = ("num_questions", "response_threshold", "minutes_allowed")
_ENROLLMENT_CATEGORIES = ("free_trial", "online_companion", "repeat_purchase")


@dataclass(frozen=True)
class Lookups:
    """Optional lookup tables. A run skips any rule whose table is missing.

    The lists may contain duplicates, and item names are lower-cased.

    Attributes:
        test_map: One row per ``template_name``, as returned by ``lists.get_form_limits``.
        section_map: One row per form and section, as returned by ``lists.get_section_limits``.
        field_test_items: Field-test items, keyed by ``content_item_name``.
        cutoffs: ``cutoff_date`` by ``content_item_name``, or by version id if the name is null.
        old_versions: Versions to ignore, keyed by ``content_item_id``.
        superseded_versions: Versions with an outdated answer key, keyed by ``content_item_id``.
        excluded_enrollments: ``enrollment_id`` and ``category``.
        excluded_sittings: Sittings to remove, keyed by ``activity_id``.
        item_info: Additional columns for the cleaned rows, keyed by version id and name.
    """

    test_map: DataFrame | None = None
    section_map: DataFrame | None = None
    field_test_items: DataFrame | None = None
    cutoffs: DataFrame | None = None
    old_versions: DataFrame | None = None
    superseded_versions: DataFrame | None = None
    excluded_enrollments: DataFrame | None = None
    excluded_sittings: DataFrame | None = None
    item_info: DataFrame | None = None

    def serves(self, rule: Rule) -> bool:
        """Return whether the lookup table required by the rule, if any, is available."""
        return rule.needs is None or getattr(self, rule.needs) is not None

    def attach_for(self, df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
        """Join the lookup columns required by ``rules``, preserving the row count."""
        for name in dict.fromkeys(rule.needs for rule in rules):
            if name in _LOOKUP_JOINERS:
                df = _LOOKUP_JOINERS[name](df, getattr(self, name))
        return df


def with_form_limits(sittings: DataFrame, test_map: DataFrame | None) -> DataFrame:
    """Add ``in_test_map`` and the limits of each sitting's form; all null for an unmapped form.

    Every ``test_map`` column other than the limits is used as a join key.
    """
    if test_map is None:
        return sittings.selectExpr(
            "*",
            "bigint(NULL) AS num_questions",
            "double(NULL) AS response_threshold",
            "double(NULL) AS minutes_allowed",
            "boolean(NULL) AS in_test_map",
        )
    join_keys = [name for name in test_map.columns if name not in FORM_LIMITS]
    return attach(
        sittings, test_map.selectExpr("*", "true AS in_test_map"), join_keys, "left"
    )


def _with_cutoffs(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    # Min and max suffice: "before any cutoff" means before the latest, and likewise for "after".
    by_name = summarize(
        cutoffs, ITEM_KEY, name_from="min(cutoff_date)", name_to="max(cutoff_date)"
    )
    by_id = summarize(
        cutoffs.filter("content_item_name IS NULL"),
        ["content_item_id"],
        id_from="min(cutoff_date)",
        id_to="max(cutoff_date)",
    )
    rows = attach(
        attach(rows, by_name, ITEM_KEY, "left"), by_id, ["content_item_id"], "left"
    )
    return rows.selectExpr(
        "* EXCEPT (name_from, name_to, id_from, id_to)",
        "least(name_from, id_from) AS first_cutoff",
        "greatest(name_to, id_to) AS last_cutoff",
    )


def _with_enrollment_categories(sittings: DataFrame, excluded: DataFrame) -> DataFrame:
    flags = {
        f"is_{name}": f"bool_or(category = '{name}')" for name in _ENROLLMENT_CATEGORIES
    }
    categories = summarize(excluded, ["enrollment_id"], **flags)
    return attach(sittings, categories, ["enrollment_id"], "left")


_LOOKUP_JOINERS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "field_test_items": partial(flag_listed, on=ITEM_KEY, name="on_field_test_list"),
    "cutoffs": _with_cutoffs,
    "old_versions": partial(
        flag_listed, on=["content_item_id"], name="on_old_version_list"
    ),
    "superseded_versions": partial(
        flag_listed, on=["content_item_id"], name="is_superseded"
    ),
    "excluded_enrollments": _with_enrollment_categories,
    "excluded_sittings": partial(
        flag_listed, on=["activity_id"], name="on_exclusion_list"
    ),
    "item_info": partial(flag_listed, on=VERSION_KEY, name="has_item_info"),
}

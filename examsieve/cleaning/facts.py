"""Sitting-, student- and form-level aggregates and flags used by the cleaning rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from examsieve.cleaning.rules import IS_DELETED, STAGED_ITEM_ID
from examsieve.operators.buckets import SittingBuckets
from examsieve.operators.grouping import attach, summarize
from examsieve.schemas import ITEM_KEY, SITTING_KEY
from examsieve.sources.scratch import stage

# Sum durations as doubles so that an invalid value cannot cause an overflow.
_MILLISECONDS = "double(coalesce(milliseconds_used, 0))"
_MILLISECONDS_PER_MINUTE = 60_000
_VERSION_BIT = "shiftleft(1L, pmod(hash(content_item_id), 64))"


def duration_aggregates(condition: str = "true") -> dict[str, str]:
    """Build SQL aggregates for total and maximum duration over rows matching ``condition``."""
    return {
        "total_minutes": f"sum({_MILLISECONDS}) FILTER (WHERE {condition}) / {_MILLISECONDS_PER_MINUTE}",
        "max_item_minutes": f"max({_MILLISECONDS}) FILTER (WHERE {condition}) / {_MILLISECONDS_PER_MINUTE}",
    }


def aggregate_sitting_minutes(answers: DataFrame) -> DataFrame:
    """Compute each sitting's total, longest section and longest item durations in minutes."""
    return summarize(
        summarize(
            answers,
            [*SITTING_KEY, "section_title"],
            spent=f"sum({_MILLISECONDS})",
            longest=f"max({_MILLISECONDS})",
        ),
        SITTING_KEY,
        total_minutes=f"sum(spent) / {_MILLISECONDS_PER_MINUTE}",
        max_section_minutes=f"max(spent) FILTER (WHERE section_title IS NOT NULL) / {_MILLISECONDS_PER_MINUTE}",
        max_item_minutes=f"max(longest) / {_MILLISECONDS_PER_MINUTE}",
    )


def profile_sittings(
    answers: DataFrame, keys: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Compute per-sitting totals and data quality flags over answers matching ``condition``."""
    per_item = summarize(
        answers,
        [*keys, *ITEM_KEY],
        answers=f"count_if({condition})",
        shown=f"count_if({condition} AND NOT content_item_id <=> {STAGED_ITEM_ID})",
        impossible=f"bool_or({condition} AND NOT attempted AND item_score = 1)",
        negative=f"bool_or({condition} AND milliseconds_used < 0)",
        spent=f"sum({_MILLISECONDS}) FILTER (WHERE {condition})",
    )
    return summarize(
        per_item,
        keys,
        row_count="sum(answers)",
        named_rows="sum(if(content_item_name IS NULL, 0, answers))",
        item_count="count_if(content_item_name IS NOT NULL AND answers > 0)",
        has_duplicate_item="bool_or(content_item_name IS NOT NULL AND shown > 1)",
        has_impossible_score="bool_or(impossible)",
        has_negative_time="bool_or(negative)",
        total_minutes=f"sum(spent) / {_MILLISECONDS_PER_MINUTE}",
    )


def count_items(answers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute only the ``item_count`` of :func:`profile_sittings`, ignoring duplicate rows."""
    return summarize(answers, keys, item_count="count(DISTINCT content_item_name)")


def compute_form_length_stats(
    sittings: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute ``item_count`` summary statistics over each form's completed sittings."""
    completed = sittings.filter(
        "lower(activity_status) = 'completed' AND template_name IS NOT NULL AND item_count > 0"
    )
    return summarize(
        completed,
        [*scope, "template_name"],
        sittings="count(*)",
        min_items="min(item_count)",
        # The median keeps one counter per distinct length, so the item count bounds its memory.
        median_items="median(item_count)",
        num_questions="max(item_count)",
    )


def derive_test_map(
    sittings: DataFrame, threshold: float, scope: Sequence[str] = ()
) -> DataFrame:
    """Derive a test map with no time limit, sizing each form by its largest completed sitting."""
    return compute_form_length_stats(sittings, scope).selectExpr(
        *scope,
        "template_name",
        "num_questions",
        f"double({threshold}) AS response_threshold",
        "double(NULL) AS minutes_allowed",
    )


def find_deleted_sittings(sittings: DataFrame) -> DataFrame:
    """Return profiled sittings that were reset or deleted, which disqualifies their students."""
    return sittings.filter(f"row_count > 0 AND {IS_DELETED}")


def flag_repeats(
    rows: DataFrame, among: str = "true", scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_repeat``: whether the student saw this item version earlier.

    Only rows matching the ``among`` predicate are compared.
    """
    exposures = _exposures(among, scope)
    # Materialise first exposures so Spark knows their size and can broadcast them if small.
    return exposures.flag_later(
        rows, stage(exposures.firsts(rows), "first-exposures"), "is_repeat"
    )


def repeat_masks(answers: DataFrame, sittings: DataFrame) -> DataFrame:
    """Return the sittings of students with repeated versions, with a ``repeat_mask`` of those.

    The bitmask has a fixed size regardless of the number of repeats, so versions may collide.
    """
    exposure_counts = summarize(
        answers, ["student_id", "content_item_id"], times="count(*)"
    )
    masks = summarize(
        exposure_counts.filter("times > 1"),
        ["student_id"],
        repeat_mask=f"bit_or({_VERSION_BIT})",
    )
    return attach(sittings.selectExpr(*SITTING_KEY).distinct(), masks, ["student_id"])


def find_repeat_candidates(
    rows: DataFrame, masks: DataFrame, buckets: SittingBuckets
) -> DataFrame:
    """Return all answers to versions a student repeated, plus hash-collision false positives."""
    masked = buckets.attach(rows, masks, SITTING_KEY)
    return masked.filter(f"(repeat_mask & {_VERSION_BIT}) != 0").drop("repeat_mask")


def repeats_by_sitting(
    answers: DataFrame, dated: DataFrame, among: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return sittings that may contain repeats, with ``first_places``: first exposure by version.

    ``dated`` is ``answers`` joined with the sitting columns. The map has at most one entry per
    version and lets :func:`flag_precomputed_repeats` avoid a join.
    """
    first_exposures = _exposures(among, scope).firsts(dated)
    is_not_first = "activity_id != _first.activity_id OR NOT item_position <=> _first.item_position"
    other_exposures = attach(
        answers, first_exposures, ["student_id", "content_item_id"]
    ).filter(is_not_first)
    map_expr = "map_from_entries(collect_set(struct(content_item_id, _first)))"
    return summarize(other_exposures, [*scope, *SITTING_KEY], first_places=map_expr)


def flag_precomputed_repeats(rows: DataFrame, among: str) -> DataFrame:
    """Like :func:`flag_repeats`, for rows that already have their sitting's ``first_places``."""
    is_repeat = _exposures(among, ()).after("first_places[content_item_id]")
    return rows.selectExpr("* EXCEPT (first_places)", f"{is_repeat} AS is_repeat")


def flag_retakes(
    sittings: DataFrame, among: str = "true", scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_retake``: whether the student took this form earlier.

    Only sittings matching the ``among`` predicate are compared.
    """
    form_attempts = _OrderedGroups([*scope, "student_id", "template_name"], [], among)
    return form_attempts.flag_later(
        sittings, form_attempts.firsts(sittings), "is_retake"
    )


def _exposures(among: str, scope: Sequence[str]) -> _OrderedGroups:
    return _OrderedGroups(
        [*scope, "student_id", "content_item_id"], ["item_position"], among
    )


class _OrderedGroups:
    """Timestamped row groups, ordered by sitting creation time, sitting id and ``tie_breakers``."""

    def __init__(
        self, group_keys: Sequence[str], tie_breakers: Sequence[str], among: str
    ) -> None:
        self.group = group_keys
        self._takes_part = f"({among}) AND timestamp_created IS NOT NULL"
        # Tie-breakers are position columns, sorted with nulls last.
        nulls_last = (
            f"coalesce(bigint({name}), {2**63 - 1}) AS {name}" for name in tie_breakers
        )
        self._place = (
            f"struct({', '.join(['timestamp_created', 'activity_id', *nulls_last])})"
        )

    def firsts(self, rows: DataFrame) -> DataFrame:
        """Return the minimum sort key of each multi-row group; most groups have only one row."""
        keyed = rows.filter(self._takes_part).selectExpr(
            *self.group, f"{self._place} AS place"
        )
        groups = summarize(
            keyed, self.group, _first="if(count(*) > 1, min(place), NULL)"
        )
        return groups.filter("_first IS NOT NULL")

    def after(self, first_key: str) -> str:
        """Build a SQL predicate for rows strictly after ``first_key``; false if the key is null."""
        return f"coalesce({self._takes_part} AND {self._place} > {first_key}, false)"

    def flag_later(
        self, rows: DataFrame, first_keys: DataFrame, name: str
    ) -> DataFrame:
        """Flag rows that sort strictly after the first row of their group."""
        joined = attach(rows, first_keys, self.group, "left")
        return joined.selectExpr(
            "* EXCEPT (_first)", f"{self.after('_first')} AS {name}"
        )

"""Unoptimised reference cleaning: each rule is applied to the output of the previous rule."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable

from examsieve.cleaning import CleaningSettings
from examsieve.expected import build_statement
from tests.comparing import records

ITEM_INFO_TAGS = ("multiple-choice", "multiple-select")


def groups(rows: list[dict], *columns: str) -> list[list[dict]]:
    grouped = defaultdict(list)
    for row in rows:
        grouped[tuple(row[column] for column in columns)].append(row)
    return list(grouped.values())


def null_safe_less_than(a, b) -> bool:
    return a is not None and b is not None and a < b


def safe_divide(a, b):
    return a / b if b else None


def minutes(rows: list[dict]) -> float:
    return sum(row["milliseconds_used"] or 0 for row in rows) / 60000


def attempts(rows: list[dict]) -> int:
    return sum(row["attempted"] for row in rows)


def score(rows: list[dict]) -> float:
    return float(sum(row["item_score"] or 0 for row in rows))


def distinct(rows: list[dict], column: str) -> int:
    return len({row[column] for row in rows})


def is_deleted(row: dict) -> bool:
    name = row["template_name"] or ""
    return row["activity_status"] == "reset" or bool(
        re.search(r"\d", name) and name.endswith("_d")
    )


class SequentialCleaning:
    """Apply the rules; expose the cleaned ``rows``, ``funnel``, ``rejects`` and ``omissions``."""

    def __init__(self, duck, settings: CleaningSettings, has_test_map: bool) -> None:
        self.settings, self.duck = settings, duck
        test_maps = records(duck, build_statement("merged_test_maps"))
        self.limits = {
            (row["template_name"], row["section_title"]): row for row in test_maps
        }
        self.rows = records(duck, build_statement("prepare_responses"))
        for row in self.rows:
            row["attempted"] = row["response"] not in (None, *settings.blank_codes)
            row.update(orig_response=row["response"], orig_score=row["item_score"])
            row.update(repeat_omitted=False, session_order=None)
            row["form"] = (
                self.limits.get((row["template_name"], None)) if has_test_map else None
            )
        self.funnel = [("start", *self.sizes())]
        self.rejects = set()
        self.omissions = []
        self.disqualify(has_test_map)
        self.recode()
        self.judge()
        self.judge_attempts()
        self.apply_extras()
        self.funnel.append(("final", *self.sizes()))

    def sizes(self) -> tuple[int, ...]:
        key_columns = ("activity_id", "student_id", "content_item_name")
        return *(distinct(self.rows, column) for column in key_columns), len(self.rows)

    def listed(self, name: str, column: str) -> set:
        query = (
            f"SELECT {column} AS entry FROM analyst_lists WHERE list_name = '{name}'"
        )
        return {row["entry"] for row in records(self.duck, query)}

    def section(self, row: dict) -> dict | None:
        title = row["section_title"]
        return title and self.limits.get((row["template_name"], title))

    def drop(
        self, rule: str, predicate: Callable, *group_by: str, on: bool | None = None
    ) -> None:
        """Drop rows matching ``predicate``, or whole matching groups if ``group_by`` is given."""
        if not (rule in self.settings.rules if on is None else on):
            return
        if group_by:
            dropped = [
                row
                for group in groups(self.rows, *group_by)
                if predicate(group)
                for row in group
            ]
        else:
            dropped = [row for row in self.rows if predicate(row)]
        sizes_before = self.sizes()
        dropped_ids = set(map(id, dropped))
        self.rows = [row for row in self.rows if id(row) not in dropped_ids]
        self.funnel.append((rule, *(a - b for a, b in zip(sizes_before, self.sizes()))))
        for row in dropped:
            self.rejects.add(
                (row["student_id"], row["enrollment_id"], row["template_id"], rule)
            )

    def drop_sittings_with(self, rule: str, predicate: Callable) -> None:
        self.drop(rule, lambda rows: any(map(predicate, rows)), "activity_id")

    def drop_by_sections(
        self, rule: str, predicate: Callable, on: bool | None = None
    ) -> None:
        def any_section_matches(rows):
            sections = [
                group
                for group in groups(rows, "section_title")
                if group[0]["section_title"]
            ]
            return any(predicate(group, self.section(group[0])) for group in sections)

        self.drop(rule, any_section_matches, "activity_id", on=on)

    def omit(self, rule: str, predicate: Callable) -> None:
        if rule == "start" or rule in self.settings.rules:
            for row in filter(predicate, self.rows):
                row.update(
                    response="0", item_score=0.0, item_status="omitted", attempted=False
                )
                row["repeat_omitted"] |= rule == "repeat"
            omitted = [row for row in self.rows if not row["attempted"]]
            distinct_counts = distinct(omitted, "activity_id"), distinct(
                omitted, "student_id"
            )
            self.omissions.append((rule, len(omitted), *distinct_counts))

    def later_rows(self, group_by: tuple[str, ...], sort_key: Callable) -> Callable:
        eligible_rows = [
            row
            for row in self.rows
            if row["timestamp_created"] and row[group_by[-1]] is not None
        ]
        group_minimums = [
            (group, min(map(sort_key, group)))
            for group in groups(eligible_rows, *group_by)
        ]
        later_ids = {
            id(row)
            for group, min_key in group_minimums
            for row in group
            if sort_key(row) > min_key
        }
        return lambda row: id(row) in later_ids

    def disqualify(self, has_test_map: bool) -> None:
        def has_duplicate_item(rows):
            presented_rows = [row for row in rows if row["content_item_id"] != -1]
            return len(presented_rows) > distinct(presented_rows, "content_item_name")

        is_fixed_form = not self.settings.question_bank
        self.drop(
            "unmapped_section",
            lambda r: not self.section(r),
            on=self.settings.by_section,
        )
        self.drop(
            "deleted_student", lambda rows: any(map(is_deleted, rows)), "student_id"
        )
        self.drop("duplicate_item", has_duplicate_item, "activity_id")
        self.drop("missing_enrollment", lambda r: r["enrollment_id"] == 0)
        self.drop("deleted", is_deleted)
        self.drop_sittings_with(
            "impossible_score", lambda r: not r["attempted"] and r["item_score"] == 1
        )
        self.drop_sittings_with(
            "negative_time", lambda r: null_safe_less_than(r["milliseconds_used"], 0)
        )
        for rows in groups(self.rows, "activity_id"):
            for row in rows:
                row.update(row_count=len(rows), minutes=minutes(rows))
        if has_test_map:
            self.drop("unmapped_form", lambda r: r["form"] is None)
        if has_test_map and is_fixed_form:
            self.drop(
                "too_many_questions",
                lambda r: null_safe_less_than(
                    r["form"]["num_questions"], r["row_count"]
                ),
            )
            self.drop(
                "over_time",
                lambda r: null_safe_less_than(
                    r["form"]["minutes_allowed"], r["minutes"]
                ),
            )
        self.drop_by_sections(
            "section_over_time",
            lambda rows, limits: null_safe_less_than(
                limits["minutes_allowed"], minutes(rows)
            ),
            on=is_fixed_form
            and not has_test_map
            and "over_time" in self.settings.rules,
        )
        field_test_items = self.listed("field_test", "lower(content_item_name)")
        self.drop("staged", lambda r: r["content_item_id"] == -1)
        self.drop("field_test", lambda r: r["content_item_name"] in field_test_items)

    def recode(self) -> None:
        cutoff_entries = records(
            self.duck, "FROM analyst_lists WHERE list_name = 'cutoff'"
        )

        def iter_cutoff_dates(row):
            for entry in cutoff_entries:
                name = entry["content_item_name"]
                matches_id = (
                    name is None and entry["content_item_id"] == row["content_item_id"]
                )
                if matches_id or (
                    name is not None and name.lower() == row["content_item_name"]
                ):
                    yield entry["cutoff_date"]

        def sort_key(row):
            position = row["item_position"]
            return (
                row["timestamp_created"],
                row["activity_id"],
                position is None,
                position or 0,
            )

        old_version_ids = self.listed("old_version", "content_item_id")
        versions = records(self.duck, build_statement("key_versions"))
        superseded_ids = {
            row["content_item_id"] for row in versions if row["is_superseded"]
        }
        is_repeat = self.later_rows(("student_id", "content_item_id"), sort_key)
        min_ms = self.settings.min_milliseconds
        max_ms = self.settings.max_milliseconds
        self.omit("start", lambda r: False)
        created_col = "timestamp_created"
        self.omit(
            "before_cutoff",
            lambda r: any(
                null_safe_less_than(r[created_col], date)
                for date in iter_cutoff_dates(r)
            ),
        )
        self.omit(
            "after_cutoff",
            lambda r: any(
                null_safe_less_than(date, r[created_col])
                for date in iter_cutoff_dates(r)
            ),
        )
        self.omit("listed_version", lambda r: r["content_item_id"] in old_version_ids)
        self.omit("old_key", lambda r: r["content_item_id"] in superseded_ids)
        self.omit("repeat", is_repeat)
        self.drop("repeat_removed", is_repeat)
        self.omit("repeat_removed", lambda r: False)
        self.omit(
            "too_fast",
            lambda r: null_safe_less_than(r["milliseconds_used"], min_ms + 1),
        )
        self.omit(
            "too_slow", lambda r: null_safe_less_than(max_ms, r["milliseconds_used"])
        )

    def judge(self) -> None:
        settings = self.settings
        excluded = set(
            self.duck.sql(build_statement("excluded_enrollments")).fetchall()
        )
        for category in ("free_trial", "online_companion", "repeat_purchase"):
            self.drop(
                category, lambda r, c=category: (r["enrollment_id"], c) in excluded
            )
        self.drop("tutor_mode", lambda r: r["tutor_mode"])
        self.drop(
            "untimed", lambda r: (r["template_name"] or "").lower().endswith("_untimed")
        )
        self.drop(
            "incomplete", lambda r: r["activity_status"] not in ("completed", "4")
        )
        self.drop_sittings_with(
            "slow_item", lambda r: minutes([r]) > settings.max_item_minutes
        )
        self.drop_by_sections(
            "slow_section", lambda rows, _: minutes(rows) > settings.max_section_minutes
        )
        self.drop(
            "slow_sitting",
            lambda rows: minutes(rows) > settings.max_sitting_minutes,
            "activity_id",
        )

    def score_students(self, pooled: bool) -> None:
        pool_size = distinct(self.rows, "content_item_name")
        for rows in groups(self.rows, "student_id"):
            num_items = pool_size if pooled else distinct(rows, "content_item_name")
            scores = score(rows) / num_items, safe_divide(score(rows), attempts(rows))
            for row in rows:
                row["overall_p_total"], row["overall_p_plus"] = scores

    def judge_attempts(self) -> None:
        settings = self.settings
        is_plain_test = not (settings.by_section or settings.question_bank)
        for rows in groups(self.rows, "activity_id"):
            num_items = (
                rows[0]["form"]["num_questions"]
                if is_plain_test
                else rows[0]["row_count"]
            )
            for row in rows:
                row.update(num_attempted=attempts(rows), raw_correct=score(rows))
                row.update(
                    p_total=safe_divide(score(rows), num_items),
                    rate=safe_divide(attempts(rows), num_items),
                )
        if settings.by_section:
            self.score_students(pooled=False)
            for rows in groups(self.rows, "activity_id", "section_title"):
                for row in rows:
                    row["section_p_total"] = safe_divide(
                        score(rows), self.section(row)["num_questions"]
                    )
        if is_plain_test:
            self.drop(
                "low_attempt_rate",
                lambda r: null_safe_less_than(
                    r["rate"], r["form"]["response_threshold"]
                ),
            )
        elif settings.question_bank:
            self.judge_sessions()
        else:
            self.judge_sections()

    def judge_sessions(self) -> None:
        min_attempts = self.settings.min_session_attempts
        self.drop("short_session", lambda r: r["num_attempted"] < min_attempts)
        if not self.settings.by_section:
            self.score_students(pooled=True)
        for rows in groups(
            [row for row in self.rows if row["timestamp_created"]], "student_id"
        ):
            session_keys = sorted(
                {(row["timestamp_created"], row["activity_id"]) for row in rows}
            )
            for row in rows:
                session_key = row["timestamp_created"], row["activity_id"]
                row["session_order"] = session_keys.index(session_key) + 1

    def judge_sections(self) -> None:
        minimums = defaultdict(list)
        for (form, section), limits in self.limits.items():
            if section is not None and limits["min_items"] is not None:
                minimums[form].append(limits["min_items"])

        def is_below_minimum(rows, limits):
            below_total_minimum = rows[0]["num_attempted"] < sum(
                minimums[limits["template_name"]]
            )
            return below_total_minimum or null_safe_less_than(
                attempts(rows), limits["min_items"]
            )

        def has_low_attempt_rate(rows, limits):
            threshold_source = (
                rows[0]["form"] if self.settings.sections_use_form_threshold else limits
            )
            rate = safe_divide(attempts(rows), limits["num_questions"])
            has_minimums = minimums[limits["template_name"]]
            return not has_minimums and null_safe_less_than(
                rate, threshold_source["response_threshold"]
            )

        self.drop_by_sections("below_section_minimum", is_below_minimum)
        self.drop_by_sections("below_section_rate", has_low_attempt_rate)

    def apply_extras(self) -> None:
        query = f"""SELECT content_item_id, lower(content_item_name) FROM content_info
                     WHERE interaction_tag IN {ITEM_INFO_TAGS}"""
        item_info_keys = {tuple(row.values()) for row in records(self.duck, query)}
        excluded = self.listed("excluded_activity", "activity_id")
        self.drop("unscored", lambda r: r["is_scored"] != 1)
        self.drop("listed", lambda r: r["activity_id"] in excluded)
        self.drop(
            "no_item_info",
            lambda r: (r["content_item_id"], r["content_item_name"])
            not in item_info_keys,
        )
        is_retake = self.later_rows(
            ("student_id", "template_name"),
            lambda r: (r["timestamp_created"], r["activity_id"]),
        )
        self.drop("retake", is_retake)
        self.drop_sittings_with(
            "missing_position", lambda r: r["item_section_position"] is None
        )

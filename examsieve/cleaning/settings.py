"""Configuration for a cleaning run: the enabled rules and their limits."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from examsieve.cleaning.rules import RULES, RunMode, get_ordered_rules

DEFAULT_RULES = frozenset(
    {
        "unmapped_section",
        "deleted_student",
        "duplicate_item",
        "missing_enrollment",
        "deleted",
        "impossible_score",
        "negative_time",
        "unmapped_form",
        "over_time",
        "old_key",
        "repeat",
        "free_trial",
        "online_companion",
        "repeat_purchase",
        "tutor_mode",
        "untimed",
        "incomplete",
        "short_session",
        "below_section_minimum",
        "below_section_rate",
        "low_attempt_rate",
        "missing_position",
    }
)
_LIMITS = (
    "min_milliseconds",
    "max_milliseconds",
    "max_item_minutes",
    "max_section_minutes",
    "max_sitting_minutes",
    "min_session_attempts",
    "derived_threshold",
)


@dataclass(frozen=True)
class CleaningSettings:
    """Settings for a cleaning run. A limit has no effect while its rule is disabled.

    Attributes:
        rules: Names of the enabled rules.
        question_bank: Treat sittings as practice sessions with no fixed number of questions.
        by_section: Keep, score and validate the sections listed in the section map.
        derive_test_map: Derive each form's length from its completed sittings instead of the
            analysts' test map, and require the fraction ``derived_threshold`` to be attempted.
        sections_use_form_threshold: Check each section against its form's attempt threshold.
        blank_codes: Sentinel values meaning "no answer", for sources that never leave one empty.
    """

    rules: frozenset[str] = DEFAULT_RULES
    question_bank: bool = False
    by_section: bool = False
    derive_test_map: bool = False
    derived_threshold: float = 0.75
    sections_use_form_threshold: bool = False
    blank_codes: Sequence[str] = ()
    min_milliseconds: float = 5_000
    max_milliseconds: float = 300_000
    max_item_minutes: float = 10
    max_section_minutes: float = 18
    max_sitting_minutes: float = 35
    min_session_attempts: int = 5

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "rules", frozenset(r.name for r in get_ordered_rules(self.rules))
        )
        object.__setattr__(self, "blank_codes", tuple(self.blank_codes))
        for name, limit in self.limits.items():
            if type(limit) not in (int, float) or not math.isfinite(limit):
                raise ValueError(f"{name} must be a number, not {limit!r}.")

    @property
    def limits(self) -> dict[str, float]:
        """The numeric limits referenced by rule conditions, keyed by name."""
        return {name: getattr(self, name) for name in _LIMITS}

    @property
    def mode(self) -> RunMode:
        """The run mode, which determines how attempts are validated."""
        if self.question_bank:
            return RunMode.BANK
        return RunMode.SECTIONED if self.by_section else RunMode.TEST

    def change(
        self,
        *,
        enable: Collection[str] = (),
        disable: Collection[str] = (),
        **overrides: Any,
    ) -> CleaningSettings:
        """Return a copy with the given fields overridden and rules enabled or disabled.

        ``min_seconds`` and ``max_seconds`` are accepted in place of the millisecond limits.
        """
        for bound in ("min", "max"):
            if (seconds := overrides.pop(f"{bound}_seconds", None)) is not None:
                overrides.setdefault(f"{bound}_milliseconds", seconds * 1000)
        disabled = {rule.name for rule in get_ordered_rules(disable)}
        rules = {*overrides.pop("rules", self.rules), *enable} - disabled
        return replace(self, rules=frozenset(rules), **overrides)

    @staticmethod
    def from_json(config: Mapping[str, Any]) -> CleaningSettings:
        """Build settings from a ``preset`` name and the arguments of :meth:`change`."""
        overrides = dict(config)
        preset = overrides.pop("preset", "project")
        if preset not in PRESETS:
            raise ValueError(f"Unknown preset {preset!r}; choose from {list(PRESETS)}.")
        return PRESETS[preset].change(**overrides)


# Default settings for jobs: first sittings only, excluding answers given too quickly.
PROJECT = CleaningSettings().change(
    enable=["too_many_questions", "too_fast", "retake"],
    disable=["deleted", "over_time", "incomplete"],
    derive_test_map=True,
)

PRESETS = {
    # Completed tests, validated against the analysts' test map.
    "default": CleaningSettings(),
    "project": PROJECT,
    # The strictest rule set, for calibrating high-stakes items.
    "strict": CleaningSettings(frozenset(RULES)).change(
        disable=["after_cutoff", "repeat_removed", "no_item_info", "section_over_time"]
    ),
    # Practice sessions, validated only on the number of attempts.
    "bank": CleaningSettings(
        frozenset({"staged", "short_session"}), question_bank=True
    ),
    # Tests validated only on the attempts in each section.
    "sections": CleaningSettings(
        frozenset({"unmapped_section", "below_section_minimum", "below_section_rate"}),
        by_section=True,
    ),
}

"""Declarative cleaning rules, listed in evaluation order.

Order matters: a record is attributed to the first rule it matches, and rules that compare
records, such as 'repeat' and 'retake', only consider records that passed the earlier rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from enum import Enum, Flag, auto
from string import Template


class RulePhase(Enum):
    """The record type a rule is evaluated on, and the action taken on a match."""

    SCREEN = "a sitting as delivered; it is removed"
    ROW = "a response; it is removed"
    RECODE = "a response; it stays, marked as omitted"
    VERDICT = "a sitting after recoding; it is removed"
    RETAKE = "a sitting among the student's surviving ones; it is removed"


class RunMode(Flag):
    """The run modes a rule applies to."""

    TEST = auto()
    SECTIONED = auto()
    BANK = auto()
    FIXED_FORMS = TEST | SECTIONED
    ANY = TEST | SECTIONED | BANK


@dataclass(frozen=True)
class Rule:
    """A SQL ``condition`` with ``$setting`` placeholders. A null result is treated as false.

    ``needs`` names the lookup table that supplies columns used in the condition.
    """

    name: str
    phase: RulePhase
    condition: str
    needs: str | None = None
    modes: RunMode = RunMode.ANY


STAGED_ITEM_ID = -1
IS_DELETED = r"""(activity_status = 'reset'
                  OR (template_name RLIKE r'\p{Nd}' AND endswith(template_name, '_d')))"""

_DISQUALIFIERS = (
    Rule("unmapped_section", RulePhase.SCREEN, "row_count = 0", "section_map"),
    Rule("deleted_student", RulePhase.SCREEN, "student_has_deleted"),
    Rule("duplicate_item", RulePhase.SCREEN, "has_duplicate_item"),
    Rule("missing_enrollment", RulePhase.SCREEN, "enrollment_id = 0"),
    Rule("deleted", RulePhase.SCREEN, IS_DELETED),
    Rule("impossible_score", RulePhase.SCREEN, "has_impossible_score"),
    Rule("negative_time", RulePhase.SCREEN, "has_negative_time"),
    Rule("unmapped_form", RulePhase.SCREEN, "in_test_map IS NULL", "test_map"),
    Rule(
        "too_many_questions",
        RulePhase.SCREEN,
        "row_count > num_questions",
        "test_map",
        RunMode.FIXED_FORMS,
    ),
    Rule(
        "over_time",
        RulePhase.SCREEN,
        "total_minutes > minutes_allowed",
        "test_map",
        RunMode.FIXED_FORMS,
    ),
    Rule(
        "section_over_time",
        RulePhase.SCREEN,
        "has_section_over_time",
        "section_map",
        RunMode.FIXED_FORMS,
    ),
    Rule("staged", RulePhase.ROW, f"content_item_id = {STAGED_ITEM_ID}"),
    Rule("field_test", RulePhase.ROW, "on_field_test_list", "field_test_items"),
)
_CLEANING_RULES = (
    Rule(
        "before_cutoff", RulePhase.RECODE, "timestamp_created < last_cutoff", "cutoffs"
    ),
    Rule(
        "after_cutoff", RulePhase.RECODE, "timestamp_created > first_cutoff", "cutoffs"
    ),
    Rule("listed_version", RulePhase.RECODE, "on_old_version_list", "old_versions"),
    Rule("old_key", RulePhase.RECODE, "is_superseded", "superseded_versions"),
    Rule("repeat", RulePhase.RECODE, "is_repeat"),
    Rule("repeat_removed", RulePhase.ROW, "is_repeat"),
    Rule("too_fast", RulePhase.RECODE, "milliseconds_used <= $min_milliseconds"),
    Rule("too_slow", RulePhase.RECODE, "milliseconds_used > $max_milliseconds"),
    Rule("free_trial", RulePhase.VERDICT, "is_free_trial", "excluded_enrollments"),
    Rule(
        "online_companion",
        RulePhase.VERDICT,
        "is_online_companion",
        "excluded_enrollments",
    ),
    Rule(
        "repeat_purchase",
        RulePhase.VERDICT,
        "is_repeat_purchase",
        "excluded_enrollments",
    ),
    Rule("tutor_mode", RulePhase.VERDICT, "tutor_mode"),
    Rule("untimed", RulePhase.VERDICT, "endswith(lower(template_name), '_untimed')"),
    Rule(
        "incomplete",
        RulePhase.VERDICT,
        "coalesce(activity_status, '') NOT IN ('completed', '4')",
    ),
    Rule("slow_item", RulePhase.VERDICT, "max_item_minutes > $max_item_minutes"),
    Rule(
        "slow_section", RulePhase.VERDICT, "max_section_minutes > $max_section_minutes"
    ),
    Rule("slow_sitting", RulePhase.VERDICT, "total_minutes > $max_sitting_minutes"),
    Rule(
        "short_session",
        RulePhase.VERDICT,
        "num_attempted < $min_session_attempts",
        None,
        RunMode.BANK,
    ),
    Rule(
        "below_section_minimum",
        RulePhase.VERDICT,
        "has_short_section OR num_attempted < form_min_attempts",
        "section_map",
        RunMode.SECTIONED,
    ),
    Rule(
        "below_section_rate",
        RulePhase.VERDICT,
        "form_min_attempts IS NULL AND has_sparse_section",
        "section_map",
        RunMode.SECTIONED,
    ),
    Rule(
        "low_attempt_rate",
        RulePhase.VERDICT,
        "try_divide(num_attempted, num_questions) < response_threshold",
        "test_map",
        RunMode.TEST,
    ),
)
_EXTRA_RULES = (
    Rule("unscored", RulePhase.ROW, "NOT is_scored <=> 1"),
    Rule("listed", RulePhase.VERDICT, "on_exclusion_list", "excluded_sittings"),
    Rule("no_item_info", RulePhase.ROW, "has_item_info IS NULL", "item_info"),
    Rule("retake", RulePhase.RETAKE, "is_retake"),
    Rule("missing_position", RulePhase.VERDICT, "has_missing_position"),
)

# Rules grouped by the funnel stage they are reported under.
STAGES = {
    "Disqualifiers": _DISQUALIFIERS,
    "Cleaning Rules": _CLEANING_RULES,
    "Extras": _EXTRA_RULES,
}
RULES = {rule.name: rule for rules in STAGES.values() for rule in rules}
STAGE_BY_RULE = {rule.name: stage for stage, rules in STAGES.items() for rule in rules}


def get_ordered_rules(names: Iterable[str]) -> list[Rule]:
    """Return the named rules in evaluation order."""
    names = set(names)
    if unknown := names - RULES.keys():
        raise ValueError(
            f"Unknown cleaning rules {sorted(unknown)}; choose from {list(RULES)}."
        )
    return [rule for rule in RULES.values() if rule.name in names]


class RuleChain:
    """The rules enabled for a run. Rules that remove records are its *steps*, numbered from 1.

    A record's ``dropped_at`` is the step that removes it, or ``final_step`` if it is kept, so
    ``least`` gives the earlier of two removals and ``max`` gives a group's last removal.
    """

    def __init__(self, names: Iterable[str], limits: Mapping[str, float]) -> None:
        self.rules = get_ordered_rules(names)
        self.steps = [
            rule.name for rule in self.rules if rule.phase is not RulePhase.RECODE
        ]
        self.final_step = len(self.steps) + 1
        self._limits = limits

    def __contains__(self, name: str) -> bool:
        return RULES[name] in self.rules

    def of(self, *phases: RulePhase) -> list[Rule]:
        """Return the enabled rules in the given phases."""
        return [rule for rule in self.rules if rule.phase in phases]

    def step(self, name: str) -> int:
        """Return the step number of a removal rule."""
        return self.steps.index(name) + 1

    def reaches(self, name: str) -> str:
        """Build a SQL predicate for records not removed before the named rule, enabled or not."""
        return f"dropped_at > {sum(_comes_before(step, name) for step in self.steps)}"

    def first_step(self, phase: RulePhase, before: str | None = None) -> str:
        """Build SQL for the first step in ``phase`` that removes a record, or the final step.

        If ``before`` is given, only steps that precede that rule are considered.
        """
        rules = [
            r for r in self.of(phase) if before is None or _comes_before(r.name, before)
        ]
        results = {rule: str(self.step(rule.name)) for rule in rules}
        return self._first_that_holds(results, str(self.final_step))

    def first_name(self, *phases: RulePhase) -> str:
        """Build SQL for the name of the first matching rule in ``phases``; null if none match."""
        results = {rule: f"'{rule.name}'" for rule in self.of(*phases)}
        return self._first_that_holds(results, "string(NULL)")

    def reason(self) -> str:
        """Build SQL that maps ``dropped_at`` to its rule name; null for a kept record."""
        names = [*(f"'{name}'" for name in self.steps), "string(NULL)"]
        return f"element_at(array({', '.join(names)}), dropped_at)"

    def _first_that_holds(self, results: Mapping[Rule, str], otherwise: str) -> str:
        cases = " ".join(
            f"WHEN {Template(rule.condition).substitute(self._limits)} THEN {result}"
            for rule, result in results.items()
        )
        return f"CASE {cases} ELSE {otherwise} END" if cases else otherwise


def _comes_before(name: str, other: str) -> bool:
    order = list(RULES)
    return order.index(name) < order.index(other)

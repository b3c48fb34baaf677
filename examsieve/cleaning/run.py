"""Orchestration of a cleaning run over a set of responses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from examsieve.cleaning import facts, ledger, scores
from examsieve.cleaning.lookups import Lookups, with_form_limits
from examsieve.cleaning.rules import RULES, RunMode, RulePhase, RuleChain
from examsieve.cleaning.settings import CleaningSettings
from examsieve.cleaning.tagging import recode_omitted
from examsieve.operators.grouping import attach, derive_columns, flag_listed, summarize
from examsieve.operators.prepare import ResponseSet
from examsieve.schemas import SITTING_KEY, VERSION_KEY
from examsieve.sources.scratch import stage

_WORKING_COLUMNS = ("screened_at", "named_rows", "first_places")


class EmptyInputError(ValueError):
    """Raised when there are no responses, or no test or section map to validate them against."""


class CleaningRun:
    """Applies the rules to ``responses`` and exposes the cleaned data and audit reports.

    Instead of being filtered out, every answer and sitting is tagged with the step that removes
    it. The answers are materialised once. Regardless of how many rules are enabled, three lazy
    passes then each read a few of their columns and stage at most one row per sitting:

    1. profile each sitting and apply the disqualifying rules;
    2. find the repeated items in each sitting;
    3. aggregate each sitting after recoding and apply the remaining rules.

    Answer-level tags are derived from these results on read, with a single join. If the responses
    are bucketed by sitting, so are the results, and that join needs no shuffle. ``stage_answers``
    can be disabled for responses that already come from a staged table.

    Sittings with different ``scope`` values are cleaned independently, so multiple projects can
    share a run, and even a sitting. Jobs that only need scores run faster with
    ``keep_answer_text`` disabled, which sets response text and answer keys to null.
    """

    def __init__(
        self,
        responses: ResponseSet,
        settings: CleaningSettings,
        lookups: Lookups | None = None,
        scope: Sequence[str] = (),
        keep_answer_text: bool = True,
        stage_answers: bool = True,
    ) -> None:
        self._responses = responses
        self._keep_answer_text = keep_answer_text
        self._buckets = responses.buckets
        self._stage_answers = stage_answers or settings.by_section
        self.settings, self.scope = settings, tuple(scope)
        self.lookups = lookups or Lookups()
        if not settings.by_section:
            self.lookups = replace(self.lookups, section_map=None)
        elif self.lookups.section_map is None:
            raise EmptyInputError("Cleaning by section needs a section map.")
        self.chain = RuleChain(self._applicable_rules(), settings.limits)
        self._finds_repeats = "repeat" in self.chain or "repeat_removed" in self.chain
        self._sitting = [*scope, "activity_id"]
        self._kept = f"dropped_at = {self.chain.final_step}"
        # Scores are computed before the first extra rule and are not updated afterwards.
        self._scored = self.chain.reaches("unscored")

    def require_input(self) -> None:
        """Raise if there are no responses, or if neither the test nor the section map has rows."""
        maps = [m for m in (self.test_map, self.lookups.section_map) if m is not None]
        if self._profile.isEmpty():
            raise EmptyInputError("There are no responses to clean.")
        if all(limits.isEmpty() for limits in maps):
            raise EmptyInputError(
                "There is neither a test map nor a section map to clean by."
            )

    @cached_property
    def test_map(self) -> DataFrame | None:
        """Per-form limits, either supplied or derived before any sitting is removed."""
        if not self.settings.derive_test_map:
            return self.lookups.test_map
        derived = facts.derive_test_map(
            self._profile, self.settings.derived_threshold, self.scope
        )
        # Materialise so Spark knows its size and can broadcast it, avoiding a shuffle by form.
        return stage(derived, "test-map")

    def disqualifications(self) -> DataFrame:
        """Return every sitting with its profile and its disqualification ``reason``, if any."""
        return self._with_reason(self._screened)

    def prepared_rows(self) -> DataFrame:
        """Return all input answers, unchanged, joined with their sitting columns."""
        answers = self._answers.selectExpr(*self._responses.answers.columns)
        return self._responses.with_sitting(answers)

    def recoded_rows(self) -> DataFrame:
        """Return the answers that reach the recoding rules, with recoding applied."""
        return self._recoded_rows.filter(self.chain.reaches("too_fast")).drop(
            "dropped_at"
        )

    def sittings(self) -> DataFrame:
        """Return every sitting with its scores and removal ``reason``; null if it is kept."""
        return self._with_reason(self._scored_sittings.drop(*_WORKING_COLUMNS))

    def cleaned(self) -> DataFrame:
        """Return the retained answers, recoded and joined with their sitting columns and scores."""
        sittings = self._scored_sittings.filter(self._kept).drop("dropped_at")
        if self.settings.by_section:
            score_exprs = (
                f"{name} AS section_{name}" for name in scores.SECTION_SCORES
            )
            sections = self._sections.selectExpr(
                *self._sitting, "section_title", *score_exprs
            )
            tagged = self._tag(
                sittings.join(sections, self._sitting), ["section_title"]
            )
        else:
            tagged = self._tag(sittings)
        rows = recode_omitted(tagged.filter(self._kept), "omit_reason")
        rows = rows.drop("dropped_at", *_WORKING_COLUMNS)
        if "no_item_info" in self.chain:
            replaced_cols = set(self.lookups.item_info.columns) - set(VERSION_KEY)
            rows = attach(
                rows.drop(*replaced_cols), self.lookups.item_info, VERSION_KEY
            )
        return rows.selectExpr(*SITTING_KEY, f"* EXCEPT ({', '.join(SITTING_KEY)})")

    def funnel(self) -> DataFrame:
        """Count the sittings, students, items and rows removed by each rule."""
        return ledger.build_removal_funnel(self._fates, self.chain.steps, self.scope)

    def rejects(self) -> DataFrame:
        """Return the distinct student, enrollment, form and ``reason`` of rejected records."""
        removes_rows = self.chain.of(RulePhase.ROW) or self.settings.by_section
        records = self._fates if removes_rows else self._verdicts
        return ledger.reject_ledger(self._with_reason(records), self.scope)

    def omission_funnel(self) -> DataFrame:
        """Count unattempted answers and affected sittings and students after each recoding rule."""
        rows = self._with_reason(self._tagged_rows.filter(self.chain.reaches("repeat")))
        recode_rules = self.chain.of(RulePhase.RECODE)
        names = [
            r.name
            for r in self.chain.rules
            if r in recode_rules or r.name == "repeat_removed"
        ]
        return ledger.omission_funnel(rows, names, self.scope)

    def _applicable_rules(self) -> list[str]:
        has_test_map = (
            self.settings.derive_test_map or self.lookups.test_map is not None
        )
        names = set(self.settings.rules)
        if self.settings.by_section:
            names.add("unmapped_section")
        if "over_time" in names and not has_test_map:
            names.add("section_over_time")
        return [
            rule.name
            for rule in map(RULES.get, names)
            if self.settings.mode in rule.modes
            and (
                has_test_map if rule.needs == "test_map" else self.lookups.serves(rule)
            )
        ]

    def _with_reason(self, records: DataFrame) -> DataFrame:
        return records.selectExpr(
            "* EXCEPT (dropped_at)", f"{self.chain.reason()} AS reason"
        )

    @cached_property
    def _answers(self) -> DataFrame:
        """Answers with lookup columns and an initial ``dropped_at`` based on the section map."""
        attempted = expr("attempted")
        if self.settings.blank_codes:
            attempted &= ~expr("response").isin(*self.settings.blank_codes)
        rules = self.chain.of(RulePhase.ROW, RulePhase.RECODE)
        rows = self.lookups.attach_for(self._responses.answers, rules)
        dropped_at = str(self.chain.final_step)
        if self.settings.by_section:
            join_keys = self._responses.match_on
            section_keys = ["template_name", "section_title"]
            forms = self._responses.sittings.selectExpr(
                *join_keys, "template_name"
            ).distinct()
            rows = self._buckets.attach(rows, forms, join_keys)
            rows = flag_listed(
                rows, self.lookups.section_map, section_keys, "is_mapped"
            )
            dropped_at = (
                f"if(is_mapped, {dropped_at}, {self.chain.step('unmapped_section')})"
            )
        rows = derive_columns(rows, attempted=attempted, dropped_at=dropped_at)
        if not self._keep_answer_text:
            rows = derive_columns(
                rows, response="string(NULL)", correct_answer="string(NULL)"
            )
        rows = rows.drop("template_name", "is_mapped")
        return self._buckets.stage(rows, "answers") if self._stage_answers else rows

    @cached_property
    def _profile(self) -> DataFrame:
        """Totals and data quality flags for every sitting that has answers."""
        keys = self._responses.match_on
        condition = self.chain.reaches("deleted_student")
        profile = self._responses.with_sitting(
            facts.profile_sittings(self._answers, keys, condition)
        )
        if "section_over_time" in self.chain:
            sections = self._responses.with_sitting(
                scores.aggregate_section_totals(self._answers, keys)
            )
            scored_sections = scores.score_sections(sections, self.lookups.section_map)
            over_time = scored_sections.filter(
                "section_minutes > section_minutes_allowed"
            )
            flags = over_time.selectExpr(
                "activity_id", "true AS has_section_over_time"
            ).distinct()
            profile = self._buckets.attach(profile, flags, ["activity_id"], "left")
        return self._buckets.stage(profile, "sitting-profiles")

    @cached_property
    def _screened(self) -> DataFrame:
        """Sitting profiles joined with form limits and tagged by the disqualifying rules."""
        sittings = with_form_limits(self._profile, self.test_map)
        if "deleted_student" in self.chain:
            deleted = facts.find_deleted_sittings(self._profile)
            student_keys = [*self.scope, "student_id"]
            add_flag = partial(
                flag_listed, listed=deleted, on=student_keys, name="student_has_deleted"
            )
            sittings = self._buckets.flag(
                sittings, [*student_keys, "activity_id"], add_flag
            )
        screened = derive_columns(
            sittings, dropped_at=self.chain.first_step(RulePhase.SCREEN)
        )
        return self._buckets.stage(screened, "screened-sittings")

    @cached_property
    def _screening(self) -> DataFrame:
        """Screened sittings with the columns :meth:`_tag` needs, such as their repeated items."""
        sittings = self._screened.withColumnRenamed("dropped_at", "screened_at")
        if not self._finds_repeats:
            return sittings
        answers = self._answers
        joined = self._before_repeats(sittings)
        if self._buckets.count:
            # Most answers are unique per student and version; prefilter to avoid shuffling them.
            masks = self._buckets.stage(
                facts.repeat_masks(answers, sittings), "repeat-masks"
            )
            answers = facts.find_repeat_candidates(answers, masks, self._buckets)
            joined = facts.find_repeat_candidates(joined, masks, self._buckets)
        repeats = facts.repeats_by_sitting(
            answers, joined, self.chain.reaches("repeat"), self.scope
        )
        sittings = self._buckets.join(
            sittings, repeats, [*self.scope, *SITTING_KEY], "left"
        )
        return self._buckets.stage(sittings, "repeats")

    def _before_repeats(
        self, sittings: DataFrame, extra_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Join answers to ``sittings`` and apply the earlier rules repeat detection depends on."""
        join_keys = [*self._responses.match_on, *extra_keys]
        drop_step = self.chain.first_step(RulePhase.ROW, before="repeat")
        rows = self._buckets.attach(self._answers, sittings, join_keys)
        return derive_columns(
            rows, dropped_at=f"least(dropped_at, screened_at, {drop_step})"
        )

    def _tag(self, sittings: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
        """Join answers to ``sittings``, tagging each with the rule that removes or recodes it."""
        chain = self.chain
        rows = self._before_repeats(sittings, extra_keys)
        if self._finds_repeats:
            rows = facts.flag_precomputed_repeats(rows, chain.reaches("repeat"))
        return derive_columns(
            rows,
            dropped_at=f"least(dropped_at, {chain.first_step(RulePhase.ROW)})",
            omit_reason=chain.first_name(RulePhase.RECODE),
            repeat_omitted="is_repeat" if "repeat" in chain else "false",
        ).drop("is_repeat")

    @cached_property
    def _tagged_rows(self) -> DataFrame:
        answer_cols = [*self._answers.columns, "omit_reason", "repeat_omitted"]
        return self._tag(self._screening).select(*self.scope, *answer_cols)

    @cached_property
    def _recoded_rows(self) -> DataFrame:
        return recode_omitted(self._tagged_rows, "omit_reason")

    @cached_property
    def _sections(self) -> DataFrame:
        """Totals per titled section after recoding, with scores if there is a section map."""
        condition = f"{self._scored} AND section_title IS NOT NULL"
        totals = scores.aggregate_section_totals(
            self._recoded_rows.filter(condition), self._sitting
        )
        if not self.settings.by_section:
            return totals
        forms = self._screened.selectExpr(
            *self._sitting, "template_name", "response_threshold AS form_threshold"
        )
        totals = attach(totals, forms, self._sitting, hot_keys=False)
        return stage(
            scores.score_sections(totals, self.lookups.section_map), "sections"
        )

    def _section_facts(self) -> DataFrame:
        agg_exprs = {"max_section_minutes": "max(section_minutes)"}
        if self.settings.by_section:
            use_form_threshold = self.settings.sections_use_form_threshold
            threshold_col = (
                "form_threshold" if use_form_threshold else "section_threshold"
            )
            agg_exprs.update(
                has_short_section="bool_or(num_attempted < section_min_attempts)",
                has_sparse_section=f"bool_or(perc_attempted < {threshold_col})",
                form_min_attempts="max(form_min_attempts)",
            )
        return summarize(self._sections, self._sitting, **agg_exprs)

    @cached_property
    def _judged(self) -> DataFrame:
        """Sittings tagged by every rule except 'retake', which depends on the others' results."""
        attempt_exprs = scores.attempt_aggregates(self._scored)
        totals = summarize(
            self._recoded_rows,
            self._sitting,
            **attempt_exprs,
            **facts.duration_aggregates(self._scored),
            has_missing_position=f"bool_or({self._kept} AND item_section_position IS NULL)",
            last_row_dropped_at="max(dropped_at)",
        )
        join_lookups = partial(
            self.lookups.attach_for, rules=self.chain.of(RulePhase.VERDICT)
        )
        sittings = self._buckets.flag(
            self._screening, ["activity_id", "enrollment_id"], join_lookups
        )
        sittings = self._buckets.join(
            sittings.drop("total_minutes"), totals, self._sitting
        )
        if self.settings.by_section or "slow_section" in self.chain:
            sittings = self._buckets.join(
                sittings, self._section_facts(), self._sitting, "left"
            )
        evaluated = sittings.selectExpr(
            *self._responses.sittings.columns,
            "row_count",
            "named_rows",
            "num_questions",
            "screened_at",
            *(["first_places"] if self._finds_repeats else []),
            *attempt_exprs,
            f"least(last_row_dropped_at, {self.chain.first_step(RulePhase.VERDICT)}) AS dropped_at",
        )
        return self._buckets.stage(evaluated, "judged-sittings")

    @cached_property
    def _verdicts(self) -> DataFrame:
        """Sittings tagged with the step that removes either the sitting or its last row."""
        if "retake" not in self.chain:
            return self._judged
        add_flag = partial(
            facts.flag_retakes, among=self.chain.reaches("retake"), scope=self.scope
        )
        input_cols = [
            *self.scope,
            *SITTING_KEY,
            "template_name",
            "timestamp_created",
            "dropped_at",
        ]
        evaluated = self._buckets.flag(self._judged, input_cols, add_flag).selectExpr(
            "* EXCEPT (dropped_at, is_retake)",
            f"least(dropped_at, {self.chain.first_step(RulePhase.RETAKE)}) AS dropped_at",
        )
        return self._buckets.stage(evaluated, "verdicts")

    @cached_property
    def _fates(self) -> DataFrame:
        """Answers tagged with the earlier of their row-level and sitting-level removal steps."""
        sittings = self._verdicts.withColumnRenamed("dropped_at", "sitting_dropped_at")
        rows = recode_omitted(self._tag(sittings), "omit_reason")
        return derive_columns(rows, dropped_at="least(dropped_at, sitting_dropped_at)")

    @cached_property
    def _scored_sittings(self) -> DataFrame:
        """Tagged sittings with rates, plus student scores in bank and sectioned modes."""
        if self.settings.mode is RunMode.TEST:
            return scores.with_rates(self._verdicts, "num_questions")
        sittings = scores.with_rates(self._verdicts, "named_rows")
        if self.settings.question_bank:
            order = scores.session_order(
                self._verdicts.filter(self._scored), self.scope
            )
            sittings = sittings.join(order, self._sitting, "left")
        # When cleaning by section, student scores include sittings with too few attempts.
        pooled = not self.settings.by_section
        condition = self._scored if pooled else self.chain.reaches("short_session")
        student_scores = scores.score_students(
            self._fates.filter(condition), self.scope, pooled=pooled
        )
        scored = attach(sittings, student_scores, [*self.scope, "student_id"], "left")
        return stage(scored, "scored-sittings")

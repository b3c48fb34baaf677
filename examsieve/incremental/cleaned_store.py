"""An incrementally maintained table of cleaned responses, equivalent to a full recompute."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from examsieve.cleaning import CleaningRun, CleaningSettings, Lookups, facts
from examsieve.operators.buckets import SittingBuckets
from examsieve.operators.grouping import attach
from examsieve.operators.prepare import ResponseSet, load_responses, prepare
from examsieve.schemas import CLEANED_RESPONSES, RESPONSES, SITTING_KEY, SITTING_LENGTHS
from examsieve.sources import files
from examsieve.sources.keyed_table import AppendOnlyTable, KeyedTable
from examsieve.sources.scratch import stage


class CleanedStore:
    """Cleans versioned deliveries of responses, reprocessing only the affected students.

    Every rule depends on a single student's records, with one exception: a form's derived length
    depends on all students. A delivery therefore affects the students it contains, plus those who
    took any form whose length it changes. The other inputs are assumed not to change between
    deliveries, apart from new sittings and enrollments.
    """

    def __init__(
        self,
        base_dir: str,
        activities: DataFrame,
        versions: DataFrame,
        settings: CleaningSettings,
        lookups: Lookups,
    ) -> None:
        spark = activities.sparkSession
        path = partial(files.child, base_dir)
        self._activities = activities
        self._versions = versions
        self._settings, self._lookups = settings, lookups
        self._responses = AppendOnlyTable(
            spark, path("responses"), SITTING_KEY, RESPONSES
        )
        self._lengths = KeyedTable(
            spark, path("sitting_lengths"), ["activity_id"], SITTING_LENGTHS
        )
        self._cleaned = KeyedTable(
            spark, path("clean_responses"), ["student_id"], CLEANED_RESPONSES
        )

    def read(self) -> DataFrame:
        """Return the cleaned responses from all deliveries applied so far."""
        return self._cleaned.read()

    def next_delivery(self) -> int:
        """Return the version that follows the last completed delivery."""
        return self._cleaned.next_version()

    def apply(self, version: int, delivery: DataFrame) -> None:
        """Merge a delivery's inserts, updates and deletes into the table.

        Versions must increase. An already applied delivery is skipped. An interrupted delivery is
        resumed, and must complete before the next one is applied.
        """
        if self._cleaned.has(version):
            return
        self._require_next(version)
        self._responses.upsert(version, load_responses(delivery, keep_copies=True))
        incoming = self._responses.changes(version)

        students = incoming.selectExpr("student_id")
        lookups = self._lookups
        if self._settings.derive_test_map:
            self._measure(
                version, self._with_earlier(version, incoming.selectExpr(*SITTING_KEY))
            )
            lookups = replace(lookups, test_map=stage(self._test_map(None), "test-map"))
            students = students.union(
                self._students_of_changed_forms(version, lookups.test_map)
            )
        students = stage(students.distinct(), "affected-students")

        history = self._prepare(self._with_earlier(version, students))
        run = CleaningRun(
            history, self._settings.change(derive_test_map=False), lookups
        )
        self._cleaned.upsert(version, run.cleaned(), replacing=students)

    def _require_next(self, version: int) -> None:
        latest = self._responses.next_version() - 1
        is_finished = latest < self.next_delivery()
        if not (version > latest if is_finished else version == latest):
            state = "finished" if is_finished else "unfinished"
            raise ValueError(
                f"Delivery {version} cannot follow the {state} delivery {latest}."
            )

    def _with_earlier(self, version: int, keys: DataFrame) -> DataFrame:
        """Union a delivery's responses with earlier ones matching ``keys``, keeping duplicates."""
        return self._responses.changes(version).union(
            self._responses.read(version, keys)
        )

    def _prepare(self, responses: DataFrame) -> ResponseSet:
        buckets = SittingBuckets.for_rows(responses)
        loaded = load_responses(responses, buckets=buckets)
        return prepare(loaded, self._activities, self._versions, buckets=buckets)

    def _measure(self, version: int, responses: DataFrame) -> None:
        prepared = prepare(responses, self._activities, self._versions)
        lengths = facts.count_items(prepared.answers, prepared.match_on)
        self._lengths.upsert(version, prepared.with_sitting(lengths))

    def _test_map(self, before: int | None) -> DataFrame:
        return facts.derive_test_map(
            self._lengths.read(before), self._settings.derived_threshold
        )

    def _students_of_changed_forms(
        self, version: int, test_map: DataFrame
    ) -> DataFrame:
        join_keys = ["template_name", "num_questions"]
        changed = attach(
            test_map,
            self._test_map(before=version),
            join_keys,
            "left_anti",
            hot_keys=False,
        )
        previous = self._lengths.read(before=version)
        return attach(previous, changed, ["template_name"], "left_semi").selectExpr(
            "student_id"
        )

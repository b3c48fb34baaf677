"""Live tables for monitoring event volume and timing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from examsieve.cleaning import CleaningSettings
from examsieve.functions import time_slot, truncate_time
from examsieve.operators.events import IS_SUBMISSION
from examsieve.operators.grouping import attach, derive_columns, summarize
from examsieve.streaming.live_table import LiveTable, deduplicate_stream

# An event counts as late if its load time exceeds its event time by more than this interval.
LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


class HourlySubmissions(LiveTable):
    """Counts total, too-fast and late-arriving submissions per form and event-time hour."""

    _KEY = ("hour_start", "template_name")
    _COUNTS = ("submissions", "too_fast", "loaded_late")

    def __init__(
        self,
        events_df: DataFrame,
        activities: DataFrame,
        state_dir: str | None = None,
        min_milliseconds: float = CleaningSettings.min_milliseconds,
    ) -> None:
        submissions_df = derive_columns(
            events_df.filter(IS_SUBMISSION),
            hour_start=truncate_time("event_timestamp", "hour"),
            is_fast=f"time_test_total <= {min_milliseconds}",
            is_late=f"loaded_timestamp > event_timestamp + {LATE_ARRIVAL_THRESHOLD}",
        ).selectExpr("event_id", "activity_id", "hour_start", "is_fast", "is_late")
        super().__init__(deduplicate_stream(submissions_df), state_dir)
        self._forms = activities.selectExpr("activity_id", "template_name").distinct()
        counts_ddl = ", ".join(f"{name} long" for name in self._COUNTS)
        schema = f"hour_start timestamp_ntz, template_name string, {counts_ddl}"
        self._hours = self.table("hourly_submissions", self._KEY, schema)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        sitting_counts_df = summarize(
            batch_df,
            ["hour_start", "activity_id"],
            submissions="count(*)",
            too_fast="count_if(is_fast)",
            loaded_late="count_if(is_late)",
        )
        incoming_df = attach(
            sitting_counts_df, self._forms, ["activity_id"], "left"
        ).drop("activity_id")
        existing_df = self._hours.read(version, batch_df.selectExpr("hour_start"))
        agg_exprs = {name: f"sum({name})" for name in self._COUNTS}
        self._hours.upsert(
            version,
            summarize(incoming_df.unionByName(existing_df), self._KEY, **agg_exprs),
        )

    def read(self) -> DataFrame:
        return self._hours.read()


class WorkSessions(LiveTable):
    """Sessionizes each sitting's events, splitting on inactivity longer than ``gap_minutes``.

    Spark's session windows require a watermark and sort all of a sitting's events in one task.
    Instead, events are pre-aggregated into time buckets as wide as the gap, which cannot contain a
    session break. Only those intervals are sorted, together with the sitting's existing sessions,
    so a late event can extend or merge sessions.
    """

    def __init__(
        self, events_df: DataFrame, state_dir: str | None = None, gap_minutes: int = 30
    ) -> None:
        updates_df = events_df.selectExpr(
            "event_id",
            "activity_id",
            "event_timestamp",
            f"{IS_SUBMISSION} AS is_submission",
        )
        super().__init__(deduplicate_stream(updates_df), state_dir)
        self._gap_minutes = gap_minutes
        self._sessions = self.table(
            "work_sessions",
            ["activity_id"],
            """activity_id long, session_start timestamp_ntz, session_end timestamp_ntz,
               event_count long, submissions long""",
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        intervals_df = summarize(
            derive_columns(
                batch_df, slot=time_slot("event_timestamp", self._gap_minutes)
            ),
            ["activity_id", "slot"],
            session_start="min(event_timestamp)",
            session_end="max(event_timestamp)",
            event_count="count(*)",
            submissions="count_if(is_submission)",
        )
        existing_df = self._sessions.read(version, batch_df.selectExpr("activity_id"))
        self._sessions.upsert(
            version,
            self._join_spans(intervals_df.drop("slot").unionByName(existing_df)),
        )

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _join_spans(self, intervals_df: DataFrame) -> DataFrame:
        window_spec = "PARTITION BY activity_id ORDER BY session_start"
        preceding_window = (
            f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        max_previous_end = f"max(session_end) OVER ({preceding_window})"
        flagged_df = derive_columns(
            intervals_df,
            after_pause=f"session_start > {max_previous_end} + INTERVAL {self._gap_minutes:d} MINUTES",
        )
        return summarize(
            derive_columns(
                flagged_df, session=f"count_if(after_pause) OVER ({window_spec})"
            ),
            ["activity_id", "session"],
            session_start="min(session_start)",
            session_end="max(session_end)",
            event_count="sum(event_count)",
            submissions="sum(submissions)",
        )


class AnswersAfterCompletion(LiveTable):
    """Flags submissions sent within 24 hours after their sitting was completed.

    A stream-stream join would pair every submission from a stuck client with every completion.
    Instead, two timestamps per sitting and day are enough: that day's first completion and the
    previous day's last. A submission stays in a pending table until one of them flags it.
    All tables are upserted by key, so redelivering an event is idempotent.
    """

    _COLUMNS = ("event_id", "activity_id", "item_id", "event_timestamp", "item_score")
    _DAY = ("activity_id", "day")

    def __init__(
        self,
        events_df: DataFrame,
        activity_events: DataFrame,
        state_dir: str | None = None,
    ) -> None:
        submissions_df = events_df.filter(IS_SUBMISSION).selectExpr(*self._COLUMNS)
        completions_df = activity_events.filter("event_type = 'complete'").selectExpr(
            "activity_id", "event_timestamp", "true AS is_completion"
        )
        super().__init__(
            submissions_df.unionByName(completions_df, allowMissingColumns=True),
            state_dir,
        )
        self._waiting = self.table(
            "waiting", ["activity_id", "event_id"], submissions_df.schema
        )
        self._flagged = self.table(
            "answers_after_completion", ["event_id"], submissions_df.schema
        )
        self._completions = self.table(
            "completions",
            self._DAY,
            "activity_id long, day date, first_today timestamp_ntz, last_yesterday timestamp_ntz",
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        completions_df = batch_df.filter("is_completion")
        daily_completions_df = completions_df.selectExpr(
            "activity_id",
            """stack(2, date(event_timestamp), event_timestamp, NULL,
                        date(event_timestamp) + 1, NULL, event_timestamp)
               AS (day, first_today, last_yesterday)""",
        ).unionByName(
            self._completions.read(version, batch_df.selectExpr("activity_id"))
        )
        agg_exprs = {
            "first_today": "min(first_today)",
            "last_yesterday": "max(last_yesterday)",
        }
        self._completions.upsert(
            version, summarize(daily_completions_df, self._DAY, **agg_exprs)
        )

        incoming_df = self._judge(
            batch_df.filter("is_completion IS NULL").distinct(), version
        )
        pending_df = self._waiting.read(
            version, completions_df.selectExpr("activity_id")
        )
        newly_flagged_df = self._judge(pending_df, version).filter("is_flagged")
        self._waiting.upsert(
            version, incoming_df.filter("NOT is_flagged"), replacing=newly_flagged_df
        )
        # Deduplicate, as a pending submission may be redelivered in the same batch that flags it.
        self._flagged.upsert(
            version,
            incoming_df.filter("is_flagged").unionByName(newly_flagged_df).distinct(),
        )

    def read(self) -> DataFrame:
        return self._flagged.read()

    def _judge(self, submissions_df: DataFrame, version: int) -> DataFrame:
        with_day_df = derive_columns(submissions_df, day="date(event_timestamp)")
        return attach(
            with_day_df, self._completions.changes(version), self._DAY, "left"
        ).selectExpr(
            *self._COLUMNS,
            """coalesce(event_timestamp > first_today
                        OR event_timestamp <= last_yesterday + INTERVAL 24 HOURS,
                        false) AS is_flagged""",
        )

"""Live tables of the answers in the item event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from examsieve.cleaning import CleaningSettings
from examsieve.operators import events as log
from examsieve.operators.grouping import attach, stack, summarize
from examsieve.schemas import INSTANCE_KEY, ITEM_EVENTS, RESPONSES
from examsieve.streaming.live_table import LiveTable


def _latest(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return each instance's latest row across both inputs. ``existing_df`` is the only state."""
    order_cols = ("event_timestamp", "event_id")
    value_cols = (
        name for name in incoming_df.columns if name not in (*INSTANCE_KEY, *order_cols)
    )
    latest_expr = f"max(struct({', '.join([*order_cols, *value_cols])}))"
    latest_df = summarize(
        incoming_df.unionByName(existing_df), INSTANCE_KEY, latest=latest_expr
    )
    return latest_df.selectExpr(*INSTANCE_KEY, "latest.*")


class LatestSubmissions(LiveTable):
    """Maintains each item instance's latest submission, by event time rather than arrival order."""

    def __init__(self, events_df: DataFrame, state_dir: str | None = None) -> None:
        updates_df = log.submissions(events_df).selectExpr(
            *INSTANCE_KEY,
            "activity_id",
            "event_id",
            "event_timestamp",
            "choice_native_position AS raw_response",
            "item_score",
            "time_test_total",
        )
        super().__init__(updates_df, state_dir)
        self._latest = self.table("latest_submissions", INSTANCE_KEY, updates_df.schema)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        existing_df = self._latest.read(version, batch_df.selectExpr(*INSTANCE_KEY))
        self._latest.upsert(version, _latest(batch_df, existing_df))

    def read(self) -> DataFrame:
        return self._latest.read()


class LiveItemStatistics(LiveTable):
    """Maintains attempts and mean score per item version from each instance's latest answer.

    Each batch adds its answers to the running totals and subtracts the answers they supersede.
    Scores are stored as decimals to avoid accumulating floating-point error over time.
    """

    def __init__(
        self,
        events_df: DataFrame,
        catalogue_df: DataFrame,
        state_dir: str | None = None,
        min_milliseconds: float = CleaningSettings.min_milliseconds,
    ) -> None:
        is_fast = f"time_test_total <= {min_milliseconds}"
        updates_df = log.submissions(events_df).selectExpr(
            *INSTANCE_KEY,
            "event_timestamp",
            "event_id",
            f"if({is_fast}, 1L, 0L) AS too_fast",
            f"CAST(if({is_fast}, 0, coalesce(item_score, 0)) AS DECIMAL(38, 15)) AS total_score",
        )
        super().__init__(updates_df, state_dir)
        self._catalogue = catalogue_df
        self._answers = self.table("counted_answers", INSTANCE_KEY, updates_df.schema)
        self._totals = self.table(
            "item_totals",
            ["item_id"],
            "item_id long, answers long, too_fast long, total_score decimal(38, 15)",
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        previous_df = self._answers.read(version, batch_df.selectExpr(*INSTANCE_KEY))
        self._answers.upsert(version, _latest(batch_df, previous_df))
        current_df = self._answers.changes(version)
        totals_and_deltas = [
            self._totals.read(version),
            current_df.selectExpr(
                "item_id", "1L AS answers", "too_fast", "total_score"
            ),
            previous_df.selectExpr(
                "item_id",
                "-1L AS answers",
                "-too_fast AS too_fast",
                "-total_score AS total_score",
            ),
        ]
        agg_exprs = {
            name: f"sum({name})" for name in ("answers", "too_fast", "total_score")
        }
        self._totals.upsert(
            version, summarize(stack(totals_and_deltas), ["item_id"], **agg_exprs)
        )

    def read(self) -> DataFrame:
        max_scores_df = summarize(
            self._catalogue, ["item_id"], max_score="max(max_score)"
        )
        mean_score = "try_divide(double(total_score), answers - too_fast)"
        return attach(
            self._totals.read(), max_scores_df, ["item_id"], "left", hot_keys=False
        ).selectExpr(
            "item_id",
            "answers",
            "too_fast",
            "answers - too_fast AS attempts",
            "double(total_score) AS total_score",
            f"try_divide({mean_score}, max_score) AS p_value",
        )


class LiveResponses(LiveTable):
    """Incrementally maintains the response table that ``rebuild_responses`` builds from the log.

    The latest events of each instance are stored alongside the responses. Each batch recomputes the
    responses of the affected instances, using placements from both this batch and earlier ones.
    """

    def __init__(
        self,
        events_df: DataFrame,
        context: log.LogContext,
        state_dir: str | None = None,
    ) -> None:
        super().__init__(events_df, state_dir)
        self._context = context
        self._latest = self.table(
            "latest_events", INSTANCE_KEY, log.latest_events(events_df).schema
        )
        placement_fields = [ITEM_EVENTS[name] for name in log.PLACEMENT_COLUMNS]
        response_fields = [
            RESPONSES[name]
            for name in log.REBUILT_COLUMNS
            if name not in log.PLACEMENT_COLUMNS
        ]
        self._responses = self.table(
            "responses",
            log.PLACEMENT_COLUMNS,
            StructType(placement_fields + response_fields),
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        batch_keys_df = batch_df.selectExpr(*INSTANCE_KEY).dropna()
        existing_events_df = self._latest.read(version, batch_keys_df)
        self._latest.upsert(
            version,
            log.merge_latest_events(
                log.latest_events(batch_df).unionByName(existing_events_df)
            ),
        )
        existing_placements_df = self._responses.read(
            version, batch_keys_df
        ).selectExpr(*log.PLACEMENT_COLUMNS)
        placements_df = (
            log.placements(batch_df).unionByName(existing_placements_df).distinct()
        )
        updated_df = self._context.responses(
            placements_df, self._latest.changes(version)
        )
        self._responses.upsert(version, updated_df)

    def read(self) -> DataFrame:
        return self._responses.read().selectExpr(*log.REBUILT_COLUMNS).distinct()

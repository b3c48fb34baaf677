"""Live tables built from delivered response extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from examsieve.cleaning.rules import STAGED_ITEM_ID
from examsieve.incremental.deliveries import ResponseStore
from examsieve.operators.grouping import attach, summarize, filter_not_null
from examsieve.operators.prepare import load_sittings
from examsieve.schemas import SITTING_KEY
from examsieve.sources import files
from examsieve.sources.lines import get_valid_records, parse_lines, quarantined_lines
from examsieve.streaming.live_table import LiveTable, deduplicate_stream


class RepeatExposures(LiveTable):
    """Tracks item versions shown to a student in multiple sittings, and the first such sitting."""

    _KEY = ("student_id", "content_item_id")

    def __init__(
        self, responses: DataFrame, activities: DataFrame, state_dir: str | None = None
    ) -> None:
        exposures_df = filter_not_null(responses, SITTING_KEY).filter(
            f"content_item_id != {STAGED_ITEM_ID}"
        )
        super().__init__(
            deduplicate_stream(
                exposures_df.selectExpr(*SITTING_KEY, "content_item_id")
            ),
            state_dir,
        )
        timestamped_df = filter_not_null(activities, ["timestamp_created"])
        self._sittings = load_sittings(timestamped_df, ["timestamp_created"])
        self._exposures = self.table(
            "exposures",
            self._KEY,
            """student_id long, content_item_id long, exposures long, first_activity_id long,
               first_created timestamp_ntz, last_created timestamp_ntz""",
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        incoming_df = attach(batch_df, self._sittings, SITTING_KEY).selectExpr(
            *self._KEY,
            "1L AS exposures",
            "activity_id AS first_activity_id",
            "timestamp_created AS first_created",
            "timestamp_created AS last_created",
        )
        merged_df = summarize(
            incoming_df.unionByName(
                self._exposures.read(version, batch_df.selectExpr(*self._KEY))
            ),
            self._KEY,
            exposures="sum(exposures)",
            first_activity_id="min(struct(first_created, first_activity_id)).first_activity_id",
            first_created="min(first_created)",
            last_created="max(last_created)",
        )
        self._exposures.upsert(version, merged_df)

    def read(self) -> DataFrame:
        return self._exposures.read().filter("exposures > 1")


class ExtractIngestion(LiveTable):
    """Ingests response file lines as they arrive, keeping each sitting's latest delivery."""

    def __init__(self, lines: DataFrame, state_dir: str | None = None) -> None:
        parsed_df = parse_lines(lines, "responses")
        super().__init__(parsed_df, state_dir)
        self._records = ResponseStore(self.spark, files.child(self.folder, "responses"))
        line_key = ["pull_id", "file_name", "line_no"]
        self._quarantine = self.table(
            "quarantine", line_key, quarantined_lines(parsed_df).schema
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self._quarantine.upsert(version, quarantined_lines(batch_df))
        self._records.merge(get_valid_records(batch_df), version)

    def read(self) -> DataFrame:
        return self._records.read()

    def quarantine(self) -> DataFrame:
        """Return all malformed or incomplete lines ingested so far, without duplicates."""
        return self._quarantine.read()

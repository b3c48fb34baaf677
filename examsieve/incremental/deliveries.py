"""The persisted response table, which holds the latest delivery for each sitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from examsieve.operators.grouping import attach, summarize
from examsieve.schemas import RESPONSES
from examsieve.sources.keyed_table import KeyedTable

_SCHEMA = StructType([*RESPONSES]).add("pull_id", "long")


class ResponseStore:
    """Stores responses with their source ``pull_id``, which is null for the initial load."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, ["activity_id"], _SCHEMA)

    def initialise(self, responses: DataFrame) -> None:
        """Write the initial load, unless the table already exists."""
        self._table.upsert(0, responses.selectExpr("*", "bigint(NULL) AS pull_id"))

    def merge(self, updates: DataFrame, version: int | None = None) -> None:
        """Upsert the distinct rows with the highest ``pull_id`` for each sitting in ``updates``.

        Existing rows are compared too, so pulls may arrive out of order, in parts, or repeatedly.
        """
        version = self._table.next_version() if version is None else version
        existing = self._table.read(
            before=version, keys=updates.selectExpr("activity_id")
        )
        combined = updates.unionByName(existing.filter("pull_id IS NOT NULL"))
        latest_pulls = summarize(combined, ["activity_id"], pull_id="max(pull_id)")
        latest_records = attach(
            combined, latest_pulls, ["activity_id", "pull_id"], "left_semi"
        )
        self._table.upsert(version, latest_records.distinct())

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._table.read()

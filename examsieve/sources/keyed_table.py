"""Upserts on plain Parquet, for jobs that update a persisted table incrementally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from examsieve.operators.grouping import attach, summarize
from examsieve.operators.pruning import covering_ranges
from examsieve.sources import files

COMPACTION_INTERVAL = 32

_CHANGES, _SNAPSHOT = "changes", "snapshot"
_COMMITTED = "_COMMITTED"
# Table directories created by this run, which it can therefore safely delete.
_MANAGED_FOLDERS: dict[str, files.ManagedFolder] = {}


class KeyedTable:
    """A merge-on-read table of versioned change sets that returns the latest rows for each key.

    An upsert writes only the affected keys and becomes visible once its commit marker exists.
    An interrupted write leaves the table unchanged, and replaying a committed version is a no-op.
    Every ``compact_every`` versions are compacted into a snapshot. The previous snapshot is kept
    for in-flight readers, and older directories are deleted if this run created them. Those from
    earlier runs are left for their owner to clean up; :meth:`outdated_folders` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        schema: StructType,
        compact_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._key = list(key)
        self._compact_every = compact_every
        self.columns = schema.names
        self._stored = (
            schema.toNullable().add("_version", "long").add("_gone", "boolean")
        )

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return self._is_committed(self._path(version, _CHANGES))

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there are no commits."""
        return max((version + 1 for version, _ in self._live_parts(None)), default=0)

    def upsert(
        self, version: int, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys.

        Keys present in ``replacing`` but not in ``df`` are deleted.
        """
        if self.has(version):
            return
        changes = df.selectExpr(*self.columns, "false AS _gone")
        if replacing is not None:
            tombstones = replacing.selectExpr(*self._key, "true AS _gone")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, version, _CHANGES)
        if len(self._live_parts(None)) > self._compact_every:
            self._commit(
                self._folded().selectExpr("*", "false AS _gone"), version, _SNAPSHOT
            )
            for path in self.outdated_folders():
                if managed_folder := _MANAGED_FOLDERS.pop(path, None):
                    managed_folder.remove()

    def outdated_folders(self) -> list[str]:
        """List obsolete directories: those older than the second-latest committed snapshot."""
        parts = self._parts()
        snapshots = [
            p for p in parts if p[1] == _SNAPSHOT and self._is_committed(self._path(*p))
        ]
        return [self._path(*part) for part in parts if [part] < snapshots[-2:-1]]

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or the state prior to version ``before``.

        ``keys`` filters rows on a subset of the key columns before versions are merged. If it
        includes the first key column as a bigint, Parquet pages with no matching ids are skipped.
        """
        parts = self._live_parts(before)
        df = self._scan(parts)
        if parts and keys is not None:
            if dict(keys.dtypes).get(self._key[0]) == "bigint":
                range_predicate = covering_ranges(keys, self._key[0])
                df = df.filter(f"{self._key[0]} IS NULL OR {range_predicate}")
            df = attach(
                df, keys.distinct(), keys.columns, "left_semi", match_nulls=True
            )
        if len(parts) > 1:
            df = self._current(df, oldest=parts[0][0])
        return df.filter("NOT _gone").selectExpr(*self.columns)

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by a committed version, excluding tombstones."""
        return (
            self._scan([(version, _CHANGES)])
            .filter("NOT _gone")
            .selectExpr(*self.columns)
        )

    def _current(self, df: DataFrame, oldest: int) -> DataFrame:
        """Keep only the rows from the latest version of each key."""
        # The oldest part is usually by far the largest, so it is joined but never aggregated.
        updates = df.filter(f"_version > {oldest}")
        latest_versions = summarize(updates, self._key, _newest="max(_version)")
        df = attach(df, latest_versions, self._key, "left", match_nulls=True)
        return df.filter("_newest IS NULL OR _version = _newest")

    def _folded(self) -> DataFrame:
        """Return the compacted rows for a new snapshot."""
        return self.read()

    def _scan(self, parts: Sequence[tuple[int, str]]) -> DataFrame:
        if not parts:
            return self._spark.createDataFrame([], self._stored).limit(0)
        return self._spark.read.schema(self._stored).parquet(
            *(self._path(*p) for p in parts)
        )

    def _parts(self) -> list[tuple[int, str]]:
        """List the version and kind of every directory, committed or not, oldest first."""
        names = (
            name.partition("-") for name in files.list_names(self._spark, self._folder)
        )
        return [
            (int(version), kind)
            for version, _, kind in names
            if kind in (_CHANGES, _SNAPSHOT)
        ]

    def _live_parts(self, before: int | None) -> list[tuple[int, str]]:
        """List the latest committed snapshot and subsequent change sets, oldest first."""
        parts: list[tuple[int, str]] = []
        for version, kind in reversed(self._parts()):
            is_earlier = before is None or version < before
            if is_earlier and self._is_committed(self._path(version, kind)):
                parts.insert(0, (version, kind))
                if kind == _SNAPSHOT:
                    break
        return parts

    def _commit(self, df: DataFrame, version: int, kind: str) -> None:
        path = self._path(version, kind)
        if not files.exists(self._spark, path):
            _MANAGED_FOLDERS[path] = files.ManagedFolder(self._spark, path)
        versioned = df.selectExpr("*", f"{version:d}L AS _version").to(self._stored)
        versioned.sortWithinPartitions(self._key[0]).write.parquet(
            path, mode="overwrite"
        )
        files.write_text(self._spark, f"{path}/{_COMMITTED}", "")

    def _is_committed(self, path: str) -> bool:
        return files.exists(self._spark, f"{path}/{_COMMITTED}")

    def _path(self, version: int, kind: str) -> str:
        return files.child(self._folder, f"{version:012d}-{kind}")


class AppendOnlyTable(KeyedTable):
    """A table whose upserts only append rows and never replace or delete existing ones.

    Appending does not read or rewrite existing rows, so duplicates remain visible to readers
    until compaction deduplicates them.
    """

    def _current(self, df: DataFrame, oldest: int) -> DataFrame:
        return df

    def _folded(self) -> DataFrame:
        return self.read().distinct()

"""Bucketing by sitting, so that multiple passes over the responses share one shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from examsieve.operators.grouping import attach, summarize
from examsieve.sources.scratch import stage

ROWS_PER_BUCKET = 500_000

_KEY = "activity_id"
_CELLS = 4096


@dataclass(frozen=True)
class SittingBuckets:
    """A layout of ``count`` buckets keyed by ``activity_id``, which must not be null.

    A table staged with this layout can be grouped or joined by sitting without another shuffle. A
    ``count`` of 0 disables bucketing, and every method falls back to an unbucketed equivalent.
    """

    count: int

    @classmethod
    def for_rows(cls, rows: DataFrame) -> SittingBuckets:
        """Scan the sitting ids in ``rows`` to choose a bucket count that bounds bucket size.

        Bucketing is disabled if the rows fit in one bucket, since their sittings can be broadcast,
        or if one sitting would exceed a bucket, since only a shuffle join can split a skewed key.
        """
        hash_bins = rows.filter(f"{_KEY} IS NOT NULL").selectExpr(
            f"pmod(hash({_KEY}), {_CELLS}) cell"
        )
        bin_sizes = [
            size
            for _, size in summarize(hash_bins, ["cell"], size="count(*)").collect()
        ]
        total_rows = sum(bin_sizes)
        spark = rows.sparkSession
        if total_rows <= ROWS_PER_BUCKET:
            return NO_BUCKETS
        num_buckets = max(
            -(-total_rows // ROWS_PER_BUCKET), spark.sparkContext.defaultParallelism
        )
        num_buckets = min(
            num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        return (
            NO_BUCKETS
            if max(bin_sizes) - total_rows / _CELLS > total_rows / num_buckets
            else cls(num_buckets)
        )

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate the rows, reusing the shuffle that partitions them into buckets."""
        return self._spread(rows).distinct()

    def stage(self, rows: DataFrame, label: str) -> DataFrame:
        """Stage the rows in buckets, shuffling only if they are not already partitioned to match."""
        return stage(
            self._spread(rows),
            label,
            buckets=(self.count, _KEY) if self.count else None,
        )

    def attach(
        self,
        rows: DataFrame,
        sittings: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        hot_keys: bool = True,
    ) -> DataFrame:
        """Join ``rows`` to a table with few rows per sitting, ``on`` the id and any extra columns.

        The extra columns use null-safe equality. ``hot_keys`` applies only without bucketing.
        """
        if not self.count:
            return attach(rows, sittings, on, how, match_nulls=True, hot_keys=hot_keys)
        return self._merge(rows, sittings, on, how, if_null="{} IS NULL AND {} IS NULL")

    def join(
        self,
        sittings: DataFrame,
        other: DataFrame,
        on: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join two tables with few rows per sitting. Unlike :meth:`attach`, nulls never match."""
        if not self.count:
            return sittings.join(other, list(on), how)
        return self._merge(sittings, other, on, how, if_null="false")

    def flag(
        self,
        sittings: DataFrame,
        input_columns: Sequence[str],
        add_flags: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Add the flags that ``add_flags`` computes by joins on other keys to staged ``sittings``.

        Only the distinct values of ``input_columns``, which must include the id, are shuffled, and
        only flagged rows are joined back. An unset flag may therefore be null rather than false.
        """
        if not self.count:
            return add_flags(sittings)
        flagged = add_flags(sittings.select(*input_columns).distinct())
        any_flag_condition = " OR ".join(flagged.drop(*input_columns).columns)
        if not any_flag_condition:
            return sittings
        return self.attach(
            sittings, flagged.filter(any_flag_condition), input_columns, "left"
        )

    def _merge(
        self,
        rows: DataFrame,
        sittings: DataFrame,
        on: Sequence[str],
        how: str,
        if_null: str,
    ) -> DataFrame:
        aliases = {name: f"_sitting_{name}" for name in on}
        lookup = self._spread(sittings).withColumnsRenamed(aliases).hint("merge")
        # Plain equalities would become join keys, and Spark would reshuffle on all of them.
        join_conditions = [
            (
                f"{name} = {alias}"
                if name == _KEY
                else f"coalesce({name} = {alias}, {if_null.format(name, alias)})"
            )
            for name, alias in aliases.items()
        ]
        return rows.join(lookup, expr(" AND ".join(join_conditions)), how).drop(
            *aliases.values()
        )

    def _spread(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.count, _KEY) if self.count else rows


NO_BUCKETS = SittingBuckets(0)

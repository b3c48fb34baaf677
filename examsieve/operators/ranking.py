"""Exact ranks and running totals that scale to arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from examsieve.operators.grouping import attach, summarize
from examsieve.sources.scratch import stage


class RangePartitionedGroups:
    """A DataFrame range-partitioned by its group and order columns, which must form a unique key.

    A large group spans several partitions of similar size. Each partition is ranked independently
    and then offset by the group's total in preceding partitions, so no single task has to process
    the whole group.
    """

    def __init__(
        self, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> None:
        self._group = list(group_cols)
        self._order = list(order_cols)
        partitioned = df.repartitionByRange(*group_cols, *order_cols)
        # Range boundaries are sampled, so materialize to keep partition IDs stable across reads.
        self.rows = stage(
            partitioned.selectExpr("*", "spark_partition_id() AS _slice"), "slices"
        )

    def with_total_before(self, weight: str, name: str) -> DataFrame:
        """Add column ``name`` with the sum of ``weight`` over the preceding rows in each group."""
        group = ", ".join(self._group)
        order = ", ".join(self._order)
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        partition_keys = [*self._group, "_slice"]
        offsets = (
            summarize(self.rows, partition_keys, weight=f"sum({weight})")
            .selectExpr(
                *partition_keys,
                f"sum(weight) OVER (PARTITION BY {group} ORDER BY _slice {frame}) AS _offset",
            )
            .filter("_offset IS NOT NULL")
        )
        local_sum = f"sum({weight}) OVER (PARTITION BY {group}, _slice ORDER BY {order} {frame})"
        return attach(
            self.rows, offsets, partition_keys, "left", match_nulls=True
        ).selectExpr(
            "* EXCEPT (_slice, _offset)",
            f"coalesce(_offset, 0) + coalesce({local_sum}, 0) AS {name}",
        )

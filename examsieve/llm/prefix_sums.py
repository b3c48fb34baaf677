"""Compute globally ordered prefix sums without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct

from examsieve.llm.execution import releasing_shuffles, with_batch_results
from examsieve.sources.scratch import stage


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add each integer column in ``value_exprs`` and its exclusive prefix sum, ``<name>_before``.

    Rows are range-partitioned and sorted, then each partition is summed independently and
    materialized. Only the per-partition totals are collected to the driver, to compute the offsets
    for later partitions.
    """
    names = list(value_exprs)
    prefix_cols = [f"{name}_before" for name in value_exprs]

    def compute_local_sums(
        batches: Iterator[pa.StructArray],
    ) -> Iterator[pa.StructArray]:
        running_totals = np.zeros((len(names), 1), np.int64)
        for batch in batches:
            values = np.array([batch.field(name).to_numpy() for name in names])
            sums = running_totals + values.cumsum(axis=1) - values
            yield pa.StructArray.from_arrays(list(sums), prefix_cols)
            running_totals += values.sum(axis=1, keepdims=True)

    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    values_df = sorted_df.withColumns(
        {name: value_exprs[name].cast("long") for name in names}
    )
    result_schema = ", ".join(f"{prefix_col} long" for prefix_col in prefix_cols)
    local_sums = with_batch_results(
        values_df, struct(*names), result_schema, compute_local_sums
    )
    with releasing_shuffles(df.sparkSession):
        # Range boundaries are sampled, so materialize the partitions to keep later reads consistent.
        staged_sums = stage(
            local_sums.withColumn("_slice", spark_partition_id()), "prefix-sums"
        )

    totals = staged_sums.groupBy("_slice").agg(
        *(F.sum(name).alias(name) for name in names)
    )
    totals = totals.toArrow().sort_by("_slice")
    offsets = {
        f"_{name}": np.cumsum(totals[name]) - totals[name].to_numpy() for name in names
    }
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_slice": totals["_slice"], **offsets})
    )
    return (
        staged_sums.join(broadcast(offsets_df), "_slice")
        .withColumns(
            {
                prefix_col: col(prefix_col) + col(offset_col)
                for prefix_col, offset_col in zip(prefix_cols, offsets)
            }
        )
        .drop("_slice", *offsets)
    )

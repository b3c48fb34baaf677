"""Helpers for running NumPy computations inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from examsieve.operators.grouping import attach, derive_columns, summarize
from examsieve.sources.scratch import stage


def register_pickle_by_value() -> None:
    """Register this package for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def map_in_arrow(
    df: DataFrame,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
    *args: object,
) -> DataFrame:
    """Apply ``func(batches, *args)`` to every partition."""
    register_pickle_by_value()
    return df.mapInArrow(lambda batches: func(batches, *args), schema)


def map_block_pairs(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    id_col: str,
    block_size: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to pairs of blocks, covering each left/right row pair within a join key once.

    For each key, both sides are hashed on ``id_col`` into blocks of about ``block_size`` rows, and
    ``func`` receives one block from each side. Keys with only one distinct ID across both sides
    are skipped.
    """
    tagged_ids = left.selectExpr(*on, id_col, "true AS is_left").union(
        right.selectExpr(*on, id_col, "false")
    )
    block_counts = summarize(
        tagged_ids,
        on,
        left_parts=f"ceil(count_if(is_left) / {block_size:d})",
        right_parts=f"ceil(count_if(NOT is_left) / {block_size:d})",
        has_several=f"min({id_col}) < max({id_col})",
    )
    block_counts = stage(
        block_counts.where("has_several AND left_parts > 0 AND right_parts > 0"),
        "tiles",
    )

    def to_blocks(df: DataFrame, block_col: str, other_block_col: str) -> GroupedData:
        replicated = derive_columns(
            attach(df, block_counts, on),
            **{block_col: f"pmod(xxhash64({id_col}), {block_col}s)"},
            **{other_block_col: f"explode(sequence(0, {other_block_col}s - 1))"},
        )
        # Re-alias the columns to avoid ambiguous references when both sides share a source table.
        return replicated.toDF(*replicated.columns).groupBy(
            *on, "left_part", "right_part"
        )

    empty_table = to_arrow_schema(DataType.fromDDL(schema)).empty_table()
    register_pickle_by_value()
    pairs = to_blocks(left, "left_part", "right_part").cogroup(
        to_blocks(right, "right_part", "left_part")
    )
    return pairs.applyInArrow(
        lambda a, b: func(a, b) if len(a) and len(b) else empty_table, schema
    )

"""Fetch item answer keys from a warehouse through any Spark data source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from examsieve.operators.grouping import attach
from examsieve.operators.pruning import covering_ranges


@dataclass(frozen=True)
class WarehouseTable:
    """A Spark source format, such as 'jdbc' or 'parquet', with the caller's reader options.

    The options may contain credentials, so they are excluded from ``repr`` and passed only to the
    reader. Add JDBC's ``partitionColumn`` options to read a large table in parallel.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Load the table. Filters and projections are pushed down to the source."""
        return spark.read.format(self.format).options(**self.options).load()


def fetch_item_keys(warehouse: WarehouseTable, content_df: DataFrame) -> DataFrame:
    """Fetch distinct answer keys and max points for items whose ID and name are in ``content_df``.

    A few range predicates covering the IDs are pushed down to the warehouse, then the IDs and names
    are applied as semi joins. Neither list has a size limit, and no name is interpolated into SQL.
    """
    ids_df = content_df.selectExpr("content_item_id AS item_id").distinct()
    names_df = content_df.selectExpr("content_item_name AS item_name").distinct()
    pruned_df = warehouse.read(content_df.sparkSession).filter(
        covering_ranges(ids_df, "item_id")
    )
    catalogue_df = attach(pruned_df, ids_df, ["item_id"], "left_semi", hot_keys=False)
    return (
        attach(catalogue_df, names_df, ["item_name"], "left_semi", hot_keys=False)
        .selectExpr(
            "item_id AS content_item_id",
            "item_name AS content_item_name",
            "correct_answer",
            "max_score AS max_points",
        )
        .distinct()
    )

"""Builders for small synthetic tables and a dirty copy of the test dataset."""

from __future__ import annotations

import csv
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from examsieve.schemas import TABLE_SCHEMAS

NOON = datetime(2024, 5, 1, 12)

# Table constraints: non-null columns, and ID columns that determine the rest of the row.
_NON_NULL_COLUMNS = {
    "item_events": [
        "activity_id",
        "event_id",
        "event_timestamp",
        "event_type",
        "loaded_timestamp",
    ],
    "activity_events": ["activity_id", "event_timestamp", "event_type"],
    "activities": ["activity_id"],
    "extract_lines": ["file_name", "line_no", "line_text", "pull_id"],
    "enrollments": ["enrollment_id"],
    "contacts": ["list_index", "person_id"],
    "products": ["product_id"],
    "item_catalogue": ["item_id"],
    "test_maps": ["template_name"],
    "analyst_lists": ["list_name"],
}
_ID_COLUMNS = {"item_events": "event_id", "activities": "activity_id"}
_TABLES_WITHOUT_DUPLICATES = ("extract_lines", "enrollments", "products")


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Write every input table as Parquet. Tables not given in ``rows`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def write_dirty_copy(source: Path, target: Path, fraction: float = 0.01) -> str:
    """Copy a data directory, injecting every data quality issue the table constraints allow.

    The issues are synthetic: nulls, exact duplicates, and duplicates with one value replaced.
    """
    rng = np.random.default_rng(7)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        if name in _ID_COLUMNS:
            table = table.take(
                np.unique(table[_ID_COLUMNS[name]], return_index=True)[1]
            )
        for index, column in enumerate(table.column_names):
            if column not in _NON_NULL_COLUMNS.get(name, []):
                with_nulls = pc.if_else(
                    rng.random(len(table)) < fraction, None, table[column]
                )
                table = table.set_column(index, column, with_nulls)
        parts = [table]
        if name not in _TABLES_WITHOUT_DUPLICATES:
            parts.append(table.filter(rng.random(len(table)) < 3 * fraction))
        if name not in _TABLES_WITHOUT_DUPLICATES and name not in _ID_COLUMNS:
            for index, column in enumerate(table.column_names):
                duplicates = table.filter(
                    rng.random(len(table)) < fraction / table.num_columns
                )
                replacements = table[column].take(
                    rng.integers(len(table), size=len(duplicates))
                )
                parts.append(duplicates.set_column(index, column, replacements))
        table = pa.concat_tables(parts)
        pq.write_table(
            table.take(rng.permutation(len(table))), target / f"{name}.parquet"
        )
    return str(target)


def read_csv(
    report_dir: Path, separator: str = ","
) -> tuple[list[str], list[dict[str, str]]]:
    """Read the header and rows from a report's CSV part files, as a downstream consumer would."""
    header, rows = [], []
    for part in sorted(Path(report_dir).glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file, delimiter=separator)
            rows += reader
            header = reader.fieldnames or header
    return header, rows

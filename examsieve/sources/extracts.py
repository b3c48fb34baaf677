"""I/O for the TSV extracts of a data pull and its optional item list."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from examsieve.concurrency import run_concurrently
from examsieve.operators.columns import snake_case
from examsieve.operators.grouping import derive_columns
from examsieve.schemas import EXTRACT_FILES, TABLE_SCHEMAS
from examsieve.sources import delimited, files
from examsieve.sources.lines import REQUIRED_COLUMNS, SPLIT_LINE_EXPR, has_field_count
from examsieve.sources.records import read_records
from examsieve.sources.scratch import stage

# Maps legacy export headers to their current column names.
HEADER_ALIASES = {
    "status": "activity_status",
    "interaction_type_tag": "interaction_tag",
}

_log = logging.getLogger(__name__)


class Extract(NamedTuple):
    """Valid ``rows``, quarantined lines (``file``, ``line_text``) and the quarantined count."""

    rows: DataFrame
    quarantine: DataFrame
    quarantined: int


def write_extracts(
    spark: SparkSession, folder: str, extracts: Mapping[str, DataFrame]
) -> None:
    """Write the extracts, keyed by table name, with columns in schema order."""
    run_concurrently(
        spark,
        [
            partial(
                delimited.write_delimited,
                df.selectExpr(*TABLE_SCHEMAS[table].names),
                files.child(folder, EXTRACT_FILES[table]),
                "\t",
            )
            for table, df in extracts.items()
        ],
    )


def read_extract(spark: SparkSession, folder: str, table: str) -> Extract:
    """Read the extract for ``table`` and cast it to the declared schema.

    Columns are matched by header, in any order or case style. Unknown columns are ignored, missing
    optional columns are null, and a missing required column raises ``ValueError``. Empty lines and
    repeated headers are skipped. Quotes inside a field are literal. Lines with the wrong field
    count, an unclosed quote or a value that fails to cast are quarantined and their count logged.
    """
    path = files.child(folder, EXTRACT_FILES[table])
    header_line = delimited.read_header(spark, path)
    headers = map(snake_case, header_line.split("\t"))
    columns = [HEADER_ALIASES.get(header, header) for header in headers]
    if missing := sorted(set(REQUIRED_COLUMNS[table]) - set(columns)):
        raise ValueError(f"{path} lacks the columns {missing}.")
    line_sep = "\r\n" if header_line.endswith("\r") else "\n"
    records = read_records(spark, path, len(columns), line_sep)
    records = records.filter(~col("line_text").isin("", header_line.removesuffix("\r")))

    cast_exprs = {}
    error_conditions = ["fields IS NULL"]
    for field in TABLE_SCHEMAS[table]:
        raw_expr = (
            f"get(fields, {columns.index(field.name)})"
            if field.name in columns
            else "NULL"
        )
        cast_exprs[field.name] = (
            f"try_cast({raw_expr} AS {field.dataType.simpleString()})"
        )
        error_conditions.append(f"({raw_expr} IS NOT NULL AND {field.name} IS NULL)")
    tokenized = derive_columns(
        records, fields=f"if({has_field_count(len(columns))}, {SPLIT_LINE_EXPR}, NULL)"
    )
    parsed = derive_columns(tokenized, **cast_exprs).selectExpr(
        *cast_exprs,
        f"if({' OR '.join(error_conditions)}, struct(file, line_text), NULL) AS bad",
    )
    observation = Observation()
    parsed = stage(parsed.observe(observation, count("bad").alias("bad")), "extract")
    if quarantined_count := observation.get["bad"]:
        _log.warning("Quarantined %d lines of %s", quarantined_count, path)
    bad_records = parsed.filter("bad IS NOT NULL").select("bad.*")
    return Extract(
        parsed.filter("bad IS NULL").drop("bad"), bad_records, quarantined_count
    )


def read_extracts(spark: SparkSession, folder: str) -> dict[str, Extract]:
    """Read all three extracts of a data pull, keyed by table name."""
    read_tasks = [
        partial(read_extract, spark, folder, table) for table in EXTRACT_FILES
    ]
    return dict(zip(EXTRACT_FILES, run_concurrently(spark, read_tasks)))


def read_item_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file whose first column lists the names of the items to report on.

    Item order comes from the ``ordinal`` column if present, otherwise from the file's row order.
    """
    raw_items = spark.read.csv(path, header=True, **delimited.CSV_DIALECT)
    ordinal_expr = (
        "bigint(ordinal)"
        if "ordinal" in raw_items.columns
        else "monotonically_increasing_id()"
    )
    items = raw_items.toDF("content_item_name", *raw_items.columns[1:])
    return items.selectExpr("content_item_name", f"{ordinal_expr} AS ordinal")

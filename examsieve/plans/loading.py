"""Jobs that ingest raw files from incremental pulls into typed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from examsieve.concurrency import run_concurrently
from examsieve.incremental.deliveries import ResponseStore
from examsieve.operators.grouping import stack, summarize
from examsieve.operators.prepare import load_responses
from examsieve.schemas import EXTRACT_FILES, SITTING_KEY, VERSION_KEY
from examsieve.sources.bundle import ParquetBundle
from examsieve.sources.lines import (
    REQUIRED_COLUMNS,
    get_valid_records,
    parse_lines,
    quarantined_lines,
)
from examsieve.sources.scratch import new_scratch_path, stage
from examsieve.sources.tables import Tables


def load_response_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each pull's valid, deduplicated responses and write invalid lines to 'quarantine'."""
    parsed = _parse_and_stage(Tables(spark, data_dir), "responses")
    ParquetBundle(spark, output_dir).write({"quarantine": quarantined_lines(parsed)})
    return get_valid_records(parsed)


def load_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all three extract files from every pull and return reconciliation counts per file.

    Writes the typed tables 'responses', 'activities' and 'content_info', plus a 'quarantine' table
    of malformed and incomplete lines. Rerunning the job overwrites them.
    """
    tables = Tables(spark, data_dir)
    parse_tasks = [partial(_parse_and_stage, tables, table) for table in EXTRACT_FILES]
    parsed = dict(zip(EXTRACT_FILES, run_concurrently(spark, parse_tasks)))
    valid_records = {table: get_valid_records(lines) for table, lines in parsed.items()}
    bundle = ParquetBundle(spark, output_dir)
    bundle.write(
        {**valid_records, "quarantine": stack(map(quarantined_lines, parsed.values()))}
    )

    parse_statuses = [
        df.selectExpr("pull_id", "file_name", "verdict") for df in parsed.values()
    ]
    load_statuses = [
        bundle.read(table, valid_records[table].schema).selectExpr(
            "pull_id", f"'{file_name}' AS file_name", "'loaded' AS verdict"
        )
        for table, file_name in EXTRACT_FILES.items()
    ]
    return summarize(
        stack(parse_statuses + load_statuses),
        ["pull_id", "file_name"],
        data_lines="count_if(verdict IN ('malformed', 'incomplete', 'complete'))",
        malformed="count_if(verdict = 'malformed')",
        incomplete="count_if(verdict = 'incomplete')",
        duplicates="count_if(verdict = 'complete') - count_if(verdict = 'loaded')",
        loaded="count_if(verdict = 'loaded')",
    )


def merge_repulled_responses(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert incremental pulls into the response store, keeping each sitting's latest delivery.

    The table is stored in ``state_dir`` and initialized from the raw responses on the first run.
    """
    tables = Tables(spark, data_dir)
    store = ResponseStore(spark, state_dir or new_scratch_path(spark, "responses"))
    store.initialise(load_responses(tables["responses"], REQUIRED_COLUMNS["responses"]))
    store.merge(get_valid_records(_parse_and_stage(tables, "responses")))
    response_cols = ["raw_response", "item_score", "milliseconds_used"]
    return store.read().selectExpr(
        *SITTING_KEY, "item_position", *VERSION_KEY, *response_cols, "pull_id"
    )


def _parse_and_stage(tables: Tables, table: str) -> DataFrame:
    # Materialize to block predicate pushdown on verdict, which would repeat the parsing per column.
    return stage(parse_lines(tables["extract_lines"], table), "parsed-lines")

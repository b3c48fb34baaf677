"""Tests for streaming jobs with incremental, out-of-order and duplicate input, and failure recovery."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from examsieve.expected import build_statement
from examsieve.schemas import TABLE_SCHEMAS
from examsieve.sources import files
from examsieve.sources.tables import Tables
from examsieve.streaming import jobs
from examsieve.streaming.answers import LatestSubmissions
from examsieve.streaming.extracts import ExtractIngestion
from tests.builders import NOON, write_tables
from tests.comparing import assert_same_rows, run_concurrently, collect_sorted_rows

# Job name -> (streaming source tables, table written last in each micro-batch).
STREAMS = {
    "stream_rebuild_responses": (["item_events"], "responses"),
    "stream_answers_after_completion": (
        ["item_events", "activity_events"],
        "answers_after_completion",
    ),
    "stream_item_statistics": (["item_events"], "item_totals"),
    "stream_extract_intake": (["extract_lines"], "responses"),
    "stream_work_sessions": (["item_events"], "work_sessions"),
    "stream_hourly_submissions": (["item_events"], "hourly_submissions"),
    "stream_repeat_exposures": (["responses"], "exposures"),
    "stream_latest_submissions": (["item_events"], "latest_submissions"),
}
MINUTE = timedelta(minutes=1)
INSTANT = timedelta(microseconds=1)


def deliver(source_dir: Path, target_dir: Path, table: str, chunk_index: int) -> None:
    """Write a random third of a table as one file; log tables also duplicate rows from other chunks."""
    rows = pq.read_table(source_dir / f"{table}.parquet")
    mask = np.random.default_rng(1).integers(3, size=len(rows)) == chunk_index
    if table != "extract_lines":
        mask |= np.random.default_rng(chunk_index).random(len(rows)) < 0.05
    (target_dir / f"{table}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        rows.filter(mask),
        target_dir / f"{table}.parquet" / f"piece-{chunk_index}.parquet",
    )


def write_boundary_tables(output_dir: Path) -> str:
    def make_submission(event_id, timestamp):
        return {
            "event_id": event_id,
            "activity_id": 1,
            "event_timestamp": timestamp,
        } | {
            "event_type": "interact",
            "is_submitted": 1,
        }

    day, session_gap = 24 * 60 * MINUTE, 30 * MINUTE
    offsets = [
        0 * session_gap,
        session_gap,
        2 * session_gap + INSTANT,
        day,
        day + INSTANT,
    ]
    return write_tables(
        output_dir,
        item_events=[
            make_submission(event_id, NOON + offset)
            for event_id, offset in enumerate(offsets)
        ],
        activity_events=[
            {"activity_id": 1, "event_type": "complete", "event_timestamp": NOON}
        ],
    )


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def results(spark, data_dir, folders):
    original_write_text = files.write_text
    failing_commit_dirs = set()

    def flaky_write_text(session, path, text):
        if str(Path(path).parent) in failing_commit_dirs:
            failing_commit_dirs.remove(str(Path(path).parent))
            raise OSError("The storage is gone for a moment.")
        original_write_text(session, path, text)

    def run_with_commit_failure(job_name: str):
        source_tables, last_table = STREAMS[job_name]
        input_dir = folders / job_name / "inputs"
        state_dir = folders / job_name / "state"
        input_dir.mkdir(parents=True)
        for table in TABLE_SCHEMAS.keys() - source_tables:
            (input_dir / f"{table}.parquet").symlink_to(
                Path(data_dir, f"{table}.parquet")
            )
        run_job = partial(
            getattr(jobs, job_name), spark, str(input_dir), str(state_dir)
        )
        failing_commit_dirs.add(str(state_dir / last_table / f"{1:012d}-changes"))
        for chunk_index in range(3):
            for table in source_tables:
                deliver(Path(data_dir), input_dir, table, chunk_index)
            if chunk_index == 1:
                with pytest.raises(StreamingQueryException, match="gone for a moment"):
                    run_job()
            else:
                result_df = run_job()
        return result_df.toArrow()

    boundary_dir = write_boundary_tables(folders / "boundaries")
    empty_dir = write_tables(folders / "empty")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_text", flaky_write_text)
        patch.setattr(LatestSubmissions, "compact_every", 1)
        return run_concurrently(
            {
                **{
                    job_name: partial(run_with_commit_failure, job_name)
                    for job_name in STREAMS
                },
                "gaps": lambda: collect_sorted_rows(
                    jobs.stream_work_sessions(spark, boundary_dir)
                ),
                "delays": lambda: collect_sorted_rows(
                    jobs.stream_answers_after_completion(spark, boundary_dir)
                ),
                "empty": lambda: collect_sorted_rows(
                    jobs.stream_item_statistics(spark, empty_dir)
                ),
            }
        )


def test_compaction_retains_last_two_generations_without_state_store(results, folders):
    results["stream_latest_submissions"].result()
    state_dir = folders / "stream_latest_submissions" / "state"
    retained_dirs = sorted(
        path.name.lstrip("0") for path in (state_dir / "latest_submissions").iterdir()
    )
    assert retained_dirs == ["1-snapshot", "2-changes", "2-snapshot"]
    assert not (state_dir / "checkpoint" / "state").exists()


def test_invalid_lines_are_quarantined_exactly_once(results, spark, duck, folders):
    job_dir = folders / "stream_extract_intake"
    lines_df = Tables(spark, job_dir / "inputs").stream("extract_lines")
    ingestion = ExtractIngestion(lines_df, job_dir / "state")
    expected_sql = f"""SELECT pull_id, line_no, verdict FROM ({build_statement("parsed_lines")})
                   WHERE file_name = 'response_data.tsv' AND verdict <> 'complete'"""
    actual_rows = collect_sorted_rows(
        ingestion.quarantine().select("pull_id", "line_no", "reason")
    )
    assert_same_rows(actual_rows, duck.sql(expected_sql).fetchall())


def test_session_gap_boundary_is_inclusive(results):
    assert [row[3] for row in results["gaps"].result()] == [2, 1, 2]


def test_late_answers_are_limited_to_one_day_after_completion(results):
    assert [row[0] for row in results["delays"].result()] == [1, 2, 3]


def test_empty_log_produces_empty_table(results):
    assert results["empty"].result() == []


def test_missing_source_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.stream_work_sessions(spark, tmp_path)


def test_streaming_jobs_preserve_session_config(results, spark):
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )

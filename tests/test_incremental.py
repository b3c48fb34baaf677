"""Tests that incrementally updated tables match a full recomputation."""

from __future__ import annotations

from datetime import timedelta

import pytest

from examsieve.expected import build_statement
from examsieve.incremental.deliveries import ResponseStore
from examsieve.plans.refresh import apply_response_delivery
from examsieve.sources import files
from tests.builders import NOON, make_input_df, write_tables
from tests.comparing import assert_matches_sql, connect, collect_sorted_rows
from tests.small_exam import answers, make_exam_tables, sitting


def test_merge_keeps_latest_pull_per_sitting_regardless_of_arrival_order(
    spark, tmp_path
):
    def make_responses(*keys):
        rows = [
            {"activity_id": activity_id, "item_position": position}
            for activity_id, position in keys
        ]
        return make_input_df(spark, "responses", rows)

    def make_pull(pull_id, *keys):
        return make_responses(*keys).selectExpr("*", f"{pull_id}L AS pull_id")

    store = ResponseStore(spark, str(tmp_path))
    store.initialise(make_responses((1, 1), (1, 2), (1, 3), (2, 1)))
    store.merge(make_pull(7, (1, 1), (3, 1)))
    store.initialise(make_responses((1, 9)))
    store.merge(
        make_pull(5, (1, 4), (4, 1))
        .union(make_pull(7, (1, 1), (1, 2)))
        .union(make_pull(8, (3, 2)))
    )
    stored_rows = collect_sorted_rows(
        store.read().select("activity_id", "item_position", "pull_id")
    )
    assert stored_rows == [(1, 1, 7), (1, 2, 7), (2, 1, None), (3, 2, 8), (4, 1, 5)]


def test_later_delivery_updates_cleaning_results_after_failed_write(
    spark, tmp_path, monkeypatch
):
    earlier = NOON - timedelta(days=9)
    sittings = {
        "then deleted": sitting(1, 1),
        "deleting": sitting(1, 2, activity_status="reset"),
        "then a repeat": sitting(2, 3),
        "met it earlier": sitting(
            2, 4, timestamp_created=earlier, template_name="other"
        ),
        "then too short": sitting(3, 5, template_name="growing"),
        "lengthening": sitting(4, 6, template_name="growing"),
        "in two halves": sitting(5, 7),
        "untouched": sitting(6, 8),
    }
    complete_sittings = ["then deleted", "then a repeat", "then too short", "untouched"]
    first_batch = [
        row for name in complete_sittings for row in answers(sittings[name], range(4))
    ]
    first_batch += answers(sittings["in two halves"], [0, 1])
    second_batch = [
        *answers(sittings["deleting"], [5]),
        *answers(sittings["met it earlier"], [0]),
        *answers(sittings["lengthening"], range(8)),
        *answers(sittings["in two halves"], [1, 2, 3]),
    ]
    first_dir, second_dir, combined_dir = (
        write_tables(tmp_path / name, **make_exam_tables(sittings.values(), rows))
        for name, rows in {
            "one": first_batch,
            "two": second_batch,
            "both": first_batch + second_batch,
        }.items()
    )
    state_dir = str(tmp_path / "state")
    reference_sql = build_statement("clean_responses")
    assert_matches_sql(
        apply_response_delivery(spark, first_dir, state_dir),
        connect(first_dir),
        reference_sql,
    )

    def fail_cleaned_table_write(session, path, text, write_text=files.write_text):
        if "clean_responses" in path:
            raise OSError("The storage is gone for a moment.")
        write_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_text", fail_cleaned_table_write)
        apply_response_delivery(spark, second_dir, state_dir)
    with pytest.raises(ValueError, match="cannot follow"):
        apply_response_delivery(spark, second_dir, state_dir, delivery=2)

    apply_response_delivery(spark, second_dir, state_dir)
    replayed_df = apply_response_delivery(spark, second_dir, state_dir, delivery=1)
    assert_matches_sql(replayed_df, connect(combined_dir), reference_sql)
    assert collect_sorted_rows(replayed_df.select("activity_id").distinct()) == [
        (3,),
        (4,),
        (6,),
        (7,),
        (8,),
    ]
    changes_df = spark.read.parquet(f"{state_dir}/clean_responses/{1:012d}-changes")
    assert changes_df.filter("student_id = 6").isEmpty()

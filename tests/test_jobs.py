"""Tests of each job's result against its reference SQL, and of the output files it writes."""

from __future__ import annotations

import inspect
import json
import threading
from contextvars import Context
from functools import cache, partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from examsieve.cleaning import PROJECT
from examsieve.cli import find_jobs
from examsieve.expected import build_statement, list_statement_names
from examsieve.plans import steps
from examsieve.plans.parameters import ProjectParameters
from examsieve.schemas import ACTIVITIES, CLEANED_RESPONSES, RESPONSES
from examsieve.sources.tables import Tables
from tests.builders import read_csv
from tests.comparing import run_concurrently, records

JOBS = find_jobs()
JOBS_WITH_REFERENCE_SQL = sorted(JOBS.keys() & set(list_statement_names()))


def parametrize_jobs(*names):
    return pytest.mark.parametrize("job", names)


@pytest.fixture(scope="module")
def outputs(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def results(request, spark, data_dir, outputs):
    """The result of each job under test. Identical cleaning runs are cached and shared."""
    start_run = steps.start_run
    lock = threading.Lock()

    @cache
    def get_cached_run(keep_answer_text):
        cleaning_run = start_run(
            Tables(spark, data_dir), keep_answer_text=keep_answer_text
        )
        cleaning_run.cleaned()
        return cleaning_run

    def get_or_start_run(tables, settings=PROJECT, **options):
        custom_options = options.keys() - {"item_versions", "keep_answer_text"}
        if custom_options or settings != PROJECT:
            return start_run(tables, settings, **options)
        with lock:
            # Use a separate context so the shared run outlives whichever job starts it.
            return Context().run(get_cached_run, options.get("keep_answer_text", True))

    def run_job(name):
        writes_output = "output_dir" in inspect.signature(JOBS[name]).parameters
        options = {"output_dir": str(outputs / name)} if writes_output else {}
        return JOBS[name](spark, data_dir, **options).toArrow()

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_jobs = {item.callspec.params["job"] for item in module_tests}
    slowest_first = sorted(
        selected_jobs, key=lambda name: ("project" not in JOBS[name].__module__, name)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(steps, "start_run", get_or_start_run)
        return run_concurrently(
            {name: partial(run_job, name) for name in slowest_first}
        )


@pytest.fixture
def result(results, job):
    return results[job].result()


@pytest.fixture
def folder(result, outputs, job) -> Path:
    return outputs / job


def count(duck, name: str, condition: str = "true") -> int:
    return records(
        duck, f"SELECT count(*) AS n FROM ({build_statement(name)}) WHERE {condition}"
    )[0]["n"]


def numbers(rows: list[dict], *columns: str) -> list[tuple]:
    return [tuple(float(row[column] or "-inf") for column in columns) for row in rows]


@parametrize_jobs(
    "item_statistics", "item_statistics_by_form", "activity_summary", "reject_ledger"
)
def test_report_is_written_with_header(job, result, folder):
    header, rows = read_csv(folder / job)
    assert (header, len(rows)) == (result.column_names, result.num_rows)


@parametrize_jobs("clean_responses")
def test_cleaned_rows_and_rejects_are_written_in_order(result, folder, duck):
    header, rows = read_csv(folder / "clean_responses")
    sort_keys = numbers(rows, "student_id", "activity_id", "item_section_position")
    assert (header, len(rows)) == (CLEANED_RESPONSES.names, result.num_rows)
    assert sort_keys == sorted(sort_keys)
    rejects = numbers(
        read_csv(folder / "reject_ledger")[1], "student_id", "template_id"
    )
    assert rejects == sorted(rejects)
    assert len(rejects) == count(duck, "reject_ledger")


@parametrize_jobs(
    "clean_responses",
    "clean_default_preset",
    "clean_bank_sessions",
    "clean_sectioned_tests",
)
def test_funnel_counts_reconcile_with_output_rows(folder):
    initial, *removals, final = read_csv(folder / "cleaning_funnel")[1]
    for column in ("sittings", "students", "item_names", "response_rows"):
        assert int(initial[column]) == sum(
            int(row[column]) for row in [*removals, final]
        )
    assert int(final["response_rows"]) == len(read_csv(folder / "clean_responses")[1])
    reasons = {row["reason"] for row in read_csv(folder / "reject_ledger")[1]}
    assert reasons == {row["rule"] for row in removals if int(row["response_rows"])}


@parametrize_jobs("student_summary")
def test_student_summary_flags_forms_taken(folder):
    for row in read_csv(folder / "student_summary")[1]:
        form_flags = {
            name: value
            for name, value in row.items()
            if name.startswith("incl_") and value
        }
        assert form_flags == {
            f"incl_{form}": row["forms_taken"] for form in row["forms"].split(",")
        }


@parametrize_jobs("export_matrices")
def test_wide_matrices_match_long_format(result, folder, duck):
    cells = records(duck, build_statement("student_item_matrix"))
    for matrix in ("score", "response", "milliseconds"):
        (key_column, *items), rows = read_csv(folder / matrix)
        columns = [
            r for r in result.sort_by("column_no").to_pylist() if r["matrix"] == matrix
        ]
        assert (key_column, items) == (
            "student_id",
            [row["content_item_name"] for row in columns],
        )
        expected = {
            (str(cell["student_id"]), cell["content_item_name"]): cell[f"{matrix}_cell"]
            for cell in cells
            if cell["content_item_name"] in items
        }
        students = sorted({student for student, _ in expected}, key=int)
        assert rows == [
            {"student_id": student}
            | {item: expected.get((student, item), "-99") for item in items}
            for student in students
        ]


@parametrize_jobs("prepare_responses")
def test_join_row_counts_reconcile_loaded_and_prepared_rows(result, folder, duck):
    sittings_join, content_join = read_csv(folder / "join_row_counts")[1]
    assert int(sittings_join["rows_before"]) == count(duck, "distinct_responses")
    assert sittings_join["rows_after"] == content_join["rows_before"]
    assert int(content_join["rows_after"]) == result.num_rows


@parametrize_jobs("restrict_to_item_list")
def test_item_list_effect_reports_counts_before_and_after_filtering(
    result, folder, duck
):
    counts_by_stage = {
        row.pop("moment"): row for row in read_csv(folder / "item_list_effect")[1]
    }
    assert int(counts_by_stage["before"]["response_rows"]) == count(
        duck, "clean_responses"
    )
    assert {name: int(value) for name, value in counts_by_stage["after"].items()} == {
        "response_rows": result.num_rows,
        "item_names": len(result["content_item_name"].unique()),
        "students": len(result["student_id"].unique()),
        "sittings": len(result["activity_id"].unique()),
    }


@parametrize_jobs("attach_item_info")
def test_join_losses_are_reported(result, folder, duck):
    counts_by_stage = {
        row["moment"]: row for row in read_csv(folder / "join_losses")[1]
    }
    assert int(counts_by_stage["before"]["response_rows"]) == count(
        duck, "distinct_responses"
    )
    assert int(counts_by_stage["after"]["sittings"]) == len(
        result["activity_id"].unique()
    )


@parametrize_jobs("drop_unwanted_items")
def test_each_dropped_row_is_attributed_to_one_rule(result, folder, duck):
    removed_by_rule = {
        r["rule"]: int(r["response_rows"]) for r in read_csv(folder / "removed_rows")[1]
    }
    assert removed_by_rule["staged"] == count(
        duck, "distinct_responses", "content_item_id = -1"
    )
    assert sum(removed_by_rule.values()) + result.num_rows == count(
        duck, "distinct_responses"
    )


@parametrize_jobs("drop_repeat_items", "keep_first_administration")
def test_reject_ledger_lists_students_with_dropped_rows(job, folder, duck):
    sql_template = "SELECT student_id, activity_id, content_item_id FROM ({})"
    before_sql = sql_template.format(build_statement("responses_in_sittings"))
    after_sql = sql_template.format(build_statement(job))
    dropped_sql = f"{before_sql} EXCEPT ALL {after_sql}"
    rejected_ids = {
        int(row["student_id"]) for row in read_csv(folder / "reject_ledger")[1]
    }
    assert rejected_ids == {row["student_id"] for row in records(duck, dropped_sql)}


@parametrize_jobs("screen_slow_sittings", "screen_void_sittings")
def test_responses_of_passing_sittings_are_written(result, folder):
    passing = [row for row in result.to_pylist() if row["reason"] is None]
    written_ids = pq.read_table(folder / "passing_responses")["activity_id"].to_pylist()
    assert set(written_ids) == {
        row["activity_id"] for row in passing if row.get("response_rows", 1)
    }


@parametrize_jobs("load_extracts")
def test_loaded_and_quarantined_lines_are_stored(result, folder):
    totals = {
        name: sum(result[name].to_pylist())
        for name in ("loaded", "malformed", "incomplete")
    }
    tables = [
        pq.read_table(folder / name)
        for name in ("responses", "activities", "content_info")
    ]
    reasons = pq.read_table(folder / "quarantine")["reason"].to_pylist()
    assert tables[0].column_names == ["pull_id", *RESPONSES.names]
    assert totals == {
        "loaded": sum(table.num_rows for table in tables),
        "malformed": reasons.count("malformed"),
        "incomplete": reasons.count("incomplete"),
    }


@parametrize_jobs("audit_pack")
def test_audit_manifest_lists_tables_and_flags_status_violations(result, folder):
    row_counts = {row["table_name"]: row["row_count"] for row in result.to_pylist()}
    manifest = json.loads((folder / "_manifest.json").read_text())
    assert {
        name: pq.read_table(folder / name).num_rows for name in manifest["tables"]
    } == row_counts
    assert manifest["status_violations_found"] == (row_counts["status_violations"] > 0)


@parametrize_jobs("pull_extract")
def test_pull_exports_three_files_and_its_parameters(result, folder, duck):
    pull_dir = folder / "nursing-2024" / "data_pull"
    header, rows = read_csv(pull_dir / "response_data.tsv", "\t")
    sort_keys = numbers(rows, "activity_id", "item_position")
    assert (header, len(rows), sort_keys) == (
        RESPONSES.names,
        result.num_rows,
        sorted(sort_keys),
    )
    header, sittings = read_csv(pull_dir / "activity_info.tsv", "\t")
    assert (header, len(sittings)) == (ACTIVITIES.names, count(duck, "select_cohort"))
    content = read_csv(pull_dir / "content_info.tsv", "\t")[1]
    response_items, content_items = (
        {r["content_item_name"].lower() for r in table} for table in (rows, content)
    )
    assert content_items <= response_items
    saved_params = ProjectParameters.from_json(
        json.loads((pull_dir / "parameters.json").read_text())
    )
    assert saved_params.cohort.programs == ["NURSING"]


@parametrize_jobs("run_project")
def test_project_writes_all_tables_in_item_list_order(result, folder):
    reports_dir = folder / "whole-extract" / "cleaning"
    row_counts = {
        table.name: len(read_csv(table)[1]) for table in reports_dir.iterdir()
    }
    assert row_counts == {
        row["table_name"]: row["row_count"] for row in result.to_pylist()
    }
    reported_items = [
        row["content_item_name"] for row in read_csv(reports_dir / "item_statistics")[1]
    ]
    assert reported_items == [
        item for item in read_csv(reports_dir / "score")[0] if item in reported_items
    ]
    diagnostics = {
        table.name for table in (folder / "whole-extract" / "diagnostics").iterdir()
    }
    assert diagnostics == {"join_row_counts", "unmatched_content", "item_list_effect"}


@parametrize_jobs("run_project_batch")
def test_batch_writes_one_directory_per_project(result, folder):
    projects = json.loads((folder / "_batch_summary.json").read_text())["projects"]
    assert set(projects) >= set(result["project"].to_pylist())
    for project in projects:
        reports_dir = folder / project / "cleaning"
        assert len(list(reports_dir.iterdir())) == 4
        items = read_csv(reports_dir / "item_statistics")[1]
        assert len(items) == result["project"].to_pylist().count(project)


@parametrize_jobs("audit_project_run")
def test_project_audit_counts_match_item_statistics(result, folder):
    report = read_csv(folder / "whole-extract" / "cleaning" / "item_statistics")[1]
    audit_counts = {
        row["content_item_name"]: row["after_cleaning"] for row in result.to_pylist()
    }
    assert report and all(
        audit_counts[r["content_item_name"]] == int(r["count_att"]) for r in report
    )
    manifest = json.loads(
        (folder / "whole-extract" / "audit" / "_manifest.json").read_text()
    )
    assert len(manifest["tables"]) == 10


@parametrize_jobs("export_scored_responses")
def test_scored_responses_are_written_in_order_with_answer_text(folder):
    for project, extra_column in (
        ("bank", "session_order"),
        ("sections", "section_p_plus"),
    ):
        header, rows = read_csv(folder / project / "cleaning" / "clean_responses")
        sort_keys = numbers(rows, "student_id", "activity_id", "item_section_position")
        assert {"response", "overall_p_plus", extra_column} <= set(
            header
        ) and sort_keys == sorted(sort_keys)
        assert len(list((folder / project / "cleaning").iterdir())) == 3

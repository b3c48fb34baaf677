"""Tests for custom project parameters, reruns into the same folder, and empty input."""

from __future__ import annotations

import json
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from examsieve import cli
from examsieve.cleaning import PRESETS, EmptyInputError
from examsieve.plans import (
    audit,
    cleaning,
    project_batch,
    project_exports,
    projects,
    reports,
)
from examsieve.plans.parameters import ProjectParameters
from examsieve.schemas import EXTRACT_FILES
from examsieve.sources.extracts import write_extracts
from tests.builders import make_input_df, read_csv, write_tables
from tests.comparing import run_concurrently, collect_sorted_rows
from tests.small_exam import answers, make_exam_tables, sitting

CAREFUL = sitting(1, 1)
HASTY = sitting(2, 2, enrollment_id=2, template_name="Form")
TABLES = make_exam_tables(
    [CAREFUL, HASTY], answers(CAREFUL) + answers(HASTY, milliseconds_used=3000)
)


def write_parameter_file(folder: Path, parameters: dict | list) -> str:
    (folder / "parameters.json").write_text(json.dumps(parameters))
    return str(folder / "parameters.json")


def write_stale_output(table_dir: Path) -> None:
    table_dir.mkdir(parents=True)
    (table_dir / "part-00000-earlier.csv").write_text("student_id\n99\n")


def export_extracts(spark, folder: Path) -> None:
    dfs = {table: make_input_df(spark, table, TABLES[table]) for table in EXTRACT_FILES}
    write_extracts(spark, str(folder), dfs)


def project_from_files(spark, folder: Path):
    warehouse_tables = {
        name: rows for name, rows in TABLES.items() if name not in EXTRACT_FILES
    }
    data_dir = write_tables(folder / "data", **warehouse_tables)
    export_extracts(spark, folder / "extract")
    write_stale_output(folder / "trial" / "cleaning" / "score")
    parameters = {
        "report_name": "trial",
        "extract_dir": str(folder / "extract"),
        "loading": {
            "ordered_types": ["order-interaction"],
            "extra_columns": ["interaction_type"],
        },
        "cleaning": {"min_seconds": 2},
        "items_by_position": True,
        "header_style": "camel",
    }
    return collect_sorted_rows(
        projects.run_project(
            spark, data_dir, folder, write_parameter_file(folder, parameters)
        )
    )


def project_of_one_cohort(spark, folder: Path):
    data_dir = write_tables(folder / "data", **TABLES)
    rules = {"disable": ["too_fast"]}
    cohort = {"programs": ["DENTAL"]}
    parameter_file = write_parameter_file(
        folder, {"report_name": "trial", "cohort": cohort, "cleaning": rules}
    )
    projects.run_project(spark, data_dir, folder, parameter_file)
    return read_csv(folder / "trial" / "cleaning" / "student_summary")[1]


def overlapping_projects(spark, folder: Path):
    data_dir = write_tables(folder / "data", **TABLES)
    write_stale_output(folder / "a%2Fb" / "cleaning" / "clean_responses")
    (folder / "items.csv").write_text("item\nQ3\n")
    item_list_option = {"item_list_file": str(folder / "items.csv")}
    parameters = [
        {
            "report_name": "nursing",
            "cohort": {"programs": ["NURSING"]},
            **item_list_option,
        },
        {"report_name": "everyone", **item_list_option},
        {
            "report_name": "lenient",
            "cleaning": {"disable": ["too_fast"]},
            **item_list_option,
        },
        {"report_name": "a/b", "cohort": {"programs": ["a/b"]}},
    ]
    parameter_file = write_parameter_file(folder, parameters)
    return collect_sorted_rows(
        project_batch.run_project_batch(spark, data_dir, folder, parameter_file)
    )


def cleaning_from_an_earlier_pull(spark, folder: Path):
    # The event log is empty, so any row must come from the files of the earlier pull.
    data_dir = write_tables(folder / "data", **TABLES)
    pull_dir = folder / "trial" / "data_pull"
    export_extracts(spark, pull_dir)
    (pull_dir / "parameters.json").write_text(ProjectParameters("trial").to_json())
    parameter_file = write_parameter_file(folder, {"report_name": "trial"})
    reused_count = projects.pull_and_report(
        spark, data_dir, folder, parameter_file, reuse_pull=True
    ).count()
    return (
        reused_count,
        projects.pull_extract(spark, data_dir, folder, parameter_file).count(),
    )


def audit_of_a_silent_student(spark, folder: Path):
    data_dir = write_tables(folder / "data", **TABLES)
    spark.range(3).write.parquet(str(folder / "pack" / "item_change_flags"))
    settings = PRESETS["project"].change(disable=["low_attempt_rate"])
    summary_df = audit.audit_pack(
        spark, data_dir, folder / "pack", settings, skip=["item_change_flags"]
    )
    return dict(collect_sorted_rows(summary_df))


def projects_from_their_own_files(spark, folder: Path):
    warehouse_tables = {
        name: rows for name, rows in TABLES.items() if name not in EXTRACT_FILES
    }
    data_dir = write_tables(folder / "data", **warehouse_tables)
    export_extracts(spark, folder / "extract")
    # Add a deliberately truncated line.
    (folder / "extract" / "response_data.tsv" / "part-99999").write_text("1\t2\n")
    bank_parameters = {
        "report_name": "bank",
        "extract_dir": str(folder / "extract"),
        "cleaning": {"preset": "bank", "derive_test_map": True},
        "matrix_columns": {
            "item's type": "interaction_type",
            "begun": "timestamp_created",
        },
        "header_style": "camel",
    }
    parameter_files = write_parameter_file(
        folder, {"report_name": "none"}
    ), write_parameter_file(folder / "data", bank_parameters)
    totals = collect_sorted_rows(
        project_batch.run_listed_projects(spark, data_dir, parameter_files, folder)
    )
    output_paths = sorted((folder / "bank" / "cleaning").rglob("*"))
    overview_df = project_exports.audit_project_run(
        spark, data_dir, folder, parameter_files[1], reuse_run=True
    )
    assert sorted((folder / "bank" / "cleaning").rglob("*")) == output_paths
    return totals, collect_sorted_rows(overview_df)


def on_empty_tables(job, spark, folder: Path):
    return collect_sorted_rows(job(spark, write_tables(folder)))


CASES = {
    "batch": overlapping_projects,
    "listed": projects_from_their_own_files,
    "files": project_from_files,
    "cohort": project_of_one_cohort,
    "reuse": cleaning_from_an_earlier_pull,
    "audit": audit_of_a_silent_student,
    "empty_project": partial(on_empty_tables, projects.run_project),
    "empty_pull": partial(on_empty_tables, projects.pull_and_report),
    "empty_chosen": partial(on_empty_tables, project_exports.export_chosen_matrices),
    "empty_funnel": partial(on_empty_tables, cleaning.cleaning_funnel),
    "empty_matrices": partial(on_empty_tables, reports.export_matrices),
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, Path]:
    return {name: tmp_path_factory.mktemp(name) for name in CASES}


@pytest.fixture(scope="module")
def results(spark, folders):
    return run_concurrently(
        {name: partial(CASES[name], spark, folders[name]) for name in CASES}
    )


def test_project_applies_parameters_and_overwrites_stale_output(results, folders):
    totals = {
        name: (row_count, score) for name, row_count, score in results["files"].result()
    }
    assert (totals["clean_responses"], totals["score"]) == ((16, 16.0), (2, None))
    folder = folders["files"] / "trial" / "cleaning"
    header, rows = read_csv(folder / "response")
    assert header == ["student_id", *(f"q{n}" for n in reversed(range(8)))]
    assert (rows[0]["q0"], rows[0]["q1"]) == ("2,1", "1,2")
    assert {"studentId", "interactionType"} <= set(
        read_csv(folder / "clean_responses")[0]
    )
    assert read_csv(folder / "student_summary")[0][-2:] == ["incl_Form", "incl_form"]


def test_project_cleans_only_sittings_in_cohort(results):
    assert [row["student_id"] for row in results["cohort"].result()] == ["2"]


def test_batch_projects_can_share_sittings_with_different_settings(results, folders):
    attempts = {
        project: (item, count)
        for project, item, _, count, *_ in results["batch"].result()
    }
    assert attempts == {
        "nursing": ("q3", 1),
        "everyone": ("q3", 1),
        "lenient": ("q3", 2),
    }
    summary = json.loads(
        (folders["batch"] / project_batch.SUMMARY_FILENAME).read_text()
    )
    assert summary["without_input"] == ["a/b"]
    assert (
        read_csv(folders["batch"] / "a%2Fb" / "cleaning" / "clean_responses")[1] == []
    )


def test_rejected_project_does_not_abort_remaining_projects(results, folders):
    (totals, overview), folder = results["listed"].result(), folders["listed"]
    assert {project for project, *_ in totals} == {"bank"} and len(totals) == 8
    assert json.loads((folder / project_batch.SUMMARY_FILENAME).read_text())[
        "refused"
    ].keys() == {"none"}
    assert overview == [(f"q{n}", True, 2, 2, 2, 0, 1, 0, 0) for n in range(8)]


def test_project_writes_scores_custom_matrices_and_quarantined_lines(results, folders):
    results["listed"].result()
    project_dir = folders["listed"] / "bank"
    first_row = read_csv(project_dir / "cleaning" / "clean_responses")[1][0]
    assert (first_row["sessionOrder"], first_row["overallCorrect"]) == ("1", "8.0")
    assert (
        read_csv(project_dir / "cleaning" / "item%27s%20type")[1][0]["q0"]
        == "order-interaction"
    )
    assert (
        read_csv(project_dir / "cleaning" / "begun")[1][0]["q0"]
        == "2024-05-01 12:00:00"
    )
    quarantined = read_csv(project_dir / "diagnostics" / "quarantined_lines")[1]
    assert [row["line_text"] for row in quarantined] == ["1\t2"]


def test_cleaning_can_reuse_existing_pull_and_new_pull_overwrites_it(results):
    assert results["reuse"].result() == (8, 0)


def test_audit_excludes_no_response_students_and_skipped_tables(results, folders):
    counts = results["audit"].result()
    assert (
        counts["no_response_students"],
        counts["score_frequencies"],
        len(counts),
    ) == (1, 8, 9)
    assert (counts["status_violations"], counts["matched_items"]) == (0, 0)
    assert pq.read_table(folders["audit"] / "pack" / "item_change_flags").num_rows == 0


def test_empty_input_raises_for_projects_but_yields_empty_reports(results):
    for case_name in ("empty_project", "empty_pull"):
        with pytest.raises(EmptyInputError):
            results[case_name].result()
    assert [row[3:] for row in results["empty_funnel"].result()] == [(0, 0, 0, 0)] * 17
    assert results["empty_matrices"].result() == results["empty_chosen"].result() == []


def test_cli_passes_settings_and_saves_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = write_tables(tmp_path / "data", **TABLES)
    output_dir = tmp_path / "saved"
    settings = '{"min_seconds": 1, "max_seconds": 5}'
    cli.main(
        ["omit_by_timing", data_dir, "--settings", settings, "--save", str(output_dir)]
    )
    assert set(pq.read_table(output_dir)["omit_reason"].to_pylist()) == {
        None,
        "too_slow",
    }

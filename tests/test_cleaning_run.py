"""End-to-end tests of each cleaning mode against a reference that applies rules sequentially."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import pytest

from examsieve.cleaning import PRESETS, CleaningRun
from examsieve.operators import prepare
from examsieve.plans import steps
from examsieve.plans.cleaning import clean_strict_preset
from examsieve.plans.parameters import LoadingOptions
from examsieve.sources.scratch import stage
from examsieve.sources.tables import Tables
from tests.comparing import assert_same_rows, run_concurrently, collect_sorted_rows
from tests.sequential_cleaning import ITEM_INFO_TAGS, SequentialCleaning

STRICT = PRESETS["strict"]
# Disable the most aggressive rules so that enough rows remain to exercise the later ones.
LENIENT = STRICT.change(
    disable=[
        "deleted_student",
        "duplicate_item",
        "before_cutoff",
        "listed_version",
        "repeat",
    ],
    min_milliseconds=1000,
    max_section_minutes=12,
    max_sitting_minutes=25,
)
CASES = {
    "strict": STRICT,
    "alternatives": LENIENT.change(
        enable=["after_cutoff", "repeat_removed", "no_item_info"],
        disable=["over_time"],
        blank_codes=["0", "4"],
    ),
    "sections": LENIENT.change(by_section=True, sections_use_form_threshold=True),
    "sections_without_test_map": LENIENT.change(by_section=True),
    "bank": LENIENT.change(question_bank=True, min_session_attempts=8),
    "bank_with_sections": STRICT.change(question_bank=True, by_section=True),
}
FUNNEL_COLUMNS = ["rule", "sittings", "students", "item_names", "response_rows"]


def get_comparison_columns(case: str) -> list[str]:
    settings = CASES[case]
    columns = """student_id activity_id item_position content_item_id response item_score
                 item_status attempted repeat_omitted orig_response orig_score num_attempted
                 raw_correct p_total"""
    if settings.by_section or settings.question_bank:
        columns += " overall_p_total overall_p_plus"
    if settings.by_section:
        columns += " section_p_total"
    if settings.question_bank:
        columns += " session_order"
    return columns.split()


@pytest.fixture(scope="module")
def runs(spark, data_dir):
    tables = Tables(spark, data_dir)
    versions_df = stage(steps.versions(tables), "versions")
    loaded_df = prepare.load_responses(tables["responses"])
    responses_df = prepare.prepare(loaded_df, tables["activities"], versions_df)

    def run_case(case: str) -> dict:
        loading = LoadingOptions(item_info_tags=ITEM_INFO_TAGS)
        lookups = steps.lookups(tables, versions_df, CASES[case], loading)
        if "without_test_map" in case:
            lookups = replace(lookups, test_map=None)
        cleaning_run = CleaningRun(responses_df, CASES[case], lookups)
        return {
            "rows": collect_sorted_rows(
                cleaning_run.cleaned().selectExpr(*get_comparison_columns(case))
            ),
            "funnel": cleaning_run.funnel()
            .toArrow()
            .sort_by("step")
            .select(FUNNEL_COLUMNS),
            "rejects": collect_sorted_rows(cleaning_run.rejects()),
            "omissions": cleaning_run.omission_funnel().toArrow().sort_by("step"),
        }

    job = {"job": lambda: clean_strict_preset(spark, data_dir).toArrow()}
    return run_concurrently(
        {**{case: partial(run_case, case) for case in CASES}, **job}
    )


@pytest.fixture(scope="module", params=CASES)
def case(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def expected(duck, case) -> SequentialCleaning:
    return SequentialCleaning(
        duck, CASES[case], has_test_map="without_test_map" not in case
    )


def test_cleaned_rows_and_scores_match_reference(runs, case, expected):
    columns = get_comparison_columns(case)
    assert expected.rows
    assert_same_rows(
        runs[case].result()["rows"], [[r[c] for c in columns] for r in expected.rows]
    )


def test_funnel_matches_reference(runs, case, expected):
    funnel = runs[case].result()["funnel"].to_pylist()
    assert [tuple(row.values()) for row in funnel] == expected.funnel


def test_rejects_match_reference(runs, case, expected):
    assert_same_rows(runs[case].result()["rejects"], list(expected.rejects))


def test_omission_funnel_matches_reference(runs, case, expected):
    omissions = runs[case].result()["omissions"].to_pylist()
    counts = [
        (r["rule"], r["omitted_rows"], r["sittings"], r["students"]) for r in omissions
    ]
    assert counts == expected.omissions
    for previous, current in zip(omissions, omissions[1:]):
        assert (
            current["added_rows"] == current["omitted_rows"] - previous["omitted_rows"]
        )
        assert current["added_students"] == current["students"] - previous["students"]


def test_strict_preset_job_returns_strict_funnel(runs):
    funnel = runs["job"].result().sort_by("step").select(FUNNEL_COLUMNS)
    assert funnel.to_pylist() == runs["strict"].result()["funnel"].to_pylist()

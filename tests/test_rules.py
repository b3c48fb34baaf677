"""Tests for the boundary conditions of individual rules and the settings that control them."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from examsieve.cleaning import (
    PRESETS,
    CleaningRun,
    CleaningSettings,
    EmptyInputError,
    Lookups,
    facts,
    omit,
    tag,
)
from examsieve.operators import prepare
from examsieve.plans.parameters import ProjectParameters
from tests.builders import NOON, make_df, make_input_df
from tests.comparing import collect_sorted_rows

DAY = timedelta(days=1)
ANSWER_SCHEMA = "response string, item_score double, item_status string"


def test_timing_limits_exclude_minimum_and_include_maximum(spark):
    times = [-1, 5000, 5001, 300_000, 300_001, None]
    df = make_df(spark, "milliseconds_used long", [(time,) for time in times])
    reasons = dict(collect_sorted_rows(tag(df, ["too_slow", "too_fast"])))
    assert list(map(reasons.get, times)) == [
        "too_fast",
        "too_fast",
        None,
        None,
        "too_slow",
        None,
    ]


def test_repeated_omit_preserves_first_reason_and_original_values(spark):
    df = make_df(
        spark,
        f"milliseconds_used long, {ANSWER_SCHEMA}",
        [
            (0, None, None, "not-reached"),
            (10, "2", 1.0, "responded"),
            (9000, "0", 0.5, "responded"),
        ],
    )
    recoded_df = omit(df, ["too_fast"])
    reapplied_df = omit(
        omit(recoded_df, ["too_fast"]),
        ["too_slow"],
        CleaningSettings(max_milliseconds=9000),
    )
    assert collect_sorted_rows(reapplied_df) == collect_sorted_rows(recoded_df)
    assert collect_sorted_rows(recoded_df) == [
        (0, "0", 0.0, "omitted", None, None, False, "too_fast"),
        (10, "0", 0.0, "omitted", "2", 1.0, False, "too_fast"),
        (9000, "0", 0.5, "responded", "0", 0.5, True, None),
    ]


def test_deleted_rule_requires_digit_and_lowercase_suffix(spark):
    names = ["form1_d", "form_d", "form1_D", "form1_d\n", None]
    schema = "template_name string, activity_status string"
    sittings_df = make_df(spark, schema, [(name, "4") for name in names])
    tagged_rows = collect_sorted_rows(tag(sittings_df, ["deleted", "incomplete"]))
    assert [(name, reason) for name, _, reason in tagged_rows if reason] == [
        ("form1_d", "deleted")
    ]


def test_cutoffs_are_exclusive_and_match_by_id_only_when_name_is_null(spark):
    item_schema = "content_item_id long, content_item_name string"
    cutoffs_df = make_df(
        spark,
        f"{item_schema}, cutoff_date timestamp_ntz",
        [(2, "a", NOON), (3, None, NOON), (3, None, None)],
    )
    df = make_df(
        spark,
        f"{item_schema}, timestamp_created timestamp_ntz",
        [
            (1, "a", NOON - DAY),
            (1, "a", NOON),
            (1, "a", NOON + DAY),
            (2, "b", NOON - DAY),
        ]
        + [(3, "c", None), (3, "c", NOON - DAY)],
    )
    tagged_df = tag(
        df, ["before_cutoff", "after_cutoff"], lookups=Lookups(cutoffs=cutoffs_df)
    )
    reasons = [row[-1] for row in collect_sorted_rows(tagged_df)]
    assert reasons == [
        "before_cutoff",
        None,
        "after_cutoff",
        None,
        None,
        "before_cutoff",
    ]


def test_ties_undated_rows_and_other_versions_are_not_repeats(spark):
    exposures = [
        ((1, 7, NOON, 10, 1), False),
        ((1, 7, NOON, 10, 1), False),
        ((1, 7, NOON, 10, None), True),
        ((1, 7, NOON, 11, 0), True),
        ((1, 7, NOON + DAY, 9, 1), True),
        ((1, 7, None, 8, 1), False),
        ((1, 8, NOON + DAY, 9, 2), False),
        ((1, None, NOON, 10, 3), False),
        ((1, None, NOON, 11, 3), False),
        ((2, 7, NOON + DAY, 12, 1), False),
    ]
    df = make_df(
        spark,
        """student_id long, content_item_id long, timestamp_created timestamp_ntz,
           activity_id long, item_position int, expected boolean""",
        [(*exposure, expected) for exposure, expected in exposures],
    )
    flagged_rows = collect_sorted_rows(facts.flag_repeats(df))
    assert len(flagged_rows) == len(exposures)
    assert all(expected == is_repeat for *_, expected, is_repeat in flagged_rows)


def make_eight_item_sittings(
    spark, sittings: list[dict], attempt_counts: dict[int, int]
):
    """Build sittings of an eight-item form, fully answered unless overridden in ``attempt_counts``."""
    defaults = {
        "enrollment_id": 1,
        "template_name": "form",
        "activity_status": "completed",
    }
    activities = [
        {
            "timestamp_created": NOON + sitting["activity_id"] * DAY,
            **defaults,
            **sitting,
        }
        for sitting in sittings
    ]
    responses = [
        {
            **sitting,
            "item_position": item,
            "item_section_position": item,
            "content_item_id": item,
            "content_item_name": f"q{item}",
            "raw_response": (
                "1" if item < attempt_counts.get(sitting["activity_id"], 8) else None
            ),
            "milliseconds_used": 9000,
        }
        for sitting in sittings
        for item in range(8)
    ]
    return prepare.ResponseSet(
        prepare.conform_raw_responses(make_input_df(spark, "responses", responses)),
        prepare.load_sittings(make_input_df(spark, "activities", activities)),
    )


def test_attempt_rate_accepts_75_percent_and_rejects_retake_of_tutor_mode_sitting(
    spark,
):
    sittings = [
        {"student_id": 1, "activity_id": 1},
        {"student_id": 2, "activity_id": 2},
        {"student_id": 3, "activity_id": 3, "tutor_mode": True},
        {"student_id": 3, "activity_id": 4},
    ]
    run = CleaningRun(
        make_eight_item_sittings(spark, sittings, {1: 6, 2: 5}), PRESETS["project"]
    )
    assert collect_sorted_rows(run.sittings().selectExpr("activity_id", "reason")) == [
        (1, None),
        (2, "low_attempt_rate"),
        (3, "tutor_mode"),
        (4, "low_attempt_rate"),
    ]


def test_cleaning_run_raises_without_responses_or_required_map(spark):
    with pytest.raises(EmptyInputError, match="no responses"):
        CleaningRun(
            make_eight_item_sittings(spark, [], {}), PRESETS["project"]
        ).require_input()
    responses = make_eight_item_sittings(
        spark, [{"student_id": 1, "activity_id": 1}], {}
    )
    with pytest.raises(EmptyInputError, match="neither a test map"):
        CleaningRun(responses, PRESETS["default"]).require_input()
    with pytest.raises(EmptyInputError, match="section map"):
        CleaningRun(responses, PRESETS["sections"])


def test_standalone_rule_raises_without_required_lookup(spark):
    with pytest.raises(ValueError, match="field_test_items"):
        tag(make_df(spark, "content_item_name string", []), ["field_test"])


def test_limits_in_milliseconds_take_precedence_over_seconds():
    settings = CleaningSettings().change(
        min_seconds=2, max_seconds=9, max_milliseconds=7000
    )
    assert (settings.min_milliseconds, settings.max_milliseconds) == (2000, 7000)


@pytest.mark.parametrize(
    "values",
    [
        {"cleaning": {"enable": ["no_such_rule"]}},
        {"cleaning": {"disable": ["no_such_rule"]}},
        {"cleaning": {"preset": "no_such_preset"}},
        {"cleaning": {"min_milliseconds": "0 OR true"}},
        {"cohort": {"start_date": "2024-02-01", "end_date": "2024-01-01"}},
        {"cohort": {"programme": ["NURSING"]}},
        {"header_style": "shouting"},
    ],
)
def test_invalid_parameters_are_rejected(values):
    with pytest.raises((ValueError, TypeError)):
        ProjectParameters.from_json({"report_name": "trial", **values})


def test_parameters_round_trip_through_json():
    cleaning = dict(
        preset="default", enable=["too_slow"], max_seconds=60, blank_codes=["0"]
    )
    parameters = ProjectParameters.from_json(
        {"report_name": "trial", "cleaning": cleaning}
    )
    restored = ProjectParameters.from_json(json.loads(parameters.to_json()))
    assert (restored.cleaning, restored.to_json()) == (
        parameters.cleaning,
        parameters.to_json(),
    )

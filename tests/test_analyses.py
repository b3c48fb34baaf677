"""Test the analyses on synthetic datasets small enough to verify by hand."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from examsieve.operators import copying, equating, fairness, topics
from examsieve.plans import analysis, keys
from tests.builders import NOON, make_df, make_input_df, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.small_exam import answers, make_exam_tables, sitting

ATTEMPT_SCHEMA = (
    "content_item_name string, item_score double, max_points double, attempted boolean"
)


def test_equivalent_answer_key_formats_do_not_conflict(spark, tmp_path):
    first, second = sitting(1, 1), sitting(2, 2)
    responses = answers(first, [0, 1], raw_response="1,3|3,4")
    responses += answers(second, [0, 1], raw_response="c, a|3,D")
    responses += answers(first, [2], raw_response="A,C|D,C", item_score=0.0)
    responses += answers(second, [2], raw_response="1")
    tables = make_exam_tables([first, second], responses)
    for version in tables["content_info"]:
        version.update(interaction_tag="case-study", correct_answer="C,A|C,D")
    result_df = keys.key_scoring_conflicts(spark, write_tables(tmp_path, **tables))
    # Choice order only matters for q0.
    assert collect_sorted_rows(
        result_df.select("content_item_name", "denied", "granted", "conflict_share")
    ) == [
        ("q0", 0, 1, 0.5),
        ("q2", 1, 1, 1.0),
    ]


def test_form_speededness_counts_only_presented_questions(spark, tmp_path):
    finished = sitting(1, 1)
    unfinished = sitting(2, 2, template_name="tight")
    qbank = sitting(3, 3, template_name="bank", activity_type="qbank")
    blank = {"raw_response": None}
    responses = answers(finished) + answers(qbank) + answers(unfinished, range(3, 8))
    responses += answers(unfinished, range(3), **blank)
    responses += answers(
        finished,
        [0],
        item_position=9,
        content_item_id=50,
        content_item_name="B",
        **blank,
    )
    responses += answers(finished, [0], item_position=10, content_item_id=-1, **blank)
    tables = make_exam_tables([finished, unfinished, qbank], responses)
    tables["content_info"] += [
        {"content_item_id": 50, "content_item_name": "B"},
        {**tables["content_info"][0], "content_item_id": -1},
    ]
    tables["item_catalogue"] += [
        {"item_id": 50, "item_name": "B"},
        {"item_id": -1, "item_name": "Q0", "max_score": 1.0},
    ]
    result_df = analysis.form_speededness(spark, write_tables(tmp_path, **tables))
    assert collect_sorted_rows(result_df) == [
        ("form", 1, 1.0, 1.0, 0.0),
        ("tight", 1, 0.0, 0.0, 3.0),
    ]


def test_differential_item_functioning_matches_mantel_haenszel(spark):
    # Per total score: correct and incorrect counts for the focal group, then the reference group.
    strata = {3.0: (2, 8, 6, 4), 7.0: (5, 5, 8, 2)}
    cells = [(1.0, True), (0.0, True), (1.0, False), (0.0, False)]
    rows = [
        ("q", score, 1.0, True, "form", total, focal)
        for total, counts in strata.items()
        for (score, focal), count in zip(cells, counts)
        for _ in range(count)
    ]
    rows += [
        ("q", 1.0, 1.0, True, "form", 3.0, None),
        ("q", 0.0, 1.0, False, "form", 3.0, True),
    ]
    schema = (
        f"{ATTEMPT_SCHEMA}, template_name string, raw_correct double, focal boolean"
    )
    result_df = fairness.compute_differential_item_functioning(
        make_df(spark, schema, rows), col("focal")
    )
    odds_ratio = (6 * 8 + 8 * 5) / (4 * 2 + 2 * 5)
    variance = (100 * 8 * 12 + 100 * 13 * 7) / (400 * 19)
    chi_square = (abs(7 - 10.5) - 0.5) ** 2 / variance
    assert_same_rows(
        collect_sorted_rows(result_df),
        [("q", 20, 20, odds_ratio, -2.35 * math.log(odds_ratio), chi_square)],
    )


def test_cleaning_effect_compares_mean_credit_of_attempted_items(spark):
    retained_rows = [("a", 2.0, 2.0, True), ("a", 1.0, 2.0, True)]
    dropped_rows = [
        ("a", 0.0, 2.0, True),
        ("a", None, 2.0, True),
        ("b", 1.0, 1.0, True),
    ]
    cleaned_df = make_df(
        spark, ATTEMPT_SCHEMA, [*retained_rows, ("a", 0.0, 2.0, False)]
    )
    assert collect_sorted_rows(
        fairness.compute_cleaning_effect(
            make_df(spark, ATTEMPT_SCHEMA, retained_rows + dropped_rows), cleaned_df
        )
    ) == [
        ("a", 3, 0.5, 2, 0.75, 0.25),
        ("b", 1, 1.0, 0, None, None),
    ]


def test_topic_scores_count_each_attempt_once_per_topic(spark):
    rows = [
        ("a", 2.0, 2.0, True, 1, 7),
        ("a", 0.0, 2.0, True, 2, 7),
        ("b", 1.0, 1.0, True, 2, 8),
    ]
    cleaned_df = make_df(
        spark, f"{ATTEMPT_SCHEMA}, student_id long, content_item_id long", rows
    )
    catalogue = [
        {"item_id": 7, "item_name": "A", "tag_names": ["x", "x", None, "FieldTest"]},
        {"item_id": 7, "item_name": "a", "tag_names": ["x", "y"]},
        {"item_id": 8, "item_name": "b", "tag_names": ["y"]},
        {"item_id": 8, "item_name": "other", "tag_names": ["z"]},
    ]
    result_df = topics.topic_scores(
        cleaned_df, make_input_df(spark, "item_catalogue", catalogue)
    )
    assert collect_sorted_rows(result_df) == [
        (1, "x", 1, 2.0, 2.0, 1.0, 1.0),
        (1, "y", 1, 2.0, 2.0, 1.0, 1.0),
        (2, "x", 1, 0.0, 2.0, 0.0, 1.0),
        (2, "y", 2, 1.0, 3.0, 1 / 3, 2.0),
    ]


def test_equating_recovers_linear_relation_from_anchor_scores(spark):
    # With an anchor score of a, the total is 2a on x, 3a + 1 on y, and always 1 on flat.
    sittings = [("x", a, a, False) for a in (0, 1, 2)] + [("x", 9, 0, True)]
    sittings += [("y", a, 2 * a + 1, False) for a in (2, 6)] + [
        ("flat", 1, 0, False)
    ] * 2
    rows = [
        (form, activity_id, item, float(score), is_repeat)
        for activity_id, (form, anchor_score, non_anchor_score, is_repeat) in enumerate(
            sittings
        )
        for item, score in (("anchor", anchor_score), (form, non_anchor_score))
        if score or item == form
    ]
    schema = """template_name string, activity_id long, content_item_name string,
                 item_score double, repeat_omitted boolean"""
    actual = collect_sorted_rows(equating.equate_forms(make_df(spark, schema, rows)))
    equated = {
        (activity_id, to_form): score for activity_id, to_form, *_, score in actual
    }
    assert [equated[n, "y"] for n in (0, 1, 2)] == pytest.approx([1, 4, 7])
    assert [equated[n, "x"] for n in (4, 5)] == pytest.approx([4, 12])
    assert (equated[0, "flat"], equated[6, "x"], len(equated)) == (None, None, 14)


@pytest.mark.parametrize("tile_sittings", [3, 1000])
def test_most_similar_concurrent_sittings_match_brute_force(spark, tile_sittings):
    rng, intervals, errors = random.Random(2), {}, {}
    for activity_id in range(120):
        start = NOON + timedelta(minutes=10 * rng.randrange(150))
        minutes = rng.choice([0, 0.5, 10, 10, 30, 70] * 5 + [600, 10**6])
        intervals[activity_id] = start, start + timedelta(minutes=minutes)
        errors[activity_id] = {(rng.randrange(6), rng.choice("12")) for _ in range(3)}
    expected = []
    for n, (start, end) in intervals.items():
        shared_counts = {
            other: len(errors[n] & errors[other])
            for other, (other_start, other_end) in intervals.items()
            if other % 50 != n % 50
            and other % 2 == n % 2
            and other_start <= end
            and start <= other_end
        }
        partner = max(shared_counts, key=shared_counts.get, default=None)
        best_match = (None, 0, None)
        if shared_counts.get(partner):
            best_match = (
                partner,
                shared_counts[partner],
                shared_counts[partner] / len(errors[n] | errors[partner]),
            )
        expected.append((n, n % 50, len(errors[n]), *best_match))

    activities = [
        sitting(
            n % 50,
            n,
            template_name=f"f{n % 2}",
            timestamp_created=a,
            timestamp_completed=b,
        )
        for n, (a, b) in intervals.items()
    ]
    responses = [
        {
            "activity_id": n,
            "content_item_id": item,
            "raw_response": raw_response,
            "item_score": 0.0,
        }
        for n in errors
        for item, choice in errors[n]
        for raw_response in (choice, " ab"[int(choice)])
    ]
    input_dfs = make_input_df(spark, "responses", responses), make_input_df(
        spark, "activities", activities
    )
    result_df = copying.find_most_similar_concurrent_sittings(*input_dfs, tile_sittings)
    assert_same_rows(collect_sorted_rows(result_df), expected)

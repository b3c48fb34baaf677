"""Operator tests on small edge-case inputs, checked against brute-force results."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from examsieve.operators import (
    audit,
    events,
    item_pairs,
    keys,
    matrices,
    profiling,
    reports,
)
from examsieve.operators.components import connected_components
from examsieve.operators.content import build_version_history
from examsieve.operators.item_pairs import compute_inter_item_correlations
from examsieve.operators.ranking import RangePartitionedGroups
from examsieve.plans.profiling import approx_item_reach, approx_timing_quantiles
from examsieve.schemas import CLEANED_RESPONSES
from tests.builders import NOON, make_df, make_input_df
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def split_spark(spark):
    """Return a session with AQE coalescing disabled so small inputs span multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def make_cleaned_df(spark, rows: list[dict]):
    defaults = dict(
        activity_id=1, attempted=True, repeat_omitted=False, item_status="responded"
    )
    values = [
        [{**defaults, **row}.get(name) for name in CLEANED_RESPONSES.names]
        for row in rows
    ]
    return make_df(spark, CLEANED_RESPONSES.simpleString(), values)


def test_connected_components_handles_chain_star_and_isolated_nodes_in_small_chunks(
    split_spark,
):
    rng = random.Random(2)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(150)]
    edges += [("hub", f"spoke{n}") for n in range(100)] * 2
    edges += [(f"any{rng.randrange(90)}", f"any{rng.randrange(90)}") for _ in range(60)]
    edges += [("alone", "alone"), ("", "量")]
    expected: list[set] = []
    for edge in map(set, edges):
        merged = edge.union(*(group for group in expected if group & edge))
        expected = [group for group in expected if not group & edge] + [merged]
    actual = defaultdict(list)
    edges_df = make_df(split_spark, "a string, b string", edges)
    for node, component in collect_sorted_rows(
        connected_components(edges_df, chunk_edges=16)
    ):
        actual[component].append(node)
    assert sorted(actual.values()) == sorted(map(sorted, expected))


def test_running_totals_span_partitions_of_large_group(split_spark):
    sizes = {"a": 3, "hot": 400, None: 90}
    rows = [(group, n, n % 5) for group, size in sizes.items() for n in range(size)]
    partitioned = RangePartitionedGroups(
        make_df(split_spark, "g string, n int, w int", rows), ["g"], ["n"]
    )
    assert partitioned.rows.where("g = 'hot'").select("_slice").distinct().count() > 2
    expected = [(group, n, w, sum(i % 5 for i in range(n))) for group, n, w in rows]
    assert_same_rows(
        collect_sorted_rows(partitioned.with_total_before("w", "before")), expected
    )


def test_tiled_inter_item_correlations_match_pandas(split_spark):
    rng = np.random.default_rng(4)
    scores = pd.DataFrame(
        rng.choice([0, 0.1, 1.5, np.nan], (30, 8)), columns=list("abcdefgé")
    )
    scores["flat"], scores["once"] = 0.1, [1.0] + [np.nan] * 29
    rows = [
        {"student_id": student, "content_item_name": item, "item_score": score}
        for (student, item), score in scores.stack().items()
    ]
    expected = []
    for a, b in combinations(sorted(scores), 2):
        paired = scores[[a, b]].dropna()
        if len(paired) > 1:
            has_variance = paired.nunique().min() > 1
            expected.append(
                (a, b, len(paired), paired[a].corr(paired[b]) if has_variance else None)
            )
    actual_df = compute_inter_item_correlations(
        make_cleaned_df(split_spark, rows), tile_items=3
    )
    assert_same_rows(collect_sorted_rows(actual_df), expected)


@pytest.mark.parametrize("held_pairs, rows_sent", [(1000, 2), (0, 40)])
def test_task_emits_each_pair_once_when_pairs_fit_in_buffer(
    monkeypatch, held_pairs, rows_sent
):
    monkeypatch.setattr(item_pairs, "TILE_STUDENTS", 10)
    monkeypatch.setattr(item_pairs, "HELD_PAIRS", held_pairs)
    forms = [
        [{"content_item_name": i, "item_score": 1.0} for i in form]
        for form in ("ab", "cd")
    ]
    student_batch = pa.record_batch({"scores": forms * 100})
    sums = pa.Table.from_batches(
        item_pairs._compute_pair_sums(iter([student_batch]), 2)
    )
    assert (sums.num_rows, sum(sums["n"].to_pylist())) == (rows_sent, 200)


def test_correlation_matrix_supports_more_than_64_columns(spark):
    pdf = pd.DataFrame(np.random.default_rng(1).normal(size=(12, 66))).add_prefix("c")
    pdf.iloc[0, 65] = pdf.iloc[1, 1] = np.nan
    matrix_df = profiling.correlation_matrix(
        spark.createDataFrame(pa.table(pdf)), list(pdf)
    )
    actual = {row[:2]: row[3] for row in collect_sorted_rows(matrix_df)}
    assert actual == pytest.approx(pdf.corr().stack().to_dict())


def test_join_cardinality_overflow_raises_instead_of_returning_null(spark):
    max_bigint_df, overflow_df = (
        spark.sql(f"SELECT {n}BD AS joined_rows") for n in (2**63 - 1, 2**63)
    )
    assert collect_sorted_rows(
        max_bigint_df.selectExpr(profiling.JOINED_ROWS_AS_BIGINT)
    ) == [(2**63 - 1,)]
    with pytest.raises(Exception, match=f"{2**63} rows, which needs as_decimal"):
        overflow_df.selectExpr(profiling.JOINED_ROWS_AS_BIGINT).collect()


def test_correlations_are_pairwise_and_numerically_stable_for_large_values(spark):
    large_values = [10**12 + 1, 10**12 + 2, 10**12 + 3, None]
    rows = zip(large_values, [1.0, 3.0, 2.0, 9.0], [0.1, 0.1, None, 0.1], [None] * 4)
    df = make_df(spark, "big long, x double, flat double, none int", rows)
    matrix_df = profiling.correlation_matrix(df, df.columns)
    actual = {row[:2]: row[2:] for row in collect_sorted_rows(matrix_df)}
    assert actual["big", "x"] == actual["x", "big"] == (3, pytest.approx(0.5))
    assert (actual["x", "flat"], actual["flat", "flat"]) == ((3, None), (3, None))
    assert (actual["x", "x"], actual["none", "x"]) == ((4, pytest.approx(1)), (0, None))
    assert collect_sorted_rows(profiling.correlation_matrix(df.limit(0), ["x"])) == [
        ("x", "x", 0, None)
    ]


def test_timing_profile_handles_one_or_zero_responses(spark):
    schema = "content_item_name string, milliseconds_used long, response string"
    df = make_df(spark, schema, [("a", -5, "1"), ("b", 10, None), ("c", None, "1")])
    single_stats = (1, -5.0, None, -5, -5.0, -5.0, -5.0, -5, 1)
    empty_stats = (0, *[None] * 7, 0)
    profile = collect_sorted_rows(profiling.timing_profile(df, 5000))
    assert profile == [
        (None, *single_stats, 2),
        ("a", *single_stats, 1),
        ("b", *empty_stats, 1),
    ]
    assert collect_sorted_rows(profiling.timing_profile(df.limit(0), 5000)) == [
        (None, *empty_stats, 0)
    ]


def test_join_cardinality_with_composite_key_and_nulls(spark):
    left_df = make_df(
        spark, "k string, n int", [("a", 1), ("a", 1), ("b", 1), ("a", None)]
    )
    right_df = make_df(
        spark, "key string, n int", [("a", 1)] * 3 + [("c", 1)] + [("a", None)] * 2
    )
    sizes = collect_sorted_rows(
        profiling.join_cardinality(left_df, right_df, {"k": "key", "n": "n"})
    )
    without_nulls = {how: size for how, drop_nulls, size in sizes if drop_nulls}
    assert without_nulls == {"inner": 6, "left": 7, "right": 7, "outer": 8}
    assert [size for _, drop_nulls, size in sizes if not drop_nulls] == [8, 9, 10, 9]


def test_reverted_answer_key_supersedes_all_older_versions(spark):
    versions_df = make_df(
        spark,
        """content_item_id long, content_item_name string, correct_answer string,
           last_modified timestamp_ntz, count_choices int""",
        [(9, "q", "A", None, 4), (1, "q", "B", NOON, 4), (2, "q", "A", NOON, 4)]
        + [(3, "same", "A", None, 4), (4, "same", "A", NOON, 5)]
        + [(5, "lost", "A", None, 4), (6, "lost", None, NOON, 4)],
    )
    superseded_df = (
        build_version_history(versions_df)
        .where("is_superseded")
        .select("content_item_id")
    )
    assert collect_sorted_rows(superseded_df) == [(1,), (5,), (9,)]


def test_key_conflicts_use_declared_keys_when_every_item_has_one(spark):
    prepared_df = make_df(
        spark,
        """content_item_name string, correct_answer string, response string, item_score double,
           student_id long, timestamp_created timestamp_ntz""",
        [("rekeyed", "1", "1", 1.0, 1, NOON), ("rekeyed", "2", "3", 0.0, 2, NOON)]
        + [("loose", "1", "1", 1.0, 1, NOON), ("loose", "1", "2", 1.0, 2, NOON)],
    )
    assert collect_sorted_rows(keys.describe_key_conflicts(prepared_df)) == [
        ("rekeyed", "1", 1, NOON, NOON)
    ]
    assert (
        collect_sorted_rows(
            keys.describe_key_conflicts(prepared_df.where("item_score = 1"))
        )
        == []
    )


def test_rebuild_responses_derives_status_and_values_from_correct_events(spark):
    def make_event(item_id, event_type, **overrides):
        ids = {
            "activity_id": 1,
            "section_id": 1,
            "parent_instance_id": 1,
            "item_id": item_id,
        }
        return {**ids, "event_type": event_type, "event_timestamp": NOON, **overrides}

    submitted = {"is_submitted": 1, "time_test_total": 700}
    event_log = [
        make_event(item_id, "add_content") for item_id in (1, 2, 3, 4, None)
    ] + [
        make_event(1, "view", time_test_total=100),
        make_event(2, "view", time_test_total=101),
        make_event(3, "interact", **submitted, item_score=0.0),
        make_event(3, "interact", is_submitted=1, item_score=2.0),
        make_event(
            3, "review", is_submitted=1, time_test_total=900, time_review_total=50
        ),
        make_event(4, "interact", **submitted, item_score=1.0),
        make_event(4, "interact", **submitted, item_score=1.0, section_id=2),
    ]
    start_event = {
        "activity_id": 1,
        "event_type": "start",
        "section_id": 1,
        "section_title": "A",
    }
    context = events.LogContext.of(
        make_input_df(
            spark, "activities", [{"activity_id": 1, "source_system": "platform"}]
        ),
        make_input_df(spark, "activity_events", [start_event, start_event]),
        make_input_df(spark, "item_catalogue", []),
    )
    events_df = make_input_df(
        spark, "item_events", [{"event_id": n, **e} for n, e in enumerate(event_log)]
    )
    columns = "content_item_id item_status milliseconds_used item_score milliseconds_review_total"
    assert collect_sorted_rows(
        events.rebuild_responses(events_df, context).select(columns.split())
    ) == [
        (None, "not-reached", None, None, None),
        (1, "not-reached", 100, None, None),
        (2, "omitted", 101, None, None),
        (3, "responded", 900, 2.0, 50),
        (4, "omitted", 700, None, None),
    ]


def test_matrix_cells_use_custom_codes_and_earliest_version(spark):
    rows = [
        {"content_item_name": "later", "item_score": 2.0, "timestamp_created": None},
        {"content_item_name": "later", "item_score": 1.5, "timestamp_created": NOON},
        {"content_item_name": "omitted", "attempted": False, "item_status": None},
        {
            "content_item_name": "unreached",
            "attempted": False,
            "item_status": "not-reached",
        },
        {"content_item_name": "unscored"},
        {"content_item_name": "untimed", "item_score": 1.0, "milliseconds_used": 0},
    ]
    cleaned_df = make_cleaned_df(
        spark, [{"student_id": 1, "milliseconds_used": 9} | r for r in rows]
    )
    cells_df = matrices.build_matrix_cells(
        cleaned_df, matrices.MatrixStyle("o'", "NA", True)
    )
    scores = dict(
        collect_sorted_rows(cells_df.select("content_item_name", "score_cell"))
    )
    assert scores == {
        "later": "1.5",
        "omitted": "o'",
        "unreached": "NA",
        "unscored": "NA",
    }


def test_pivot_frequencies_returns_wide_table(spark):
    counts_df = make_df(
        spark,
        "content_item_name string, bucket string, score double, frequency long",
        [("a", "scored", 10.0, 1), ("a", "scored", 2.0, 3), ("b", "omitted", None, 4)],
    )
    wide_df = audit.pivot_frequencies(counts_df, "score")
    assert wide_df.columns == ["content_item_name", "2.0", "10.0", "omitted"]
    assert collect_sorted_rows(wide_df) == [("a", 3, 1, 0), ("b", 0, 0, 4)]


def test_collect_pivot_values_raises_above_pivot_max_values(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", "2")
    with pytest.raises(ValueError, match="long form"):
        matrices.collect_pivot_values(
            session.range(3).selectExpr("string(id) AS name"), "name"
        )


def test_total_panel_counts_administered_items_without_test_map(spark):
    rows = [
        {"student_id": 1, "activity_id": n, "template_name": "bank"} for n in (5, 5, 7)
    ]
    cleaned_df = make_cleaned_df(spark, rows).selectExpr(
        "*", "activity_id AS row_count"
    )
    summary_df = reports.student_summary(cleaned_df, None)
    assert collect_sorted_rows(summary_df.select("forms_taken", "total_panel")) == [
        (1, 12)
    ]


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_dir, duck):
    query = """SELECT lower(item_name), list(time_test_total)
               FROM (SELECT DISTINCT * FROM item_events)
               WHERE event_type = 'interact' AND is_submitted = 1
                 AND item_name IS NOT NULL AND time_test_total IS NOT NULL GROUP BY ALL"""
    exact = {name: np.array(times) for name, times in duck.sql(query).fetchall()}
    actual = collect_sorted_rows(approx_timing_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        name: len(times) for name, times in exact.items()
    }
    for name, count, *estimates in actual:
        assert estimates == sorted(estimates) and set(estimates) <= set(exact[name])
        for quantile, estimate in zip([0.05, 0.25, 0.5, 0.75, 0.95], estimates):
            assert (exact[name] < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (exact[name] <= estimate).sum() >= (quantile - 0.01) * count - 1


def test_approx_item_reach_is_close_to_exact_distinct_count(spark, data_dir, duck):
    query = """SELECT item, period, count(DISTINCT student_id) FROM (
                   SELECT student_id, lower(content_item_name) AS item,
                          unnest(['all', strftime(item_submitted_timestamp, '%Y-%m')]) AS period
                   FROM responses WHERE item_submitted_timestamp IS NOT NULL
               ) WHERE student_id IS NOT NULL AND item IS NOT NULL GROUP BY ALL"""
    exact = {
        (item, period): count for item, period, count in duck.sql(query).fetchall()
    }
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(approx_item_reach(spark, data_dir))
    }
    assert actual == pytest.approx(exact, rel=0.05, abs=2)

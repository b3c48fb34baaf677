"""Edge-case tests comparing column expressions with pure Python reference results."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from examsieve.functions import (
    canonical_answer,
    digits_to_long,
    pearson,
    plain_decimal,
    truncate_time,
)
from examsieve.operators.columns import conform_columns
from examsieve.operators.grouping import derive_columns, summarize
from tests.builders import make_df
from tests.comparing import collect_sorted_rows


def apply(spark, data_type: str, values, column) -> dict:
    return dict(
        collect_sorted_rows(
            derive_columns(
                make_df(spark, f"x {data_type}", [(v,) for v in values]), y=column
            )
        )
    )


def reference_canonical_answer(answer: str, keep_order: bool) -> str:
    parts = []
    for part in answer.split("|"):
        stripped = [choice.strip() for choice in part.split(",")]
        choices = dict.fromkeys(
            (
                str(ord(c.lower()) - 96)
                if len(c) == 1 and c.isascii() and c.isalpha()
                else c
            )
            for c in stripped
        )
        parts.append(",".join(choices if keep_order else sorted(choices)))
    return "|".join(parts)


def test_canonical_answer_examples(spark):
    expected = {
        "B, a ,b": "1,2",
        "c,a|B": "1,3|2",
        "2,10,1": "1,10,2",
        "a,1": "1",
        "a,,b": ",1,2",
        "yes": "yes",
        "007": "007",
        "3\n": "3",
        "": "",
        "|": "|",
        None: None,
    }
    assert apply(spark, "string", expected, canonical_answer("x")) == expected


@pytest.mark.parametrize("keep_order", [False, True])
def test_canonical_answer_matches_reference_and_is_idempotent(spark, keep_order):
    # Fuzz with delimiters, several kinds of whitespace and characters of every encoded width.
    rng = random.Random(3)
    alphabet = "aBzZ019,,,|| \t\n\u00a0\u3000é量\uffff😀\\\"'"
    answers = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)]
    answers += [
        reference_canonical_answer(answer, keep_order) for answer in answers
    ] + ["x y," * 5000]
    normalized = apply(
        spark, "string", answers, canonical_answer("x", keep_order=keep_order)
    )
    assert normalized == {
        answer: reference_canonical_answer(answer, keep_order) for answer in answers
    }
    assert all(normalized[answer] == answer for answer in answers[3000:6000])


def test_digits_to_long_parses_only_digit_strings_within_int64_range(spark):
    valid_cases = {
        "007": 7,
        "４２": 42,
        "٣1": 31,
        "𝟗": 9,
        "0" * 30 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_cases = dict.fromkeys(
        [str(2**63), "-1", "+1", "1.5", "3 ", "3\n", "1,2", "²", "", None]
    )
    expected = {**valid_cases, **invalid_cases}
    assert apply(spark, "string", expected, digits_to_long("x")) == expected


def test_plain_decimal_avoids_scientific_notation(spark):
    expected = {
        0.0: "0.0",
        1.5: "1.5",
        0.00025: "0.00025",
        12e6: "12000000.0",
        None: None,
    }
    assert apply(spark, "double", expected, plain_decimal("x")) == expected


def test_truncate_time_does_not_shift_timestamps_in_dst_gap(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 15, 999_999)
    df = derive_columns(
        make_df(spark, "x timestamp_ntz", [(timestamp,)]),
        hour=truncate_time("x", "hour"),
        second=truncate_time("x", "second"),
    )
    assert collect_sorted_rows(df) == [
        (timestamp, datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 2, 30, 15))
    ]


def test_pearson_is_null_for_constant_column_across_partitions(spark):
    range_df = spark.range(1000, numPartitions=7)
    df = range_df.selectExpr("id", "0.1D AS flat", "-3D * id AS falling")
    result_df = summarize(
        df, [], flat=pearson("id", "flat"), falling=pearson("id", "falling")
    )
    assert collect_sorted_rows(result_df) == [(None, pytest.approx(-1))]


def test_conform_columns_renames_by_full_name_substring_and_case_style(spark):
    df = make_df(spark, "`Item-Name` string, sequenceId long, mSec long", [])
    snake_df = conform_columns(
        df, {"mSec": "time_used"}, {"sequence": "activity"}, "snake"
    )
    assert snake_df.columns == ["item_name", "activity_id", "time_used"]
    camel_df = conform_columns(snake_df, style="camel")
    assert camel_df.columns == ["itemName", "activityId", "timeUsed"]
    with pytest.raises(ValueError, match="one name"):
        conform_columns(df, {"mSec": "sequenceId"})

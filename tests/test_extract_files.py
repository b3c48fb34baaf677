"""Tests for reading TSV files in one or many input splits. All malformed data is synthetic."""

from __future__ import annotations

import csv
import random
import re

import pytest

from examsieve.sources import extracts
from examsieve.sources.records import read_records
from tests.comparing import collect_sorted_rows
from tests.test_sources import EDGE_CASE_TEXTS

HEADER = "content_item_id\tcontent_item_name"


@pytest.fixture(
    scope="module", params=["128m", "300"], ids=["one split", "many splits"]
)
def reader(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    return session


def read(session, input_dir) -> tuple[list[tuple], list[str]]:
    valid_df, quarantine_df, quarantine_count = extracts.read_extract(
        session, str(input_dir), "content_info"
    )
    quarantined_lines = [
        text for (text,) in collect_sorted_rows(quarantine_df.select("line_text"))
    ]
    assert quarantine_count == len(quarantined_lines)
    return (
        collect_sorted_rows(valid_df.select("content_item_id", "content_item_name")),
        quarantined_lines,
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_quoted_newlines_across_splits(reader, tmp_path, line_end):
    record_like_text = line_end.join(["", "", 'a "b"', HEADER, *["7\tc"] * 250])
    rows = list(
        enumerate(EDGE_CASE_TEXTS * 5 + [record_like_text] + EDGE_CASE_TEXTS * 10)
    )
    with (tmp_path / "content_info.tsv").open(
        "w", newline="", encoding="utf-8"
    ) as file:
        writer = csv.writer(file, delimiter="\t", lineterminator=line_end)
        writer.writerows([HEADER.split("\t"), *rows])
    assert read(reader, tmp_path) == (rows, [])


def test_quarantines_malformed_lines_without_affecting_valid_rows(reader, tmp_path):
    plain_rows = [(n, "plain") for n in range(10, 130)]
    valid = [f"{n}\t{name}" for n, name in plain_rows]
    malformed = [
        '3\t"unclosed',
        "x\tno number",
        "5",
        "6\ta\tb",
        '7\t"closed" early',
        '8\t"to the end',
    ]
    lines = [
        HEADER,
        '1\t5" tall',
        malformed[0],
        *valid[:40],
        '2\t6" wide',
        HEADER,
        "",
        *malformed[1:5],
        malformed[0],
    ]
    lines += [*valid[40:80], '4\t"two', 'lines"', malformed[5], *valid[80:]]
    (tmp_path / "content_info.tsv").write_text("\n".join(lines))
    expected = [(1, '5" tall'), (2, '6" wide'), (4, "two\nlines"), *plain_rows]
    assert read(reader, tmp_path) == (expected, sorted([*malformed, malformed[0]]))


def test_multiline_records_are_limited_to_max_record_bytes(reader, tmp_path):
    lines = ['1\t"opens', *(f"{n}\tx" for n in range(200)), 'closes"']
    (tmp_path / "file").write_text("\n".join([*lines, '2\t"a', 'b"']))
    records_df = read_records(reader, str(tmp_path / "file"), 2, max_record_bytes=100)
    assert collect_sorted_rows(records_df.select("line_text")) == sorted(
        (t,) for t in [*lines, '2\t"a\nb"']
    )


def reference_records(lines: list[str]) -> list[str]:
    field = r'(?:"(?:[^"]|"")*+"|(?!")[^\t\n]*+)'
    has_open_quote = re.compile(rf'(?:{field}\t)*+"(?:[^"]|"")*+').fullmatch
    is_complete = re.compile(rf"{field}(?:\t{field})*+").fullmatch
    records: list[str] = []
    for line in lines:
        merged = (
            f"{records[-1]}\n{line}"
            if records and has_open_quote(records[-1])
            else None
        )
        if merged and (has_open_quote(merged) or is_complete(merged)):
            records[-1] = merged
        else:
            records.append(line)
    has_two_fields = re.compile(rf"{field}\t{field}").fullmatch
    return [
        part
        for text in records
        for part in ([text] if has_two_fields(text) else text.split("\n"))
    ]


def test_randomly_quoted_input_matches_sequential_parser(reader, tmp_path):
    rng, expected = random.Random(0), []
    for name in "abc":
        lines = ["".join(rng.choices('xx"\t', k=rng.randint(0, 5))) for _ in range(330)]
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        expected += reference_records(lines)
    assert sum("\n" in text for text in expected) > 10
    records_df = read_records(reader, str(tmp_path), 2).select("line_text")
    assert collect_sorted_rows(records_df) == sorted((text,) for text in expected)

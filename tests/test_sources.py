"""Tests for reading and writing files, Parquet bundles and persisted tables."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from examsieve.concurrency import run_concurrently
from examsieve.operators.lists import build_item_order
from examsieve.schemas import RESPONSES
from examsieve.sources import delimited, extracts, files, scratch
from examsieve.sources.bundle import ParquetBundle, ReportFolder
from examsieve.sources.keyed_table import KeyedTable
from examsieve.sources.lines import parse_lines
from examsieve.sources.warehouse import WarehouseTable, fetch_item_keys
from tests.builders import make_df, make_input_df
from tests.comparing import collect_sorted_rows

# Synthetic responses covering delimiter, quoting, escaping and encoding edge cases.
EDGE_CASE_TEXTS = [
    " a ",
    "a\tb",
    '"',
    '""',
    'say "a"',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#",
    "量",
]
VALID_LINE = "1,2,platform,200,3,A,3,50,Q1,choice,900,1,1,b,responded,,1.0,2024-03-28 12:39:18,0,,"


def line(**overrides: str) -> str:
    fields = dict(zip(RESPONSES.names, VALID_LINE.split(",")))
    return "\t".join({**fields, **overrides}.values())


def parse(spark, lines: list[str]) -> list[tuple]:
    rows = [
        {
            "pull_id": 1,
            "file_name": "response_data.tsv",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=2)
    ]
    parsed_df = parse_lines(make_input_df(spark, "extract_lines", rows), "responses")
    return [
        row[1:]
        for row in collect_sorted_rows(
            parsed_df.selectExpr("line_no", "verdict", "raw_response")
        )
    ]


def test_quoted_fields_preserve_special_characters_and_long_values(spark):
    responses = ["a\tb", 'say "a"', '"', "c:\\", " padded ", '"\t' * 20_000]
    lines = [
        line(raw_response='"' + response.replace('"', '""') + '"')
        for response in responses
    ]
    assert parse(spark, lines) == [("complete", response) for response in responses]


def test_parse_lines_classifies_valid_and_invalid_lines(spark):
    # These lines are deliberately corrupted for the test.
    expected_verdicts = {
        line(): "complete",
        line(raw_response='5" tall'): "complete",
        line(student_id='"12"', field_test='""', item_score=".5"): "complete",
        "": "skipped",
        line(raw_response=""): "incomplete",
        line(raw_response='""'): "incomplete",
        line(student_id=""): "incomplete",
        line() + "\t": "malformed",
        line()[:-1]: "malformed",
        "\t".join(RESPONSES.names): "malformed",
        line(raw_response='"unclosed'): "malformed",
        line(raw_response='"closed" early'): "malformed",
        line(student_id="", milliseconds_used="1 200"): "malformed",
        line(milliseconds_used=" 12"): "malformed",
        line(item_position="2147483648"): "malformed",
        line(item_position="1.5"): "malformed",
        line(item_score="NaN"): "malformed",
        line(item_submitted_timestamp="2024-02-30 10:00:00"): "malformed",
        line(item_submitted_timestamp="2024-02-03"): "malformed",
    }
    assert [verdict for verdict, _ in parse(spark, list(expected_verdicts))] == list(
        expected_verdicts.values()
    )


def test_extract_round_trip_preserves_schema_and_rows(spark, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 120)
    rows_by_table = {
        "responses": [
            {
                "student_id": n,
                "raw_response": text,
                "item_score": 1 / 3,
                "section_title": text,
            }
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "activities": [
            {"activity_id": 1, "timestamp_created": timestamp, "tutor_mode": True},
            {"activity_id": 2, "timestamp_created": timestamp.replace(microsecond=0)},
            {"activity_id": 3, "tutor_mode": False, "activity_status": "\r"},
        ],
        "content_info": [],
    }
    dfs = {
        table: make_input_df(spark, table, rows)
        for table, rows in rows_by_table.items()
    }
    extracts.write_extracts(spark, str(tmp_path), dfs)
    for table, (actual_df, *_) in extracts.read_extracts(spark, str(tmp_path)).items():
        assert (actual_df.dtypes, collect_sorted_rows(actual_df)) == (
            dfs[table].dtypes,
            collect_sorted_rows(dfs[table]),
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_extract_maps_columns_by_header(spark, tmp_path, line_end):
    lines = ["studentId\textra\tactivity_id\tstatus", "7\tx\t8\tcompleted", ""]
    (tmp_path / "activity_info.tsv").write_bytes(line_end.join(lines).encode())
    activities_df = extracts.read_extract(spark, str(tmp_path), "activities").rows
    actual_df = activities_df.selectExpr(
        "student_id", "activity_id", "activity_status", "tutor_mode"
    )
    assert collect_sorted_rows(actual_df) == [(7, 8, "completed", None)]


def test_read_extract_raises_on_missing_required_column(spark, tmp_path):
    (tmp_path / "content_info.tsv").write_text("content_item_id\n1\n")
    with pytest.raises(ValueError, match="content_item_name"):
        extracts.read_extract(spark, str(tmp_path), "content_info")


def test_item_list_is_ordered_by_first_occurrence(spark, tmp_path):
    (tmp_path / "items.csv").write_text("Question\nZ9\nA1\nz9\n")
    order = collect_sorted_rows(
        build_item_order(extracts.read_item_list(spark, str(tmp_path / "items.csv")))
    )
    assert [name for name, *_ in sorted(order, key=lambda row: row[1])] == ["z9", "a1"]


def test_bundle_appends_overwrites_and_preserves_other_tables(spark, tmp_path):
    bundle, (first_df, second_df) = ParquetBundle(spark, tmp_path), (
        make_df(spark, "n int", [(n,)]) for n in (1, 2)
    )
    bundle.write(
        {"grows": first_df, "changes": first_df, "stays": first_df}, append=["grows"]
    )
    bundle.write({"grows": second_df, "changes": second_df}, append=["grows"])
    with pytest.raises(ValueError, match="columns"):
        bundle.write(
            {"changes": first_df, "grows": first_df.selectExpr("string(n) AS n")},
            append=["grows"],
        )
    rows_by_table = {
        name: collect_sorted_rows(bundle.read(name)) for name in bundle.names()
    }
    assert rows_by_table == {"changes": [(2,)], "grows": [(1,), (2,)], "stays": [(1,)]}


def test_keyed_table_upserts_deletes_compacts_and_ignores_uncommitted_writes(
    spark, tmp_path
):
    def make_batch(*pairs):
        return make_df(spark, "key string, value int", pairs)

    table = KeyedTable(
        spark, str(tmp_path), ["key"], make_batch().schema, compact_every=2
    )
    assert collect_sorted_rows(table.read()) == []
    table.upsert(0, make_batch(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.upsert(1, make_batch(("a", 5), (None, 6)))
    table.upsert(1, make_batch(("a", 99)))
    # Simulate a job that fails after writing but before committing.
    make_batch(("a", 98)).write.parquet(str(tmp_path / "000000000002-changes"))
    assert collect_sorted_rows(table.read()) == [(None, 6), ("a", 5), ("b", 3)]
    table.upsert(2, make_batch(("c", 7)), replacing=make_batch(("b", 0), ("c", 0)))
    table.upsert(3, make_batch(("b", 8)))
    assert (tmp_path / "000000000002-snapshot").is_dir()
    assert collect_sorted_rows(table.read()) == [
        (None, 6),
        ("a", 5),
        ("b", 8),
        ("c", 7),
    ]
    assert collect_sorted_rows(table.read(before=3)) == [(None, 6), ("a", 5), ("c", 7)]
    assert collect_sorted_rows(
        table.read(2, make_batch((None, 0), ("b", 0)).select("key"))
    ) == [(None, 6), ("b", 3)]
    assert table.next_version() == 4


@pytest.mark.parametrize(
    "wanted", [[], [7], [None, 3, 4, 900], [-(2**63), 2**63 - 2, 2**63 - 1]]
)
def test_keyed_table_range_lookup_returns_all_requested_ids(spark, tmp_path, wanted):
    ids = [None, -(2**63), *range(1000), 2**63 - 2, 2**63 - 1]
    source_df, keys_df = (
        make_df(spark, "id long", [(n,) for n in values]) for values in (ids, wanted)
    )
    table = KeyedTable(spark, str(tmp_path), ["id"], source_df.schema)
    table.upsert(0, source_df)
    assert collect_sorted_rows(table.read(keys=keys_df)) == collect_sorted_rows(keys_df)


def test_keyed_table_expires_only_its_own_outdated_directories(spark, tmp_path):
    def make_batch(value):
        return make_df(spark, "key long, value int", [(value % 3, value)])

    previous_run_dir = tmp_path / "000000000000-changes"
    make_batch(0).selectExpr("*", "0L AS _version", "false AS _gone").write.parquet(
        str(previous_run_dir)
    )
    (previous_run_dir / "_COMMITTED").touch()
    for version in range(1, 8):
        table = KeyedTable(
            spark, str(tmp_path), ["key"], make_batch(0).schema, compact_every=2
        )
        table.upsert(version, make_batch(version))
        assert len(list(tmp_path.iterdir())) <= 6
    assert collect_sorted_rows(table.read()) == [(0, 6), (1, 7), (2, 5)]
    assert collect_sorted_rows(table.read(before=6)) == [(0, 3), (1, 4), (2, 5)]
    assert table.outdated_folders() == [str(previous_run_dir)]


@pytest.mark.parametrize("further_ids", [0, 5000])
def test_warehouse_lookup_is_injection_safe_for_any_key_count(
    spark, tmp_path, further_ids
):
    # The SQL injection payload and the password are dummy test values.
    malicious_name = "o'brien\"); DROP TABLE items; --"
    versions = [
        (1, malicious_name),
        (1, malicious_name),
        (2, malicious_name),
        (2, "OTHER"),
        (3, "other"),
    ]
    catalogue = [
        {"item_id": item_id, "item_name": name, "max_score": 1.0}
        for item_id, name in versions
    ]
    make_input_df(spark, "item_catalogue", catalogue).write.orc(str(tmp_path / "items"))
    warehouse = WarehouseTable(
        "orc", {"path": str(tmp_path / "items"), "password": "made-up"}
    )
    schema = "content_item_id long, content_item_name string"
    content_df = make_df(spark, schema, [(1, "other"), (2, malicious_name)])
    content_df = content_df.union(
        spark.range(further_ids).selectExpr("10 + 3 * id", "NULL")
    )
    keys_df = fetch_item_keys(warehouse, content_df)
    assert (
        "GreaterThanOrEqual(item_id,1)"
        in keys_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted_rows(keys_df) == [
        (1, malicious_name, None, 1.0),
        (2, malicious_name, None, 1.0),
    ]
    assert "made-up" not in repr(warehouse)


@pytest.mark.parametrize("name", ["..", ".", "", "a/../../b", "_hidden", "x*", "a:b"])
def test_child_path_prevents_traversal_and_hidden_file_names(name):
    path = Path(files.child("/reports/", name))
    assert path.parent == Path("/reports")
    assert path.name[0] not in "._" and not set(path.name) & set("*:")


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    staged_df = scratch.stage(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_temporary_stages_are_deleted_on_exit_and_rolling_stages_on_replace(spark):
    def exists_on_disk(staged_df) -> bool:
        return files.exists(spark, staged_df.inputFiles()[0])

    numbers_df = spark.range(1, numPartitions=1)
    rolling_stage = scratch.RollingStage("numbers")
    with scratch.temporary_stages():
        temp_dfs = run_concurrently(
            spark, [lambda: scratch.stage(numbers_df, "numbers")] * 2
        )
        retained_df = scratch.stage(temp_dfs[0], "result", keep=True)
    first_df = rolling_stage.replace(retained_df)
    second_df = rolling_stage.replace(first_df)
    assert list(map(exists_on_disk, [*temp_dfs, retained_df, first_df, second_df])) == [
        0,
        0,
        1,
        0,
        1,
    ]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("own_file", ["scores", "scores/remarks.txt"])
def test_table_writes_do_not_overwrite_user_files(spark, tmp_path, own_file):
    path = tmp_path / own_file
    path.parent.mkdir(exist_ok=True)
    path.write_text("mine")
    with pytest.raises(FileExistsError, match=path.name):
        ReportFolder(spark, str(tmp_path)).write(scores=spark.range(1))
    with pytest.raises(FileExistsError, match=path.name):
        ParquetBundle(spark, str(tmp_path)).write({"scores": spark.range(1)})
    assert path.read_text() == "mine"


def test_large_report_is_split_into_ordered_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delimited, "CELLS_PER_PART", 200, raising=False)
    report_df = spark.range(1200, numPartitions=1).selectExpr(
        "id", "concat('a', char(10), id) AS text"
    )
    report_folder = ReportFolder(spark, str(tmp_path))
    report_folder.write(long=report_df)
    parts = [part.read_text() for part in sorted(tmp_path.glob("long/part-*"))]
    first_ids = [int(part.splitlines()[1].partition(",")[0]) for part in parts]
    assert first_ids == list(range(0, 1200, 100))
    assert collect_sorted_rows(report_folder.read("long")) == collect_sorted_rows(
        report_df
    )

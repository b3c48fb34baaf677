"""Test writing, normalising and reading WARC archives. All pages and records are synthetic."""

from __future__ import annotations

import gzip
import json
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from examsieve.llm import page_archives, queries, warc
from examsieve.llm.expected import load_statement
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    write_data_folder,
    connect_duckdb,
)

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def record(block: bytes, kind: str = "resource") -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: {kind}\r\nNote: a\r\n b\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


BLOCKS = [
    b"",
    record(b"a record inside a block"),
    random.Random(1).randbytes(3_000_000),
    b"\r\n",
]
RECORDS = [record(b"software: none", "warcinfo"), *map(record, BLOCKS)]


def test_pages_round_trip_with_large_duplicates_as_revisits(spark, data_root, tmp_path):
    bodies = [
        "é" * 500,
        "é" * 499 + "e",
        "\r\n\r\nWARC/1.1\r\n" * 99,
        *EDGE_CASE_TEXTS,
    ] * 3
    urls = [
        None,
        " ",
        "http://example.org/a\r\nWARC-Type: revisit",
        "http://example.org/量",
    ]
    rows = [(10**6 + n, urls[n % 4], body) for n, body in enumerate(bodies)]
    rows += [
        rows[0],
        rows[-1],
        (None, None, bodies[0]),
        *[(None, None, "z" * 2000)] * 2,
    ]
    edge_cases = pa.table(list(map(list, zip(*rows))), schema=PAGES_SCHEMA)
    pages = pa.concat_tables(
        [
            pq.read_table(data_root / "sf0.01/pages.parquet").cast(PAGES_SCHEMA),
            edge_cases,
        ]
    )
    for name in CONFLICTING_COLUMNS:
        pages = pages.append_column(name, pages["url"])
    data_dir = write_data_folder(tmp_path, pages=pages)
    actual = queries.warc_round_trip(
        spark, data_dir, str(tmp_path / "out put")
    ).toArrow()
    assert_matches_sql(
        actual, connect_duckdb(data_dir), load_statement("archived_pages")
    )
    warc_bytes = b"".join(
        gzip.decompress(f.read_bytes()) for f in tmp_path.glob("out put/*.warc.gz")
    )
    assert (
        warc_bytes.count(b"x" * 50_000) == 1
        and warc_bytes.count(bodies[1].encode()) == 3
    )


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    warc_bytes = b"".join(RECORDS)
    source = tmp_path / "in"
    target = tmp_path / "out"
    (source / "older").mkdir(parents=True)
    (source / "crawl.warc.gz").write_bytes(gzip.compress(warc_bytes, 1))
    split_mid_record = gzip.compress(warc_bytes[:50]) + gzip.compress(
        warc_bytes[50:], 1
    )
    (source / "older" / "crawl.warc.gz").write_bytes(split_mid_record)
    (source / "nothing.warc.gz").write_bytes(gzip.compress(b""))
    for _ in range(2):
        summary_df = warc.normalise_archives(spark, str(source), str(target))
    assert collect_sorted_rows(summary_df.select("records")) == [(0,), (5,), (5,)]
    assert len(list(target.iterdir())) == 4
    for archive in target.glob("*.warc.gz"):
        data, index_path = archive.read_bytes(), archive.with_name(
            archive.name + warc.INDEX_SUFFIX
        )
        entries = map(json.loads, index_path.read_text().splitlines())
        members = [data[entry["offset"] :][: entry["length"]] for entry in entries]
        assert b"".join(members) == data
        assert [zlib.decompress(member, 31) for member in members] == RECORDS

    resource_index_df = warc.read_index(spark, str(target)).filter(
        "record_type = 'resource'"
    )
    result_df = warc.read_records(resource_index_df).selectExpr(
        "payload", "headers.note"
    )
    assert collect_sorted_rows(result_df) == sorted(
        (block, "a b") for block in BLOCKS * 2
    )


@pytest.mark.parametrize(
    "damaged",
    [
        gzip.compress(RECORDS[0] + RECORDS[2][:-30]),
        gzip.compress(RECORDS[0] + RECORDS[2])[:-20],
        gzip.compress(RECORDS[0] + b"<html>"),
    ],
    ids=["short block", "short stream", "no record"],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_output(
    spark, tmp_path, damaged
):
    (tmp_path / "broken.warc.gz").write_bytes(damaged)
    with pytest.raises(Exception, match="broken.warc.gz is damaged"):
        warc.normalise_archives(
            spark, str(tmp_path / "broken.warc.gz"), str(tmp_path / "out")
        )
    assert list((tmp_path / "out").iterdir()) == []


def test_empty_input_returns_no_records(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, pages=PAGES_SCHEMA.empty_table())
    assert collect_sorted_rows(queries.warc_round_trip(spark, data_dir)) == []


def test_revisit_without_original_response_has_null_payload(spark, tmp_path):
    pages_df = spark.createDataFrame(
        pa.table([[1, 2], [None] * 2, ["same"] * 2], schema=PAGES_SCHEMA)
    )
    page_archives.write_pages(pages_df, str(tmp_path / "in"), min_revisit_bytes=1)
    warc.normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    revisit_index_df = warc.read_index(spark, str(tmp_path / "out")).filter(
        "record_type = 'revisit'"
    )
    result_df = page_archives.describe_pages(warc.read_records(revisit_index_df))
    assert collect_sorted_rows(result_df) == [
        (1, None, None, "revisit", None, page_archives.NO_URL)
    ]

"""Test content-defined chunking and chunk deduplication against a sequential reference."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from examsieve.llm import line_dedup, queries
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def reference_lines(text: str | None) -> list[str]:
    lines: list[str] = []
    for line in [] if text is None else text.split("\n"):
        lines.append(
            f"{lines.pop()}\n{line}" if lines and not line.encode().split() else line
        )
    return lines


def reference_chunks(lines: list[str]) -> list[list[str]]:
    hashes = [xxhash.xxh64(line.encode(), seed=42).intdigest() for line in lines]
    unsigned = (a ^ (b << 1 | b >> 63) % 2**64 for a, b in pairwise(hashes))
    rolling_hashes = [None, *(value - 2**64 * (value >> 63) for value in unsigned)]
    boundaries = [
        n
        for n in range(2, len(lines) - 1)
        if rolling_hashes[n - 1] > rolling_hashes[n] <= rolling_hashes[n + 1]
    ]
    return [lines[start:end] for start, end in pairwise([0, *boundaries, len(lines)])]


def reference_spans(lines: list[str], pair_counts: Counter) -> set[tuple[int, int]]:
    counts = [1, *(pair_counts[pair] for pair in pairwise(lines)), 1]
    spans = set(pairwise(n for n, count in enumerate(counts) if count == 1))
    for start, end in pairwise(
        n for n in range(1, len(counts)) if counts[n - 1] != counts[n]
    ):
        if counts[start - 1] < counts[start] > counts[end]:
            spans.add((start - 1, end))
    return spans


def test_dedup_query_matches_sequential_reference(spark, corpus_dir, corpus):
    docs = {
        doc_id: reference_lines(text)
        for doc_id, text in collect_sorted_rows(corpus.select(["doc_id", "text"]))
    }
    normalised = {
        doc_id: [line.split("\n")[0].rstrip("\r") for line in docs[doc_id]]
        for doc_id in docs
    }
    pair_counts = Counter(
        pair for lines in normalised.values() for pair in pairwise(lines)
    )
    seen, expected = set(), []
    for doc_id, lines in normalised.items():
        chunks = {
            (n, (line,))
            for n, line in enumerate(lines)
            if len(line.encode().split()) > 50
        }
        for start, end in reference_spans(lines, pair_counts):
            for chunk in map(tuple, reference_chunks(lines[start:end])):
                if sum(bool(line.encode().split()) for line in chunk) >= 2:
                    chunks.add((start, chunk))
                start += len(chunk)
        removed_indices = set()
        for start, chunk in sorted(chunks):
            removed_indices.update(
                range(start, start + len(chunk)) if chunk in seen else ()
            )
            seen.add(chunk)
        remaining_lines = [
            line for n, line in enumerate(docs[doc_id]) if n not in removed_indices
        ]
        expected.append(
            (
                doc_id,
                "\n".join(remaining_lines) if lines else None,
                len(lines),
                len(removed_indices),
            )
        )
    assert sum(row[3] for row in expected) > 100
    assert (
        collect_sorted_rows(
            queries.line_chunk_dedup(spark, corpus_dir).drop("removed_spans")
        )
        == expected
    )


def test_chunks_follow_rolling_hash_and_span_multiple_lines(spark):
    texts = [generate_prose(12 * n_lines, n_lines) for n_lines in range(1, 40)] + [
        "same\n" * 9,
        "",
        "\na\n \nb",
    ]
    chunks = line_dedup.chunk_lines(line_dedup.split_lines(col("text")))["lines"]
    actual = collect_by_doc_id(
        documents(spark, texts).withColumn("chunks", chunks), "chunks"
    )
    assert actual == {
        n: reference_chunks(reference_lines(text)) for n, text in enumerate(texts)
    }
    assert all(len(chunk) >= 2 for n in range(1, 40) for chunk in actual[n])


@pytest.mark.parametrize("line_end", ["\n", "\r\n\r\n"])
def test_removes_only_duplicate_passages_at_any_offset(spark, line_end):
    texts, expected = [], []
    for n_lines in (1, 2, 3, 40):
        passage = generate_prose(12 * n_lines, seed=n_lines)
        for offset in range(1, 5):
            prefix = generate_prose(12 * offset, 100 + len(texts))
            suffix = generate_prose(36, 200 + len(texts))
            texts.append(f"{prefix}\n{passage}\n{suffix}")
            expected.append(
                texts[-1] if 1 in (offset, n_lines) else f"{prefix}\n{suffix}"
            )
    texts.append("a\nb\nbetween\na\nb\nend")
    expected.append("a\nb\nbetween\nend")
    docs = documents(spark, [text.replace("\n", line_end) for text in texts])
    actual = collect_by_doc_id(line_dedup.remove_repeated_chunks(docs), "text")
    assert actual == {
        n: text.replace("\n", line_end) for n, text in enumerate(expected)
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n\r\n"])
def test_removes_single_duplicate_line_only_if_long(spark, line_end):
    long = generate_prose(51, 1, line_words=51)
    short = generate_prose(50, 2, line_words=50)
    input_lines = [
        ["a", long, "b", short],
        [short, "c", long],
        [long, "d", long, "e"],
        [long],
        [short],
    ]
    docs = documents(spark, [line_end.join(lines) for lines in input_lines])
    actual = collect_by_doc_id(line_dedup.remove_repeated_chunks(docs), "text")
    remaining_lines = [
        [line for line in actual[n].splitlines() if line]
        for n in range(len(input_lines))
    ]
    assert remaining_lines == [input_lines[0], [short, "c"], ["d", "e"], [], [short]]


def test_long_line_dedup_can_be_disabled(spark):
    docs = documents(spark, [generate_prose(200, line_words=200)] * 2)
    assert (
        collect_sorted_rows(line_dedup.find_repeated_chunks(docs, long_line_words=None))
        == []
    )


def test_detects_shared_passage_in_duplicated_documents(spark):
    passage = generate_prose(24, seed=1)
    contexts = [
        (generate_prose(12 * n, 10 + n), generate_prose(36, 20 + n))
        for n in range(1, 7)
    ]
    texts = [f"{prefix}\n{passage}\n{suffix}" for prefix, suffix in contexts]
    actual = line_dedup.remove_repeated_chunks(documents(spark, texts * 2)).toArrow()
    actual = actual.sort_by("doc_id").to_pydict()
    assert actual["text"] == [
        texts[0],
        *map("\n".join, contexts[1:]),
        *[""] * len(texts),
    ]
    assert actual["removed_spans"][-1] == [{"first_line": 0, "n_lines": 11}]


def test_excerpt_chunks_align_with_source_at_any_offset(spark):
    lines = generate_prose(12 * 200).split("\n")
    excerpts = ["\n".join(lines[start : start + 50]) for start in range(1, 150, 13)]
    deduplicated = line_dedup.remove_repeated_chunks(
        documents(spark, ["\n".join(lines), *excerpts])
    )
    removed_counts = collect_by_doc_id(deduplicated, "removed_lines")
    assert removed_counts.pop(0) == 0 and min(removed_counts.values()) >= 40


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    docs = documents(spark, ["a\nb", "c\nd", "a\nb ", "c\nd"])
    duplicates = line_dedup.find_repeated_chunks(
        docs, line_hash=lambda line: lit(1).cast("long")
    )
    assert collect_sorted_rows(duplicates.select("document.doc_id", "n_lines")) == [
        (3, 2)
    ]


def test_drops_emptied_documents_and_preserves_edge_case_rows(spark):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (None, "a\nb"),
        (2, None),
        (3, ""),
        (4, "x"),
        (5, "x"),
    ]
    rows += [(6, "\n \nx"), (7, "\n \nx"), *((100 + n, "a\nb") for n in range(3000))]
    rows += [
        (8, generate_prose(240)),
        (9, f"{generate_prose(240)}\n{generate_prose(60, 1)}"),
    ]
    ids, texts = map(list, zip(*rows))
    docs = with_conflicting_columns(documents(spark, texts, doc_id=ids))
    deduplicated = line_dedup.deduplicate_lines(docs)
    assert deduplicated.dtypes == docs.dtypes
    actual = collect_sorted_rows(deduplicated.select("doc_id", "text", "n_chars"))
    assert [doc_id for doc_id, *_ in actual] == [1, 1, *range(2, 10)]
    assert actual[-1][2] == len(actual[-1][1]) < len(texts[-1])
    assert (
        collect_sorted_rows(line_dedup.remove_repeated_chunks(documents(spark, [])))
        == []
    )


def test_fully_removes_very_long_duplicate_passage(spark):
    text = "\n".join(map(str, range(300_000)))
    deduplicated = line_dedup.remove_repeated_chunks(
        documents(spark, [text, f"{text}\nend"])
    )
    assert collect_by_doc_id(deduplicated, "text") == {0: text, 1: "end"}


def test_plans_have_no_python_udfs_or_cartesian_products(spark, monkeypatch):
    plans, original_stage = [], line_dedup.stage

    def capture_plan(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stage(df, label)

    monkeypatch.setattr(line_dedup, "stage", capture_plan)
    capture_plan(line_dedup.deduplicate_lines(documents(spark, ["a\nb"] * 2)), "result")
    assert len(plans) > 1 and not re.search(
        "Python|Arrow|Pandas|Cartesian", "".join(plans)
    )

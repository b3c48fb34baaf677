"""Test the token length histogram against per-document token counts."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, desc, lit

from examsieve.llm import queries
from examsieve.llm.bpe import Tokenizer
from examsieve.llm.prefix_sums import with_prefix_sums
from examsieve.llm.token_counts import LengthHistogram
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import documents, with_conflicting_columns


def test_histogram_matches_brute_force(spark, corpus_dir, texts, library_encode):
    lengths = [len(library_encode(text)) for text in texts.values()]
    expected = []
    for limit in set(lengths):
        over_limit = [length for length in lengths if length > limit]
        tail_stats = (
            len(over_limit),
            sum(over_limit),
            1 - len(over_limit) / len(lengths),
        )
        retained_tokens = sum(min(length, limit) for length in lengths)
        expected.append(
            (
                limit,
                lengths.count(limit),
                *tail_stats,
                retained_tokens,
                len(lengths),
                sum(lengths),
            )
        )
    assert_same_rows(
        collect_sorted_rows(queries.token_length_histogram(spark, corpus_dir)), expected
    )


def test_histogram_computes_quantiles_and_truncated_totals(spark):
    # One token per word: lengths 1 to 96, two duplicate rows of 200, and two rows with no tokens.
    texts = [" a" * length for length in (*range(1, 97), 200, 200)] + [None, ""]
    docs = with_conflicting_columns(documents(spark, texts, doc_id=[None] * 100))
    histogram = LengthHistogram(docs, Tokenizer(spark))
    assert (histogram.total_documents, histogram.total_tokens) == (100, 5056)
    quantiles = histogram.quantiles([0, 0.02, 0.07, 0.5, 0.985, 1])
    assert [length for _, length in collect_sorted_rows(quantiles)] == [
        0,
        0,
        5,
        48,
        200,
        200,
    ]
    assert collect_sorted_rows(
        histogram.truncated_totals([0, 1, 150, 200, 10**10])
    ) == [
        (0, 98, 0, 5056),
        (1, 97, 98, 4958),
        (150, 2, 4956, 100),
        (200, 0, 5056, 0),
        (10**10, 0, 5056, 0),
    ]
    with pytest.raises(ValueError):
        histogram.quantiles([1.5])


def test_empty_input_returns_empty_histogram(spark):
    histogram = LengthHistogram(documents(spark, []), Tokenizer(spark))
    assert (histogram.total_documents, histogram.total_tokens) == (0, 0)
    result_dfs = (
        histogram.table(),
        histogram.quantiles([0.5]),
        histogram.truncated_totals([8]),
    )
    assert [collect_sorted_rows(df) for df in result_dfs] == [[], [], []]


def test_prefix_sums_accumulate_across_batches_and_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    result_df = with_prefix_sums(
        session.range(300), [desc("id")], {"n": col("id"), "k": lit(1)}
    )
    expected = [(n, sum(range(n + 1, 300)), 299 - n) for n in range(300)]
    assert (
        collect_sorted_rows(result_df.select("id", "n_before", "k_before")) == expected
    )

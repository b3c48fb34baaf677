"""Test source targets against a reference implementation, and mixed output against its plan."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col

from examsieve.llm import mixing, queries
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}, {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        allocations = {
            s: remaining_budget * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        if not (
            newly_capped := {
                s: 3 * sizes[s] for s in allocations if allocations[s] > 3 * sizes[s]
            }
        ):
            return capped | allocations
        capped |= newly_capped


def test_each_source_is_sampled_to_its_target(spark, corpus_dir, texts):
    plan = queries.source_mix(spark, corpus_dir).toArrow().to_pylist()
    assert {r["doc_id"]: r["size"] for r in plan} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    sizes = Counter()
    sampled_words = Counter()
    truncated_counts = Counter()
    for row in plan:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
        truncated_counts[row["source"]] += row["taken"] % max(1, row["size"]) > 0
    targets = reference_targets(sizes)
    for row in plan:
        source = row["source"]
        epochs = row["target"] // row["source_size"]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert epochs * row["size"] <= row["taken"] <= min(3, epochs + 1) * row["size"]
        assert (
            abs(sampled_words[source] - targets[source]) <= 0.5
            and truncated_counts[source] <= 1
        )


def test_redistributes_excess_until_no_source_exceeds_max_epochs(spark):
    # Sources are in code point order, which differs from both alphabetical and UTF-16 order.
    sizes = {"": 900, "B": 1, "a": 85, "é": 0, "￿": 40, "\U0001f600": 300, None: 7}
    docs = documents(
        spark, ["w " * size for size in sizes.values()], source=list(sizes)
    )
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs))
    assert dict(collect_sorted_rows(plan.select("source", "target"))) == pytest.approx(
        reference_targets(sizes)
    )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (n, generate_prose(5 + n % 40, n), "hot" if n % 10 else "rare")
        for n in range(600)
    ]
    rows += [
        rows[0],
        (None, generate_prose(30_000), None),
        (700, None, "hot"),
        (701, "a", "unweighted"),
    ]
    ids, texts, sources = map(list, zip(*rows))
    docs = with_conflicting_columns(
        documents(session, texts, doc_id=ids, source=sources)
    )
    weights = make_df(
        session,
        WEIGHTS_SCHEMA,
        [("hot", 2.0), ("rare", 1.0), (None, 5.0), ("absent", 9.0)],
    )
    budget = mixing.MixBudget(share=0.5, max_epochs=4)

    mixed = mixing.mix_documents(docs.repartition(7), weights, budget)
    assert mixed.dtypes == docs.dtypes
    sampled_words = Counter()
    planned_words = Counter()
    original_texts = dict(zip(ids, texts))
    for doc_id, text, n_chars in collect_sorted_rows(
        mixed.select("doc_id", "text", "n_chars")
    ):
        assert original_texts[doc_id].startswith(text) and n_chars == len(text)
        sampled_words[doc_id] += len(text.split())
    for doc_id, n_words in collect_sorted_rows(
        mixing.plan_mix(docs, weights, budget).select("doc_id", "taken")
    ):
        planned_words[doc_id] += n_words
    assert (
        sampled_words == planned_words
        and sampled_words[701] == 0
        and sampled_words[10] >= 2 * 15
    )
    assert sampled_words.total() == pytest.approx(
        sum(len((t or "").split()) for t in texts) / 2, abs=2
    )


def test_truncates_duplicate_rows_to_exact_budget_without_shuffling_text(spark):
    docs = documents(spark, ["a b c d"] * 101, doc_id=[None] * 101)
    weights = make_df(spark, WEIGHTS_SCHEMA, [("web", 1.0)])
    mixed = mixing.mix_documents(docs, weights, mixing.MixBudget(share=1.5))
    assert Counter(collect_sorted_rows(mixed.select("text"))) == {
        ("a b c d",): 151,
        ("a b",): 1,
    }
    assert "partitioning(" not in mixed._jdf.queryExecution().executedPlan().toString()


def test_seed_controls_sampling_with_custom_size_column(spark):
    docs = documents(spark, ["abcd"] * 100)
    weights = make_df(spark, WEIGHTS_SCHEMA, [("web", 1.0)])
    plans = [
        mixing.plan_mix(docs, weights, mixing.MixBudget(0.3, seed=seed), col("n_chars"))
        for seed in (0, 1)
    ]
    first, second = (
        collect_sorted_rows(plan.filter("taken = 4").select("doc_id")) for plan in plans
    )
    assert len(first) == len(second) == 30 and first != second


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    docs = documents(spark, texts)
    weights = mixing.assign_cyclic_weights(docs)
    plan = mixing.plan_mix(docs, weights).select(
        "size", "source_size", "target", "taken"
    )
    assert collect_sorted_rows(plan) == [(0, 0, 0, 0)] * len(texts)
    assert collect_sorted_rows(mixing.mix_documents(docs, weights)) == []

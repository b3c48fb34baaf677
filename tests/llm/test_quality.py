"""Test the CRF against enumeration, counts against SQL, and predictions on held-out labels."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from examsieve.llm import quality, queries
from examsieve.llm.crf import LinearChainCRF
from examsieve.llm.expected import load_statement
from tests.builders import make_df
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    connect_duckdb,
    documents,
    generate_prose,
    with_conflicting_columns,
)

# Synthetic boilerplate.
NAV_MENU_TEXT = "Home | News | Sport | Weather | Contact | Log in"


def score_all_label_sequences(
    model: LinearChainCRF, features: np.ndarray
) -> dict[tuple, float]:
    return {
        labels: features @ model.weights @ labels
        + model.transitions[labels[:-1], labels[1:]].sum()
        for labels in product((0, 1), repeat=len(features))
    }


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_and_forward_backward_match_enumeration(seed):
    rng = np.random.default_rng(seed)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)) * 2)
    features = rng.normal(size=(2 + seed % 7, 3))
    scores = score_all_label_sequences(model, features)
    assert tuple(model.viterbi(features)) == max(scores, key=scores.get)
    log_partition, gradient = model.expectations(features[None])
    probs = np.exp(np.array(list(scores.values())) - log_partition)
    assert probs.sum() == pytest.approx(1)
    assert gradient[:3] == pytest.approx(probs @ np.array(list(scores)) @ features)


def test_fit_recovers_true_model_parameters():
    rng = np.random.default_rng(0)
    true_model = LinearChainCRF(
        np.array([1.5, -0.7]), np.array([[0.6, -0.6], [-0.6, 0.6]])
    )
    features = rng.normal(size=(2000, 4, 2))
    labels = []
    for sequence in features:
        scores = score_all_label_sequences(true_model, sequence)
        labels.append(
            max(scores, key=lambda label_seq: scores[label_seq] + rng.gumbel())
        )
    fitted = LinearChainCRF(np.zeros(2), np.zeros((2, 2))).fitted(
        features, np.array(labels)
    )
    assert fitted.weights == pytest.approx(true_model.weights, abs=0.12)
    assert fitted.transitions == pytest.approx(true_model.transitions, abs=0.12)


def test_quality_counts_match_sql(spark, corpus_dir):
    verdicts = queries.quality_verdicts(spark, corpus_dir).toArrow()
    counts = verdicts.drop(["kept", "content_share", "boilerplate_lines"])
    assert_matches_sql(
        counts, connect_duckdb(corpus_dir), load_statement("basic_quality_counts")
    )
    assert (True, True) not in collect_sorted_rows(
        verdicts.select(["base_failed", "kept"])
    )


def test_predictions_match_held_out_labels(spark, corpus_dir):
    docs, labels = (
        queries.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_line_model(
        with_conflicting_columns(docs), labels.filter("doc_id % 2 = 0")
    )
    assert not np.allclose(model.weights, quality.PRIOR_MODEL.weights)
    scored_df = quality.evaluate_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    passed_df = scored_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    (_, bad_keep_rate), (_, good_keep_rate) = collect_sorted_rows(
        passed_df.groupBy("quality").avg("kept")
    )
    assert bad_keep_rate < 0.1 and good_keep_rate > 0.98


def test_filters_documents_by_content_share(spark):
    menus = "\n".join(NAV_MENU_TEXT.replace(" |", f"{n} |") for n in range(8))
    texts = [
        f"{NAV_MENU_TEXT}\n\n{generate_prose(96)}\n{NAV_MENU_TEXT}",
        f"{generate_prose(24)}\n{menus}",
        generate_prose(49),
        generate_prose(50),
    ]
    scored_df = quality.evaluate_quality(documents(spark, texts))
    assert collect_sorted_rows(
        scored_df.select("doc_id", "base_failed", "kept", "boilerplate_lines")
    ) == [
        (0, False, True, [0, 10]),
        (1, False, False, list(range(2, 10))),
        (2, True, False, []),
        (3, False, True, []),
    ]


def test_ambiguous_line_takes_label_of_adjacent_lines():
    model = LinearChainCRF(np.ones(1), quality.PRIOR_MODEL.transitions)
    assert model.viterbi(np.array([[3], [-0.5], [3]])) == [True] * 3
    assert model.viterbi(np.array([[-3], [0.5], [-3]])) == [False] * 3


def test_handles_edge_case_rows_and_invalid_labels(spark):
    docs = with_conflicting_columns(
        documents(spark, [None, "", "a", "a"], doc_id=[None, 0, 1, 1])
    )
    label_rows = [(None, 1), (0, None), (1, 0), (1, 1), (9, 1)]
    labels = make_df(spark, "doc_id long, quality int", label_rows)
    assert quality.fit_line_model(docs, labels) is quality.PRIOR_MODEL
    assert quality.fit_line_model(docs.limit(0), labels.limit(0)) is quality.PRIOR_MODEL
    scored_df = quality.evaluate_quality(docs).select("doc_id", "n_words", "kept")
    assert collect_sorted_rows(scored_df) == [
        (None, 0, False),
        (0, 0, False),
        (1, 1, False),
        (1, 1, False),
    ]
    assert collect_sorted_rows(quality.evaluate_quality(documents(spark, []))) == []

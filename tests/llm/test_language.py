"""Test cross-parsing against substring search, and language identification on held-out data."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from examsieve.llm import queries
from examsieve.llm.language import STRETCH_BYTES, LanguageModel, count_phrases
from examsieve.llm.suffix_automaton import SuffixAutomaton
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def reference_phrase_count(text: bytes, sample: bytes) -> int:
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        segment_end = min(len(text), (start // STRETCH_BYTES + 1) * STRETCH_BYTES)
        while end < segment_end and text[start : end + 1] in sample:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


def make_labelled_documents(spark, word_counts: dict[str, int]):
    rows = [
        (generate_prose(n_words, seed, lang), lang)
        for lang, n_words in word_counts.items()
        for seed in range(5)
    ]
    return documents(spark, [text for text, _ in rows], lang=[lang for _, lang in rows])


@settings(max_examples=150, deadline=None, database=None)
@given(st.text("abé", max_size=60), st.lists(st.text("abéz", max_size=40), max_size=4))
def test_phrase_counts_match_greedy_substring_search(sample, parts):
    texts = [text.encode() for part in parts for text in (part, part * 30)]
    counts = count_phrases(texts, [SuffixAutomaton.of(sample.encode())])
    assert counts[:, 0].tolist() == [
        reference_phrase_count(text, sample.encode()) for text in texts
    ]


def test_identifies_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    docs = queries.read_table(spark, corpus_dir, "documents")
    predictions = queries.language_predictions(spark, corpus_dir).toArrow()
    labels = collect_by_doc_id(docs, "lang")
    held_out = [
        row
        for row in predictions.to_pylist()
        if row["held_out"] and labels[row["doc_id"]]
    ]
    assert 150 < len(held_out) < 250
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) >= 0.98 * len(held_out)
    assert all(0 <= score <= 1 for score in predictions["score"].to_pylist())

    mislabelled = docs.selectExpr(
        "doc_id", "text", f"if({queries.HELD_OUT}, 'xx', lang) AS lang"
    )
    mislabelled.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        queries.language_predictions(spark, str(tmp_path))
    ) == collect_sorted_rows(predictions)


def test_handles_imbalanced_training_samples(spark):
    model = LanguageModel(
        make_labelled_documents(spark, {"aa": 4000, "bb": 60, "cc": 1})
    )
    held_out = documents(spark, [generate_prose(30, 77, lang) for lang in SYLLABLES])
    assert collect_by_doc_id(model.identify(held_out), "lang_pred") == dict(
        enumerate(SYLLABLES)
    )


def test_rejects_texts_without_letters_or_in_unknown_script(spark):
    model = LanguageModel(
        with_conflicting_columns(make_labelled_documents(spark, {"aa": 500, "bb": 500}))
    )
    texts = [
        None,
        "",
        "12 … 34 €",
        generate_prose(40, 9, "cc"),
        generate_prose(40, 9),
        *[generate_prose(40, 9, "bb")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[0, 1, 2, 3, None, 5, 5])
    )
    predictions = collect_sorted_rows(
        model.identify(docs).filter("doc_id < 4").select("lang_pred", "score")
    )
    assert predictions[1:] == [("und", 0)] * 3 and predictions[0][1] < 0.01
    identified = model.keep_identified(docs)
    assert identified.dtypes == docs.dtypes and collect_sorted_rows(
        identified.select("doc_id")
    ) == [(None,), (5,), (5,)]
    assert model.keep_identified(docs, wanted=["aa"]).count() == 1


def test_breaks_ties_by_language_code(spark):
    duplicates = documents(spark, [generate_prose(99)] * 2, lang=["zz", "yy"])
    predictions = (
        LanguageModel(duplicates).identify(duplicates).select("lang_pred", "score")
    )
    assert collect_sorted_rows(predictions) == [("yy", 0.5)] * 2


def test_untrained_model_predicts_und_and_keeps_texts_with_letters(spark):
    docs = documents(spark, ["text", "123", None], lang=[None, "aa", "bb"])
    model = LanguageModel(docs)
    assert set(collect_by_doc_id(model.identify(docs), "lang_pred").values()) == {"und"}
    assert collect_sorted_rows(model.keep_identified(docs).select("doc_id")) == [(0,)]
    assert (
        collect_sorted_rows(LanguageModel(docs.limit(0)).identify(docs.limit(0))) == []
    )

"""Stage-by-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import pytest

import corpus_pipeline
from examsieve.sources import files
from examsieve.sources.scratch import get_scratch_root, stage
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    write_data_folder,
    make_document_table,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, library_encode):
    clean_texts = [
        generate_prose(300, seed, "aa" if seed % 2 else "bb") for seed in range(30)
    ]
    long_line = generate_prose(5000, 70, line_words=5000)
    injected_texts = {
        "no letters": "12 34",
        "null": None,
        "copy": clean_texts[0],
        "quoting": f"{generate_prose(120, 71)}\n{clean_texts[1]}",
        "original": long_line,
        "near copy": f"{long_line} ka",
    }
    ids = {name: 30 + n for n, name in enumerate(injected_texts)}
    langs = ["bb", "aa"] * 15 + [None] * 6
    docs = documents(
        spark,
        [*clean_texts, *injected_texts.values()],
        lang=langs,
        source=["x", "y", None] * 12,
    )
    outputs = [with_conflicting_columns(docs)]
    for name, transform in corpus_pipeline.STAGES:
        outputs.append(stage(transform(spark, outputs[-1], "unused"), name))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])

    raw, identified, line_deduped, near_deduped = (
        collect_by_doc_id(df, "text") for df in outputs[:4]
    )
    assert raw.keys() - identified.keys() == {ids["no letters"], ids["null"]}
    assert identified.keys() - line_deduped.keys() == {ids["copy"]}
    assert len(line_deduped[ids["quoting"]]) < len(injected_texts["quoting"]) / 2
    assert line_deduped.keys() - near_deduped.keys() == {ids["near copy"]}
    assert [near_deduped[n] for n in range(30)] == clean_texts

    mixed = collect_sorted_rows(outputs[4].select("source", "doc_id", "text"))
    total_words = sum(len(text.split()) for text in near_deduped.values())
    for weight, source in enumerate(["x", "y", None], start=1):
        n_words = sum(
            len(text.split()) for doc_source, _, text in mixed if doc_source == source
        )
        assert n_words == pytest.approx(total_words * weight / 6, abs=0.5)
    encoded = collect_sorted_rows(outputs[5].select("doc_id", "ids", "lossless"))
    assert encoded == sorted(
        (doc_id, library_encode(text), True) for _, doc_id, text in mixed
    )


def test_encodes_full_corpus_with_edge_cases_losslessly(spark, corpus_dir):
    tables_before = files.list_names(spark, get_scratch_root(spark))
    result = corpus_pipeline.run(spark, corpus_dir)
    assert (
        len(files.list_names(spark, get_scratch_root(spark))) == len(tables_before) + 1
    )
    n_rows, all_lossless = result.selectExpr("count(*)", "bool_and(lossless)").first()
    assert n_rows > 500 and all_lossless


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    input_dir = write_data_folder(tmp_path, documents=make_document_table([]))
    assert collect_sorted_rows(corpus_pipeline.run(spark, input_dir)) == []

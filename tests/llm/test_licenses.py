"""Test template automata against regular expressions, and the licence scan against SQL."""

from __future__ import annotations

import re
from importlib import resources

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from examsieve.llm import licenses, queries
from examsieve.llm.expected import load_statement
from examsieve.llm.templates import Template, split_words
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    write_data_folder,
    connect_duckdb,
    make_document_table,
    documents,
    with_conflicting_columns,
)


def render_license(label: str, holder: str = "Made-Up Widgets Ltd") -> str:
    """Render a licence template as plain text with a fictitious copyright holder."""
    markup = (
        resources.files("examsieve.llm")
        .joinpath(f"license_templates/{label}.txt")
        .read_text()
    )
    markup = re.sub(r"<<var;name=holder[^>]*>>", holder, markup)
    return re.sub(r"<<(?:[^>]*match=([^|]*))?[^>]*>>", r"\1", markup)


def _join_regions(parts):
    return " ".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


# Strategy for (template markup, equivalent regex) pairs over single-letter words.
regions = st.recursive(
    st.sampled_from(
        [
            ("a", "a"),
            ("b", "b"),
            ("<<var;name=x;words=0-2>>", ".{0,2}"),
            ("<<var;name=x;words=2-3>>", ".{2,3}"),
            ("<<var;name=x;match=a b|c>>", "(?:ab|c)"),
        ]
    ),
    lambda inner: st.lists(inner, min_size=1, max_size=3)
    .map(_join_regions)
    .map(
        lambda pair: (f"<<beginOptional>>{pair[0]}<<endOptional>>", f"(?:{pair[1]})?")
    ),
    max_leaves=4,
)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(regions, max_size=2),
    st.lists(regions, max_size=2),
    st.text("abc", max_size=12),
)
def test_template_automaton_matches_equivalent_regex(prefix, suffix, letters):
    markup, pattern = _join_regions([*prefix, ("c", "c"), *suffix])
    match_lengths = {}
    for end in range(len(letters) + 1):
        if starts := [
            start for start in range(end) if re.fullmatch(pattern, letters[start:end])
        ]:
            match_lengths[starts[0]] = end - starts[0]
    template = Template("test", "test", markup)
    words = split_words(" ".join(letters).encode())
    assert template.find(words) == sorted(match_lengths.items())
    assert (
        template.may_match(template.telling_words() & set(words)) or not match_lengths
    )


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
        "<<x>>",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="Template faulty"):
        Template("faulty", "test", markup)


def test_key_phrase_positions_match_sql(spark, corpus_dir):
    scan = queries.license_scan(spark, corpus_dir).drop("labels", "score")
    assert_matches_sql(
        scan, connect_duckdb(corpus_dir), load_statement("key_phrase_places")
    )


def test_replaceable_text_may_vary_but_required_text_must_match(spark, tmp_path):
    mit = render_license("mit")
    cases = {
        mit: "mit",
        "\n".join(
            f" * {line.upper()}" for line in mit[mit.index("Permis") :].splitlines()
        ): "mit",
        mit.replace("without restriction", "with restriction"): "",
        mit.replace("free of charge", "free of any charge"): "",
        mit[:-40]: "",
        render_license("mit", holder="word " * 40): "",
        render_license("isc"): "isc",
        render_license("bsd-2-clause"): "bsd-2-clause",
        render_license("bsd-3-clause"): "bsd-3-clause",
        "GNU General Public Licence as published by the Free Software Foundation, v3": "gpl-3",
        "GNU Lesser General Public License, version 3": "lgpl-3",
        "CC BY-SA 4.0, cc by nc; CC-BY-NC and Apache License Version 2": (
            "apache-2,cc-by-nc,cc-by-sa"
        ),
        "apache license version 20, under the mit licenses, écc by nc": "",
    }
    scan = queries.license_scan(
        spark, write_data_folder(tmp_path, documents=make_document_table(cases))
    )
    actual = collect_sorted_rows(
        scan.select("doc_id", "labels", "score", "n_base", "first_word", "last_word")
    )
    assert [row[1] for row in actual] == list(cases.values())
    assert (actual[0][2], actual[2][2], actual[-2][2:]) == (1, 0, (15 / 16, 3, 5, 12))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [None, "cc by nc", "cc by nc"], doc_id=[None, 1, 1])
    )
    scan = licenses.scan_licenses(docs).select("doc_id", "n_words", "score", "row")
    assert collect_sorted_rows(scan) == [
        (None, 0, 0, "mine"),
        (1, 3, 1, "mine"),
        (1, 3, 1, "mine"),
    ]
    assert collect_sorted_rows(licenses.scan_licenses(documents(spark, []))) == []

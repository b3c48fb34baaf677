"""Test tree-reduced BPE against a naive reference implementation and tiktoken."""

from __future__ import annotations

import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from examsieve.llm import queries
from examsieve.llm.bpe import SPLIT_PATTERN, Codec, Tokenizer, merge_by_rank, read_ranks
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
# A small alphabet and arbitrary merge order maximise how far changes at a boundary propagate.
small_texts = st.text("abc", max_size=90).map(str.encode)
vocabularies = st.lists(
    st.text("abc", min_size=2, max_size=5).map(str.encode), unique=True
).map(lambda merged: {token: rank for rank, token in enumerate(BYTE_TOKENS + merged)})


def reference_bpe_encode(data: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    parts = [bytes([byte]) for byte in data]
    while True:
        pairs = enumerate(map(bytes.__add__, parts, parts[1:]))
        if not (
            candidates := [
                (ranks[pair], index) for index, pair in pairs if pair in ranks
            ]
        ):
            return tuple(ranks[part] for part in parts)
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]


@settings(max_examples=400, deadline=None, database=None)
@given(vocabularies, small_texts, small_texts, small_texts)
def test_join_is_a_monoid_and_matches_encoding_concatenated_input(
    ranks, first, second, third
):
    join = Codec(ranks).join
    a, b, c = (merge_by_rank(part, ranks) for part in (first, second, third))
    expected = reference_bpe_encode(first + second + third, ranks)
    assert join(join(a, b), c) == join(a, join(b, c)) == expected
    assert join(a, ()) == join((), a) == a


def test_join_window_expands_until_boundary_changes_stop_propagating():
    # Each pair has higher merge priority than the last, so appending a letter changes every token.
    letters = bytes(range(ord("a"), ord("z")))
    pairs = [letters[i : i + 2] for i in reversed(range(len(letters) - 1))]
    ranks = {token: rank for rank, token in enumerate(BYTE_TOKENS + pairs)}
    left = merge_by_rank(letters[:-1], ranks)
    right = merge_by_rank(letters[-1:], ranks)
    joined = Codec(ranks).join(left, right)
    assert joined == reference_bpe_encode(letters, ranks) and not set(joined) & set(
        left
    )


def test_encoding_matches_tiktoken_and_round_trips(ranks, library_encode):
    codec = Codec(ranks)
    repetitive_texts = st.builds(
        str.__mul__, st.text("a =\n0é", min_size=1, max_size=3), st.integers(1, 400)
    )

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(st.text() | repetitive_texts, max_size=4).map("".join))
    def check_round_trip(text):
        ids = codec.encode(text.encode())
        assert ids == library_encode(text) and codec.decode(ids) == text.encode()

    check_round_trip()
    assert (
        codec.decode(codec.encode(b"not \xff\xfe utf-8 \xc3"))
        == b"not \xff\xfe utf-8 \xc3"
    )


def test_round_trip_query_digests_match_tiktoken(
    spark, corpus_dir, texts, library_encode
):
    def compute_digests(text: str) -> tuple:
        ids = library_encode(text)
        ids_text = " ".join(map(str, ids))
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in (ids_text, text)
        )

    expected = sorted(
        (doc_id, *compute_digests(text)) for doc_id, text in texts.items()
    )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, corpus_dir)) == expected


def test_custom_vocabulary_encodes_and_decodes_in_separate_steps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    options = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": read_ranks(path),
        "special_tokens": {},
    }
    reference = tiktoken.Encoding("check", **options)
    tokenizer = Tokenizer(spark, path)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    encoded = tokenizer.encode(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    )
    assert collect_sorted_rows(
        tokenizer.decode(encoded).select("doc_id", "ids", "decoded", "score")
    ) == [
        (n, reference.encode_ordinary(text), text.encode(), "mine")
        for n, text in enumerate(texts)
    ]


def test_invalid_token_ids_decode_to_null(spark):
    rows = enumerate([None, [], [64], [64, None], [-1], [10**7]])
    decoded = Tokenizer(spark).decode(
        make_df(spark, "doc_id long, ids array<int>", rows)
    )
    assert collect_by_doc_id(decoded, "decoded") == dict(
        enumerate([None, b"", b"a", None, None, None])
    )


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    duplicates = documents(spark, ["a b"] * 2, doc_id=[None, None])
    assert collect_sorted_rows(
        Tokenizer(spark).count(duplicates).select("n_tokens")
    ) == [(2,), (2,)]
    assert collect_sorted_rows(Tokenizer(spark).round_trip(documents(spark, []))) == []


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        read_ranks(str(tmp_path / "ranks"))

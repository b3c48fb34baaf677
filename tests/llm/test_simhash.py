"""Test SimHash fingerprints, Golay bucket keys and near-duplicate groups against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from examsieve.llm import queries, simhash
from examsieve.llm.golay import CHECK_BITS, GolayCode, compute_syndromes
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_golay_code_is_perfect_and_finds_all_codewords_within_four_bits():
    messages = np.arange(4096) << CHECK_BITS
    codewords = messages | compute_syndromes(messages)
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.random.default_rng(0).integers(2**23, size=500)
    for word, indices in zip(words, GolayCode().nearby_indices(words)):
        distances = np.bitwise_count(codewords ^ word)
        assert indices[0] == distances.argmin() and set(indices) == set(
            np.flatnonzero(distances <= 4)
        )


def test_fingerprints_within_two_bits_share_a_bucket_key():
    bits = np.left_shift(1, np.arange(64))
    flip_masks = np.unique(bits[:, None] | bits)
    code = GolayCode()
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, 5000)
    for fingerprint in (0, -1, *fingerprints[:100]):
        original_keys = simhash.compute_bucket_keys(np.array([fingerprint]), code)
        assert (
            np.isin(
                simhash.compute_bucket_keys(fingerprint ^ flip_masks, code),
                original_keys,
            )
            .any(axis=1)
            .all()
        )
    unrelated_keys = [
        key
        for keys in simhash.compute_bucket_keys(fingerprints, code).tolist()
        for key in set(keys)
    ]
    assert len(set(unrelated_keys)) == len(unrelated_keys)


@pytest.mark.parametrize("max_distance, bucket_size", [(2, 1000), (2, 3), (1, 1)])
def test_connected_components_match_all_pairs_comparison(
    spark, max_distance, bucket_size
):
    rng, fingerprints = random.Random(3), set()
    for centre in (0, -1, *(rng.randrange(-(2**63), 2**63) for _ in range(6))):
        bit_masks = [-(2**63), *(1 << bit for bit in rng.sample(range(63), 13))]
        fingerprints |= {
            centre ^ sum(rng.sample(bit_masks, rng.randint(0, 6))) for _ in range(80)
        }
    input_df = make_df(
        spark, "fingerprint long", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = collect_sorted_rows(
        simhash.find_near_duplicate_edges(input_df, max_distance, bucket_size)
    )
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near_pairs)


def test_simhash_groups_match_brute_force(spark, corpus_dir, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in near_pairs)
    component_ids = reference_connected_components(fingerprints, near_pairs)
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, corpus_dir)) == expected


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = generate_prose(4000)
    other_text = generate_prose(50, seed=1)
    rows = [
        (5, long_text),
        (5, long_text),
        (7, f"{long_text} x"),
        (None, long_text),
        (None, other_text),
        (9, None),
        (8, ""),
    ]
    rows += [(100 + n, "a hot text") for n in range(3000)]
    ids, texts = map(list, zip(*rows))
    docs = with_conflicting_columns(documents(spark, texts, doc_id=ids))
    deduplicated_df = simhash.deduplicate_by_simhash(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(None, other_text), (5, long_text), (8, ""), (100, "a hot text")]
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == expected
    group_sizes_df = (
        simhash.find_near_duplicate_groups(docs).groupBy("component_id").count()
    )
    assert collect_sorted_rows(group_sizes_df) == [
        (None, 1),
        (5, 4),
        (8, 2),
        (100, 3000),
    ]


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert (
        collect_sorted_rows(simhash.find_near_duplicate_groups(documents(spark, [])))
        == []
    )
    with pytest.raises(ValueError, match="bits apart"):
        simhash.find_near_duplicate_edges(
            make_df(spark, "fingerprint long", []), max_distance=3
        )

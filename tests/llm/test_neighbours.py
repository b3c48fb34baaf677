"""Test k-means tree nearest-neighbour search against brute-force search."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
import pyarrow.parquet as pq
import pytest

from examsieve.llm import queries
from examsieve.llm.kmeans_tree import KMeansTree
from examsieve.llm.neighbours import IndexSettings, NeighbourIndex, select_valid_vectors
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

SMALL_INDEX_SETTINGS = IndexSettings(
    branching=4, leaf_rows=20, sample_rows=1500, shard_rows=100
)
PROBE_ALL_LEAVES = 10**6


def make_vectors_df(spark, rows):
    return select_valid_vectors(
        with_conflicting_columns(
            make_df(spark, "vec_id long, embedding array<double>", rows)
        )
    )


def brute_force_neighbours(rows, k: int, query_stride: int = 20) -> list[tuple]:
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows])
    neighbours = []
    for vec_id, vector in rows:
        if vec_id % query_stride == 0:
            scores = reduce(add, (matrix * vector).T)
            top_k = [n for n in np.lexsort((ids, -scores)) if ids[n] != vec_id][:k]
            neighbours += [
                (vec_id, rank, ids[n], scores[n])
                for rank, n in enumerate(top_k, start=1)
            ]
    return sorted(neighbours)


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in expected}) / len(
        expected
    )


def generate_clustered_vectors(count: int) -> list[tuple]:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 12))[rng.integers(30, size=count)]
    scales = rng.uniform(0.5, 2, (count, 1))
    return list(
        enumerate(((centres + rng.normal(0, 0.4, centres.shape)) * scales).tolist())
    )


def test_probing_all_leaves_is_exact_with_many_duplicate_vectors(spark):
    rows = [
        (vec_id, vector if vec_id % 3 else [0.3] * 12)
        for vec_id, vector in generate_clustered_vectors(2400)
    ]
    vectors = make_vectors_df(spark, rows)
    actual = NeighbourIndex(vectors, SMALL_INDEX_SETTINGS).search(
        vectors.filter("vec_id % 20 = 0"), 7, PROBE_ALL_LEAVES
    )
    assert collect_sorted_rows(actual) == brute_force_neighbours(rows, 7)


def test_calibration_increases_probes_and_generalises_to_held_out_queries(spark):
    rows = generate_clustered_vectors(4000)
    vectors = make_vectors_df(spark, rows)
    index = NeighbourIndex(vectors, SMALL_INDEX_SETTINGS)
    loose, strict = (
        index.calibrate(vectors.filter("vec_id % 20 = 1"), 10, r) for r in (0.5, 0.97)
    )
    n_leaves = index.rows.select("leaf").distinct().count()
    assert loose.visits < strict.visits < n_leaves / 5 and strict.recall >= 0.97
    actual = collect_sorted_rows(
        index.search(vectors.filter("vec_id % 20 = 0"), 10, strict.visits)
    )
    assert (
        len(actual) == 2000 and recall(actual, brute_force_neighbours(rows, 10)) >= 0.93
    )


def test_query_meets_target_recall_with_exact_scores(spark, data_root):
    table = pq.read_table(
        data_root / "sf0.01/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    expected = brute_force_neighbours(collect_sorted_rows(table), 20)
    actual = collect_sorted_rows(
        queries.nearest_neighbours(spark, str(data_root / "sf0.01"))
    )
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
    assert all(scores.get((row[0], row[2]), row[3]) == row[3] for row in actual)


def test_excludes_invalid_vectors_and_pads_short_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [-3.0]), *[(2, [1.0, 0.0, 9.0])] * 2]
    vectors = make_vectors_df(
        spark, [*rows, (None, [1.0]), *enumerate(invalid_vectors, start=3)]
    )
    index = NeighbourIndex(vectors)
    query_vectors = vectors.filter("vec_id != 2")
    actual = index.search(query_vectors, 20, index.calibrate(query_vectors, 20).visits)
    assert collect_sorted_rows(actual) == [
        (0, 1, 2, 1.0),
        (0, 2, 1, -3.0),
        (1, 1, 0, -3.0),
        (1, 2, 2, -3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_search_returns_no_rows_without_queries_or_candidates(spark, rows):
    vectors = make_vectors_df(spark, rows)
    index = NeighbourIndex(vectors)
    query_vectors = vectors.filter("vec_id = 0")
    assert (
        collect_sorted_rows(
            index.search(query_vectors, 3, index.calibrate(query_vectors, 3).visits)
        )
        == []
    )


def test_tree_visits_each_leaf_once_and_does_not_split_identical_vectors():
    sample = np.vstack(
        [np.ones((500, 12)), [vector for _, vector in generate_clustered_vectors(500)]]
    )
    tree = KMeansTree(sample, leaf_size=10, branching=3)
    assert sorted(tree.best_bins(sample[-1])) == list(range(tree.leaves))
    assert np.sort(np.bincount(tree.leaves_of(sample)))[-1] >= 500

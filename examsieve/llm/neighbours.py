"""Approximate maximum inner product search using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is then assigned to a leaf. Queries probe
leaves in best-bin-first order. The probe count is calibrated by computing exact neighbours for a
sample of queries and increasing the count until it reaches the target recall.

Neither the vectors nor the queries are collected in one place. They are compared in bounded-size
tiles, each holding a few adjacent leaves and a subset of the queries that probe them, so an
oversized or hot leaf is spread across more tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    pmod,
    row_number,
    xxhash64,
)

from examsieve.llm.kmeans_tree import KMeansTree
from examsieve.operators.tasks import map_in_arrow, map_block_pairs
from examsieve.sources.scratch import stage

_CANDIDATE_SCHEMA = (
    "query_id long, query_hash long, vec_id long, leaf int, score double"
)
_MATMUL_BATCH_ROWS = 512


@dataclass(frozen=True)
class IndexSettings:
    """Tree parameters and size limits for a neighbour index.

    The tree is fitted on at most ``sample_rows`` vectors and targets ``leaf_rows`` vectors per
    leaf, as far as the sample size allows. Recall is calibrated on at most ``calibration_queries``
    queries. A shard is a contiguous range of leaves holding about ``shard_rows`` vectors; each
    query is routed to a given shard at most once.
    """

    branching: int = 16
    leaf_rows: int = 128
    sample_rows: int = 65_536
    calibration_queries: int = 512
    shard_rows: int = 2_048


class Calibration(NamedTuple):
    """The number of leaves to probe per query and the recall measured against brute force."""

    visits: int
    recall: float


def select_valid_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Select ``vec_id`` and ``vector``, dropping null ids and null, zero or non-finite vectors."""
    vectors = df.select(
        col(id_col).cast("long").alias("vec_id"), col(vector_col).alias("vector")
    )
    return vectors.filter(
        "vec_id IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    )


class NeighbourIndex:
    """A k-means tree index over ``vectors``, as returned by :func:`select_valid_vectors`.

    Shorter vectors are zero-padded. Both candidates and queries are deduplicated by id and vector,
    and rows that share a query's id are excluded from its neighbours. The result is empty if either
    input is empty.
    """

    def __init__(
        self, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> None:
        self._settings = settings
        row_count, dimension = vectors.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 1)"
        ).first()
        sample = _to_matrix(
            _sample_vectors(vectors, row_count, settings.sample_rows), dimension
        )
        # Enforce a minimum leaf size: a centroid fitted on too few samples is just noise.
        leaf_size = max(
            8, math.ceil(settings.leaf_rows * len(sample) / max(1, row_count))
        )
        self._tree = KMeansTree(sample, leaf_size, settings.branching)
        schema = f"{vectors.schema.toDDL()}, leaf int"
        self.rows = stage(
            map_in_arrow(vectors, _assign_leaves, schema, self._tree), "vectors"
        )
        leaf_counts = self.rows.groupBy("leaf").count().toArrow()
        self._leaf_sizes = np.zeros(self._tree.leaves, np.int64)
        self._leaf_sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"]
        raw_shard_ids = (
            self._leaf_sizes.cumsum() - self._leaf_sizes
        ) // settings.shard_rows
        self._shard_of = np.unique(raw_shard_ids, return_inverse=True)[1].astype(
            np.int32
        )

    def calibrate(
        self, queries: DataFrame, k: int, target_recall: float = 0.97
    ) -> Calibration:
        """Find the minimum probe count that reaches ``target_recall`` at ``k`` on a query sample."""
        if k < 1 or not 0 < target_recall <= 1:
            raise ValueError(
                "Ask for at least one neighbour, and a recall above 0 and at most 1."
            )
        sample = _sample_vectors(
            queries, queries.count(), self._settings.calibration_queries
        )
        sample = sample.append_column("query_hash", pa.array(np.arange(len(sample))))
        candidates = map_in_arrow(
            self.rows,
            _brute_force_search,
            _CANDIDATE_SCHEMA,
            sample,
            self._tree.dimension,
            k,
        )
        ground_truth = (
            _select_top_k(candidates, k)
            .groupBy("query_hash")
            .agg(collect_list("leaf"))
            .collect()
        )
        vectors = _to_matrix(sample, self._tree.dimension)
        hits = np.zeros(self._tree.leaves)
        for query_idx, true_leaves in ground_truth:
            probe_order = list(self._tree.best_bins(vectors[query_idx]))
            hits += np.bincount(true_leaves, minlength=len(hits))[probe_order]
        recall_curve = hits.cumsum() / hits.sum() if ground_truth else np.ones(1)
        visits = int(np.searchsorted(recall_curve, target_recall)) + 1
        return Calibration(visits, float(recall_curve[visits - 1]))

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Find each query's ``k`` nearest neighbours by probing its ``visits`` best leaves.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product summed
        sequentially in double precision. Ties are broken by the smaller id. Extra leaves are probed
        if the first ``visits`` hold too few vectors.

        Each query first searches the shard containing its best leaf. The k-th score found there is
        a lower bound (``floor``) that prunes its remaining tiles, so they return a few candidates
        in total rather than ``k`` rows each.
        """
        routing_args = (
            self._tree,
            self._leaf_sizes,
            self._shard_of,
            visits,
            2 * (k + 1),
        )
        keyed_queries = queries.withColumn("query_hash", xxhash64("vector"))
        # Routing is expensive relative to its input size, so Spark must not coalesce partitions.
        num_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        keyed_queries = keyed_queries.repartition(
            num_partitions, "vec_id", "query_hash"
        ).distinct()
        schema = f"{keyed_queries.schema.toDDL()}, stops array<struct<shard: int, leaves: array<int>>>"
        routes = stage(
            map_in_arrow(keyed_queries, _route_queries, schema, *routing_args), "routes"
        )

        initial_probes = routes.selectExpr(
            *keyed_queries.columns, "inline(slice(stops, 1, 1))"
        )
        initial_top_k = stage(
            _select_top_k(self._search_stops(initial_probes, k), k), "first-neighbours"
        )
        lower_bounds = initial_top_k.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "query_hash", "score AS floor"
        )
        remaining_probes = routes.join(
            lower_bounds, ["vec_id", "query_hash"], "left"
        ).selectExpr(
            *keyed_queries.columns, "floor", "inline(slice(stops, 2, size(stops)))"
        )
        candidates = initial_top_k.drop("rank").unionByName(
            self._search_stops(remaining_probes, k)
        )
        return _select_top_k(candidates, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _search_stops(self, probes: DataFrame, k: int) -> DataFrame:
        """Score queries against the vectors in their ``leaves``, in tiles keyed by ``shard``."""
        leaf_shards = pa.table(
            {"leaf": np.arange(self._tree.leaves), "shard": self._shard_of}
        )
        rows = self.rows.join(
            broadcast(probes.sparkSession.createDataFrame(leaf_shards)), "leaf"
        )
        search_fn = partial(_search_tile, dimension=self._tree.dimension, k=k)
        # Shards end on leaf boundaries, so leave headroom to avoid splitting slightly oversized ones.
        tile_rows = self._settings.shard_rows * 3 // 2
        return map_block_pairs(
            probes, rows, ["shard"], "vec_id", tile_rows, search_fn, _CANDIDATE_SCHEMA
        )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _sample_vectors(vectors: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Collect up to ``sample_size`` distinct rows, sampled and ordered by hash."""
    row_hash = xxhash64("vec_id", "vector")
    # Oversample slightly so that the result almost always reaches the requested size.
    sampled = vectors.filter(
        pmod(row_hash, max(1, row_count)) < sample_size + 4 * math.sqrt(sample_size)
    )
    return sampled.distinct().orderBy(row_hash).limit(sample_size).toArrow()


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    """Convert the ``vector`` column to a float64 matrix, truncated or zero-padded to ``dimension``."""
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    )
    return matrix[:, :dimension]


def _assign_leaves(batches: Iterator[pa.RecordBatch], tree: KMeansTree):
    for batch in batches:
        yield batch.append_column(
            "leaf", pa.array(tree.leaves_of(_to_matrix(batch, tree.dimension)))
        )


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    shard_of: np.ndarray,
    visits: int,
    least_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Add a ``stops`` column listing the leaves each query probes, grouped by shard."""
    route_type = pa.list_(
        pa.struct({"shard": pa.int32(), "leaves": pa.list_(pa.int32())})
    )
    sizes = leaf_sizes.tolist()
    shards = shard_of.tolist()

    def build_route(query: np.ndarray) -> list[tuple]:
        leaves_by_shard, row_count = {}, 0
        for num_probed, leaf in enumerate(tree.best_bins(query)):
            if num_probed >= visits and row_count >= least_rows:
                break
            leaves_by_shard.setdefault(shards[leaf], []).append(leaf)
            row_count += sizes[leaf]
        return list(leaves_by_shard.items())

    for batch in batches:
        for start in range(0, len(batch), _MATMUL_BATCH_ROWS):
            chunk = batch.slice(start, _MATMUL_BATCH_ROWS)
            routes = [build_route(query) for query in _to_matrix(chunk, tree.dimension)]
            yield chunk.append_column("stops", pa.array(routes, route_type))


def _brute_force_search(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, dimension: int, k: int
):
    query_indices = np.arange(len(queries))
    for batch in batches:
        rows = _limit_duplicate_vectors(pa.Table.from_batches([batch]), dimension, k)
        comparison_groups = [(query_indices, np.arange(len(rows)))]
        yield from _find_top_k_pairs(
            queries, rows, comparison_groups, dimension, k
        ).to_batches()


def _search_tile(queries: pa.Table, rows: pa.Table, dimension: int, k: int) -> pa.Table:
    queries = queries.combine_chunks()
    rows = _limit_duplicate_vectors(rows, dimension, k)
    query_indices = pc.list_parent_indices(queries["leaves"]).to_numpy()
    leaf_probes = _positions_by_value(pc.list_flatten(queries["leaves"]).to_numpy())
    leaf_rows = _positions_by_value(rows["leaf"].to_numpy())
    comparison_groups = (
        (query_indices[leaf_probes[leaf]], leaf_rows[leaf])
        for leaf in leaf_probes.keys() & leaf_rows.keys()
    )
    return _find_top_k_pairs(queries, rows, comparison_groups, dimension, k)


def _positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, starts[1:])))


def _limit_duplicate_vectors(rows: pa.Table, dimension: int, k: int) -> pa.Table:
    """Keep the k + 1 smallest distinct ids for each group of identical vectors.

    Ties are broken by id, so no other duplicate can reach the top k.
    """
    rows = rows.sort_by("vec_id")
    rows_by_vector: dict[bytes, dict[int, int]] = {}
    for row_idx, (vec_id, vector) in enumerate(
        zip(rows["vec_id"].to_pylist(), _to_matrix(rows, dimension))
    ):
        if len(row_by_id := rows_by_vector.setdefault(vector.tobytes(), {})) <= k:
            row_by_id[vec_id] = row_idx
    return rows.take(
        np.array(
            [
                row_idx
                for row_by_id in rows_by_vector.values()
                for row_idx in row_by_id.values()
            ],
            np.int64,
        )
    )


def _find_top_k_pairs(
    queries: pa.Table,
    rows: pa.Table,
    comparison_groups: Iterable[tuple[np.ndarray, np.ndarray]],
    dimension: int,
    k: int,
) -> pa.Table:
    """Return the top ``k`` rows for each query across ``comparison_groups``.

    Each group pairs query indices with the row indices to score them against. Matrix multiplication
    shortlists candidates, using the query's ``floor`` as a lower bound if present. Its rounding
    error depends on a vector's position in the matrix, so the shortlist allows a tolerance and the
    candidates are then rescored in a fixed summation order.
    """
    query_matrix = _to_matrix(queries, dimension)
    row_matrix = _to_matrix(rows, dimension)
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    tolerance = (
        4
        * dimension
        * np.finfo(float).eps
        * (abs(query_matrix) @ abs(row_matrix).max(axis=0, initial=0))
    )
    top_scores = np.full((len(query_matrix), k), -np.inf)
    if "floor" in queries.column_names:
        top_scores[:] = queries["floor"].fill_null(-np.inf).to_numpy()[:, None]
    candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for query_group, row_group in comparison_groups:
        for block in np.array_split(
            row_group, len(row_group) // _MATMUL_BATCH_ROWS + 1
        ):
            not_self = query_ids[query_group, None] != row_ids[block]
            approx_scores = np.where(
                not_self, query_matrix[query_group] @ row_matrix[block].T, -np.inf
            )
            top_scores[query_group] = np.partition(
                np.hstack([top_scores[query_group], approx_scores]), -k
            )[:, -k:]
            query_pos, row_pos = np.nonzero(
                not_self
                & (
                    approx_scores
                    >= (top_scores[query_group, 0] - tolerance[query_group])[:, None]
                )
            )
            candidates.append(
                (
                    query_group[query_pos],
                    block[row_pos],
                    approx_scores[query_pos, row_pos],
                )
            )
    query_idx, row_idx, approx_scores = map(np.concatenate, zip(*candidates))
    shortlisted = approx_scores >= (top_scores[:, 0] - tolerance)[query_idx]
    query_idx = query_idx[shortlisted]
    row_idx = row_idx[shortlisted]
    scores = np.zeros(shortlisted.sum())
    for axis in range(dimension):
        scores += query_matrix[query_idx, axis] * row_matrix[row_idx, axis]
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "query_hash": queries["query_hash"].take(query_idx[top_k]),
            "vec_id": row_ids[row_idx[top_k]],
            "leaf": rows["leaf"].take(row_idx[top_k]),
            "score": scores[top_k],
        }
    )

"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from examsieve.operators.grouping import attach, summarize
from examsieve.operators.tasks import map_in_arrow
from examsieve.sources.scratch import stage

# Maximum number of edges that a task holds in memory at a time.
CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Label every ``node`` in the edge list (``a``, ``b``) with its connected ``component``.

    Nodes are strings or integers, and each component is identified by one of its nodes.

    Each iteration sorts the edges by one endpoint and splits them into chunks, which also splits
    high-degree nodes. A task contracts each component within a chunk to a single root. A node with
    several roots links them, and those links are the edges of the next iteration. Roots are chosen
    by a hash salted per iteration, so even a long chain shrinks by a constant factor and the
    algorithm converges in about log(nodes) iterations. Once the remaining edges fit in a single
    chunk, one final iteration resolves them.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    mappings: list[DataFrame] = []
    remaining_edges = math.inf
    while remaining_edges:
        if remaining_edges <= chunk_edges:
            chunks = edges.coalesce(1)
        else:
            symmetric_edges = edges.selectExpr(
                "inline(array(struct(a, b), struct(b AS a, a AS b)))"
            )
            chunks = (
                symmetric_edges.distinct()
                .repartitionByRange("a", "b")
                .sortWithinPartitions("a")
            )
        hash_exprs = (
            f"xxhash64({endpoint}, {len(mappings)}) AS lot_{endpoint}"
            for endpoint in "ab"
        )
        chunks = chunks.selectExpr("a", "b", *hash_exprs)
        schema = f"node {node_type}, root {node_type}, lot long"
        roots = stage(
            map_in_arrow(chunks, _find_local_roots, schema, chunk_edges), "local-roots"
        )
        mapping = summarize(roots, ["node"], component="min(struct(lot, root)).root")
        mappings.append(mapping)
        root_links = attach(roots, mapping, ["node"]).filter("root != component")
        edges = stage(
            root_links.selectExpr("root AS a", "component AS b"), "root-links"
        )
        remaining_edges = edges.count()

    components = mappings.pop()
    while mappings:
        next_mapping = stage(components, "components").toDF(
            "component", "later_component"
        )
        components = attach(
            mappings.pop(), next_mapping, ["component"], "left"
        ).selectExpr("node", "coalesce(later_component, component) AS component")
    return components


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _rechunk(batches, chunk_edges):
        endpoints = pa.chunked_array(chunk["a"].chunks + chunk["b"].chunks)
        encoded = endpoints.combine_chunks().dictionary_encode()
        nodes = encoded.dictionary
        node_indices = encoded.indices.to_numpy()
        hashes = np.empty(len(nodes), np.int64)
        hashes[node_indices] = np.concatenate(
            [chunk["lot_a"].to_numpy(), chunk["lot_b"].to_numpy()]
        )
        hash_order = np.argsort(hashes)
        ranks = np.argsort(hash_order)
        roots = hash_order[
            _label_components(*np.split(ranks[node_indices], 2), len(nodes))[ranks]
        ]
        yield pa.record_batch(
            [nodes, nodes.take(roots), hashes[roots]], ["node", "root", "lot"]
        )


def _label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node index below ``num_nodes`` with the smallest index in its component."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def _rechunk(batches: Iterator[pa.RecordBatch], chunk_size: int) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while table.num_rows >= chunk_size:
            yield table.slice(0, chunk_size)
            table = table.slice(chunk_size)
        pending = [remainder for remainder in table.to_batches() if remainder.num_rows]
    if pending:
        yield pa.Table.from_batches(pending)

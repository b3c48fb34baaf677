"""Pairwise item correlations, computed with matrix products instead of a self-join.

A self-join would emit one row per student and item pair. Instead, each task converts batches of
students to matrices, aggregates across batches, and emits one row of partial sums per item pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from examsieve.operators.classical_statistics import scored_attempts
from examsieve.operators.grouping import summarize
from examsieve.operators.matrices import get_earliest_exposures
from examsieve.operators.reports import IS_SEEN
from examsieve.operators.tasks import map_in_arrow

# Maximum students and items per matrix; bounds task memory regardless of the item bank's size.
TILE_STUDENTS, TILE_ITEMS = 4096, 1024
# A task flushes its buffer if more than this many pairs remain after merging partial sums.
HELD_PAIRS = 2_000_000

_ITEM_PAIR_KEY = ["item_a", "item_b"]
_SUM_COLUMNS = ["n", "a", "b", "aa", "bb", "ab"]
_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in _ITEM_PAIR_KEY),
        *(f"{name} double" for name in _SUM_COLUMNS),
    ]
)
# Variation this small relative to the sum of squares is rounding error: the scores are constant.
_EPSILON = 1e-12


def compute_inter_item_correlations(
    cleaned: DataFrame, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Compute each item pair's correlation over the students with both scores (at least two)."""
    scores = scored_attempts(get_earliest_exposures(cleaned, ["item_score"])).filter(
        IS_SEEN
    )
    # A student has at most one score per item, so the list is bounded even for a shared login.
    student_scores = summarize(
        scores,
        ["student_id"],
        scores="collect_list(struct(content_item_name, item_score))",
    )
    partial_sums = map_in_arrow(
        student_scores.drop("student_id"), _compute_pair_sums, _SCHEMA, tile_items
    )
    sums = summarize(
        partial_sums, _ITEM_PAIR_KEY, **{name: f"sum({name})" for name in _SUM_COLUMNS}
    )
    sum_sq_dev_a = "(aa - a * a / n)"
    sum_sq_dev_b = "(bb - b * b / n)"
    return sums.filter("n >= 2").selectExpr(
        *_ITEM_PAIR_KEY,
        "bigint(n) AS students",
        f"""if({sum_sq_dev_a} > aa * {_EPSILON} AND {sum_sq_dev_b} > bb * {_EPSILON},
               (ab - a * b / n) / sqrt({sum_sq_dev_a} * {sum_sq_dev_b}),
               NULL) AS correlation""",
    )


def _compute_pair_sums(
    batches: Iterator[pa.RecordBatch], tile_items: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, TILE_STUDENTS):
            for sums in _compute_tile_sums(
                batch["scores"].slice(start, TILE_STUDENTS), tile_items
            ):
                buffer.append(sums)
                if sum(map(len, buffer)) > 2 * HELD_PAIRS:
                    buffer = _merge_partial_sums(buffer)
                    if sum(map(len, buffer)) > HELD_PAIRS:
                        yield from buffer
                        buffer = []
    if buffer:
        yield from _merge_partial_sums(buffer)


def _merge_partial_sums(partial_sums: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    grouped = pa.Table.from_batches(partial_sums).group_by(
        _ITEM_PAIR_KEY, use_threads=False
    )
    totals = grouped.aggregate([(name, "sum") for name in _SUM_COLUMNS])
    return totals.rename_columns([*_ITEM_PAIR_KEY, *_SUM_COLUMNS]).to_batches()


def _compute_tile_sums(
    students: pa.ListArray, tile_items: int
) -> Iterator[pa.RecordBatch]:
    cells = students.flatten()
    item_names = cells.field("content_item_name").unique().sort()
    item_idx = pc.index_in(cells.field("content_item_name"), item_names).to_numpy()
    student_idx = np.repeat(
        np.arange(len(students)), students.value_lengths().to_numpy()
    )
    scores = cells.field("item_score").to_numpy()
    sort_idx = np.argsort(item_idx)
    tiles = np.split(
        sort_idx,
        item_idx[sort_idx].searchsorted(range(tile_items, len(item_names), tile_items)),
    )

    def build_matrices(
        tile: np.ndarray, other_tile: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a tile's item indices, presence mask and scores for students in both tiles."""
        shared_cells = tile[np.isin(student_idx[tile], student_idx[other_tile])]
        shared_students, row_idx = np.unique(
            student_idx[shared_cells], return_inverse=True
        )
        items, col_idx = np.unique(item_idx[shared_cells], return_inverse=True)
        mask, values = np.zeros((2, len(shared_students), len(items)))
        mask[row_idx, col_idx], values[row_idx, col_idx] = 1, scores[shared_cells]
        return items, mask, values

    tile_membership = np.zeros((len(tiles), len(students)), np.float32)
    tile_membership[item_idx // tile_items, student_idx] = 1
    for i, j in np.argwhere(np.triu(tile_membership @ tile_membership.T)):
        items_a, mask_a, a = build_matrices(tiles[i], tiles[j])
        items_b, mask_b, b = build_matrices(tiles[j], tiles[i])
        pair_counts = mask_a.T @ mask_b
        rows, columns = np.nonzero((pair_counts > 0) & (items_a[:, None] < items_b))
        factors = [(a, mask_b), (mask_a, b), (a * a, mask_b), (mask_a, b * b), (a, b)]
        sums = [pair_counts, *(left.T @ right for left, right in factors)]
        pair_names = [item_names.take(items_a[rows]), item_names.take(items_b[columns])]
        yield pa.record_batch(
            [*pair_names, *(s[rows, columns] for s in sums)],
            [*_ITEM_PAIR_KEY, *_SUM_COLUMNS],
        )

"""Answer-copying detection: concurrent sittings that give the same wrong answers.

Two time intervals overlap if one starts within the other. Each sitting is therefore indexed by the
one or two cells it covers in the finest time grid whose cells are at least as long as the sitting,
and probes the cell containing its start time in every grid. A year-long interval needs no more
cells than a minute-long one.

Within a cell, a matrix product counts the shared errors, and only each sitting's best match is
emitted. Even a fully concurrent cohort is thus split across many tiles and is never materialized
as a list of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from examsieve.functions import canonical_answer, time_slot
from examsieve.operators.grouping import (
    attach,
    derive_columns,
    summarize,
    filter_not_null,
)
from examsieve.operators.prepare import load_sittings
from examsieve.operators.tasks import map_block_pairs
from examsieve.sources.scratch import stage

# Tile dimensions of a matrix product (sittings per side, and errors), which bound task memory.
TILE_SITTINGS, TILE_ERRORS = 2048, 2048

# Each grid's cells are 2^3 times as long as those of the previous grid.
_GRID_BITS = 3
_ERROR_KEY = ["content_item_id", "answer"]
_BEST_MATCH_SCHEMA = "activity_id long, partner long, shared long"


def find_most_similar_concurrent_sittings(
    responses: DataFrame, activities: DataFrame, tile_sittings: int = TILE_SITTINGS
) -> DataFrame:
    """For each sitting with errors, find the sitting by another student that shares the most.

    An error is a distinct answer to an item version that scored 0. The partner must be on the same
    form and overlap in time, with ties broken by lowest id. ``similarity`` is the Jaccard index of
    the two error sets. If no partner shares an error, ``shared_errors`` is 0.
    """
    valid_activities = filter_not_null(
        activities, ["student_id", "template_name"]
    ).filter("timestamp_completed >= timestamp_created")
    sitting_info = load_sittings(
        valid_activities, ["template_name", "timestamp_created", "timestamp_completed"]
    )
    sittings = stage(
        sitting_info.join(_errors(responses), "activity_id"), "erring-sittings"
    )
    starts, spans = _assign_time_bins(sittings.filter("size(common_errors) > 0"))
    cell_key = ["template_name", "grid", "cell"]
    best_matches = summarize(
        map_block_pairs(
            starts,
            spans,
            cell_key,
            "activity_id",
            tile_sittings,
            _find_best_matches,
            _BEST_MATCH_SCHEMA,
        ),
        ["activity_id"],
        partner_activity_id="min(struct(-shared, partner)).partner",
        shared_errors="max(shared)",
    )
    error_counts = sittings.select("activity_id", "student_id", "errors")
    partner_counts = error_counts.selectExpr(
        "activity_id AS partner_activity_id", "errors AS partner_errors"
    )
    best_matches = attach(best_matches, partner_counts, ["partner_activity_id"])
    return error_counts.join(best_matches, "activity_id", "left").selectExpr(
        *error_counts.columns,
        "partner_activity_id",
        "coalesce(shared_errors, 0) AS shared_errors",
        "shared_errors / (errors + partner_errors - shared_errors) AS similarity",
    )


def _errors(responses: DataFrame) -> DataFrame:
    """Count each sitting's ``errors`` and collect the ids of shared ones as ``common_errors``."""
    incorrect = filter_not_null(
        responses.filter("item_score = 0"), ["content_item_id", "raw_response"]
    )
    normalized = derive_columns(incorrect, answer=canonical_answer("raw_response"))
    errors = stage(normalized.select("activity_id", *_ERROR_KEY).distinct(), "errors")
    common_errors = summarize(errors, _ERROR_KEY, makers="count(*)").filter(
        "makers > 1"
    )
    error_lookup = stage(
        derive_columns(common_errors, error_id="monotonically_increasing_id()"),
        "common-errors",
    )
    return summarize(
        attach(errors, error_lookup, _ERROR_KEY, "left"),
        ["activity_id"],
        errors="count(*)",
        common_errors="collect_list(error_id)",
    )


def _assign_time_bins(sittings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bin the sittings by ``grid`` and ``cell``, once by start time and once by full time span."""
    with_minutes = derive_columns(
        sittings,
        first_minute=time_slot("timestamp_created", 1),
        last_minute=time_slot("timestamp_completed", 1),
    )
    duration_bits = "length(bin(last_minute - first_minute))"
    with_grid = derive_columns(
        with_minutes, grid=f"int({_GRID_BITS} * ceil({duration_bits} / {_GRID_BITS}))"
    )
    with_all_grids = attach(
        with_minutes, with_grid["template_name", "grid"].distinct(), ["template_name"]
    )
    start_cell = "shiftright(first_minute, grid)"
    end_cell = "shiftright(last_minute, grid)"
    spans = derive_columns(
        with_grid, cell=f"explode(sequence({start_cell}, {end_cell}))"
    )
    return derive_columns(with_all_grids, cell=start_cell), spans


def _find_best_matches(starts: pa.Table, spans: pa.Table) -> pa.Table:
    tables = [
        table.sort_by("activity_id").combine_chunks() for table in (starts, spans)
    ]
    ids, students, created, completed = (
        [table[name].to_numpy() for table in tables]
        for name in (
            "activity_id",
            "student_id",
            "timestamp_created",
            "timestamp_completed",
        )
    )
    shared_counts = _count_shared_errors(*(table["common_errors"] for table in tables))
    shared_counts *= (created[0][:, None] <= completed[1]) & (
        created[1] <= completed[0][:, None]
    )
    shared_counts *= students[0][:, None] != students[1]
    best_matches = {
        "activity_id": np.concatenate(ids),
        "partner": np.append(
            ids[1][shared_counts.argmax(axis=1)], ids[0][shared_counts.argmax(axis=0)]
        ),
        "shared": np.append(shared_counts.max(axis=1), shared_counts.max(axis=0)),
    }
    return pa.table(best_matches).filter(best_matches["shared"] > 0)


def _count_shared_errors(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    def build_indicator_matrix(
        error_lists: pa.ChunkedArray, tile_errors: np.ndarray
    ) -> np.ndarray:
        row_indices = pc.list_parent_indices(error_lists).to_numpy()
        error_ids = pc.list_flatten(error_lists).to_numpy()
        matrix = np.zeros((len(error_lists), len(tile_errors)), np.float32)
        in_tile = np.isin(error_ids, tile_errors)
        matrix[row_indices[in_tile], tile_errors.searchsorted(error_ids[in_tile])] = 1
        return matrix

    shared_counts = np.zeros((len(left), len(right)), np.int64)
    shared_error_ids = np.intersect1d(pc.list_flatten(left), pc.list_flatten(right))
    for start in range(0, len(shared_error_ids), TILE_ERRORS):
        tile_errors = shared_error_ids[start : start + TILE_ERRORS]
        shared_counts += (
            build_indicator_matrix(left, tile_errors)
            @ build_indicator_matrix(right, tile_errors).T
        ).astype(np.int64)
    return shared_counts

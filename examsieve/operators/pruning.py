"""Build range predicates from a table of ids, for pushdown to a scan or database."""

from __future__ import annotations

from pyspark.sql import DataFrame

from examsieve.operators.grouping import derive_columns, summarize

MAX_RANGES = 64


def covering_ranges(keys: DataFrame, column: str, max_ranges: int = MAX_RANGES) -> str:
    """Build a SQL predicate of at most ``max_ranges`` ranges covering all non-null ids in a column.

    The ranges may match other ids, so a join is still required, but a join alone would need a full
    scan. Ids are assigned in increasing order, so those of one batch or cohort are clustered.
    """
    ids = keys.selectExpr(f"{column} AS id").filter("id IS NOT NULL")
    id_bounds = summarize(ids, [], extent="array(double(min(id)), double(max(id)))")
    bucket_expr = (
        f"least(width_bucket(id, extent[0], extent[1], {max_ranges:d}), {max_ranges:d})"
    )
    bucketed_ids = derive_columns(
        derive_columns(ids, extent=id_bounds.scalar()), cell=bucket_expr
    )
    bucket_bounds = sorted(
        summarize(bucketed_ids, ["cell"], low="min(id)", high="max(id)")
        .drop("cell")
        .collect()
    )
    ranges: list[list[int]] = []
    for low, high in bucket_bounds:
        # Merge ranges if the gap is much narrower than a bucket; it isn't worth another comparison.
        if (
            ranges
            and (low - ranges[-1][1] - 1) * 4 * max_ranges
            <= bucket_bounds[-1].high - bucket_bounds[0].low
        ):
            ranges[-1][1] = high
        else:
            ranges.append([low, high])
    return (
        " OR ".join(f"{column} BETWEEN {low} AND {high}" for low, high in ranges)
        or "false"
    )

"""Split TSV files into records in parallel, with support for multiline quoted fields.

A quote opens a field only at the field's start, and is escaped by doubling. Whether a line starts
inside a quoted field depends on all preceding lines, but only the few that open or close one change
that state. The first pass computes the quote state transition of each file split. The second uses
each split's initial state to assign record IDs to lines. Only multiline records are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from examsieve.operators.grouping import attach, derive_columns, summarize
from examsieve.operators.tasks import map_in_arrow
from examsieve.sources.lines import (
    QUOTED_TEXT_PATTERN,
    TEXT_FIELD_PATTERN,
    has_field_count,
)
from examsieve.sources.scratch import stage

# A quote that stays open for more than this many bytes is treated as unmatched.
MAX_RECORD_BYTES = 64 * 2**20

_UNCLOSED_QUOTE_PATTERN = rf'(?:{TEXT_FIELD_PATTERN}\t)*+"{QUOTED_TEXT_PATTERN}\z'
# "opens" applies to a line that starts a record; the others to one starting inside a quoted field.
_QUOTE_TRANSITION_PATTERNS = {
    "opens": rf"\A{_UNCLOSED_QUOTE_PATTERN}",
    "stays_open": rf'\A{QUOTED_TEXT_PATTERN}(?:\z|"\t{_UNCLOSED_QUOTE_PATTERN})',
    "closes": rf'\A{QUOTED_TEXT_PATTERN}"(?:\t{TEXT_FIELD_PATTERN})*+\z',
}
_INHERITED = "inherited"


def read_records(
    spark: SparkSession,
    path: str,
    field_count: int,
    line_sep: str = "\n",
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the ``file`` and ``line_text`` of every record under ``path``, across split boundaries.

    Lines are concatenated only if they form a record with ``field_count`` fields. Otherwise they
    are returned individually, so an unclosed quote invalidates only its own line.
    """
    lines_df = spark.read.text(path, lineSep=line_sep).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line_text",
    )
    has_quote = """contains(line_text, '"')"""
    transition_exprs = {
        name: f"if({has_quote}, line_text RLIKE r'{pattern}', {name == 'stays_open'})"
        for name, pattern in _QUOTE_TRANSITION_PATTERNS.items()
    }
    flagged_df = derive_columns(
        derive_columns(lines_df, **transition_exprs), matters="opens OR NOT stays_open"
    )
    transitions_df = flagged_df.filter("matters").drop("line_text")
    schema = "file string, split long, opens boolean, if_closed string, if_open string"
    splits = map_in_arrow(transitions_df, _compute_split_transitions, schema).collect()
    if not any(split.opens for split in splits):
        return lines_df.drop("split")

    schema = "file string, split long, place long, record string, line_text string"
    labeled_df = map_in_arrow(
        flagged_df, _assign_record_ids, schema, _resolve_open_records(splits)
    )
    # Nearly all records are single-line. Rereading them avoids staging a copy of the whole file.
    parts_df = stage(labeled_df.filter("record IS NOT NULL"), "record-parts")
    sizes_df = summarize(
        parts_df, ["file", "record"], size="sum(octet_length(line_text) + 1)"
    )
    parts_df = attach(parts_df, sizes_df, ["file", "record"])
    grouped_df = summarize(
        parts_df.filter(col("size") <= max_record_bytes),
        ["file", "record"],
        lines="sort_array(collect_list(struct(split, place, line_text))).line_text",
    )
    records_df = derive_columns(
        grouped_df, line_text=array_join("lines", line_sep)
    ).selectExpr(
        "file",
        f"explode(if({has_field_count(field_count)}, array(line_text), lines)) AS line_text",
    )
    single_line_dfs = labeled_df.filter("record IS NULL"), parts_df.filter(
        col("size") > max_record_bytes
    )
    return records_df.union(single_line_dfs[0].select(*records_df.columns)).union(
        single_line_dfs[1].select(*records_df.columns)
    )


class _RecordBoundaryTracker:
    """Tracks quote transitions within a split; ``open`` holds the ID of the unclosed record."""

    def __init__(self, split: int, open_record_id: str | None) -> None:
        self.open = open_record_id
        self._split = split
        self._marks = 0

    def advance(self, line: dict) -> str | None:
        """Consume a line and return the ID of the multiline record it belongs to, if any."""
        self._marks += 1
        if self.open and line["closes"]:
            record_id, self.open = self.open, None
            return record_id
        if not (self.open and line["stays_open"]):
            self.open = f"{self._split}-{self._marks}" if line["opens"] else None
        return self.open


def _compute_split_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the record ID each split leaves open, for both initial states (closed and open)."""
    transition_lines = (line for batch in batches for line in batch.to_pylist())
    for (file, split), lines in groupby(transition_lines, itemgetter("file", "split")):
        trackers, opens = (
            _RecordBoundaryTracker(split, None),
            _RecordBoundaryTracker(split, _INHERITED),
        ), False
        for line in lines:
            opens |= line["opens"]
            for tracker in trackers:
                tracker.advance(line)
        end_states = (pa.array([tracker.open], pa.string()) for tracker in trackers)
        column_names = ["file", "split", "opens", "if_closed", "if_open"]
        yield pa.record_batch([[file], [split], [opens], *end_states], column_names)


def _resolve_open_records(splits: list) -> dict[str, list[tuple[int, str | None]]]:
    """Map each file to sorted (split, record ID left open) pairs, for splits with transitions."""
    end_states_by_file: dict[str, list[tuple[int, str | None]]] = {}
    for file, split, _, if_closed, if_open in sorted(splits, key=itemgetter(0, 1)):
        end_states = end_states_by_file.setdefault(file, [(-1, None)])
        open_record_id = if_open if end_states[-1][1] else if_closed
        end_states.append(
            (
                split,
                end_states[-1][1] if open_record_id == _INHERITED else open_record_id,
            )
        )
    return end_states_by_file


def _assign_record_ids(
    batches: Iterator[pa.RecordBatch], left_open: dict
) -> Iterator[pa.RecordBatch]:
    for (file, split), chunks in groupby(
        _slice_batches_by_split(batches), itemgetter(0)
    ):
        end_states = left_open.get(file, [(-1, None)])
        tracker = _RecordBoundaryTracker(
            split, end_states[bisect_left(end_states, split, key=itemgetter(0)) - 1][1]
        )
        offset = 0
        for _, chunk in chunks:
            # Interleave each transition line's record ID with the IDs of the lines around it.
            record_ids = [tracker.open]
            for line in (
                chunk.select(list(_QUOTE_TRANSITION_PATTERNS))
                .filter(chunk["matters"])
                .to_pylist()
            ):
                record_ids += [tracker.advance(line), tracker.open]
            is_transition = chunk["matters"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "file": chunk["file"],
                    "split": chunk["split"],
                    "place": np.arange(offset, offset + len(chunk)),
                    "record": pa.array(record_ids, pa.string()).take(
                        2 * is_transition.cumsum() - is_transition
                    ),
                    "line_text": chunk["line_text"],
                }
            )
            offset += len(chunk)


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        start = 0
        run_ends = (pc.run_end_encode(batch[key]).run_ends for key in ("file", "split"))
        for end in np.union1d(*run_ends).tolist():
            yield (batch["file"][start].as_py(), batch["split"][start].as_py()), batch[
                start:end
            ]
            start = end

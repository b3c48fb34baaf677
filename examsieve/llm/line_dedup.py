"""Deduplicate runs of lines with content-defined chunking, using only built-in Spark functions.

Every line break gets a rolling hash, computed from the hashes of its adjacent lines. A chunk
boundary is placed at each local minimum of that hash, giving chunks of at least two lines and three
on average. A boundary is also placed wherever the hash is unique in the corpus, since no duplicate
chunk can span such a break. Both kinds of boundary depend on content rather than position: unique
hashes delimit a repeated passage, and local minima split it consistently wherever it occurs, even
when only part of it is quoted.

Two more kinds of chunk may overlap those. A run of breaks that is more frequent than the breaks on
both sides is also chunked separately, which detects a repeated passage even inside a duplicated
document. A very long line, such as an unwrapped paragraph, forms a single-line chunk.

Counting the hashes does not shuffle any text. Only chunks with repeated hashes are then compared
byte by byte, ignoring line endings. Among identical chunks, the first in the corpus is kept and the
rest are removed, so the first occurrence of any line is always preserved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    rtrim,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from examsieve.llm.execution import releasing_shuffles
from examsieve.llm.rows import document_key, unpack_with_text, pack_row
from examsieve.operators.grouping import attach, summarize
from examsieve.sources.scratch import stage

# Minimum number of lines in a removable chunk: one on each side of a line break.
MIN_LINES = 2
# A line with more words than this is treated as a standalone chunk.
LONG_LINE_WORDS = 50

LineHash = Callable[[Column], Column]


def split_lines(text: Column) -> Column:
    """Split a text into lines, treating blank lines as part of the preceding line."""
    return split(text, r"\n(?=[^\S\n]*+\S)")


def chunk_lines(lines: Column, line_hash: LineHash = xxhash64) -> Column:
    """Chunk lines at rolling-hash local minima into structs of ``first_line`` and ``lines``."""

    def split_into_chunks(line_array: Column) -> Column:
        minima = _evaluate_once(_rolling_hashes(line_array, line_hash), _local_minima)
        boundaries = concat(array(lit(0)), minima, array(size(line_array)))
        return _evaluate_once(
            boundaries, lambda offsets: _split_at_boundaries(line_array, offsets)
        )

    return _evaluate_once(lines, split_into_chunks)


def find_repeated_chunks(
    docs: DataFrame,
    line_hash: LineHash = xxhash64,
    long_line_words: int | None = LONG_LINE_WORDS,
) -> DataFrame:
    """Return ``document``, ``first_line`` and ``n_lines`` for each duplicate of an earlier chunk.

    Chunks are ordered by ``doc_id`` (nulls last), then by line, and may overlap. ``line_hash`` only
    determines boundaries, so hash collisions never make different chunks compare equal. A single
    line is a chunk only if it has more than ``long_line_words`` words; None disables this.
    """
    keyed_docs = docs.select(document_key().alias("document"), "text")

    def chunk_span(lines: Column, span: Column) -> Column:
        chunks = chunk_lines(
            _slice_lines(lines, span.first_line, span.end_line), line_hash
        )
        return transform(
            chunks,
            lambda chunk: chunk.withField(
                "first_line", span.first_line + chunk.first_line
            ),
        )

    span_chunks = _evaluate_once(
        _normalise_lines(col("text")),
        lambda lines: flatten(
            transform("stretches", lambda span: chunk_span(lines, span))
        ),
    )
    candidate_spans = _find_candidate_spans(
        _hash_lines(keyed_docs, line_hash, long_line_words)
    )
    candidate_chunks = (
        _join_texts(keyed_docs, stage(candidate_spans, "stretches"), "inner")
        .select("document", inline(span_chunks))
        # Only a text's first line can be blank, in which case it doesn't count towards MIN_LINES.
        .filter(col("lines")[0].rlike(r"\S") | (size("lines") > MIN_LINES))
        .withColumns({"n_lines": size("lines"), "bytes": array_join("lines", "\n")})
        .select("document", "first_line", "n_lines", col("bytes").cast("binary"))
    )
    with releasing_shuffles(docs.sparkSession):
        candidate_chunks = stage(candidate_chunks, "suspect-chunks")
    first_occurrences = summarize(
        candidate_chunks, ["bytes"], earliest="min(struct(document, first_line))"
    )
    return (
        attach(candidate_chunks, first_occurrences, ["bytes"])
        .filter("struct(document, first_line) != earliest")
        .select("document", "first_line", "n_lines")
    )


def remove_repeated_chunks(
    docs: DataFrame, long_line_words: int | None = LONG_LINE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and deduplicated ``text``, with removal statistics.

    ``n_lines`` is the original line count, ``removed_lines`` is the number removed, and
    ``removed_spans`` lists the removed ranges as ``first_line`` and ``n_lines``. Line numbers are
    0-based and skip blank lines.

    Null and empty texts are unchanged, and a text becomes empty if all its lines are removed. Rows
    with the same id and text are treated as one document and get the same result. Null ids sort
    last. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    n_lines = array_size(split_lines(col("row.text")))
    return _with_remaining_text(docs.select("doc_id", "text"), long_line_words).select(
        "row.doc_id",
        col("remainder").alias("text"),
        coalesce(n_lines, lit(0)).cast("long").alias("n_lines"),
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.n_lines) AS removed_lines"
        ),
        col("spans").alias("removed_spans"),
    )


def deduplicate_lines(
    docs: DataFrame, long_line_words: int | None = LONG_LINE_WORDS
) -> DataFrame:
    """Return ``docs`` with texts from :func:`remove_repeated_chunks`, dropping any made blank."""
    deduped_docs = _with_remaining_text(docs, long_line_words)
    retained_docs = deduped_docs.filter(
        (size("spans") == 0) | col("remainder").rlike(r"\S")
    )
    return unpack_with_text(retained_docs, col("remainder"))


def _with_remaining_text(docs: DataFrame, long_line_words: int | None) -> DataFrame:
    """Return each packed ``row``, its sorted removed ``spans`` and its text's ``remainder``."""
    removed_spans = _merge_spans(
        find_repeated_chunks(docs, long_line_words=long_line_words)
    )
    packed_docs = docs.select(pack_row(), document_key().alias("document"))

    def remove_spans(lines: Column) -> Column:
        starts = array_prepend(
            transform("spans", lambda s: s.first_line + s.n_lines), 0
        )
        ends = array_append(col("spans.first_line"), size(lines))
        retained_runs = zip_with(
            starts, ends, lambda start, end: _slice_lines(lines, start, end)
        )
        return array_join(flatten(retained_runs), "\n")

    text = col("row.text")
    remainder = when(isnull("spans"), text).otherwise(
        _evaluate_once(split_lines(text), remove_spans)
    )
    return _join_texts(packed_docs, stage(removed_spans, "lost-chunks"), "left").select(
        "row", remainder.alias("remainder"), coalesce("spans", array()).alias("spans")
    )


def _join_texts(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join texts to spans with a shuffle hash join, which avoids sorting the texts.

    The spans grow with the corpus, so they are not broadcast.
    """
    return attach(texts, spans.hint("shuffle_hash"), ["document"], how)


def _merge_spans(chunks: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent chunks into contiguous line ``spans`` per ``document``."""
    lines = chunks.selectExpr(
        "document", "explode(sequence(first_line, first_line + n_lines - 1)) AS line"
    )
    return summarize(
        lines, ["document"], at="sort_array(collect_set(line))"
    ).selectExpr(
        "document",
        """zip_with(filter(at, (line, n) -> NOT get(at, n - 1) <=> line - 1),
                    filter(at, (line, n) -> NOT get(at, n + 1) <=> line + 1),
                    (low, high) -> struct(low AS first_line, high - low + 1 AS n_lines))
           AS spans""",
    )


def _normalise_lines(text: Column) -> Column:
    """Split a text into lines for comparison, stripping line endings and trailing blank lines."""
    return transform(
        split_lines(text), lambda line: rtrim(substring_index(line, "\n", 1), lit("\r"))
    )


def _hash_lines(
    keyed_docs: DataFrame, line_hash: LineHash, long_line_words: int | None
) -> DataFrame:
    """Hash the break before each ``line``, and each long line itself (flagged as ``alone``)."""

    def build_hash_struct(rolling_hash: Column, line: Column) -> Column:
        is_long = lit(False)
        if long_line_words is not None:
            is_long = line.rlike(rf"^\s*+(?:\S++\s++){{{long_line_words:d}}}+\S")
        return struct(
            rolling_hash.alias("rolled"), when(is_long, line_hash(line)).alias("own")
        )

    line_hashes = _evaluate_once(
        _normalise_lines(col("text")),
        lambda lines: zip_with(
            _rolling_hashes(lines, line_hash), lines, build_hash_struct
        ),
    )
    hashed_lines = keyed_docs.select(
        "document", posexplode(line_hashes).alias("line", "hashes")
    )
    unpivot_expr = "stack(2, false, hashes.rolled, true, hashes.own) AS (alone, hash)"
    return (
        stage(hashed_lines, "line-hashes")
        .selectExpr("document", "line", unpivot_expr)
        .dropna(subset="hash")
    )


def _find_candidate_spans(hashed_lines: DataFrame) -> DataFrame:
    """Return the line spans (``stretches``) per ``document`` that may contain a duplicate chunk.

    Candidates are runs of repeated line breaks, frequency peaks within those runs, and repeated
    long lines.
    """
    duplicate_hashes = summarize(hashed_lines, ["hash"], copies="count(*)").filter(
        "copies > 1"
    )
    duplicates_by_doc = summarize(
        attach(hashed_lines, duplicate_hashes.hint("shuffle_hash"), ["hash"]),
        ["document"],
        at="sort_array(collect_set(struct(line, copies)) FILTER (WHERE NOT alone))",
        long_lines="collect_set(line) FILTER (WHERE alone)",
    )
    neighbour_count_expr = (
        "if(get(at, n {0}).line = b.line {0}, get(at, n {0}).copies, 1)".format
    )
    breaks_expr = f"""transform(at, (b, n) -> struct(b.line AS line, b.copies AS copies,
        {neighbour_count_expr("- 1")} AS above, {neighbour_count_expr("+ 1")} AS below))"""
    span_expr = "struct(low.line - 1 AS first_line, high.line + 1 AS end_line)"
    runs_expr = f"""zip_with(filter(breaks, b -> b.above = 1), filter(breaks, b -> b.below = 1),
        (low, high) -> {span_expr})"""
    peaks_expr = f"""array_compact(zip_with(
        filter(breaks, b -> b.above != b.copies), filter(breaks, b -> b.below != b.copies),
        (low, high) ->
            if(greatest(low.above, high.below) BETWEEN 2 AND low.copies - 1, {span_expr}, NULL)))"""
    long_lines_expr = "transform(long_lines, line -> struct(line AS first_line, line + 1 AS end_line))"
    return duplicates_by_doc.withColumn("breaks", expr(breaks_expr)).selectExpr(
        "document", f"concat({runs_expr}, {peaks_expr}, {long_lines_expr}) AS stretches"
    )


def _rolling_hashes(lines: Column, line_hash: LineHash) -> Column:
    """Compute a cyclic polynomial hash of the two lines around the break before each line."""

    def combine_adjacent(hashes: Column) -> Column:
        def combine_with_previous(current_hash: Column, index: Column) -> Column:
            rotated = shiftleft(current_hash, 1).bitwiseOR(
                shiftrightunsigned(current_hash, 63)
            )
            return rotated.bitwiseXOR(get(hashes, index - 1))

        return transform(hashes, combine_with_previous)

    return _evaluate_once(
        transform(lines, lambda line: line_hash(line)), combine_adjacent
    )


def _local_minima(rolled: Column) -> Column:
    """Return the line indices that start a new chunk, never leaving a single line at either end."""

    def index_if_minimum(value: Column, index: Column) -> Column:
        is_interior = index.between(MIN_LINES, size(rolled) - MIN_LINES)
        is_minimum = (value < get(rolled, index - 1)) & (
            value <= get(rolled, index + 1)
        )
        return when(is_interior & is_minimum, index)

    return array_compact(transform(rolled, index_if_minimum))


def _split_at_boundaries(lines: Column, boundaries: Column) -> Column:
    def build_chunk(start: Column, index: Column) -> Column:
        content = _slice_lines(lines, start, boundaries[index + 1])
        return struct(start.alias("first_line"), content.alias("lines"))

    return transform(F.slice(boundaries, 1, size(boundaries) - 1), build_chunk)


def _slice_lines(lines: Column, start: Column, end: Column) -> Column:
    """Return ``lines[start:end]``. Inside a lambda, ``slice`` would copy all lines on each call."""
    return transform(
        array_repeat(start, end - start), lambda base, offset: lines[base + offset]
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once per row.

    Referencing it directly inside a lambda would re-evaluate it for every array element.
    """
    return transform(array(value), lambda computed: func(computed))[0]

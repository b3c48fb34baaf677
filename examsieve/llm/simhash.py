"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Each 64-bit fingerprint is split into three segments. If two fingerprints differ in at most two
bits, the pigeonhole principle guarantees that one segment matches exactly, while the other two
have one differing bit each or both in the same segment. A bucket key therefore combines one exact
segment with a Golay codeword index for each of the other two, enumerating nearby codewords for one
segment at a time. Such fingerprints always share a key. Keys have about 45 bits, so unrelated
fingerprints rarely collide, even among 10^10 of them.

Fingerprints are deduplicated before keys are generated. Candidate pairs come from a self-join on
the bucket key and are verified by Hamming distance. Oversized buckets are split further without
losing connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from xxhash import xxh64_intdigest

from examsieve.llm.execution import releasing_shuffles, with_row_results
from examsieve.llm.golay import INDEX_BITS, WORD_BITS, GolayCode
from examsieve.llm.rows import document_key, to_utf8_bytes, pack_row
from examsieve.operators.components import connected_components
from examsieve.operators.grouping import attach, summarize
from examsieve.operators.tasks import map_in_arrow
from examsieve.sources.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# The bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Maximum bucket size for all-pairs comparison.
BUCKET_SIZE = 32
_HASH_BATCH_SIZE = 1 << 15


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a ``fingerprint`` column holding the 64-bit SimHash of each full text as a long.

    Words are split on ASCII whitespace and A-Z are lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes. Text shorter than a shingle is treated as a single
    shingle, and null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return with_row_results(
        docs,
        to_utf8_bytes(),
        "fingerprint long",
        lambda: lambda text: (_simhash(text, shingle_words),),
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints at most ``max_distance`` bits apart.

    Every such pair is connected directly or through a third fingerprint, regardless of
    ``max_bucket_size``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys find fingerprints that are 0 to {MAX_DISTANCE} bits apart."
        )
    bucketed = map_in_arrow(
        fingerprints.select("fingerprint"),
        _explode_bucket_keys,
        "bucket long, fingerprint long",
        GolayCode(),
    )
    bucket_sizes = summarize(bucketed, ["bucket"], members="count(*)").filter(
        "members > 1"
    )
    with releasing_shuffles(fingerprints.sparkSession):
        collisions = stage(
            attach(bucketed, stage(bucket_sizes, "bucket-sizes"), ["bucket"]), "buckets"
        )

    small_buckets = collisions.filter(col("members") <= max_bucket_size).select(
        "bucket", "fingerprint"
    )
    pairs = (
        small_buckets.toDF("bucket", "a")
        .join(small_buckets.toDF("bucket", "b"), "bucket")
        .filter("a < b")
    )
    large_bucket_members = (
        collisions.filter(col("members") > max_bucket_size)
        .select("fingerprint")
        .distinct()
    )
    candidates = pairs.select("a", "b").union(
        _find_midpoint_candidates(large_bucket_members)
    )
    return candidates.filter(f"bit_count(a ^ b) <= {max_distance:d}")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the minimum id in the row's connected component, and is null only if every
    id in the component is null. Rows with null ids still connect other rows. Null and empty texts
    have fingerprint 0 and are matched like any other. Duplicate rows are preserved, other columns
    are ignored, and empty input produces an empty result.
    """
    return _with_group_representatives(docs, shingle_words, max_distance).selectExpr(
        "document.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def deduplicate_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the minimum id, per :func:`find_near_duplicate_groups` group."""
    grouped_docs = _with_group_representatives(docs, shingle_words, max_distance)
    representatives = summarize(
        grouped_docs.filter("document = leader"), ["document"], copies="count(*)"
    )
    representatives = stage(representatives, "leaders")
    packed_df = docs.select(pack_row(), document_key().alias("document"))
    deduplicated = attach(
        packed_df, representatives.hint("shuffle_hash"), ["document"], "left_semi"
    )
    # Only duplicate rows match a representative twice, so skip reshuffling the text if there are none.
    if not representatives.filter("copies > 1").isEmpty():
        deduplicated = deduplicated.dropDuplicates(["document"])
    return deduplicated.select("row.*")


def compute_bucket_keys(fingerprints: np.ndarray, code: GolayCode) -> np.ndarray:
    """Return a row of 33 bucket keys per fingerprint, possibly with duplicates."""
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    codeword_indices = [code.nearby_indices(segment) for segment in segments]
    keys = []
    for exact_idx, segment in enumerate(segments):
        prefix = (exact_idx << WORD_BITS | segment[:, None]) << 2 * INDEX_BITS
        first = codeword_indices[exact_idx - 2] << INDEX_BITS
        second = codeword_indices[exact_idx - 1]
        keys += [prefix | first | second[:, :1], prefix | first[:, :1] | second[:, 1:]]
    return np.hstack(keys)


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and group's minimum key (``leader``)."""
    keyed_docs = docs.select(document_key().alias("document"), "text")
    fingerprints = stage(
        with_fingerprints(keyed_docs, shingle_words).drop("text"), "fingerprints"
    )
    unique_fingerprints = stage(
        summarize(fingerprints, ["fingerprint"], earliest="min(document)"), "distinct"
    )
    edges = stage(find_near_duplicate_edges(unique_fingerprints, max_distance), "links")
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    # A component's id is one of its fingerprints, so an isolated fingerprint can be its own id.
    groups = attach(
        unique_fingerprints, components, ["fingerprint"], "left"
    ).selectExpr(
        "fingerprint", "earliest", "coalesce(component, fingerprint) AS component"
    )
    groups = stage(groups, "groups")
    representatives = summarize(groups, ["component"], leader="min(earliest)")
    return attach(
        fingerprints, attach(groups, representatives, ["component"]), ["fingerprint"]
    )


def _find_midpoint_candidates(fingerprints: DataFrame) -> DataFrame:
    """Generate a bounded number of candidate pairs for each member of an oversized bucket.

    Two fingerprints within Hamming distance 2 are both within one bit of some midpoint. Each
    midpoint has at most 65 such fingerprints, and each is paired only with the one nearest to it.
    """
    flip_masks = (
        "array_prepend(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), 0L)"
    )
    exploded = fingerprints.selectExpr(
        "fingerprint AS b", f"explode({flip_masks}) AS flip"
    )
    midpoint_window = Window.partitionBy(expr("b ^ flip")).orderBy(
        col("flip") != 0, "b"
    )
    return exploded.select(F.first("b").over(midpoint_window).alias("a"), "b").filter(
        "a != b"
    )


def _explode_bucket_keys(
    batches: Iterator[pa.RecordBatch], code: GolayCode
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys = np.sort(compute_bucket_keys(fingerprints, code))
        distinct_mask = np.diff(keys, prepend=-1) != 0
        repeated_fingerprints = fingerprints.repeat(distinct_mask.sum(axis=1))
        yield pa.record_batch(
            [keys[distinct_mask], repeated_fingerprints], ["bucket", "fingerprint"]
        )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

"""Queries that run each corpus operator on a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, format_string, lit, size

from examsieve.llm import (
    licenses,
    line_dedup,
    mixing,
    page_archives,
    quality,
    simhash,
    warc,
)
from examsieve.llm.bpe import Tokenizer
from examsieve.llm.language import LanguageModel
from examsieve.llm.neighbours import NeighbourIndex, select_valid_vectors
from examsieve.llm.token_counts import LengthHistogram
from examsieve.sources import files
from examsieve.sources.scratch import new_scratch_path

# Hold out one in five documents from training to measure accuracy.
HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, true)"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a data directory without enforcing a schema."""
    return spark.read.parquet(files.child(folder, f"{name}.parquet"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, normalise the archives, and describe the records read via the index.

    The archives and their indexes are kept in ``output_dir``, which defaults to a new shared
    scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "archives")
    staging_dir = files.ManagedFolder(
        spark, new_scratch_path(spark, "whole-file-archives")
    )
    try:
        page_archives.write_pages(
            read_table(spark, data_dir, "pages"), staging_dir.path
        )
        warc.normalise_archives(spark, staging_dir.path, output_dir)
    finally:
        staging_dir.remove()
    return page_archives.describe_pages(
        warc.read_records(warc.read_index(spark, output_dir))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the count and positions of key phrase matches."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    phrase_matches = F.filter(
        "matches", lambda match: match["template"] == licenses.KEY_PHRASE
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["first_word"]).alias("first_word"),
        array_max(phrase_matches["first_word"]).alias("last_word"),
        licenses.concat_labels(phrase_matches).alias("base_labels"),
        licenses.concat_labels(col("matches")).alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate lines and pass/fail flags.

    The line classifier is trained on the ``labels`` table if it exists.
    """
    docs = read_table(spark, data_dir, "documents")
    model = quality.PRIOR_MODEL
    if files.exists(spark, files.child(data_dir, "labels.parquet")):
        model = quality.fit_line_model(docs, read_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.evaluate_quality(docs, model).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "content_share",
        "boilerplate_lines",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    return line_dedup.remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def token_length_histogram(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Count documents by token length, with the quantile and truncated total at each length."""
    docs = read_table(spark, data_dir, "documents")
    return LengthHistogram(docs, Tokenizer(spark, ranks_file)).table()


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding ``held_out`` documents from training."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "text", "lang"
    )
    return (
        LanguageModel(docs.filter("NOT held_out")).identify(docs).drop("text", "lang")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    tokenized = Tokenizer(spark, ranks_file).round_trip(
        read_table(spark, data_dir, "documents")
    )
    return tokenized.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words sampled per document for a corpus-sized mix with cyclic weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs))


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each id divisible by ``query_every``."""
    index = NeighbourIndex(
        select_valid_vectors(read_table(spark, data_dir, "embeddings"))
    )
    queries = index.rows.filter(col("vec_id") % query_every == 0).select(
        "vec_id", "vector"
    )
    visits, recall = index.calibrate(queries, k)
    return index.search(queries, k, visits).withColumns(
        {"leaf_visits": lit(visits), "calibrated_recall": lit(recall)}
    )

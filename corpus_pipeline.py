"""Pipeline that turns raw documents into a deduplicated, mixed and tokenised training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from examsieve.llm import line_dedup, mixing, simhash
from examsieve.llm.bpe import Tokenizer
from examsieve.llm.execution import releasing_shuffles
from examsieve.llm.language import LanguageModel
from examsieve.llm.queries import HELD_OUT, read_table
from examsieve.sources.scratch import RollingStage, temporary_stages


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only documents confidently classified as one of the corpus's labelled languages."""
    return LanguageModel(docs.filter(f"NOT {HELD_OUT}")).keep_identified(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line sequences that occur earlier in the corpus, and drop documents left empty."""
    return line_dedup.deduplicate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each connected component of SimHash matches."""
    return simhash.deduplicate_by_simhash(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources so their word counts follow the weights 1, 2, 3, 1, etc."""
    return mixing.mix_documents(docs, mixing.assign_cyclic_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` and flag whether the round trip is lossless."""
    return (
        Tokenizer(spark)
        .round_trip(docs)
        .select(
            "doc_id",
            "lang",
            "source",
            size("ids").cast("long").alias("n_tokens"),
            "ids",
            expr("decoded = binary(coalesce(text, '')) AS lossless"),
        )
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to Parquet.

    Once a stage's output is written, its temporary tables and the previous output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingStage("corpus")
    for _, stage_fn in STAGES:
        with temporary_stages():
            result = stage_fn(spark, docs, sf_dir)
            with releasing_shuffles(spark):
                docs = checkpoint.replace(result)
    return docs

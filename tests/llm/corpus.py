"""Synthetic documents and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ta ma ri no su ke".split(),
    "bb": "sch ung ver ei ch ber zü".split(),
    "cc": "да ко ли мир но ста".split(),
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row document fingerprint spans remainder lines size lot weight target taken start score ids "
    "n_tokens n_words matches kept lang_pred decoded digest payload original leaf vector a.b"
).split()


def generate_prose(
    n_words: int, seed: int = 0, lang: str = "aa", line_words: int = 12
) -> str:
    """Generate deterministic synthetic text with one sentence per line."""
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    lines = (" ".join(words[i : i + line_words]) for i in range(0, n_words, line_words))
    return "\n".join(f"{line.capitalize()}." for line in lines)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n\n",
    "one",
    "Two Words",
    "1234 ... 5678",
    "a\x00b\x1cc\x85d\xa0e f　g",
    "İSTANBUL ẞ ΟΔΟΣ 𝔘𝔫𝔦 👩‍👩‍👧 量子",
    "it's <|endoftext|> they'll\r\nWe'RE",
    "x" * 50_000,
    generate_prose(60_000, seed=99),
]


def make_document_table(texts: Iterable[str | None], **columns: list) -> pa.Table:
    """Build a documents table with IDs starting at 0. ``columns`` overrides the default values."""
    texts = list(texts)
    defaults = {
        "doc_id": list(range(len(texts))),
        "text": texts,
        "lang": ["aa"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(defaults | columns, DOCUMENTS_SCHEMA)


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Build a documents DataFrame using :func:`make_document_table`."""
    return spark.createDataFrame(make_document_table(texts, **columns))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def write_data_folder(data_dir: Path, **tables: pa.Table) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    """Collect one column into a dict keyed by ``doc_id``."""
    table = df.select("doc_id", column).toArrow()
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))

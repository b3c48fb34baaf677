"""Column expressions for document text, document keys, and packing rows into structs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def to_utf8_bytes(column: str = "text") -> Column:
    """Encode the column as UTF-8 bytes, treating null as an empty string."""
    return text_or_empty(column).cast("binary")


def document_key() -> Column:
    """Build a composite key that identifies documents even when ids are duplicated or null.

    The key sorts by id, nulls last. Rows with the same ``doc_id`` and text share a key.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_with_text(packed_df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack the ``row`` struct, replacing ``text`` and updating any ``n_chars`` if the text changed."""
    row = col("row").withField("text", new_text)
    row_schema = packed_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length(new_text).try_cast(row_schema["n_chars"].dataType)
        is_unchanged = new_text.eqNullSafe(col("row.text"))
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    return packed_df.select(row.alias("row")).select("row.*")

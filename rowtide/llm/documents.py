"""Join keys for documents, and a row wrapper that preserves their columns through joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64


def document_key() -> Column:
    """Return the join key column `key`, a struct of `doc_id` and `text_hash`.

    Unlike `doc_id` alone, it is null-safe in joins and distinguishes different texts with the same id.
    """
    # Make both fields nullable to match keys read from Parquet. Mismatched join key types would cause an extra shuffle.
    return (
        struct("doc_id", xxhash64("text"))
        .cast("struct<doc_id: long, text_hash: long>")
        .alias("key")
    )


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return (key, row), nesting all columns in `row` to avoid name collisions. `select("row.*")` restores them."""
    return documents.select(document_key(), struct("*").alias("row"))

"""Column expressions for documents, and helpers for filtering a corpus by document key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_bytes() -> Column:
    """Return the text as binary, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("bytes")


def document_key() -> Column:
    """Build a composite key from the document's id and a hash of its text.

    The key is never null and distinguishes different texts with the same id, so it is a safe join key.
    """
    # Match the stored key type exactly, since a cast at join time would trigger an extra shuffle.
    return (
        struct(doc_id(), xxhash64(col("text").cast("string")))
        .cast(KEY_TYPE)
        .alias("key")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``n_folds`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def keep_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each document whose ``key`` is in ``keys``."""
    dedup_window = Window.partitionBy("key").orderBy(
        col("row").dropFields("text").cast("string")
    )
    deduplicated = (
        _with_document_key(docs)
        .withColumn("repeat", row_number().over(dedup_window))
        .where(col("repeat") == 1)
    )
    # Use an inner join: Spark would push a semi join below the window and shuffle the texts twice.
    return deduplicated.join(keys.select("key").distinct(), "key").select("row.*")


def drop_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop all rows of each document whose ``key`` is in ``keys``."""
    return (
        _with_document_key(docs).join(keys.select("key"), "key", "anti").select("row.*")
    )


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), struct("*").alias("row"))

"""File structure checks: malformed rows, duplicate rows and shared headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from lakesift.functions.text import fold, strip
from lakesift.operators.filters import filter_without_pushdown
from lakesift.operators.lake.cells import Lake
from lakesift.operators.lookup import Lookup


def summarize_file_structure(lake: Lake) -> DataFrame:
    """Count each file's columns, lines by category, and blank or duplicate column names.

    A file ``is_valid`` if it has a header and no short rows, as required by strict profiling.
    """
    is_data = ~col("is_header")
    field_count_diff = size("fields") - size("header")
    counts = (
        lake.records()
        .groupBy(lake.key)
        .agg(
            count("*").alias("n_records"),
            count_if(is_data).alias("n_rows"),
            (count_if("is_header") - 1).alias("n_repeated_headers"),
            count_if(field_count_diff < 0).alias("n_short_rows"),
            count_if(field_count_diff > 0).alias("n_long_rows"),
        )
    )
    header = coalesce("header", array())
    valid_names = array_remove(
        array_distinct(transform(header, lambda name: strip(name))), ""
    )
    files = lake.files.rows.join(counts, lake.key, "left").fillna(0, counts.columns[1:])
    return files.select(
        lake.key,
        size(header).alias("n_columns"),
        "n_rows",
        (col("n_lines") - col("n_records")).alias("n_blank_lines"),
        "n_repeated_headers",
        "n_short_rows",
        "n_long_rows",
        (size(header) - size(valid_names)).alias("n_bad_names"),
        (col("header").isNotNull() & (col("n_short_rows") == 0)).alias("is_valid"),
    )


def find_malformed_rows(lake: Lake) -> DataFrame:
    """Return ``(key, line_no, text, reason)`` for rows with fewer or more fields than their header."""
    field_count_diff = size("fields") - size("header")
    reason = when(field_count_diff < 0, "short_row").otherwise("long_row")
    malformed_rows = filter_without_pushdown(lake.records(), field_count_diff != 0)
    return malformed_rows.select(
        lake.key, "line_no", col("line_text").alias("text"), reason.alias("reason")
    )


def find_duplicate_rows(lake: Lake) -> DataFrame:
    """Return the first line, last line and size of each group of duplicate rows within a file.

    Rows are compared by a 128-bit fingerprint, so shuffle size is independent of row width.
    """
    hash_columns = {f"half_{seed}": xxhash64(lit(seed), "cells") for seed in (1, 2)}
    groups = (
        lake.rows()
        .withColumns(hash_columns)
        .groupBy(lake.key, *hash_columns)
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            count("*").alias("n_copies"),
        )
    )
    return groups.where(col("n_copies") > 1).drop(*hash_columns)


def group_files_by_header(lake: Lake) -> DataFrame:
    """Group files that have the same set of column names, ignoring order, padding and case."""
    normalized_names = sort_array(
        array_distinct(transform("header", lambda name: fold(name)))
    )
    signatures = lake.files.rows.where(col("header").isNotNull()).select(
        lake.key, normalized_names.alias("signature")
    )
    row_counts = lake.rows().groupBy(lake.key).agg(count("*").alias("n_rows"))
    groups = (
        signatures.join(row_counts, lake.key, "left")
        .fillna(0, ["n_rows"])
        .groupBy("signature")
        .agg(
            F.min(lake.key).alias("group_id"),
            count("*").alias("n_files"),
            F.sum("n_rows").alias("n_group_rows"),
        )
    )
    return Lookup(groups).onto(signatures, "signature").drop("signature")

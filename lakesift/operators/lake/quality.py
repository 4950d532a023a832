"""Data quality checks: missing values, mixed types, mixed date formats, whitespace padding and outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    max_by,
    nanvl,
    try_divide,
    when,
)

from lakesift.functions.cells import NUMBER_TYPES, TEXT, is_empty
from lakesift.functions.dates import detect_date_format
from lakesift.functions.numbers import sum_if
from lakesift.functions.text import fold, strip_column
from lakesift.operators.filters import filter_without_pushdown
from lakesift.operators.lake.cells import Lake, filter_by_cell_type, infer_cell_types
from lakesift.operators.lake.statistics import compute_numeric_moments, count_cell_types
from lakesift.operators.lookup import Lookup


def summarize_column_composition(lake: Lake) -> DataFrame:
    """Return ``empty_share``, ``n_types`` and ``main_type`` for each column that has cells.

    Cells that match an empty marker after stripping are excluded from the type counts, so missing values never
    make a column mixed. The main type covers more than half of the remaining cells, and is null if none does.
    """
    n_filled = col("n_filled")
    return (
        count_cell_types(lake)
        .groupBy(*lake.column_key)
        .agg(
            (F.sum("n_empty") / F.sum("n")).alias("empty_share"),
            count_if(n_filled > 0).cast("int").alias("n_types"),
            when(
                F.max(n_filled) * 2 > F.sum(n_filled), max_by("cell_type", n_filled)
            ).alias("main_type"),
        )
    )


def flag_quality_issues(lake: Lake, max_empty_share: float = 0.5) -> DataFrame:
    """Return the columns that are ``mostly_missing`` or have ``mixed_types``."""
    flagged = (
        lake.columns()
        .join(summarize_column_composition(lake).drop("main_type"), lake.column_key)
        .withColumns(
            {
                "mostly_missing": col("empty_share") > max_empty_share,
                "mixed_types": col("n_types") > 1,
            }
        )
    )
    return flagged.where(col("mostly_missing") | col("mixed_types"))


def off_type_cells(lake: Lake) -> DataFrame:
    """Return the cells whose type differs from their column's main type.

    Only mixed-type columns need a second type inference pass.
    """
    mixed_columns = summarize_column_composition(lake).where(
        col("main_type").isNotNull() & (col("n_types") > 1)
    )
    cells = lake.cells().drop("column_name")
    typed_cells = infer_cell_types(
        Lookup(mixed_columns.select(*lake.column_key, "main_type")).onto(
            cells, lake.column_key
        )
    )
    mismatches = filter_without_pushdown(
        typed_cells, ~is_empty(col("stripped")) & (col("cell_type") != col("main_type"))
    )
    return mismatches.select(*cells.columns, "cell_type", "main_type")


def missing_value_markers(lake: Lake, min_files: int = 3) -> DataFrame:
    """Find placeholders for missing numbers or dates that occur in at least ``min_files`` files.

    A marker is a stripped, lowercased string without digits in a column whose main type is not text.
    Profiles count these placeholders as regular values.
    """
    mismatches = off_type_cells(lake).withColumn("marker", fold("cell_value"))
    markers = filter_without_pushdown(
        mismatches, (col("cell_type") == TEXT) & ~col("marker").rlike(r"\p{Nd}")
    )
    per_file = markers.groupBy("marker", lake.key).agg(
        count_distinct("column_index").alias("n_columns"), count("*").alias("n_cells")
    )
    marker_counts = per_file.groupBy("marker").agg(
        count("*").alias("n_files"),
        F.sum("n_columns").alias("n_columns"),
        F.sum("n_cells").alias("n_cells"),
    )
    return marker_counts.where(col("n_files") >= min_files)


def count_date_formats(lake: Lake) -> DataFrame:
    """Count each column's cells by date/time format, with an example, and flag columns with mixed formats."""
    cells = lake.cells().withColumn("stripped", strip_column("cell_value"))
    with_format = cells.withColumn("format_name", detect_date_format(col("stripped")))
    format_counts = (
        filter_without_pushdown(with_format, col("format_name").isNotNull())
        .groupBy(*lake.column_key, "format_name")
        .agg(count("*").alias("n"), F.min("stripped").alias("example"))
    )
    return format_counts.withColumn(
        "is_mixed", count("*").over(Window.partitionBy(*lake.column_key)) > 1
    )


def audit_padding(lake: Lake) -> DataFrame:
    """Count each column's whitespace-padded cells and its distinct raw, stripped and lowercased values."""
    values = lake.value_counts().withColumn("stripped", strip_column("cell_value"))
    values = values.withColumn("folded", lower("stripped"))
    is_padded = col("stripped") != col("cell_value")
    # Co-locate all variants of a value so that one shuffle serves both normalized distinct counts.
    stripped_counts = (
        values.repartition(*lake.column_key, "folded")
        .groupBy(*lake.column_key, "folded", "stripped")
        .agg(
            sum_if(is_padded).alias("n_padded"),
            sum_if(is_padded & (col("stripped") == "")).alias("n_only_space"),
            count("*").alias("n_distinct_raw"),
        )
    )

    def roll_up(df: DataFrame, keys: list[str], count_alias: str) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in df.columns if name.startswith("n_")]
        return df.groupBy(*keys).agg(*sums, count("*").alias(count_alias))

    folded_counts = roll_up(
        stripped_counts, [*lake.column_key, "folded"], "n_distinct_stripped"
    )
    return roll_up(folded_counts, lake.column_key, "n_distinct_folded")


def numeric_outliers(lake: Lake, max_z_score: float = 3.0) -> DataFrame:
    """Return the numeric cells more than ``max_z_score`` standard deviations from their column's mean."""

    def z_score(column_name: str) -> Column:
        return try_divide(
            col(column_name) - col("origin") - col("offset"), col("stddev")
        )

    def is_outlier(column_name: str) -> Column:
        # Round so that floating-point error does not flag a value exactly at the threshold.
        abs_z_score = nanvl(F.abs(z_score(column_name)), lit(0.0))
        return (abs_z_score > max_z_score) & (F.round(abs_z_score, 6) > max_z_score)

    outlier_columns = compute_numeric_moments(lake, lake.column_key).where(
        is_outlier("min_value") | is_outlier("max_value")
    )
    stats_lookup = Lookup(
        outlier_columns.select(*lake.column_key, "origin", "offset", "stddev")
    )
    numeric_cells = filter_by_cell_type(
        stats_lookup.onto(lake.cells().drop("column_name"), lake.column_key),
        *NUMBER_TYPES
    )
    return filter_without_pushdown(numeric_cells, is_outlier("number")).select(
        lake.key,
        "line_no",
        "column_index",
        col("number").alias("number_value"),
        z_score("number").alias("z_score"),
    )

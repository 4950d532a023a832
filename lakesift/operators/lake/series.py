"""Build monthly time series from lake files that have date columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    count,
    get,
    lit,
    posexplode_outer,
    size,
    struct,
    substring,
    when,
)

from lakesift.functions.dates import parse_leading_date, month_index
from lakesift.functions.text import matches_prefix, strip_column
from lakesift.operators.filters import filter_without_pushdown
from lakesift.operators.lake.cells import Lake, infer_cell_types
from lakesift.operators.lookup import Lookup

# Sentinel ``measure_index`` for a file's row count series.
ROW_COUNT_INDEX = -1


def build_monthly_series(lake: Lake, months: range, min_months: int) -> DataFrame:
    """Compute monthly row counts and numeric column means for each date column of each file.

    ``series`` identifies the file, ``date_column`` and ``measure``. The ``months`` column holds at least
    ``min_months`` offsets into the given range of month indexes, and ``levels`` holds the matching values.
    """
    rows = Lookup(_find_date_columns(lake, min_months)).onto(
        lake.rows().select(lake.key, "cells"), lake.key
    )
    with_month = (
        rows.withColumn("date", get("cells", col("date_index")))
        .withColumn("date", strip_column("date"))
        .withColumn("month", _parse_month(col("date")) - months.start)
    )
    cells = filter_without_pushdown(
        with_month, col("month").between(0, len(months) - 1)
    ).select(
        lake.key,
        "date_index",
        "month",
        posexplode_outer("cells").alias("column_index", "cell_value"),
    )

    is_date = col("column_index") == col("date_index")
    measure_cells = filter_without_pushdown(
        infer_cell_types(cells), is_date | col("number").isNotNull()
    )
    monthly_value = when(is_date, count("*")).otherwise(avg("number"))
    points = measure_cells.groupBy(*lake.column_key, "date_index", "month").agg(
        monthly_value.alias("level")
    )
    point = struct(col("month").alias("months"), col("level").alias("levels"))
    series = points.groupBy(*lake.column_key, "date_index").agg(
        collect_list(point).alias("points")
    )

    mean_label = concat(lit("mean of "), get("header", col("column_index")))
    series_metadata = struct(
        lake.key,
        get("header", col("date_index")).alias("date_column"),
        when(is_date, ROW_COUNT_INDEX)
        .otherwise(col("column_index"))
        .alias("measure_index"),
        when(is_date, "rows").otherwise(mean_label).alias("measure"),
    )
    eligible_series = series.where(size("points") >= min_months).join(
        lake.files.rows, lake.key
    )
    return eligible_series.select(
        series_metadata.alias("series"), "points.months", "points.levels"
    )


def _parse_month(stripped: Column) -> Column:
    iso_date = when(
        matches_prefix(stripped, r"\d{4}-\d\d-\d\d"),
        substring(stripped, 1, 10).try_cast("date"),
    )
    date = when(substring(stripped, 3, 1) == "/", parse_leading_date(stripped))
    return month_index(date.when(substring(stripped, 5, 1) == "-", iso_date))


def _find_date_columns(lake: Lake, min_dates: int) -> DataFrame:
    """Return ``(key, date_index)`` for every column with at least ``min_dates`` valid dates."""
    cells = lake.cells().withColumn("stripped", strip_column("cell_value"))
    date_counts = cells.groupBy(*lake.column_key).agg(
        count(_parse_month(col("stripped"))).alias("n")
    )
    return date_counts.where(col("n") >= min_dates).select(
        lake.key, col("column_index").alias("date_index")
    )

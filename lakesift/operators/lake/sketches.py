"""Approximate statistics from mergeable, bounded-size sketches, which avoid shuffling every distinct value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    xxhash64,
)

from lakesift.functions.cells import NUMBER_TYPES
from lakesift.functions.text import null_to_empty
from lakesift.operators.lake.cells import Lake, filter_by_cell_type

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PERCENTS = (1, 25, 50, 75, 99)
# Enough counters to keep the error in a value's count below 0.35% of the row count.
SKETCH_COUNTERS = 1000


def _distinct_sketch(value: Column | str) -> Column:
    """Build an HLL sketch, hashing values first because the sketch would otherwise ignore empty strings."""
    return hll_sketch_agg(xxhash64(value), HLL_BITS)


def estimate_distinct_counts(lake: Lake) -> DataFrame:
    """Return each column's exact ``n_rows`` and a ``distinct_estimate`` of its raw values."""
    n_rows = count("*")
    estimate = least(hll_sketch_estimate(_distinct_sketch("cell_value")), n_rows)
    measures = (
        lake.cells()
        .groupBy(*lake.column_key)
        .agg(n_rows.alias("n_rows"), estimate.alias("distinct_estimate"))
    )
    return lake.for_every_column(measures, zero=["n_rows", "distinct_estimate"]).drop(
        "column_name"
    )


def estimate_numeric_quantiles(
    lake: Lake, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Return approximate quantiles of each column's numeric cells. Each quantile is an observed value."""
    quantiles = percentile_approx(
        "number", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    numeric_cells = filter_by_cell_type(lake.cells(), *NUMBER_TYPES)
    per_column = numeric_cells.groupBy(*lake.column_key).agg(
        count("*").alias("n"), quantiles.alias("quantile_value")
    )
    quantile_pairs = arrays_zip(lit(list(percentiles)).alias("pct"), "quantile_value")
    exploded = per_column.select(*lake.column_key, "n", inline(quantile_pairs))
    return exploded.select(*lake.column_key, "pct", "n", "quantile_value")


def find_heavy_hitters(
    lake: Lake, min_share: float = 0.05, tolerance: float = 0.005
) -> DataFrame:
    """Return all values that make up at least ``min_share`` of a column, and none below ``min_share - 2 * tolerance``.

    The sketch stores the frequent values themselves, about ``5 / tolerance`` per column in each task.
    """
    share_threshold = min_share - tolerance
    max_items = int(1 / (share_threshold - tolerance)) + 1
    n_counters = max(SKETCH_COUNTERS, int(5 / tolerance))
    top_values = call_function(
        "approx_top_k", col("cell_value"), lit(max_items), lit(n_counters)
    )
    per_column = (
        lake.cells()
        .groupBy(*lake.column_key)
        .agg(count("*").alias("n_rows"), top_values.alias("leading"))
    )
    return (
        per_column.select(
            *lake.column_key,
            "n_rows",
            inline("leading").alias("cell_value", "count_estimate")
        )
        .where(col("count_estimate") >= col("n_rows") * share_threshold)
        .select(*lake.column_key, "cell_value", "n_rows", "count_estimate")
    )


def build_yearly_sketches(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, report_year, n_rows, sketch)``, with one distinct-count sketch per column and year."""
    sketches = [_distinct_sketch(null_to_empty(name)).alias(name) for name in columns]
    per_year = table.groupBy("report_year").agg(count("*").alias("n_rows"), *sketches)
    return per_year.unpivot(
        ["report_year", "n_rows"], list(columns), "column_name", "sketch"
    )


def estimate_cumulative_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct counts using only the output of ``build_yearly_sketches``."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("column_name").orderBy("report_year")
    )
    return sketches.select(
        "column_name",
        "report_year",
        "n_rows",
        hll_sketch_estimate("sketch").alias("year_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_estimate"),
    )

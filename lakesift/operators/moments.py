"""Mergeable, numerically stable weighted mean and population standard deviation.

The moments of ``n`` numbers are their ``min_value`` and ``max_value``, their mean split into a large
``origin`` and a small ``offset``, and ``m2``, the sum of squared deviations from the mean. Values are
shifted by a nearby origin before squaring, which avoids the catastrophic cancellation that a naive
sum of squares suffers on tightly clustered ten-digit numbers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    least,
    lit,
    rint,
    signum,
    sqrt,
    var_pop,
    when,
)

MOMENTS_SCHEMA = "n bigint, min_value double, max_value double, origin double, offset double, m2 double"

# Origins lie on a grid that covers all ten-digit numbers; out-of-range values use the nearest endpoint.
_GRID_STEP = float(2**20)
_GRID_RANGE = float(2**14)


def compute_partial_moments(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``number``, weighted by ``n``, into a few rows of partial moments per group, plus ``extra_aggs``.

    Values are bucketed by weight and nearest origin, so unweighted aggregates suffice and Spark can use
    map-side hash aggregation. Integers have small integer offsets, whose sums are exact in any
    order; other values use Spark's online variance algorithm.
    """
    grid_index = rint(col("number") / _GRID_STEP)
    origin = (
        signum(grid_index) * least(F.abs(grid_index), lit(_GRID_RANGE)) * _GRID_STEP
    )
    offset = col("number") - col("origin")

    count = F.count("*")
    total = F.sum(offset)
    sum_squares = F.sum(offset * offset)
    rounded_mean = rint(total / count)
    remainder = total - count * rounded_mean
    exact_m2 = (
        sum_squares - rounded_mean * (total + remainder) - remainder * remainder / count
    )
    sums_are_exact = bool_and(offset == rint(offset)) & (sum_squares < float(2**52))
    m2 = when(sums_are_exact, exact_m2).otherwise(var_pop(offset) * count)

    buckets = df.withColumns({"origin": origin, "weight": col("n")}).groupBy(
        *keys, "origin", "weight"
    )
    return buckets.agg(
        F.sum("n").alias("n"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        (total / count).alias("offset"),
        (m2 * col("weight")).alias("m2"),
        *extra_aggs,
    ).drop("weight")


def merge_moments(
    partials: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial moments into one row per group, plus ``extra_aggs``."""
    n = col("n")
    origin = col("origin")
    offset = col("offset")
    window = Window.partitionBy(*keys)
    with_centre = partials.withColumn(
        "centre", F.sum(n * (origin + offset)).over(window) / F.sum(n).over(window)
    )
    recentred = with_centre.withColumn("offset", origin - col("centre") + offset)
    total_offset = F.sum(n * offset)
    return recentred.groupBy(*keys).agg(
        F.sum(n).alias("n"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.max("centre").alias("origin"),
        (total_offset / F.sum(n)).alias("offset"),
        F.abs(
            F.sum(col("m2") + n * offset * offset)
            - total_offset * total_offset / F.sum(n)
        ).alias("m2"),
        *extra_aggs,
    )


def with_mean_and_stddev(moments: DataFrame) -> DataFrame:
    """Add ``mean`` and ``stddev``; the latter is exactly 0 when all numbers are equal."""
    all_equal = col("min_value") == col("max_value")
    return moments.withColumns(
        {
            "mean": when(all_equal, col("min_value")).otherwise(
                col("origin") + col("offset")
            ),
            "stddev": when(all_equal, 0.0).otherwise(sqrt(col("m2") / col("n"))),
        }
    )

"""Select the top-k rows per group, in long or wide format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered in ``rank_no``.

    Filtering directly on the row number lets Spark limit each group on the map side (for ``k`` up
    to ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group is never shuffled to one task in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(col("rank_no") <= k)


def pivot_ranks(
    ranked: DataFrame, keys: Sequence[str], value_cols: Mapping[str, str], k: int
) -> DataFrame:
    """Pivot to one row per group; ``value_cols={"type": "name"}`` produces ``type_1`` to ``type_k`` from ``name``."""
    pivot_aggs = [
        F.max(when(col("rank_no") == rank, col(source_col))).alias(f"{prefix}_{rank}")
        for rank in range(1, k + 1)
        for prefix, source_col in value_cols.items()
    ]
    return ranked.groupBy(*keys).agg(*pivot_aggs)

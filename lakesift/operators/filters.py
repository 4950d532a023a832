"""Filtering without predicate pushdown, for columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed or classified columns without computing them twice.

    Spark pushes an ordinary filter below the projection and re-evaluates the projection's regular
    expressions for every column reference. Exploding an array of zero or one elements is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )

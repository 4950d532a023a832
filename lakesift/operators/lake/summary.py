"""Summarize cell types and their co-occurrence across all columns in the lake."""

from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    posexplode_outer,
    struct,
    when,
)

from lakesift.functions.cells import CELL_TYPES
from lakesift.functions.numbers import share_at_least
from lakesift.operators.lake.cells import Lake
from lakesift.operators.lake.statistics import count_cell_types

# Four types have only fifteen non-empty subsets, so each gets its own counter in a single aggregation.
_TYPE_SETS = [
    types
    for size in range(1, len(CELL_TYPES) + 1)
    for types in combinations(CELL_TYPES, size)
]


def _type_bitmask(types: tuple[str, ...]) -> int:
    return sum(1 << CELL_TYPES.index(name) for name in types)


def _type_bitmask_expr(types_column: str) -> Column:
    return sum(
        when(array_contains(types_column, name), _type_bitmask((name,))).otherwise(0)
        for name in CELL_TYPES
    )


def _contains_types(types: tuple[str, ...]) -> Column:
    return col("type_bits").bitwiseAND(_type_bitmask(types)) == _type_bitmask(types)


def summarize_profiles(profiles: DataFrame) -> DataFrame:
    """Aggregate stored profiles into ``(section, label, n)`` counts.

    The ``total`` section counts files and columns, ``type`` counts the columns that contain each type, and
    ``combination`` counts the columns with each exact set of two or more types.
    """
    columns = profiles.select(posexplode_outer("columns").alias("position", "column"))
    columns = columns.select(
        "position", _type_bitmask_expr("column.data_type.type").alias("type_bits")
    )
    counters = [
        ("total", "files", coalesce("position", lit(0)) == 0),
        ("total", "columns", col("position").isNotNull()),
        *[("type", name, _contains_types((name,))) for name in CELL_TYPES],
        *[
            ("combination", "+".join(types), col("type_bits") == _type_bitmask(types))
            for types in _TYPE_SETS
            if len(types) > 1
        ],
    ]
    report_rows = [
        struct(
            lit(section).alias("section"),
            lit(label).alias("label"),
            count_if(condition).alias("n"),
        )
        for section, label, condition in counters
    ]
    report = columns.agg(array(*report_rows).alias("lines")).select(inline("lines"))
    return report.where((col("section") != "combination") | (col("n") > 0))


def find_frequent_type_itemsets(
    lake: Lake, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return the cell type sets found in at least ``min_support`` of all columns, with or without other types."""
    column_types = (
        count_cell_types(lake)
        .groupBy(*lake.column_key)
        .agg(collect_list("cell_type").alias("types"))
    )
    baskets = lake.for_every_column(column_types).select(
        _type_bitmask_expr("types").alias("type_bits")
    )
    itemsets = [
        struct(
            lit("+".join(items)).alias("itemset"),
            lit(len(items)).alias("n_types"),
            count_if(_contains_types(items)).alias("n_columns"),
        )
        for items in _TYPE_SETS
    ]
    itemset_counts = baskets.agg(
        count("*").alias("n_baskets"), array(*itemsets).alias("itemsets")
    )
    n_columns = col("n_columns")
    n_baskets = col("n_baskets")
    return (
        itemset_counts.select("n_baskets", inline("itemsets"))
        .where((n_columns > 0) & share_at_least(n_columns, min_support, n_baskets))
        .select(
            "itemset", "n_types", "n_columns", (n_columns / n_baskets).alias("support")
        )
    )

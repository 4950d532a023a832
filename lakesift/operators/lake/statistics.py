"""Individual column statistics, each computed with its cheapest query plan.

``profile.py`` computes all of them together in a single pass over the data.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    struct,
    when,
)

from lakesift.functions.cells import (
    CELL_TYPES,
    DATETIME,
    NUMBER_TYPES,
    TEXT,
    is_empty,
    format_type_set,
)
from lakesift.functions.dates import datetime_order
from lakesift.functions.numbers import sum_if
from lakesift.functions.text import strip
from lakesift.operators.lake.cells import Lake, filter_by_cell_type, infer_cell_types
from lakesift.operators.moments import (
    merge_moments,
    compute_partial_moments,
    with_mean_and_stddev,
)
from lakesift.operators.ranking import top_k
from lakesift.workspace import compute_num_partitions

# Maximum number of frequent, shortest and longest values listed in a profile.
TOP_VALUES_LIMIT = 5


def is_key() -> Column:
    """Check from a column's counts whether all its values are unique; true for a column without cells."""
    return col("n_distinct") == col("n_non_empty") + col("n_empty")


def dated(value: Column) -> Column:
    """Pair a date/time cell with its sort key, so that ``min`` and ``max`` preserve the original string."""
    return struct(datetime_order(value).alias("order"), value.alias("value"))


def compute_completeness(lake: Lake) -> DataFrame:
    """Return ``n_non_empty``, ``n_empty``, ``n_distinct``, ``is_key`` and ``cell_types`` for every column.

    Counts use raw values, so they are sensitive to padding and case, and empty markers count as values.
    """
    is_empty_cell = is_empty(col("cell_value"))
    measures = (
        infer_cell_types(lake.value_counts())
        .groupBy(*lake.column_key)
        .agg(
            sum_if(~is_empty_cell).alias("n_non_empty"),
            sum_if(is_empty_cell).alias("n_empty"),
            count("*").alias("n_distinct"),
            collect_set("cell_type").alias("types"),
        )
    )
    columns = lake.for_every_column(
        measures, zero=["n_non_empty", "n_empty", "n_distinct"]
    )
    return columns.withColumns(
        {"is_key": is_key(), "cell_types": format_type_set(col("types"))}
    ).drop("types")


def frequent_values(lake: Lake, k: int = TOP_VALUES_LIMIT) -> DataFrame:
    """Return each column's ``k`` most frequent raw values, stripped after ranking. Ties sort by ascending value."""
    ranked = top_k(lake.value_counts(), lake.column_key, [desc("n"), "cell_value"], k)
    return ranked.select(
        *lake.column_key, "rank_no", strip("cell_value").alias("cell_value"), "n"
    )


def count_cell_types(lake: Lake, with_untyped: bool = True) -> DataFrame:
    """Count each column's cells by ``cell_type``; ``with_untyped`` includes ``No Data`` cells with a null type.

    ``n`` counts all cells, ``n_empty`` counts raw empty markers, and ``n_filled`` counts cells that
    do not match an empty marker after stripping.
    """
    cells = (
        infer_cell_types(lake.cells())
        if with_untyped
        else filter_by_cell_type(lake.cells(), *CELL_TYPES)
    )
    return cells.groupBy(*lake.column_key, "cell_type").agg(
        count("*").alias("n"),
        count_if(is_empty(col("cell_value"))).alias("n_empty"),
        count_if(~is_empty(col("stripped"))).alias("n_filled"),
    )


def compute_numeric_moments(lake: Lake, keys: Sequence[str]) -> DataFrame:
    """Compute the moments, ``mean`` and ``stddev`` of the integer and real cells, grouped by ``keys``."""
    numeric_cells = filter_by_cell_type(lake.cells(), *NUMBER_TYPES).withColumn(
        "n", lit(1)
    )
    return with_mean_and_stddev(
        merge_moments(compute_partial_moments(numeric_cells, keys), keys)
    )


def compute_numeric_stats(lake: Lake) -> DataFrame:
    """Compute summary statistics for each column, separately for integer and real cells."""
    keys = [*lake.column_key, "cell_type"]
    return compute_numeric_moments(lake, keys).select(
        *keys, "n", "min_value", "max_value", "mean", "stddev"
    )


def compute_datetime_range(lake: Lake) -> DataFrame:
    """Return each column's date/time cell count and its earliest and latest values in their original format."""
    dates = filter_by_cell_type(lake.cells(), DATETIME).withColumn(
        "dated", dated(col("stripped"))
    )
    return dates.groupBy(*lake.column_key).agg(
        count("*").alias("n"),
        F.min("dated")["value"].alias("min_value"),
        F.max("dated")["value"].alias("max_value"),
    )


def text_stats(lake: Lake, k: int = TOP_VALUES_LIMIT) -> DataFrame:
    """Return each column's ``k`` shortest and longest distinct texts, with its text cell count and mean length.

    Each batch is pruned map-side to its shortest and longest values, so no task has to hold all of its
    distinct values. The remaining candidates are repartitioned, with a partition count that scales with lake size.
    """
    column_key = lake.column_key
    length = col("text_length")

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _select_shortest_and_longest(
                pa.table(batch), column_key, k
            ).to_batches()

    cells = filter_by_cell_type(lake.cells(), TEXT).select(
        *column_key, col("stripped").alias("text_value")
    )
    candidates = cells.mapInArrow(
        prune_batches, f"{cells.schema.toNullable().toDDL()}, n long, total_length long"
    )
    texts = (
        candidates.repartition(
            compute_num_partitions(cells.sparkSession, lake.most_cells), *cells.columns
        )
        .groupBy(*cells.columns)
        .agg(F.sum("n").alias("n"), F.sum("total_length").alias("total_length"))
        .withColumn("text_length", F.length("text_value"))
    )
    totals = texts.groupBy(*column_key).agg(
        F.sum("n").alias("n_text"),
        (F.sum("total_length") / F.sum("n")).alias("mean_length"),
    )
    exploded = texts.withColumn("side", explode(lit(["shortest", "longest"])))
    # The sums never break a tie. Sorting by them prevents column pruning, so both branches share one scan.
    order = [
        when(col("side") == "shortest", length).otherwise(-length),
        "text_value",
        "n",
        "total_length",
    ]
    ranked = top_k(exploded, [*lake.column_key, "side"], order, k)
    return ranked.join(totals, lake.column_key).select(
        *lake.column_key,
        "side",
        "rank_no",
        "text_value",
        "text_length",
        "n_text",
        "mean_length",
    )


def _select_shortest_and_longest(
    cells: pa.Table, column_key: Sequence[str], k: int
) -> pa.Table:
    """Return each column's ``k`` shortest and longest text values.

    A column's first row holds ``n`` and ``total_length`` for all of its input cells; its other rows hold zero.
    """
    texts = cells.group_by(cells.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    texts = texts.append_column("length", pc.utf8_length(texts["text_value"]))
    texts = texts.sort_by(
        [(name, "ascending") for name in (*column_key, "length", "text_value")]
    )
    key_changes = [
        pc.not_equal(texts[name][1:], texts[name][:-1]).to_numpy()
        for name in column_key
    ]
    is_first = np.append(True, np.any(key_changes, axis=0))
    group_starts = np.flatnonzero(is_first)
    group_ids = is_first.cumsum() - 1
    counts = texts["count_all"].to_numpy()
    lengths = texts["length"].to_numpy()

    first_k = np.flatnonzero(np.arange(len(texts)) - group_starts[group_ids] < k)
    indexes = np.union1d(first_k, np.lexsort((-lengths, group_ids))[first_k])
    result = texts.select(cells.column_names).take(indexes)
    for name, values in (("n", counts), ("total_length", counts * lengths)):
        result = result.append_column(
            name,
            pa.array(
                np.add.reduceat(values, group_starts)[group_ids[indexes]]
                * is_first[indexes]
            ),
        )
    return result

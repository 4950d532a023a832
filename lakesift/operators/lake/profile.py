"""Compute the full profile of every column in a single pass over the data.

Cells are reduced to value counts, and that single shuffle feeds two branches: a hash aggregation for
counts and moments, and a top-k for the value lists. Both aggregate map-side, and both infer types per
distinct value rather than per cell.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_set,
    count,
    dense_rank,
    explode,
    get,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from lakesift.functions.cells import (
    DATETIME,
    INTEGER,
    NUMBER_TYPES,
    REAL,
    TEXT,
    is_empty,
)
from lakesift.functions.dates import datetime_order
from lakesift.functions.numbers import sum_if
from lakesift.functions.text import strip
from lakesift.operators.lake.cells import (
    Lake,
    count_values,
    filter_by_cell_type,
    unpivot_table,
    get_table_columns,
    infer_cell_types,
)
from lakesift.operators.lake.statistics import TOP_VALUES_LIMIT, dated, is_key
from lakesift.operators.moments import (
    MOMENTS_SCHEMA,
    merge_moments,
    compute_partial_moments,
    with_mean_and_stddev,
)

TYPE_COUNTS = {
    INTEGER: "n_integer",
    REAL: "n_real",
    DATETIME: "n_datetime",
    TEXT: "n_text",
}

# The scalar columns of a column profile, in report order.
PROFILE_COLUMNS = [
    *["column_name", "n_non_empty", "n_empty", "n_distinct", "is_key", "top_value"],
    *TYPE_COUNTS.values(),
    *["integer_min", "integer_max", "integer_mean", "integer_stddev"],
    *["real_min", "real_max", "real_mean", "real_stddev"],
    *["datetime_min", "datetime_max", "text_mean_length"],
]

# State for incremental profiling: one row per column and cell type.
RUNNING_SUMMARY_SCHEMA = (
    f"column_index int, cell_type string, {MOMENTS_SCHEMA}, n_empty bigint, total_length bigint, "
    "earliest struct<order: bigint, value: string>, latest struct<order: bigint, value: string>"
)

_TABLE_KEY = ["column_index"]
_CELL_COUNTS = ["n_non_empty", "n_empty", *TYPE_COUNTS.values()]
_NUMBER_MEASURES = {
    "min": "min_value",
    "max": "max_value",
    "mean": "mean",
    "stddev": "stddev",
}
# Codes for the top-k lists of a profile. The sign sets the list's sort direction.
_LIST_CODES = {"frequent": 0, "shortest": 1, "longest": -1, "earliest": 2, "latest": -2}


def profile_files(lake: Lake, pad_short_rows: bool = False) -> DataFrame:
    """Return ``PROFILE_COLUMNS`` and the ``frequent``, ``shortest`` and ``longest`` lists for every column.

    Files with any row shorter than the header are excluded entirely, unless ``pad_short_rows`` is set.
    """
    profiles = _build_profile(
        lake.columns(),
        lake.value_counts(filler="" if pad_short_rows else None),
        lake.column_key,
    )
    per_file = profiles.withColumn(
        "n_missing", F.sum("n_missing").over(Window.partitionBy(lake.key))
    )
    return per_file.where(col("n_missing") == 0).drop("n_missing")


def profile_table(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile table columns like ``profile_files``, treating values as strings and nulls as ``''``."""
    value_counts = count_values(unpivot_table(table, columns), _TABLE_KEY)
    return _build_profile(
        get_table_columns(table, columns), value_counts, _TABLE_KEY
    ).drop("n_missing")


def update_summary(
    summary: DataFrame, new_rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Merge new rows into a table's running summary, which follows ``RUNNING_SUMMARY_SCHEMA``."""
    keys = [*_TABLE_KEY, "cell_type"]
    cells = unpivot_table(new_rows, columns).withColumn("n", lit(1))
    sortable_date = dated(col("stripped"))
    date_ranges = (
        filter_by_cell_type(cells, DATETIME)
        .groupBy(*keys)
        .agg(
            F.min(sortable_date).alias("earliest"), F.max(sortable_date).alias("latest")
        )
    )
    partials = summary.unionByName(
        _compute_partial_summaries(cells, _TABLE_KEY), True
    ).unionByName(date_ranges, True)
    date_range_aggs = [
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    ]
    return merge_moments(
        partials, keys, *_sum_columns("n_empty", "total_length"), *date_range_aggs
    )


def build_running_profile(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the output of ``update_summary`` to one row per column, combining integer and real statistics."""
    numeric_stats = with_mean_and_stddev(
        merge_moments(summary.where(col("cell_type").isin(*NUMBER_TYPES)), _TABLE_KEY)
    )
    measures = summary.groupBy(*_TABLE_KEY).agg(
        *_cell_count_aggs(),
        F.max("earliest.value").alias("datetime_min"),
        F.max("latest.value").alias("datetime_max"),
    )
    profile = (
        get_table_columns(summary, columns)
        .join(measures, _TABLE_KEY, "left")
        .join(numeric_stats, _TABLE_KEY, "left")
    )
    numeric_columns = [
        col(measure).alias(f"number_{name}")
        for name, measure in _NUMBER_MEASURES.items()
    ]
    return profile.fillna(0, _CELL_COUNTS).select(
        "column_name",
        *_CELL_COUNTS,
        *numeric_columns,
        "datetime_min",
        "datetime_max",
        "text_mean_length",
    )


def _build_profile(
    columns: DataFrame, value_counts: DataFrame, column_key: list[str]
) -> DataFrame:
    """Combine each column's name, measures and top-k lists in one shuffle by file, which later per-file steps reuse."""
    partials = columns.unionByName(
        _aggregate_measures(value_counts, column_key), allowMissingColumns=True
    )
    partials = partials.unionByName(
        _rank_top_values(value_counts, column_key), allowMissingColumns=True
    )
    combined = (
        partials.repartition(column_key[0])
        .groupBy(*column_key)
        .agg(
            any_value("column_name", True).alias("column_name"),
            any_value("measures", True).alias("measures"),
            sort_array(collect_set("leader")).alias("leaders"),
        )
    )

    def get_top_values(list_name: str) -> Column:
        return F.filter(
            "leaders", lambda entry: entry["code"] == _LIST_CODES[list_name]
        )["shown"].alias(list_name)

    profiles = combined.select(
        *column_key, "column_name", "measures.*", *map(get_top_values, _LIST_CODES)
    )
    return profiles.fillna(0, [*_CELL_COUNTS, "n_distinct", "n_missing"]).withColumns(
        {
            "is_key": is_key(),
            "top_value": get("frequent", 0),
            "integer_min": col("integer_min").cast("bigint"),
            "integer_max": col("integer_max").cast("bigint"),
            "datetime_min": get("earliest", 0),
            "datetime_max": get("latest", 0),
        }
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _compute_partial_summaries(
    values: DataFrame, column_key: Sequence[str]
) -> DataFrame:
    value = col("cell_value")
    return compute_partial_moments(
        infer_cell_types(values),
        [*column_key, "cell_type"],
        count("*").alias("n_distinct"),
        sum_if(is_empty(value)).alias("n_empty"),
        sum_if(value.isNull()).alias("n_missing"),
        F.sum(when(col("cell_type") == TEXT, col("n") * length("stripped"))).alias(
            "total_length"
        ),
    )


def _cell_count_aggs() -> list[Column]:
    return [
        (F.sum("n") - F.sum("n_empty")).alias("n_non_empty"),
        F.sum("n_empty").alias("n_empty"),
        *[
            sum_if(col("cell_type") == cell_type).alias(name)
            for cell_type, name in TYPE_COUNTS.items()
        ],
        F.max(col("total_length") / col("n")).alias("text_mean_length"),
    ]


def _aggregate_measures(
    value_counts: DataFrame, column_key: Sequence[str]
) -> DataFrame:
    partials = _compute_partial_summaries(value_counts, column_key).repartition(
        *column_key
    )
    sums = _sum_columns("n_distinct", "n_empty", "n_missing", "total_length")
    per_type = with_mean_and_stddev(
        merge_moments(partials, [*column_key, "cell_type"], *sums)
    )
    numeric_aggs = [
        F.max(when(col("cell_type") == cell_type, col(measure))).alias(
            f"{prefix}_{name}"
        )
        for cell_type, prefix in ((INTEGER, "integer"), (REAL, "real"))
        for name, measure in _NUMBER_MEASURES.items()
    ]
    measures = struct(
        *_cell_count_aggs(), *numeric_aggs, *_sum_columns("n_distinct", "n_missing")
    )
    return per_type.groupBy(*column_key).agg(measures.alias("measures"))


def _rank_top_values(value_counts: DataFrame, column_key: Sequence[str]) -> DataFrame:
    """Rank all top-k lists in a single sort by exploding each value into one row per applicable list."""
    code = col("code")
    stripped = col("stripped")
    display_value = col("shown")
    is_text = col("cell_type") == TEXT
    is_date = col("cell_type") == DATETIME

    def build_codes(*list_names: str) -> Column:
        return lit([_LIST_CODES[name] for name in ("frequent", *list_names)])

    list_codes = (
        when(is_text, build_codes("shortest", "longest"))
        .when(is_date, build_codes("earliest", "latest"))
        .otherwise(build_codes())
    )
    sort_key = when(is_text, length(stripped)).when(is_date, datetime_order(stripped))
    is_frequency_list = code == _LIST_CODES["frequent"]
    entries = (
        infer_cell_types(value_counts)
        .withColumn("size", sort_key)
        .withColumn("code", explode(list_codes))
        .select(
            *column_key,
            code,
            when(is_frequency_list, -col("n"))
            .otherwise(code * col("size"))
            .alias("score"),
            when(is_frequency_list, col("cell_value"))
            .otherwise(stripped)
            .alias("shown"),
        )
    )
    # Break ties by ascending text (descending for the latest date). Padded variants of a text share a rank.
    order = [
        "score",
        when(code == _LIST_CODES["latest"], display_value).desc(),
        display_value,
    ]
    ranked = entries.withColumn(
        "rank", dense_rank().over(Window.partitionBy(*column_key, code).orderBy(*order))
    )
    top_entry = struct(code, "rank", strip(display_value).alias("shown"))
    return ranked.where(col("rank") <= TOP_VALUES_LIMIT).select(
        *column_key, top_entry.alias("leader")
    )

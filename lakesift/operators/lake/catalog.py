"""Reconcile the catalog with the data files and with the results of earlier runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    count_if,
    get,
    lit,
    size,
    when,
)

from lakesift.functions.names import RESULT_SUFFIX, table_file
from lakesift.functions.text import strip, remove_suffix


def _clean_catalog_ids(catalog: DataFrame) -> DataFrame:
    return catalog.select(strip("dataset_id").alias("dataset_id")).where(
        col("dataset_id") != ""
    )


def get_catalog_ids(catalog: DataFrame) -> DataFrame:
    """Return the catalog's distinct stripped, non-empty ``dataset_id`` values."""
    return _clean_catalog_ids(catalog).distinct()


def get_profiled_ids(folder_listing: DataFrame) -> DataFrame:
    """Give the ``dataset_id`` of every ``<dataset_id>_result.json``; other files mean nothing."""
    file_name = col("file_name")
    result_files = folder_listing.where(file_name.endswith(RESULT_SUFFIX))
    return result_files.select(
        remove_suffix(file_name, RESULT_SUFFIX).alias("dataset_id")
    )


def pending(catalog: DataFrame, profiled_ids: DataFrame) -> DataFrame:
    """Return ``(dataset_id, file_name)`` for the catalogued datasets that are not in ``profiled_ids``."""
    pending_ids = get_catalog_ids(catalog).join(profiled_ids, "dataset_id", "left_anti")
    return pending_ids.withColumn("file_name", table_file("dataset_id"))


def summarize_run_outcomes(
    catalog: DataFrame, worklist: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the outcome of a resumed run for each catalogued dataset, with a summary of the stored profile.

    ``outcome`` is ``skipped`` (not on the worklist), ``profiled``, ``recovered`` (profiled after padding
    short rows) or ``problem``.
    """
    empty_counts = col("columns.number_empty_cells")
    summaries = profiles.select(
        "dataset_id",
        when(col("short_rows_padded"), "recovered")
        .otherwise("profiled")
        .alias("outcome"),
        size("columns").alias("n_columns"),
        (get(empty_counts, 0) + get("columns.number_non_empty_cells", 0)).alias(
            "n_rows"
        ),
        aggregate(
            empty_counts, lit(0).cast("bigint"), lambda total, n: total + n
        ).alias("n_empty"),
        size("key_column_candidates").alias("n_key_columns"),
    )
    attempted = (
        worklist.select("dataset_id")
        .join(summaries, "dataset_id", "left")
        .fillna({"outcome": "problem"})
    )
    return (
        get_catalog_ids(catalog)
        .join(attempted, "dataset_id", "left")
        .fillna({"outcome": "skipped"})
    )


def reconcile(
    catalog: DataFrame, lines: DataFrame, profiled_ids: DataFrame
) -> DataFrame:
    """Assign a ``state`` to every dataset id found in the catalog, the lake or the results.

    ``state`` is ``ok``, ``missing_file``, ``uncatalogued`` or ``orphan_profile``. One aggregation over the
    union of the three sources replaces two full outer joins.
    """

    def tag_source(df: DataFrame, source: str) -> DataFrame:
        return df.select("dataset_id", lit(source).alias("source"))

    tagged_ids = (
        tag_source(_clean_catalog_ids(catalog), "catalog")
        .union(tag_source(lines, "lake"))
        .union(tag_source(profiled_ids, "results"))
    )
    source = col("source")
    source_counts = (
        tagged_ids.where(col("dataset_id") != "")
        .groupBy("dataset_id")
        .agg(
            count_if(source == "catalog").alias("n_entries"),
            count_if(source == "lake").alias("n_lines"),
            bool_or(source == "results").alias("has_profile"),
        )
    )
    has_entry = col("n_entries") > 0
    has_file = col("n_lines") > 0
    state = (
        when(has_entry & has_file, "ok")
        .when(has_entry, "missing_file")
        .when(has_file, "uncatalogued")
        .otherwise("orphan_profile")
    )
    return source_counts.withColumn("state", state)

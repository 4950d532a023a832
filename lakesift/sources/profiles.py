"""Read and write table profiles as JSON Lines, with one nested document per data file.

A full run writes a new numbered version, which becomes current once committed; older versions are no longer read
and may be archived. A resumed run only appends one subfolder per batch to the current version.
Only committed folders are read, so a failed run has no visible effect.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    col,
    collect_list,
    concat,
    get,
    get_json_object,
    lit,
    posexplode,
    struct,
    substring_index,
)

from lakesift.functions.cells import DATETIME, INTEGER, REAL, TEXT
from lakesift.functions.names import RESULT_SUFFIX, table_file
from lakesift.functions.numbers import null_to_zero
from lakesift.sources.documents import parse_documents, read_document_files
from lakesift.sources.files import list_committed_folders, writer_with_success_marker

# ``min_value`` and ``max_value`` are JSON numbers or strings, depending on the type; both are read as strings.
PROFILE_SCHEMA = """
    dataset_id string,
    dataset_name string,
    columns array<struct<
        column_name: string,
        number_non_empty_cells: bigint,
        number_empty_cells: bigint,
        number_distinct_values: bigint,
        frequent_values: array<string>,
        data_type: array<struct<
            type: string, count: bigint, max_value: string, min_value: string, mean: double, stddev: double,
            shortest_value: array<string>, longest_value: array<string>, average_length: double
        >>
    >>,
    key_column_candidates array<string>,
    short_rows_padded boolean
"""

_PREFIXES = {INTEGER: "integer", REAL: "real", DATETIME: "datetime", TEXT: "text"}
_NUMBER_FIELDS = {
    "max_value": "{}_max",
    "min_value": "{}_min",
    "mean": "{}_mean",
    "stddev": "{}_stddev",
}
# For each cell type, maps the fields of its ``data_type`` entry to their source columns in a flat profile.
_TYPE_ENTRY_FIELDS = {
    INTEGER: {
        field: column.format("integer") for field, column in _NUMBER_FIELDS.items()
    },
    REAL: {field: column.format("real") for field, column in _NUMBER_FIELDS.items()},
    DATETIME: {"max_value": "datetime_max", "min_value": "datetime_min"},
    TEXT: {
        "shortest_value": "shortest",
        "longest_value": "longest",
        "average_length": "text_mean_length",
    },
}
_BOUND_TYPES = {INTEGER: "bigint", REAL: "double", DATETIME: "string"}
_BOUNDS = ("max_value", "min_value")


def to_documents(
    profiles: DataFrame, dataset_name: Column | None = None, padded: bool = False
) -> DataFrame:
    """Nest flat column profiles into one document per ``dataset_id``. Document size scales with the column count."""
    entries = array(*[_build_type_entry(cell_type) for cell_type in _TYPE_ENTRY_FIELDS])
    column_profile = struct(
        "column_name",
        col("n_non_empty").alias("number_non_empty_cells"),
        col("n_empty").alias("number_empty_cells"),
        col("n_distinct").alias("number_distinct_values"),
        col("frequent").alias("frequent_values"),
        F.filter(entries, lambda entry: entry["count"] > 0).alias("data_type"),
    )
    indexed_profiles = collect_list(
        struct("column_index", "is_key", column_profile.alias("profile"))
    )
    sorted_profiles = array_sort(
        indexed_profiles,
        lambda left, right: left["column_index"] - right["column_index"],
    )
    return (
        profiles.groupBy("dataset_id")
        .agg(sorted_profiles.alias("placed"))
        .select(
            "dataset_id",
            (table_file("dataset_id") if dataset_name is None else dataset_name).alias(
                "dataset_name"
            ),
            col("placed.profile").alias("columns"),
            F.filter("placed", lambda column: column["is_key"])["profile"][
                "column_name"
            ].alias("key_column_candidates"),
            lit(padded).alias("short_rows_padded"),
        )
    )


def _build_type_entry(cell_type: str) -> Column:
    """Build one ``data_type`` entry. Bounds are variants so they can be JSON numbers or strings; nulls are omitted."""
    source_cols = _TYPE_ENTRY_FIELDS[cell_type]
    fields = [
        lit(cell_type).alias("type"),
        col(f"n_{_PREFIXES[cell_type]}").alias("count"),
    ]
    for field in (*_NUMBER_FIELDS, *_TYPE_ENTRY_FIELDS[TEXT]):
        value = col(source_cols[field]) if field in source_cols else lit(None)
        fields.append(
            (value.cast("variant") if field in _BOUNDS else value).alias(field)
        )
    return struct(*fields)


def from_documents(documents: DataFrame) -> DataFrame:
    """Flatten documents returned by ``read_profiles`` into one row per column."""
    columns = documents.select(
        "dataset_id", posexplode("columns").alias("column_index", "column")
    )
    n_non_empty = col("column.number_non_empty_cells")
    n_empty = col("column.number_empty_cells")
    n_distinct = col("column.number_distinct_values")
    flat_cols = {
        "column_name": col("column.column_name"),
        "n_non_empty": n_non_empty,
        "n_empty": n_empty,
        "n_distinct": n_distinct,
        "is_key": n_distinct == n_non_empty + n_empty,
        "frequent": col("column.frequent_values"),
        "top_value": get("column.frequent_values", 0),
    }
    for cell_type, source_cols in _TYPE_ENTRY_FIELDS.items():
        entry = get(
            "column.data_type",
            (array_position("column.data_type.type", cell_type) - 1).cast("int"),
        )
        flat_cols[f"n_{_PREFIXES[cell_type]}"] = null_to_zero(entry["count"])
        for field, name in source_cols.items():
            flat_cols[name] = (
                entry[field].try_cast(_BOUND_TYPES[cell_type])
                if field in _BOUNDS
                else entry[field]
            )
    return columns.withColumns(flat_cols).drop("column")


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version, or the profile folder itself if there is none."""
    return max(list_committed_folders(spark, f"{folder}/edition-*"), default=folder)


def replace_profiles(documents: DataFrame, folder: str) -> None:
    """Write the documents as a new version that replaces all existing profiles."""
    version_paths = list_committed_folders(
        documents.sparkSession, f"{folder}/edition-*"
    )
    next_version = int(version_paths[-1].rpartition("-")[2]) + 1 if version_paths else 1
    writer_with_success_marker(documents).mode("overwrite").json(
        f"{folder}/edition-{next_version:08d}", ignoreNullFields=True
    )


def add_profiles(documents: DataFrame, folder: str) -> None:
    """Append the documents as a new batch. The caller must exclude datasets that are already stored."""
    version_path = get_current_version_path(documents.sparkSession, folder)
    writer_with_success_marker(documents).json(
        f"{version_path}/batch-{uuid.uuid4().hex}", ignoreNullFields=True
    )


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed documents in a profile folder. The result is empty if the folder does not exist."""
    return read_profile_files(spark, _list_committed_parts(spark, folder))


def read_profiled_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``dataset_id`` from each committed document's first field, checking its last field to detect truncation."""
    line = col("value")
    is_complete = line.endswith('"short_rows_padded":true}') | line.endswith(
        '"short_rows_padded":false}'
    )
    id_json = concat(substring_index(line, ',"dataset_name":', 1), lit("}"))
    lines = _lines(spark, _list_committed_parts(spark, folder))
    return lines.where(is_complete).select(
        get_json_object(id_json, "$.dataset_id").alias("dataset_id")
    )


def read_profile_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the ``PROFILE_SCHEMA`` fields and the raw ``document``, skipping lines that are not valid profiles."""
    return _filter_readable(parse_documents(_lines(spark, paths), PROFILE_SCHEMA))


def read_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read profiles that are kept as one ``<dataset_id>_result.json`` file each."""
    return _filter_readable(
        read_document_files(
            spark, folder, RESULT_SUFFIX, PROFILE_SCHEMA, named="dataset_id"
        )
    )


def _list_committed_parts(spark: SparkSession, folder: str) -> list[str]:
    version_path = get_current_version_path(spark, folder)
    return list_committed_folders(spark, version_path) + list_committed_folders(
        spark, f"{version_path}/batch-*"
    )


def _lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    return (
        spark.read.text(paths)
        if paths
        else spark.range(0).select(lit("").alias("value")).limit(0)
    )


def _filter_readable(documents: DataFrame) -> DataFrame:
    return documents.where(col("is_readable") & col("columns").isNotNull()).drop(
        "is_readable"
    )

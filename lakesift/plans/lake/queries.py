"""Queries that profile and audit the files of the lake."""

from pyspark.sql import DataFrame, SparkSession

from lakesift.jobs import profiling, uploads
from lakesift.operators.lake import (
    catalog,
    dependencies,
    foreign_keys,
    keys,
    quality,
    sketches,
    statistics,
    structure,
    summary,
)
from lakesift.operators.lake.cells import Lake
from lakesift.operators.lake.uploads import detect_profile_drift
from lakesift.sources.tables import REQUEST_TEXT_COLUMNS, read_table, table_path
from lakesift.workspace import new_scratch_path


def _read_lake(spark: SparkSession, data_dir: str) -> Lake:
    return Lake(read_table(spark, data_dir, "lake_lines"))


def _catalog_and_lake_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "lake_catalog"), table_path(data_dir, "lake_lines")


def profile_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every catalogued file and return the stored column profiles and the files that failed."""
    return profiling.profile_lake(
        spark,
        *_catalog_and_lake_paths(data_dir),
        new_scratch_path(spark, "profile-lake"),
    )


def pending_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalogued files that a previous run did not profile."""
    output_path = new_scratch_path(spark, "pending")
    previous_results_path = table_path(data_dir, "finished_files")
    return profiling.list_pending(
        spark, table_path(data_dir, "lake_catalog"), output_path, previous_results_path
    )


def profile_lake_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted run in two passes plus a lenient retry, and return each catalogued file's outcome."""
    output_path = new_scratch_path(spark, "resume")
    catalog_path, lake_path = _catalog_and_lake_paths(data_dir)
    worklist_path = f"{output_path}/{profiling.WORKLIST}"
    problems_path = f"{output_path}/{profiling.PROBLEMS}"

    pending = profiling.list_pending(
        spark, catalog_path, output_path, table_path(data_dir, "finished_files")
    )
    profiling.resume_profiling(
        spark, worklist_path, lake_path, output_path, n_batches=2, stop_after=1
    )
    profiling.resume_profiling(
        spark, worklist_path, lake_path, output_path, n_batches=2
    )
    profiling.resume_profiling(
        spark, problems_path, lake_path, output_path, pad_short_rows=True, n_batches=1
    )
    stored_profiles = profiling.read_stored_profiles(spark, output_path)
    return catalog.summarize_run_outcomes(
        read_table(spark, data_dir, "lake_catalog"), pending, stored_profiles
    )


def profile_single_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full profile of the complaint table's text columns."""
    requests_path = table_path(data_dir, "service_requests")
    return profiling.profile_table(
        spark,
        requests_path,
        new_scratch_path(spark, "profile-table"),
        REQUEST_TEXT_COLUMNS,
    )


def lake_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, columns, columns per cell type and type combinations from the stored profiles."""
    output_path = new_scratch_path(spark, "lake-summary")
    profiling.profile_lake(spark, *_catalog_and_lake_paths(data_dir), output_path)
    return profiling.summarize_lake(spark, output_path)


def lake_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of every file, with its line, position and column name."""
    return _read_lake(spark, data_dir).cells()


def validate_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's structure and quarantine rows that do not match the header."""
    return profiling.validate_lake(
        spark, table_path(data_dir, "lake_lines"), new_scratch_path(spark, "validate")
    )


def reconcile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing files, uncatalogued files and orphaned profiles."""
    profiled_ids = catalog.get_profiled_ids(
        read_table(spark, data_dir, "finished_files")
    )
    lines = read_table(spark, data_dir, "lake_lines")
    return catalog.reconcile(
        read_table(spark, data_dir, "lake_catalog"), lines, profiled_ids
    )


def ingest_gzip_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress valid uploads, quarantine corrupt ones and return each file's status and shape."""
    return uploads.ingest_uploads(
        spark, table_path(data_dir, "lake_uploads"), new_scratch_path(spark, "ingest")
    )


def upsert_upload_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the column profiles of all uploads into the lake's stored profiles and return the result."""
    output_path = new_scratch_path(spark, "column-profiles")
    uploads.store_column_profiles(
        spark, table_path(data_dir, "lake_lines"), output_path
    )
    return uploads.merge_uploads(
        spark, table_path(data_dir, "lake_uploads"), output_path, n_batches=2
    ).drop("uploaded_at")


def upload_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in each dataset's latest upload: added, dropped, retyped and unchanged columns."""
    return detect_profile_drift(
        read_table(spark, data_dir, "lake_lines"),
        read_table(spark, data_dir, "lake_uploads"),
    )


def column_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw value per column and store the counts as extracts for semantic typing."""
    return profiling.extract_columns(
        spark, table_path(data_dir, "lake_lines"), new_scratch_path(spark, "extracts")
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty cells, non-empty cells and distinct values per column."""
    return statistics.compute_completeness(_read_lake(spark, data_dir)).drop(
        "is_key", "cell_types"
    )


def column_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the candidate key columns of each file."""
    return keys.find_key_candidates(_read_lake(spark, data_dir))


def column_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values per column."""
    return statistics.frequent_values(_read_lake(spark, data_dir))


def cell_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integer, real, date/time and text cells per column."""
    counts = statistics.count_cell_types(
        _read_lake(spark, data_dir), with_untyped=False
    )
    return counts.select("dataset_id", "column_index", "cell_type", "n")


def column_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, range, mean and standard deviation per column, separately for integer and real cells."""
    return statistics.compute_numeric_stats(_read_lake(spark, data_dir))


def column_datetime_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's earliest and latest date/time values in their original format."""
    return statistics.compute_datetime_range(_read_lake(spark, data_dir))


def column_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five shortest and five longest text values per column, with the mean length."""
    return statistics.text_stats(_read_lake(spark, data_dir))


def type_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of cell types that co-occur in at least 1% of the columns."""
    return summary.find_frequent_type_itemsets(_read_lake(spark, data_dir))


def column_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns with mostly missing values or mixed types."""
    return quality.flag_quality_issues(_read_lake(spark, data_dir))


def off_type_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that do not match their column's dominant type."""
    return quality.off_type_cells(_read_lake(spark, data_dir))


def missing_value_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the placeholders other than ``No Data`` that publishers use for missing numbers or dates."""
    return quality.missing_value_markers(_read_lake(spark, data_dir))


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the date and time formats used in each column."""
    return quality.count_date_formats(_read_lake(spark, data_dir))


def padding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much extra whitespace and inconsistent case inflate each column's distinct count."""
    return quality.audit_padding(_read_lake(spark, data_dir))


def numeric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric cells more than three standard deviations from their column's mean."""
    return quality.numeric_outliers(_read_lake(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate rows in each file."""
    return structure.find_duplicate_rows(_read_lake(spark, data_dir))


def same_header_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that have the same columns and can therefore be unioned."""
    return structure.group_files_by_header(_read_lake(spark, data_dir))


def functional_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact and approximate functional dependencies between columns of the same file."""
    return dependencies.functional_dependencies(_read_lake(spark, data_dir))


def foreign_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match columns of text codes to a key column in another file that contains their values."""
    return foreign_keys.foreign_key_candidates(_read_lake(spark, data_dir))


def minimal_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal composite keys for files without a single-column key."""
    return keys.find_minimal_composite_keys(_read_lake(spark, data_dir))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column."""
    return sketches.estimate_distinct_counts(_read_lake(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and tail quantiles of each column's numeric values."""
    return sketches.estimate_numeric_quantiles(_read_lake(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: values that make up at least 5% of their column."""
    return sketches.find_heavy_hitters(_read_lake(spark, data_dir))

"""Jobs that profile a lake or table, resume interrupted runs, and report on stored profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    translate,
    xxhash64,
)

from lakesift.functions.names import EXTRACT_SUFFIX
from lakesift.operators.lake import profile, structure, summary
from lakesift.operators.lake.catalog import get_catalog_ids, get_profiled_ids, pending
from lakesift.operators.lake.cells import Lake
from lakesift.sources import profiles
from lakesift.sources.lake import (
    read_catalog,
    read_lines,
    read_listing,
    read_worklist,
    write_worklist,
)
from lakesift.sources.tables import table_path
from lakesift.workspace import materialize, materialize_with_metrics

PROFILES = "profiles"
PROBLEMS = "problems"
WORKLIST = "worklist"


def profile_lake(
    spark: SparkSession,
    catalog: str,
    lake: str,
    output: str,
    pad_short_rows: bool = False,
) -> DataFrame:
    """Profile every file in the catalog, writing results to ``profiles`` and listing failures in ``problems``.

    A file fails if it is missing, corrupt, has no header, or has a short row while ``pad_short_rows`` is
    off. Failed files get no profile and do not affect other files. Returns one row per profiled column,
    with status ``profiled``, and one per failed file, with status ``problem``.
    """
    dataset_ids = materialize(get_catalog_ids(read_catalog(spark, catalog)))
    documents = _build_profile_documents(
        read_lines(spark, lake, dataset_ids), dataset_ids, pad_short_rows
    )
    profiles.replace_profiles(documents, f"{output}/{PROFILES}")

    failed_df = _write_problems(dataset_ids, output).withColumns(
        {"column_index": lit(-1), "status": lit("problem")}
    )
    columns_df = profiles.from_documents(read_stored_profiles(spark, output))
    profiled_df = columns_df.select(
        "dataset_id",
        "column_index",
        lit("profiled").alias("status"),
        *profile.PROFILE_COLUMNS,
    )
    return profiled_df.unionByName(failed_df, allowMissingColumns=True)


def list_pending(
    spark: SparkSession, catalog: str, output: str, earlier_results: str | None = None
) -> DataFrame:
    """Write the catalog entries that have not been profiled yet to ``worklist``.

    A file counts as profiled if its profile is stored under ``output``, or if ``earlier_results`` (a
    directory or a directory listing table) contains ``<dataset_id>_result.json``.
    """
    profiled_ids = profiles.read_profiled_ids(spark, f"{output}/{PROFILES}")
    if earlier_results:
        profiled_ids = profiled_ids.union(
            get_profiled_ids(read_listing(spark, earlier_results))
        )
    pending_df = materialize(pending(read_catalog(spark, catalog), profiled_ids))
    write_worklist(pending_df, f"{output}/{WORKLIST}")
    return pending_df


def resume_profiling(
    spark: SparkSession,
    worklist: str,
    lake: str,
    output: str,
    pad_short_rows: bool = False,
    n_batches: int = 4,
    stop_after: int | None = None,
) -> DataFrame:
    """Profile the worklist files that have no stored profile, leaving existing profiles unchanged.

    Results are saved in ``n_batches`` batches, so an interruption loses at most one; ``stop_after`` limits
    the number of batches processed. A completed run writes ``problems``, which can be used as the worklist
    for a retry, for example with ``pad_short_rows``. Returns the worklist files that still have no profile.
    """
    unprofiled_df = _filter_unprofiled(read_worklist(spark, worklist), output)
    batched_df = unprofiled_df.withColumn(
        "batch", pmod(xxhash64("dataset_id"), lit(n_batches))
    )
    pending_df, metrics = materialize_with_metrics(
        batched_df, batches=collect_set("batch")
    )
    for n_completed, batch in enumerate(sorted(metrics["batches"])):
        if n_completed == stop_after:
            return _filter_unprofiled(pending_df.select("dataset_id"), output)
        dataset_ids = pending_df.where(col("batch") == batch).select("dataset_id")
        documents = _build_profile_documents(
            read_lines(spark, lake, dataset_ids), dataset_ids, pad_short_rows
        )
        profiles.add_profiles(documents, f"{output}/{PROFILES}")
    return _write_problems(pending_df.select("dataset_id"), output)


def profile_table(
    spark: SparkSession, table: str, output: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Profile the given columns of a Parquet table (all by default) and write the result to ``profiles``."""
    df = spark.read.parquet(table)
    table_name = table.rstrip("/").rpartition("/")[2]
    profile_df = profile.profile_table(df, columns or df.columns).withColumn(
        "dataset_id", lit(table_name)
    )
    profiles.replace_profiles(
        profiles.to_documents(profile_df, dataset_name=lit(table)),
        f"{output}/{PROFILES}",
    )
    return profiles.from_documents(read_stored_profiles(spark, output)).select(
        *profile.PROFILE_COLUMNS
    )


def summarize_lake(
    spark: SparkSession, output: str, earlier_results: str | None = None
) -> DataFrame:
    """Count files, columns and cell types using only the stored profiles.

    Also writes the combined profiles from all runs to ``merged`` and copies the first one to ``sample``.
    ``earlier_results`` is a directory of ``<dataset_id>_result.json`` files to include.
    """
    stored_df = read_stored_profiles(spark, output)
    if earlier_results:
        stored_df = stored_df.unionByName(
            _filter_unprofiled(
                profiles.read_result_files(spark, earlier_results), output
            )
        )
    stored_df.select(translate("document", "\r\n", "")).write.mode("overwrite").text(
        f"{output}/merged"
    )
    merged_df = profiles.read_profile_files(spark, [f"{output}/merged"])
    merged_df.orderBy("dataset_id").limit(1).select("document").write.mode(
        "overwrite"
    ).text(f"{output}/sample")
    return summary.summarize_profiles(merged_df)


def export_profiles(spark: SparkSession, output: str) -> DataFrame:
    """Export each stored profile to its own file under ``by_dataset/dataset_id=<id>`` for publishing."""
    stored_df = read_stored_profiles(spark, output)
    writer = stored_df.select("dataset_id", "document").write.partitionBy("dataset_id")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").text(
        f"{output}/by_dataset"
    )
    return stored_df.select("dataset_id")


def validate_lake(spark: SparkSession, lake: str, output: str) -> DataFrame:
    """Validate the structure of every file and write rows that do not match their header to ``quarantine``."""
    files = Lake(read_lines(spark, lake))
    structure.find_malformed_rows(files).write.mode("overwrite").parquet(
        f"{output}/quarantine"
    )
    return structure.summarize_file_structure(files)


def extract_columns(spark: SparkSession, lake: str, output: str) -> DataFrame:
    """Write value counts for every column to ``column_values.parquet``, the input to semantic type detection.

    Extracts are named ``<dataset>.<column name>_<column index>.txt.gz``, so duplicate column names do not collide.
    """
    key_cols = ["dataset_id", "column_index", "column_name"]
    counts = (
        Lake(read_lines(spark, lake))
        .cells()
        .groupBy(*key_cols, "cell_value")
        .agg(count("*").alias("cell_count"))
    )
    sanitized_name = translate("column_name", " ,'/", "____")
    file_name = concat(
        "dataset_id",
        lit("."),
        sanitized_name,
        lit("_"),
        "column_index",
        lit(EXTRACT_SUFFIX),
    )
    extracts = counts.withColumns(
        {"file_name": file_name, "line_no": monotonically_increasing_id()}
    )
    path = table_path(output, "column_values")
    extracts.write.mode("overwrite").parquet(path)
    stored_df = spark.read.schema(extracts.schema).parquet(path)
    return stored_df.select(*key_cols, "cell_value", col("cell_count").alias("n"))


def read_stored_profiles(spark: SparkSession, output: str) -> DataFrame:
    """Read the profile documents written under ``output`` by the profiling jobs."""
    return profiles.read_profiles(spark, f"{output}/{PROFILES}")


def _build_profile_documents(
    lines: DataFrame, dataset_ids: DataFrame, pad_short_rows: bool
) -> DataFrame:
    profile_df = profile.profile_files(Lake(lines, only=dataset_ids), pad_short_rows)
    return profiles.to_documents(profile_df, padded=pad_short_rows)


def _filter_unprofiled(datasets: DataFrame, output: str) -> DataFrame:
    profiled_ids = profiles.read_profiled_ids(
        datasets.sparkSession, f"{output}/{PROFILES}"
    )
    return datasets.join(profiled_ids, "dataset_id", "left_anti")


def _write_problems(attempted_ids: DataFrame, output: str) -> DataFrame:
    failed_df = materialize(_filter_unprofiled(attempted_ids, output))
    write_worklist(failed_df, f"{output}/{PROBLEMS}")
    return failed_df

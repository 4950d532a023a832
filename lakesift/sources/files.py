"""File and folder utilities backed by the Hadoop file system that Spark resolves for each path."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import arrow_udf, col, monotonically_increasing_id, xxhash64

from lakesift.functions.names import decode_path
from lakesift.session import overridden
from lakesift.workspace import materialize_as_table

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker, even if the cluster disables markers."""
    return df.write.options(**_SUCCESS_MARKER_OPTIONS)


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the folders that match a glob pattern and contain a ``_SUCCESS`` marker."""
    file_system, marker_glob = _resolve_hadoop_path(
        spark, f"{pattern}/{_SUCCESS_MARKER}"
    )
    return sorted(
        status.getPath().getParent().toString()
        for status in file_system.globStatus(marker_glob) or []
    )


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List the immediate subfolders of a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return sorted(
        status.getPath().toString()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    )


def resolve_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for a location on a local or mounted disk, or ``None`` for any other file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def read_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table that a previous run committed to ``folder``, or compute it and write it there.

    Each attempt writes to its own subfolder, so incomplete attempts are neither read nor deleted.
    """
    if committed_paths := list_committed_folders(spark, f"{folder}/attempt-*"):
        return spark.read.parquet(committed_paths[0])
    return materialize_as_table(
        compute(), _SUCCESS_MARKER_OPTIONS, f"{folder}/attempt-{uuid.uuid4().hex}"
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit partition discovery to a few tasks per core instead of one task per folder."""
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    return overridden(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_tasks)},
    )


def small_file_scans(spark: SparkSession) -> AbstractContextManager:
    """Temporarily lower the file open cost from Spark's 4 MB default so each task reads hundreds of small files."""
    return overridden(spark, {"spark.sql.files.openCostInBytes": "32k"})


def source_file_name() -> Column:
    """Return the name of the file that each row was read from."""
    return decode_path("_metadata.file_name")


def position_in_file() -> Column:
    """Return a monotonically increasing, but not consecutive, position for each row of a text file.

    Order is preserved when the file is split across tasks, because a task has fewer rows than its split has bytes.
    """
    row_in_task = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return col("_metadata.file_block_start") + row_in_task


def row_index_in_file() -> Column:
    """Return the zero-based row index within each non-splittable file, however files are assigned to tasks."""

    def assign_row_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_file_hash, last_row_index = None, -1
        for batch in batches:
            file_hashes = batch.to_numpy()
            positions = np.arange(len(batch))
            is_file_start = np.concatenate(
                [
                    [file_hashes[0] != last_file_hash],
                    file_hashes[1:] != file_hashes[:-1],
                ]
            )
            row_indices = positions - np.maximum.accumulate(
                np.where(is_file_start, positions, -1 - last_row_index)
            )
            last_file_hash = file_hashes[-1]
            last_row_index = row_indices[-1]
            yield pa.array(row_indices)

    # Mark the UDF nondeterministic so Spark does not push filters down past the row numbering.
    return arrow_udf(assign_row_indices, "bigint").asNondeterministic()(
        xxhash64("_metadata.file_path")
    )


def read_whole_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Read ``(file_name, value)`` for every file ending in ``suffix``, including empty files, which scans skip."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter=f"*{suffix}")
    names = pa.table(
        {
            "name": pa.array(
                [path.rpartition("/")[2] for path in files.inputFiles()], pa.string()
            )
        }
    )
    listing = spark.createDataFrame(names).select(
        decode_path("name").alias("file_name")
    )
    return listing.join(
        files.select(source_file_name().alias("file_name"), "value"),
        "file_name",
        "left",
    ).fillna("")

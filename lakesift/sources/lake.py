"""I/O for the data lake: its catalog, its data files and the worklists that reference them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, split

from lakesift.functions.names import TABLE_SUFFIX, table_file
from lakesift.functions.text import strip, remove_suffix
from lakesift.sources import archives
from lakesift.sources.files import source_file_name
from lakesift.sources.tables import is_parquet, read_parquet


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(dataset_id, title)`` from a table, or from headerless tab-separated text."""
    if is_parquet(path):
        return read_parquet(spark, path, "lake_catalog")
    fields = split("value", "\t")
    return spark.read.text(path).select(
        get(fields, 0).alias("dataset_id"), get(fields, 1).alias("title")
    )


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, written_at)`` from a table, or list a folder without opening its files."""
    if is_parquet(path):
        return read_parquet(spark, path, "finished_files")
    written_at = col("modificationTime").cast("timestamp_ntz")
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        source_file_name().alias("file_name"), written_at.alias("written_at")
    )


def read_lines(
    spark: SparkSession, path: str, dataset_ids: DataFrame | None = None
) -> DataFrame:
    """Read the lake's lines from a table or a folder. For a folder, ``dataset_ids`` limits which files are read."""
    return (
        read_parquet(spark, path, "lake_lines")
        if is_parquet(path)
        else read_lake_folder(spark, path, dataset_ids)
    )


def read_lake_folder(
    spark: SparkSession, folder: str, only: DataFrame | None = None
) -> DataFrame:
    """Decompress a folder of ``<dataset_id>.tsv.gz`` files into ``(dataset_id, line_no, line_text)``.

    If ``only`` lists ``dataset_id`` values, no other files are opened. Corrupt or unreadable files produce
    no lines, so jobs treat them as missing.
    """
    pattern = f"*{TABLE_SUFFIX}"
    compressed_df = archives.compressed_reader(spark).load(
        folder, pathGlobFilter=pattern
    )
    if only is not None:
        # Spark prunes files using a literal predicate on their names. It is no larger than Spark's own file listing.
        name_hash_expr = "xxhash64(_metadata.file_name)"
        listing = spark.read.load(folder, "binaryFile", pathGlobFilter=pattern)
        hashed_files = listing.select(
            source_file_name().alias("file_name"),
            expr(name_hash_expr).alias("name_hash"),
        )
        selected_files = hashed_files.join(
            only.select(table_file("dataset_id").alias("file_name")),
            "file_name",
            "left_semi",
        )
        hashes = selected_files.select("name_hash").toArrow()[0].to_pylist()
        compressed_df = compressed_df.where(
            f"{name_hash_expr} IN ({', '.join(map(str, hashes)) or 'NULL'})"
        )
    dataset_id = remove_suffix(col("file_name"), TABLE_SUFFIX).alias("dataset_id")
    return archives.unpack_files(compressed_df).select(
        dataset_id, "line_no", "line_text"
    )


def read_worklist(spark: SparkSession, path: str) -> DataFrame:
    """Read a list of data file names, one per line, as distinct ``dataset_id`` values."""
    dataset_id = remove_suffix(strip("value"), TABLE_SUFFIX).alias("dataset_id")
    return (
        spark.read.text(path)
        .select(dataset_id)
        .where(col("dataset_id") != "")
        .distinct()
    )


def write_worklist(datasets: DataFrame, path: str) -> None:
    """Write the data file name of each ``dataset_id``, one per line, overwriting any existing worklist."""
    datasets.select(table_file("dataset_id")).write.mode("overwrite").text(path)

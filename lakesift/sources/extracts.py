"""I/O for column extracts (headerless ``value<TAB>count`` files) and the manifests that list them."""

import gzip
import math
import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    pmod,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring,
    substring_index,
    when,
    xxhash64,
)

from lakesift.functions.delimited import quote_if_needed
from lakesift.functions.names import decode_path
from lakesift.functions.text import null_to_empty, strip
from lakesift.sources.files import (
    batched_listing,
    resolve_local_path,
    row_index_in_file,
    source_file_name,
    list_subfolders,
)
from lakesift.sources.tables import is_parquet, read_parquet

LINES_PER_PART = 250_000
# Approximate number of complete extracts per hash bucket (a ``shelf=<n>`` partition folder).
EXTRACTS_PER_SHELF = 500
SHELVES_PER_BATCH = 200

_TSV_OPTIONS = {
    "sep": "\t",
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "inputBufferSize": 65_536,
}
# This many characters always fit within the 255-byte limit on folder names.
_NAME_CHARS_PER_FOLDER = 60
_ESCAPED_CHARS_PER_FOLDER = 200


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, line_no, cell_value, cell_count)`` from a table or a folder of gzip extracts.

    An extract is either a single file named after it, or the parts written by ``write_extracts``.
    ``line_no`` preserves line order across parts. Lines end with LF or CRLF, and counts may be padded.
    A non-integer count fails any job that evaluates it; use ``bad_counts`` to list all such records.
    """
    if is_parquet(path):
        return read_parquet(spark, path, "column_values")
    return _validate_records(_read_records(spark, [path]))


def read_in_batches(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """Read ``write_extracts`` output in batches of complete extracts, to avoid holding the full file listing."""
    bucket_paths = list_subfolders(spark, folder) or [folder]
    for start in range(0, len(bucket_paths), SHELVES_PER_BATCH):
        yield _validate_records(
            _read_records(spark, bucket_paths[start : start + SHELVES_PER_BATCH])
        )


def _validate_records(records: DataFrame) -> DataFrame:
    error_message = format_string(
        "The count '%s' in %s is not a whole number.", "count_text", "file_name"
    )
    cell_count = when(col("is_bad"), raise_error(error_message)).otherwise(
        col("cell_count")
    )
    return records.select(
        "file_name", "line_no", "cell_value", cell_count.alias("cell_count")
    )


def bad_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_name, line_no, count_text)`` for records whose count is not an integer."""
    return (
        _read_records(spark, [folder])
        .where("is_bad")
        .select("file_name", "line_no", "count_text")
    )


def _read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    with batched_listing(spark):
        reader = spark.read.schema("value string, count string").options(**_TSV_OPTIONS)
        records = reader.csv(paths, recursiveFileLookup=True, pathGlobFilter="*.gz")
    part_path_pattern = r"((?:/name_\d+=[^/]*)+~-?\d+)(?:\.gz|/[^/]*)\z"
    path_suffix = substring_index("_metadata.file_path", "/shelf=", -1)
    part_path = regexp_extract(decode_path(path_suffix), part_path_pattern, 1)
    # Spark would collapse a plain projection into the ones below and re-evaluate the regex for each reference.
    records = records.select(
        "*", "_metadata", explode(array(part_path)).alias("folders")
    )
    part_path = col("folders")
    name_segments = regexp_extract_all(part_path, lit(r"/name_\d+=([^/]*)~"), 1)
    file_name = when(
        part_path != "", decode_path(array_join(name_segments, ""))
    ).otherwise(source_file_name())
    first_line = coalesce(
        substring_index(part_path, "~", -1).try_cast("bigint"), lit(1)
    )
    value = when(isnull("count"), regexp_replace("value", r"\r\z", "")).otherwise(
        col("value")
    )
    numbered = records.withColumns(
        {"file_name": file_name, "line_no": first_line + row_index_in_file()}
    )
    non_blank = numbered.where(isnotnull("count") | ~col("value").eqNullSafe("\r"))
    parsed = non_blank.withColumns(
        {
            "cell_value": null_to_empty(value),
            "count_text": nullif(strip("count"), lit("")),
        }
    )
    count = col("count_text").try_cast("bigint")
    return parsed.withColumns(
        {"cell_count": count, "is_bad": isnotnull("count_text") & count.isNull()}
    )


def write_extracts(extracts: DataFrame, path: str) -> None:
    """Write extracts as gzip text to ``shelf=<n>/name_0=<name>~<first line>``, large ones as parts in parallel.

    Names too long for one folder continue in ``name_1`` and so on. Each part is a folder created by Spark's
    writer, except on local or mounted disks. There Hadoop may spawn a process for every file and folder, so
    tasks write each part directly as a single ``.gz`` file. In both cases ``_SUCCESS`` marks the output complete.
    """
    spark = extracts.sparkSession
    max_name_length, n_extracts, n_lines = extracts.agg(
        F.max(length("file_name")), approx_count_distinct("file_name"), F.count("*")
    ).first()
    value = null_to_empty("cell_value")
    # A blank count distinguishes a value ending in CR from a line ending in CRLF.
    count = coalesce(col("cell_count").cast("string"), when(value.endswith("\r"), " "))
    line = concat_ws("\t", quote_if_needed(value), count)
    bucket = pmod(xxhash64("file_name"), lit(n_extracts // EXTRACTS_PER_SHELF + 1))
    first_line = col("line_no") - pmod("line_no", lit(LINES_PER_PART))
    n_partitions = max(
        2 * spark.sparkContext.defaultParallelism, math.ceil(n_lines / LINES_PER_PART)
    )
    parts = extracts.withColumn("first_line", first_line).repartition(
        n_partitions, "file_name", "first_line"
    )
    parts = parts.withColumns({"shelf": bucket, "line": line})

    if root := resolve_local_path(spark, path):
        lines = _write_parts_on_executors(parts, root)
    else:
        lines = _with_partition_columns(
            parts, math.ceil((max_name_length or 1) / _NAME_CHARS_PER_FOLDER)
        )
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*lines.drop("line").columns).text(path, "gzip")


def _with_partition_columns(parts: DataFrame, n_levels: int) -> DataFrame:
    name_segments = [
        concat(
            substring(
                "file_name", depth * _NAME_CHARS_PER_FOLDER + 1, _NAME_CHARS_PER_FOLDER
            ),
            lit("~"),
        )
        for depth in range(n_levels)
    ]
    name_segments[-1] = concat(name_segments[-1], "first_line")
    partition_cols = {
        f"name_{depth}": segment for depth, segment in enumerate(name_segments)
    }
    sorted_parts = parts.withColumns(partition_cols).sortWithinPartitions(
        "shelf", *partition_cols, "line_no"
    )
    return sorted_parts.select("shelf", *partition_cols, "line")


def _write_parts_on_executors(parts: DataFrame, root: str) -> DataFrame:
    """Return an empty DataFrame that writes the part files as a side effect when evaluated.

    Each part is renamed to its final path only once complete, and every task attempt uses the same final path.
    """

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_name = f".{uuid.uuid4().hex}"
        for part_key, chunks in groupby(_iter_part_chunks(batches), itemgetter(0)):
            target_path = Path(root, _part_file_path(*part_key))
            temp_path = target_path.with_name(temp_name)
            target_path.parent.mkdir(parents=True, exist_ok=True)
            with temp_path.open("wb") as file, gzip.GzipFile(
                "", "wb", 6, file, mtime=0
            ) as gzip_file:
                gzip_file.writelines(text for _, text in chunks)
            temp_path.replace(target_path)
        yield from ()

    text = concat("line", lit("\n")).cast("binary").alias("text")
    sorted_parts = parts.sortWithinPartitions("file_name", "line_no").select(
        "shelf", "file_name", "first_line", text
    )
    return sorted_parts.mapInArrow(write_parts, "shelf long, line string")


def _iter_part_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, bytes]]:
    """Yield ``(shelf, file_name, first_line)`` and the concatenated text of each part's consecutive lines per batch."""
    for batch in filter(len, batches):
        key_changes = [
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("file_name", "first_line")
        ]
        starts = np.flatnonzero(
            np.append(True, pc.or_(*key_changes).to_numpy(zero_copy_only=False))
        )
        part_keys = zip(*batch.drop_columns("text").take(starts).to_pydict().values())
        texts = batch["text"].to_numpy(zero_copy_only=False)
        for part_key, (start, stop) in zip(part_keys, pairwise([*starts, len(batch)])):
            yield part_key, b"".join(texts[start:stop])


def _part_file_path(bucket: int, file_name: str, first_line: int) -> str:
    escaped = quote(file_name, safe="")
    width = _ESCAPED_CHARS_PER_FOLDER
    name_segments = [
        f"name_{offset // width}={escaped[offset : offset + width]}~"
        for offset in range(0, len(escaped) or 1, width)
    ]
    return f"shelf={bucket}/{'/'.join(name_segments)}{first_line}.gz"


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(manifest_name, line_text)`` from a table or from text files."""
    if is_parquet(path):
        return read_parquet(spark, path, "column_manifests")
    return spark.read.text(path).select(
        source_file_name().alias("manifest_name"), col("value").alias("line_text")
    )

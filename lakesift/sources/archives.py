"""Validate and decompress gzip text archives, rejecting corrupt archives entirely.

Spark's built-in reader either fails the job on a corrupt archive or silently keeps the lines before the
corruption. This module validates each archive in full. A valid archive consists of one or more complete gzip
members with correct checksums whose concatenated content is valid UTF-8. Lines end with LF, CRLF or CR.

Gzip is not splittable, so a single task reads each archive. That task streams the data, so memory use does not
grow with archive size, and emits the text in chunks, so downstream work on a large file runs in parallel.
"""

import codecs
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import arrow_udf, col, isnull, posexplode, split

from lakesift.functions.names import decode_path
from lakesift.operators.lookup import Lookup
from lakesift.workspace import materialize_as_table

OK = "ok"
EMPTY = "empty"
BROKEN = "broken"

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1024 * 1024
_CORRUPTION_ERRORS = (zlib.error, EOFError, UnicodeDecodeError)
# These options make Spark's text reader skip decompression and just split the raw gzip bytes on LF.
# A file that cannot be fully read then comes back truncated and is treated as corrupt.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    # The same setting, as named in the shaded Hadoop client that ships with Spark.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
    "lineSep": "\n",
    "ignoreCorruptFiles": "true",
    "ignoreMissingFiles": "true",
}


def with_status(archives: DataFrame) -> DataFrame:
    """Validate ``gz_bytes`` and add a ``status`` column: ``broken``, ``empty`` (only line endings) or ``ok``."""

    @arrow_udf("string")
    def get_status(contents: pa.Array) -> pa.Array:
        return pa.array(map(_get_archive_status, contents.to_pylist()), pa.string())

    # Mark the UDF nondeterministic so Spark does not decompress again for a filter on the result.
    return archives.withColumn("status", get_status.asNondeterministic()("gz_bytes"))


def decompress_lines(valid_archives: DataFrame, key: str) -> DataFrame:
    """Return ``(key, line_no, line_text)`` for rows whose ``gz_bytes`` have already been validated."""

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            archives = zip(*(column.to_pylist() for column in batch.columns))
            chunks = (
                (name, *chunk)
                for name, content in archives
                for chunk in _iter_text_chunks(_iter_byte_chunks(content))
            )
            yield from _to_record_batches(chunks, batch.schema.types[0])

    schema = (
        f"{key} {dict(valid_archives.dtypes)[key]}, lines_before bigint, text string"
    )
    return _lines(
        valid_archives.select(key, "gz_bytes").mapInArrow(decompress_batches, schema),
        key,
    )


def compressed_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for ``unpack_files`` that streams files of any size through the session's file systems."""
    return spark.read.format("text").options(**_PASSTHROUGH_CODEC_OPTIONS)


def unpack_files(packed: DataFrame) -> DataFrame:
    """Return ``(file_name, line_no, line_text)`` for valid ``compressed_reader`` files, decompressing each once."""
    segments = packed.select(
        "_metadata.file_name", "_metadata.file_size", col("value").cast("binary")
    )
    chunks = segments.mapInArrow(
        _decompress_files, "file_name string, lines_before bigint, text string"
    )
    lines = materialize_as_table(
        _lines(chunks.withColumn("file_name", decode_path("file_name")), "file_name")
    )
    corrupt_files = Lookup(lines.where(isnull("line_no")).select("file_name"))
    return (
        corrupt_files.onto(lines, "file_name", "left_anti")
        if corrupt_files.n_rows
        else lines
    )


def _lines(chunks: DataFrame, key: str) -> DataFrame:
    exploded_lines = posexplode(split("text", "\n")).alias("offset", "line_text")
    lines = chunks.repartition(key, "lines_before").select(
        key, "lines_before", exploded_lines
    )
    return lines.select(
        key, (col("lines_before") + col("offset") + 1).alias("line_no"), "line_text"
    )


def _decompress_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each file's text chunks. A chunk with a null ``lines_before`` marks its file as corrupt."""

    def iter_chunks() -> Iterator[tuple]:
        for (name, size), segments in groupby(
            _reassemble_file_bytes(batches), itemgetter(0, 1)
        ):
            try:
                yield from (
                    (name, *chunk)
                    for chunk in _iter_text_chunks(
                        _enforce_file_size(size, map(itemgetter(2), segments))
                    )
                )
            except _CORRUPTION_ERRORS:
                yield name, None, ""

    return _to_record_batches(iter_chunks(), pa.string())


def _reassemble_file_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, bytes]]:
    """Restore the LF delimiters removed by the reader, and yield each file's name, size and bytes per batch."""
    for names, sizes, values in (batch.columns for batch in batches):
        for start, end in pairwise([0, *pc.run_end_encode(names).run_ends.to_pylist()]):
            content = b"\n".join(
                [*values[start:end].to_numpy(zero_copy_only=False), b""]
            )
            yield names[start].as_py(), sizes[start].as_py(), content


def _enforce_file_size(size: int, chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Drop a trailing LF that was not in the file, and raise ``EOFError`` if the read was truncated."""
    for chunk in chunks:
        yield chunk[:size]
        size -= len(chunk)
    if size > 0:
        raise EOFError("the file could not be read to its end")


def _iter_byte_chunks(content: bytes) -> Iterator[bytes]:
    return (
        content[offset : offset + _CHUNK_BYTES]
        for offset in range(0, len(content), _CHUNK_BYTES)
    )


def _get_archive_status(content: bytes | None) -> str:
    try:
        has_text = [
            bool(text.strip("\n"))
            for _, text in _iter_text_chunks(_iter_byte_chunks(content or b""))
        ]
    except _CORRUPTION_ERRORS:
        return BROKEN
    return OK if any(has_text) else EMPTY


def _decompress_strict(archive: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a gzip stream. Unlike ``gzip``, reject zero-byte files and padding after the last member."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    for compressed in archive:
        while compressed:
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_FORMAT)
            yield decompressor.decompress(compressed, _CHUNK_BYTES)
            compressed = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if not decompressor.eof:
        raise EOFError("the archive ends inside a member")


def _iter_text_chunks(archive: Iterable[bytes]) -> Iterator[tuple[int, str]]:
    """Yield ``(lines_before, text)`` chunks of complete lines, up to about 1 MB each."""
    newline_decoder = io.IncrementalNewlineDecoder(None, translate=True)
    lines_before = 0
    partial_line = ""
    for text in codecs.iterdecode(_decompress_strict(archive), "utf-8"):
        complete_lines, separator, partial_line = (
            partial_line + newline_decoder.decode(text)
        ).rpartition("\n")
        if separator:
            yield lines_before, complete_lines
            lines_before += complete_lines.count("\n") + 1
    if remainder := partial_line + newline_decoder.decode("", final=True):
        yield lines_before, remainder.removesuffix("\n")


def _to_record_batches(
    chunks: Iterable[tuple], key_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(
        [("key", key_type), ("lines_before", pa.int64()), ("text", pa.string())]
    )
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk[-1]) + 1
        if size >= _CHUNK_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

"""Store a tokenized corpus as entropy-coded binary blocks that can be decoded independently.

A store is a directory with two datasets. ``frequencies`` is the frequency table shared by all blocks. ``blocks``
holds the blocks in ascending ``doc_id`` order, partitioned by shard. The container format is uncompressed
Parquet, which provides atomic commits on any file system, splittable files and data skipping by document id.

Block layout (all values are little-endian):

====================  ===========================================================================
header                magic, checksum of the frequency table, global token offset (64 bits), and
                      the numbers of documents, checkpoints, lanes and words (32 bits each)
documents             id, number of tokens (64 bits each) and whether the id is present (8 bits)
checkpoints           word offsets, followed by the states of each lane (64 bits each)
words                 the rANS stream (32 bits each)
checksum              CRC-32 of all preceding bytes
====================  ===========================================================================
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, xxhash64

from lakesift.llm.batches import binary_array
from lakesift.llm.documents import doc_id, sanitized_text
from lakesift.llm.rans import (
    EncodedStream,
    RansCoder,
    CorruptBlockError,
    scale_frequencies,
)
from lakesift.llm.tokens import EncodedBatch, Vocabulary
from lakesift.workspace import materialize_as_table

BLOCK_TOKENS = 4_000_000
_MAGIC = b"TRA1"
_HEADER_FORMAT = "<4sIQIIII"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])

_FREQUENCY_SCHEMA = "token_id long, frequency long"
_BLOCK_SCHEMA = (
    "start long, first_doc_id long, last_doc_id long, block binary, shard int"
)
_RAW_BLOCK_SCHEMA = (
    "shard int, shard_start long, n_tokens long, documents binary, ids binary, "
    "token_ids array<long>, counts array<long>"
)
# Rows are megabytes in size, so the writer must check its buffered size after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, path: str, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Tokenize all documents and write their token ids, in ascending ``doc_id`` order, to the new directory ``path``.

    The texts are sorted and tokenized once, into raw blocks of whole documents with about ``block_tokens``
    tokens each. Token counts are aggregated into a corpus-wide frequency table, then each block is encoded
    independently. Only that table and one total per shard are collected to the driver.

    Null or empty text is stored as just the end-of-document token. Null document ids sort first, and rows with
    the same id are all stored, ordered by text hash. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer = vocabulary.encoder(spark)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _build_raw_blocks(tokenizer(batches), block_tokens)

    sorted_docs = (
        docs.select(doc_id(), sanitized_text())
        .withColumn("tie", xxhash64("text"))
        .orderBy("doc_id", "tie")
    )
    raw_blocks = materialize_as_table(
        sorted_docs.mapInArrow(tokenize, _RAW_BLOCK_SCHEMA),
        {**_LARGE_ROW_PARQUET_OPTIONS, "compression": "zstd"},
    )

    token_counts = (
        raw_blocks.select(inline(arrays_zip("token_ids", "counts")))
        .groupBy("token_ids")
        .sum("counts")
    )
    token_ids, counts = (
        column.to_numpy()
        for column in token_counts.toArrow().sort_by("token_ids").columns
    )
    frequencies = scale_frequencies(counts)
    shard_sizes = dict(sorted(raw_blocks.groupBy("shard").sum("n_tokens").collect()))
    shard_starts = dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(token_ids, frequencies)
        for batch in batches:
            for row in range(len(batch)):
                (block,) = batch.slice(row, 1).to_pylist()
                yield _encode_block(
                    block, shard_starts[block["shard"]] + block["shard_start"], coder
                )

    blocks = (
        raw_blocks.drop("token_ids", "counts")
        .mapInArrow(encode, _BLOCK_SCHEMA)
        .sortWithinPartitions("shard", "start")
    )
    blocks.write.options(**_LARGE_ROW_PARQUET_OPTIONS, compression="none").partitionBy(
        "shard"
    ).parquet(f"{path}/blocks")
    # Write the frequency table last so the store cannot be opened until all blocks are committed.
    frequency_table = spark.createDataFrame(
        pa.table({"token_id": token_ids, "frequency": frequencies}), _FREQUENCY_SCHEMA
    )
    frequency_table.coalesce(1).write.parquet(f"{path}/frequencies")


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Decode a store into ``(doc_id, start, n_tokens, ids)``, with ``ids`` as little-endian 32-bit integers.

    ``start`` is the document's global token offset. ``between`` is an inclusive ``doc_id`` range to read; blocks
    outside it are skipped, and decoding begins at the nearest checkpoint. A corrupt block fails the read.
    """
    frequency_table = (
        spark.read.schema(_FREQUENCY_SCHEMA)
        .parquet(f"{path}/frequencies")
        .toArrow()
        .sort_by("token_id")
    )
    token_ids, frequencies = (column.to_numpy() for column in frequency_table.columns)
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    if between:
        blocks = blocks.where(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(token_ids, frequencies)
        for batch in batches:
            for block in batch["block"]:
                yield from _decode_block(block.as_py(), coder, between)

    return blocks.select("block").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _build_raw_blocks(
    batches: Iterator[EncodedBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    offset_in_shard = 0
    for doc_ids, batch_token_ids, bounds in batches:
        documents = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"], documents["has_id"] = (
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
        )
        documents["n_tokens"] = np.diff(bounds)
        block_starts = np.flatnonzero(np.diff(bounds[:-1] // block_tokens, prepend=-1))
        for start, stop in pairwise([*block_starts, len(documents)]):
            token_ids = batch_token_ids[bounds[start] : bounds[stop]]
            counts = np.bincount(token_ids)
            yield pa.record_batch(
                {
                    "shard": pa.array([shard], pa.int32()),
                    "shard_start": [offset_in_shard],
                    "n_tokens": [len(token_ids)],
                    "documents": [documents[start:stop].tobytes()],
                    "ids": [
                        token_ids.astype(
                            "<u2" if len(counts) <= 2**16 else "<u4"
                        ).tobytes()
                    ],
                    "token_ids": [np.flatnonzero(counts)],
                    "counts": [counts[counts > 0]],
                }
            )
            offset_in_shard += len(token_ids)


def _encode_block(
    raw_block: dict, token_offset: int, coder: RansCoder
) -> pa.RecordBatch:
    documents = np.frombuffer(raw_block["documents"], _DOCUMENT_DTYPE)
    stream = coder.encode(
        np.frombuffer(
            raw_block["ids"], f"<u{len(raw_block['ids']) // raw_block['n_tokens']}"
        )
    )
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        coder.checksum,
        token_offset,
        len(documents),
        *stream.states.shape,
        len(stream.words),
    )
    body = header + b"".join(
        section.tobytes()
        for section in (documents, stream.offsets, stream.states, stream.words)
    )
    doc_ids = documents["doc_id"][documents["has_id"]].tolist() or [None]
    return pa.record_batch(
        {
            "start": [token_offset],
            "first_doc_id": pa.array(doc_ids[:1], pa.int64()),
            "last_doc_id": pa.array(doc_ids[-1:], pa.int64()),
            "block": [body + _checksum(body)],
            "shard": pa.array([raw_block["shard"]], pa.int32()),
        }
    )


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(4, "little")


def _parse_block(
    block: bytes, coder: RansCoder
) -> tuple[int, np.ndarray, EncodedStream]:
    if block[:4] != _MAGIC or block[-4:] != _checksum(block[:-4]):
        raise CorruptBlockError("A block does not match its checksum.")
    _, table_checksum, token_offset, n_documents, n_checkpoints, n_lanes, n_words = (
        struct.unpack_from(_HEADER_FORMAT, block)
    )
    if table_checksum != coder.checksum:
        raise CorruptBlockError("A block was written with another frequency table.")
    layout = [
        (_DOCUMENT_DTYPE, n_documents),
        ("<u8", n_checkpoints),
        ("<u8", n_checkpoints * n_lanes),
        ("<u4", n_words),
    ]
    sections = []
    byte_offset = struct.calcsize(_HEADER_FORMAT)
    for dtype, count in layout:
        sections.append(np.frombuffer(block, dtype, count, byte_offset).copy())
        byte_offset += sections[-1].nbytes
    documents, offsets, states, words = sections
    return (
        token_offset,
        documents,
        EncodedStream(words, offsets, states.reshape(-1, n_lanes)),
    )


def _decode_block(
    block: bytes, coder: RansCoder, between: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    token_offset, documents, stream = _parse_block(block, coder)
    bounds = np.concatenate([[0], np.cumsum(documents["n_tokens"])])
    n_tokens = int(bounds[-1])
    if between:
        in_range = (
            documents["has_id"]
            & (documents["doc_id"] >= between[0])
            & (documents["doc_id"] <= between[1])
        )
        rows = np.flatnonzero(in_range)
        if not len(rows):
            return
        documents = documents[rows]
        bounds = bounds[rows[0] : rows[-1] + 2]
    token_ids = coder.decode(stream, n_tokens, int(bounds[0]), int(bounds[-1]))
    yield pa.record_batch(
        {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": token_offset + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": binary_array(token_ids, bounds - bounds[0]),
        }
    )

"""Pack documents into full training sequences with balanced compute cost.

Attention within a document is quadratic in its length, so a sequence of one long document takes longer than
a sequence of many short ones, and a training step waits for its slowest sequence.
"""

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    repeat,
    struct,
    unhex,
    xxhash64,
)

from lakesift.llm.batches import binary_array
from lakesift.llm.documents import doc_id, sanitized_text
from lakesift.llm.tokens import ID_TYPE, Vocabulary

POOL_BYTES = 8 * 1024 * 1024
_PIECE_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary"
_PLACEMENT_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"
_SEQUENCES_PER_POOL = 2**32


class Placement(NamedTuple):
    """Assignment of ``length`` tokens of a piece, beginning at ``start``, to ``offset`` in a sequence."""

    sequence: int
    offset: int
    piece: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    linear_cost: float = 1.0,
    quadratic_cost: float = 1 / 8192,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize documents and pack every token exactly once into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``, ``sequence_id``
    (unique but not consecutive), ``offset`` in the sequence, ``cost``, and ``ids`` as little-endian 32-bit integers.
    A piece of ``n`` tokens costs ``linear_cost * n + quadratic_cost * n**2``.

    A single shuffle hash-partitions the pieces into pools that each cover about ``pool_bytes`` of text. This mixes
    sources, spreads long documents across pools, and makes the result independent of input partitioning. Each pool
    is balanced independently and needs less than one sequence of padding.

    A null or empty text is encoded as just the end token. Duplicate rows and rows with a null id are packed normally,
    other columns are ignored, and empty input returns no pieces.
    """
    if capacity < 1 or pool_bytes < 1:
        raise ValueError("capacity and pool_bytes must be positive.")
    n_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 1
    )
    n_pools = math.ceil(n_bytes / pool_bytes)
    n_partitions = min(
        n_pools, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    encode = vocabulary.encoder(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_split_to_capacity(*encoded, capacity) for encoded in encode(batches))

    def compute_cost(length):
        return linear_cost * length + quadratic_cost * length * length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for pool in _iter_pools(batches, max_tokens=max(pool_bytes, capacity)):
            next_sequence_id = max(
                next_sequence_id, pool["pool"][0].as_py() * _SEQUENCES_PER_POOL
            )
            packed = _pack_pool(pool, next_sequence_id, capacity, compute_cost)
            next_sequence_id = packed["sequence_id"][-1].as_py() + 1
            yield packed

    return (
        docs.select(doc_id(), sanitized_text())
        .mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
        .withColumn("draw", xxhash64("doc_id", "start", "doc_tokens", "ids"))
        .withColumn("pool", pmod("draw", lit(n_pools)).cast("int"))
        .withColumn("length", (F.length("ids") / ID_TYPE.itemsize).cast("long"))
        .repartitionById(n_partitions, "pool")
        .sortWithinPartitions("pool", "draw")
        .mapInArrow(pack_partition, _PLACEMENT_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, ids, lengths)``: padded ids and piece lengths for the attention mask."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("filled")
    )
    pad_hex = np.array([pad_id], ID_TYPE).tobytes().hex()
    padding = unhex(repeat(lit(pad_hex), (capacity - col("filled")).cast("int")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        col("pieces.length").alias("lengths"),
    )


def pack_balanced(
    lengths: Sequence[int], capacity: int, cost: Callable[[int], float]
) -> list[Placement]:
    """Greedily pack pieces into the fewest sequences, longest first, each into the lowest-cost sequence it fits in.

    A piece that does not fit in any sequence is split: it fills the one with the most free space, and the remainder
    is requeued. Ties are broken by lowest piece index and lowest sequence index.
    """
    pending = sorted((-length, piece, 0) for piece, length in enumerate(lengths))
    space_heap = [
        (-capacity, 0.0, sequence)
        for sequence in range(math.ceil(sum(lengths) / capacity))
    ]
    cost_heap, placements = [], []
    while pending:
        neg_length, piece, start = heapq.heappop(pending)
        # Piece lengths never increase, so a sequence that fits this piece also fits any later one.
        while space_heap and (space_heap[0][0] <= neg_length or not cost_heap):
            neg_free_space, load, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (load, sequence, -neg_free_space))
        load, sequence, free_space = heapq.heappop(cost_heap)
        length = min(-neg_length, free_space)
        placements.append(
            Placement(sequence, capacity - free_space, piece, start, length)
        )
        if length < free_space:
            heapq.heappush(
                space_heap, (length - free_space, load + cost(length), sequence)
            )
        if length < -neg_length:
            heapq.heappush(pending, (neg_length + length, piece, start + length))
    return sorted(placements)


def _split_to_capacity(
    doc_ids: pa.Array, ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(doc_offsets)
    n_pieces = -(-doc_tokens // capacity)
    doc_index = np.repeat(np.arange(len(doc_tokens)), n_pieces)
    start = (
        np.arange(len(doc_index)) - (np.cumsum(n_pieces) - n_pieces)[doc_index]
    ) * capacity
    pieces = binary_array(ids, np.append(doc_offsets[doc_index] + start, len(ids)))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "start": start,
            "doc_tokens": doc_tokens[doc_index],
            "ids": pieces,
        }
    )


def _iter_pools(
    batches: Iterator[pa.RecordBatch], max_tokens: int
) -> Iterator[pa.Table]:
    """Yield one table per pool from pieces sorted by pool, splitting any pool that exceeds ``max_tokens``."""
    buffered, current_pool, n_tokens = [], None, 0
    for batch in batches:
        start_row = 0
        for row, (pool, length) in enumerate(
            zip(batch["pool"].to_pylist(), batch["length"].to_pylist())
        ):
            if n_tokens and (pool != current_pool or n_tokens + length > max_tokens):
                yield pa.Table.from_batches([*buffered, batch[start_row:row]])
                buffered, start_row, n_tokens = [], row, 0
            current_pool, n_tokens = pool, n_tokens + length
        buffered.append(batch[start_row:])
    if n_tokens:
        yield pa.Table.from_batches(buffered)


def _pack_pool(
    pool: pa.Table, first_sequence_id: int, capacity: int, cost: Callable
) -> pa.RecordBatch:
    placements = pack_balanced(pool["length"].to_pylist(), capacity, cost)
    sequence, offset, piece, start, length = np.array(placements, np.int64).T
    ids = [np.frombuffer(value.as_buffer(), ID_TYPE) for value in pool["ids"]]
    packed_ids = np.concatenate(
        [ids[p.piece][p.start : p.start + p.length] for p in placements]
    )
    source_rows = pool.drop_columns("ids").take(piece)
    return pa.record_batch(
        {
            "doc_id": source_rows["doc_id"].combine_chunks(),
            "start": source_rows["start"].to_numpy() + start,
            "length": length,
            "doc_tokens": source_rows["doc_tokens"].to_numpy(),
            "sequence_id": first_sequence_id + sequence,
            "offset": offset,
            "cost": cost(length.astype(float)),
            "ids": binary_array(packed_ids, np.cumsum([0, *length])),
        }
    )

"""Remove long repeated passages from the corpus using exact substring deduplication with suffix arrays.

A *window* is a substring of length ``min_bytes``. Identical windows are adjacent in a suffix array, so the
goal is to colocate them in one partition without shuffling a row per byte:

1. Each window has an *anchor*, a shorter substring chosen by content alone (a minimizer), so identical
   windows have identical anchors. Consecutive windows with the same anchor are shuffled as one *fragment*.
2. An anchor that occurs once rules out a duplicate, so only fragments with repeated anchors are extracted.
3. Skewed anchors, shared by too many distinct fragments, are split by re-fragmenting with longer anchors.
4. Fragments are deduplicated and counted, and each task sorts the suffixes for its partition of the anchors.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    count_if,
    length,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)
from xxhash import xxh3_64_intdigest

from lakesift.llm.documents import KEY_TYPE, document_key, text_bytes
from lakesift.llm.suffix_array import WORD_BYTES, SuffixSorter, sliding_uint64_view
from lakesift.operators.lookup import Lookup, salted_join
from lakesift.workspace import materialize_as_table

PARTITION_BYTES = 2 * 1024 * 1024
_WINDOWS_PER_STEP = 1 << 17
_WINDOWS_PER_FRAGMENT = 1024
_FRAGMENTS_PER_BATCH = 10_000
_POSITION_BITS = 24
# 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COMPRESSION_OPTIONS = {"compression": "zstd"}
_FRAGMENT_SCHEMA = (
    f"key {KEY_TYPE}, start long, n_bytes long, anchor long, n_anchors long"
)
_SPAN_REMOVAL_TYPE = (
    "struct<spans: array<struct<start: long, end: long>>, kept: binary>"
)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, share_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or are in the same document. Matches never cross documents.
    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``(start, end)``
    offsets in the UTF-8 text, and the ``kept`` bytes, which may contain partial multibyte characters.
    ``share_bytes`` is the target size of the fragments in one suffix array; it never affects the result.

    Null text is treated as empty. Duplicate rows count as repeats, and ids may be null or non-unique. Other
    columns are ignored, and empty input produces an empty result.
    """
    if not WORD_BYTES <= min_bytes <= 2 ** (_POSITION_BITS - 1):
        raise ValueError(
            f"min_bytes must lie between {WORD_BYTES} and {2 ** (_POSITION_BITS - 1)}."
        )
    texts = docs.select(document_key(), text_bytes())
    anchor_bytes = max(WORD_BYTES, min_bytes // 3)
    fragments = _candidate_fragments(texts, min_bytes, anchor_bytes)
    fragments, distinct_bytes = _split_skewed_anchors(
        fragments, min_bytes, anchor_bytes, share_bytes
    )

    def find_partition_repeats(partition: pa.Table) -> pa.Table:
        return _find_repeated_ranges(partition, min_bytes)

    ranges = materialize_as_table(
        fragments.groupBy("anchor", "fragment", "bytes")
        .agg(count("*").alias("copies"))
        .groupBy(pmod("anchor", lit(max(1, math.ceil(distinct_bytes / share_bytes)))))
        .applyInArrow(
            find_partition_repeats, "fragment binary, copies long, low long, high long"
        )
    )
    span = struct(
        (col("start") + col("low")).alias("start"),
        (col("start") + col("high")).alias("end"),
    )
    occurrences = salted_join(
        fragments.select("key", "start", "fragment"),
        ranges,
        ["fragment"],
        "inner",
        n_facts="copies",
    )
    spans = materialize_as_table(
        occurrences.groupBy("key").agg(collect_set(span).alias("spans"))
    )
    deduplicated = texts.join(spans, "key", "left").withColumn(
        "cut", arrow_udf(_remove_spans, _SPAN_REMOVAL_TYPE)("bytes", "spans")
    )
    return deduplicated.select(
        "key.doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        "cut.spans",
        "cut.kept",
    )


def _candidate_fragments(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    full_texts = texts.withColumn("start", lit(0))
    locations = materialize_as_table(
        _split_into_fragments(full_texts, min_bytes, anchor_bytes, with_bytes=False),
        _COMPRESSION_OPTIONS,
    )
    repeated_anchors = materialize_as_table(
        locations.groupBy("anchor")
        .agg(F.sum("n_anchors").alias("n"))
        .where(col("n") > 1)
    )
    candidates = salted_join(
        locations, repeated_anchors, ["anchor"], "semi", n_facts="n"
    )
    sorted_locations = sort_array(collect_set(struct("start", "n_bytes", "anchor")))
    locations_by_doc = candidates.groupBy("key").agg(sorted_locations.alias("places"))
    candidate_texts = texts.join(materialize_as_table(locations_by_doc), "key")
    return _materialize_fragments(
        candidate_texts.mapInArrow(
            _extract_fragment_bytes,
            f"key {KEY_TYPE}, start long, anchor long, bytes binary",
        )
    )


def _extract_fragment_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = _as_contiguous_buffer(batch["bytes"])
        parent_rows, locations = (
            batch["places"].value_parent_indices().to_numpy(),
            batch["places"].flatten(),
        )
        for offset in range(0, len(locations), _FRAGMENTS_PER_BATCH):
            rows = parent_rows[offset : offset + _FRAGMENTS_PER_BATCH]
            starts, n_bytes, anchors = (
                field.to_numpy()
                for field in locations[offset : offset + _FRAGMENTS_PER_BATCH].flatten()
            )
            content = _substrings(data, bounds[rows] + starts, n_bytes)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "start": starts,
                    "anchor": anchors,
                    "bytes": content,
                }
            )


def _split_skewed_anchors(
    fragments: DataFrame, min_bytes: int, anchor_bytes: int, share_bytes: int
) -> tuple[DataFrame, int]:
    """Lengthen anchors until none has more than ``share_bytes`` of distinct fragments.

    Returns the fragments and their total distinct size in bytes. Stops at the latest when the anchor covers
    the whole window, since distinct windows then no longer share an anchor.
    """
    unskewed_parts, distinct_bytes = [], 0
    while True:
        distinct_fragments = fragments.select(
            "anchor", "fragment", "n_bytes"
        ).distinct()
        anchor_sizes = materialize_as_table(
            distinct_fragments.groupBy("anchor").agg(F.sum("n_bytes").alias("size"))
        )
        is_skewed = (col("size") > share_bytes) & lit(anchor_bytes < min_bytes)
        n_skewed, unskewed_bytes = anchor_sizes.agg(
            count_if(is_skewed), F.sum(when(~is_skewed, col("size")))
        ).first()
        distinct_bytes += unskewed_bytes or 0
        if not n_skewed:
            return (
                reduce(DataFrame.unionByName, unskewed_parts, fragments),
                distinct_bytes,
            )
        skewed_anchors = Lookup(anchor_sizes.where(is_skewed).select("anchor"))
        unskewed_parts.append(skewed_anchors.onto(fragments, "anchor", "anti"))
        anchor_bytes = min_bytes - (min_bytes - anchor_bytes) // 4
        split_fragments = _split_into_fragments(
            skewed_anchors.onto(fragments, "anchor", "semi"),
            min_bytes,
            anchor_bytes,
            with_bytes=True,
        )
        fragments = _materialize_fragments(split_fragments)


def _materialize_fragments(fragments: DataFrame) -> DataFrame:
    content_hash = unhex(sha2("bytes", 256)).alias("fragment")
    size = length("bytes").alias("n_bytes")
    return materialize_as_table(
        fragments.select("key", "start", "anchor", content_hash, size, "bytes"),
        _COMPRESSION_OPTIONS,
    )


def _split_into_fragments(
    texts: DataFrame, min_bytes: int, anchor_bytes: int, with_bytes: bool
) -> DataFrame:
    """Split ``(key, start, bytes)`` rows into fragments so that each window belongs to exactly one fragment."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = _as_contiguous_buffer(batch["bytes"])
            offset_deltas = batch["start"].to_numpy() - bounds[:-1]
            for chunk_start in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_STEP):
                chunk = data[
                    chunk_start : chunk_start + _WINDOWS_PER_STEP + min_bytes - 1
                ]
                rows, starts, n_bytes, anchors, n_anchors = _anchor_runs(
                    chunk, bounds - chunk_start, min_bytes, anchor_bytes
                )
                columns = {
                    "key": batch["key"].take(rows),
                    "start": offset_deltas[rows] + chunk_start + starts,
                }
                columns |= {
                    "n_bytes": n_bytes,
                    "anchor": anchors,
                    "n_anchors": n_anchors,
                }
                if with_bytes:
                    columns["bytes"] = _substrings(chunk, starts, n_bytes)
                yield pa.record_batch(columns)

    schema = f"{_FRAGMENT_SCHEMA}, bytes binary" if with_bytes else _FRAGMENT_SCHEMA
    return texts.select("key", "start", "bytes").mapInArrow(split_batches, schema)


def _as_contiguous_buffer(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return a contiguous view of a binary array's data and the boundary offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return memoryview(data or b"")[bounds[0] : bounds[-1]], bounds - bounds[0]


def _substrings(data: memoryview, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.array(
        [
            data[pos : pos + n].tobytes()
            for pos, n in zip(starts.tolist(), lengths.tolist())
        ],
        pa.binary(),
    )


def _anchor_positions(
    data: memoryview, min_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return each window's minimizer: the leftmost position with the smallest hash, among those where an anchor fits."""
    hashes = (
        sliding_uint64_view(data)[: len(data) - anchor_bytes + 1] * _HASH_MULTIPLIER
    )
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    n_candidates = min_bytes - anchor_bytes + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & (2**_POSITION_BITS - 1)).view(np.int64)


def _anchor_runs(
    data: memoryview, bounds: np.ndarray, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, offset, length, anchor hash and anchor count of each fragment in concatenated texts."""
    positions = _anchor_positions(data, min_bytes, anchor_bytes)
    is_run_start = np.concatenate([[True], positions[1:] != positions[:-1]])
    is_run_start[bounds[(bounds >= 0) & (bounds < len(positions))]] = True
    starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(bounds, starts, side="right") - 1
    n_windows = (
        np.minimum(
            np.append(starts[1:], len(positions)), bounds[rows + 1] - min_bytes + 1
        )
        - starts
    )
    rows, starts, n_windows = (
        values[n_windows > 0] for values in (rows, starts, n_windows)
    )
    hashes = [
        xxh3_64_intdigest(data[pos : pos + anchor_bytes])
        for pos in positions[starts].tolist()
    ]
    anchors = np.array(hashes, np.uint64).view(np.int64)

    # Periodic text produces consecutive runs with the same anchor; merge them, up to a bounded length.
    is_fragment_start = np.ones(len(starts), bool)
    is_fragment_start[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    chunk_ids = (
        starts - np.maximum.accumulate(starts * is_fragment_start)
    ) // _WINDOWS_PER_FRAGMENT
    is_fragment_start[1:] |= chunk_ids[1:] != chunk_ids[:-1]
    first_runs = np.flatnonzero(is_fragment_start)
    n_bytes = np.add.reduceat(n_windows, first_runs) + min_bytes - 1
    return (
        rows[first_runs],
        starts[first_runs],
        n_bytes,
        anchors[first_runs],
        np.diff(first_runs, append=len(starts)),
    )


def _find_repeated_ranges(partition: pa.Table, min_bytes: int) -> pa.Table:
    """Sort the windows of distinct fragments and return the byte ranges covered by duplicate windows."""
    data, bounds = _as_contiguous_buffer(partition["bytes"].combine_chunks())
    n_windows = np.diff(bounds) - min_bytes + 1
    parent_rows = np.repeat(np.arange(len(partition)), n_windows)
    window_starts = np.arange(len(parent_rows)) + parent_rows * (min_bytes - 1)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[window_starts] = pc.greater(partition["copies"], 1).to_numpy()[
        parent_rows
    ]

    sorter = SuffixSorter(bytes(data))
    # Suffixes are bucketed by their first eight bytes, so identical windows are always in the same bucket.
    for suffixes in sorter.sorted_buckets(window_starts):
        matches = sorter.share_prefix(suffixes[:-1], suffixes[1:], min_bytes)
        is_repeated[suffixes[matches]] = is_repeated[suffixes[matches + 1]] = True

    starts, stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    rows = np.searchsorted(bounds, starts, side="right") - 1
    matched_fragments = partition.select(["fragment", "copies"]).take(rows)
    low = starts - bounds[rows]
    high = stops - bounds[rows] + min_bytes - 1
    return matched_fragments.append_column("low", pa.array(low)).append_column(
        "high", pa.array(high)
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    merged_spans = [_merge_spans(doc_spans.as_py() or []) for doc_spans in spans]
    cleaned_texts = (
        _remove_byte_ranges(text.as_py(), ranges)
        for text, ranges in zip(texts, merged_spans)
    )
    columns = [
        pa.array(merged_spans, pa.list_(span_type)),
        pa.array(cleaned_texts, pa.binary(), size=len(texts)),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_byte_ranges(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(offset for byte_range in ranges for offset in byte_range), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))

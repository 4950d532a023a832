"""Find exact duplicate documents with a tree merge of sorted runs of digests.

Each input partition is a run. Each level merges ``fan_in`` adjacent runs into one, which is partitioned into
``fan_in`` times as many digest ranges. As a result, each task exchanges data with only a few others and never
exceeds its initial input size, and even a text with a billion copies takes only one record per run.
"""

import hashlib
import math
import string
from collections.abc import Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    decode,
    lit,
    lower,
    monotonically_increasing_id,
    shiftright,
    substring,
    translate,
    when,
)
from xxhash import xxh3_64_digest

from lakesift.llm.batches import binary_array, map_texts
from lakesift.llm.documents import document_key, keep_documents, text_bytes
from lakesift.operators.lookup import Lookup, salted_join
from lakesift.workspace import materialize_as_table

RECORDS_PER_TASK = 500_000
_SHA256_BYTES = 32
# A signature is the text's SHA-256, followed by its length and an independent checksum to verify matches.
_SIGNATURE_BYTES = _SHA256_BYTES + 4 + 8
# Fields are big-endian so a bytewise sort orders records by signature, with the row to keep first in each group.
_RECORD_DTYPE = np.dtype(
    [
        ("signature", f"S{_SIGNATURE_BYTES}"),
        ("lacks_id", "?"),
        ("rank", ">u8"),
        ("text_hash", ">u8"),
        ("row_id", ">i8"),
        ("size", ">i8"),
    ]
)
# XOR masks that convert between a signed id and an unsigned rank in which the preferred id sorts first.
_RANK_MASKS = {"smallest": np.uint64(2**63), "largest": np.uint64(2**63 - 1)}
_ROW_BITS = 33


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    compare_texts: bool = True,
    fan_in: int = 16,
    records_per_task: int = RECORDS_PER_TASK,
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, and select one row to keep per group.

    Returns one row per input row: ``key``, ``doc_id``, ``keep_id`` (the id selected by ``keep``), ``group_size``,
    ``kept`` and ``text_sha256``. At every level, equal digests merge only if the length and checksum also match.
    With ``compare_texts``, the members of each group are also compared byte by byte, and any mismatch fails
    the job. Disable it to rely on signatures alone and read the corpus only once.

    Null text is treated as empty. Exactly one row per group is ``kept``, even with duplicate rows or ids.
    A row with a null id is kept only if all ids in its group are null. Other columns are ignored, and empty
    input produces an empty result.
    """
    if keep not in _RANK_MASKS or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2.")
    signatures = docs.select(
        document_key(), _signature(text_bytes()).alias("signature")
    )
    rows = materialize_as_table(
        signatures.withColumn("row_id", monotonically_increasing_id())
    )
    groups = materialize_as_table(
        _tree_merge_duplicates(rows, _RANK_MASKS[keep], fan_in, records_per_task)
    )
    joined = salted_join(rows, groups, ["signature"], "left", n_facts="size")
    is_unique = col("size").isNull()
    result = materialize_as_table(
        joined.select(
            "key",
            "key.doc_id",
            when(is_unique, col("key.doc_id"))
            .otherwise(col("keep_id"))
            .alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (is_unique | (col("row_id") == col("keep_row"))).alias("kept"),
            lower(F.hex(substring("signature", 1, _SHA256_BYTES))).alias("text_sha256"),
        )
    )
    if compare_texts:
        _check_hash_collisions(docs, result.where(col("group_size") > 1))
    return result


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate documents, keeping one full row per group. ``options`` are passed to ``find_exact_duplicates``."""
    return keep_documents(docs, find_exact_duplicates(docs, **options).where("kept"))


def _signature(content: Column) -> Column:
    def compute_signatures(texts: pa.Array) -> list[bytes]:
        lowercased = (text.lower() for text in texts.to_pylist())
        return [
            hashlib.sha256(text).digest() + len(text).to_bytes(4) + xxh3_64_digest(text)
            for text in lowercased
        ]

    return map_texts(content, lambda: compute_signatures, pa.binary())


def _tree_merge_duplicates(
    rows: DataFrame, rank_mask: np.uint64, fan_in: int, records_per_task: int
) -> DataFrame:
    """Return ``(signature, keep_id, keep_row, size)`` for each group of two or more rows."""
    rows = rows.select(
        "key.*", "signature", "row_id", shiftright("row_id", _ROW_BITS).alias("run")
    )
    max_run, max_offset = rows.agg(
        F.max("run"), F.max(col("row_id") % 2**_ROW_BITS)
    ).first()
    n_runs = (max_run or 0) + 1
    tasks_per_run = (max_offset or 0) // records_per_task + 1

    def count_ranges(span: int) -> int:
        return min(span, n_runs) * tasks_per_run

    span, run_schema = fan_in, "run long, range long, records binary"
    runs = rows.mapInArrow(
        partial(_build_initial_runs, rank_mask, fan_in, count_ranges(span)), run_schema
    )
    while math.ceil(n_runs / span) > 1:
        span *= fan_in
        runs = runs.groupBy("run", "range").applyInArrow(
            _make_merge_stage(fan_in, count_ranges(span)), run_schema
        )

    def merge_final_level(segments: pa.Table) -> pa.Table:
        return _to_group_table(_merge_runs(_deserialize_records(segments)), rank_mask)

    result_schema = "signature binary, keep_id long, keep_row long, size long"
    return runs.groupBy("run", "range").applyInArrow(merge_final_level, result_schema)


def _build_initial_runs(
    rank_mask: np.uint64, fan_in: int, n_ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = np.ones(len(batch), _RECORD_DTYPE)
        records["signature"], records["lacks_id"] = (
            batch["signature"].to_pylist(),
            batch["doc_id"].is_null(),
        )
        records["rank"] = (
            batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ rank_mask
        )
        records["text_hash"], records["row_id"] = (
            batch["text_hash"].to_numpy().view(np.uint64),
            batch["row_id"],
        )
        run_ids = batch["run"].to_numpy()
        for run in np.unique(run_ids):
            yield _partition_run(
                _merge_runs(records[run_ids == run]), run // fan_in, n_ranges
            )


def _make_merge_stage(fan_in: int, n_ranges: int):
    def merge_and_partition(segments: pa.Table) -> pa.Table:
        return pa.table(
            _partition_run(
                _merge_runs(_deserialize_records(segments)),
                segments["run"][0].as_py() // fan_in,
                n_ranges,
            )
        )

    return merge_and_partition


def _deserialize_records(segments: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(segments["records"].to_pylist()), _RECORD_DTYPE)


def _merge_runs(records: np.ndarray) -> np.ndarray:
    """Merge concatenated sorted runs, keeping the first record per signature and summing the group sizes."""
    # NumPy's stable sort uses Timsort for strings, which detects and merges presorted runs.
    merged = np.sort(records.view(f"S{_RECORD_DTYPE.itemsize}"), kind="stable").view(
        _RECORD_DTYPE
    )
    group_starts = np.flatnonzero(
        np.concatenate([[True], merged["signature"][1:] != merged["signature"][:-1]])
    )
    deduplicated = merged[group_starts]
    deduplicated["size"] = np.add.reduceat(merged["size"], group_starts)
    return deduplicated


def _partition_run(records: np.ndarray, run: int, n_ranges: int) -> pa.RecordBatch:
    """Range-partition a sorted run by digest for the tasks at the next merge level."""
    prefixes = records["signature"].astype("S4").view(">u4").astype(np.int64)
    ranges, range_starts = np.unique(prefixes * n_ranges >> 32, return_index=True)
    segments = binary_array(records, np.append(range_starts, len(records)))
    return pa.record_batch(
        {"run": np.full(len(ranges), run), "range": ranges, "records": segments}
    )


def _to_group_table(records: np.ndarray, rank_mask: np.uint64) -> pa.Table:
    records = records[records["size"] > 1]
    return pa.table(
        {
            "signature": binary_array(
                records["signature"].copy(), np.arange(len(records) + 1)
            ),
            "keep_id": pa.array(
                (records["rank"] ^ rank_mask).view(np.int64),
                mask=records["lacks_id"].copy(),
            ),
            "keep_row": records["row_id"].astype(np.int64),
            "size": records["size"].astype(np.int64),
        }
    )


def _check_hash_collisions(docs: DataFrame, duplicates: DataFrame) -> None:
    """Raise if the number of distinct lowercased texts among the duplicates differs from the number of groups."""
    key_stats = duplicates.groupBy("key").agg(
        count("*").alias("n"), bool_or("kept").alias("kept")
    )
    key_lookup = Lookup(key_stats, n_groups=count_if("kept"))
    texts = docs.select(document_key(), text_bytes())
    distinct_texts = (
        key_lookup.onto(texts, "key", "semi", n_facts="n").select("bytes").distinct()
    )
    lowercased = translate(
        decode("bytes", "ISO-8859-1"), string.ascii_uppercase, string.ascii_lowercase
    )
    if (
        distinct_texts.select(lowercased).distinct().count()
        != key_lookup.measures["n_groups"]
    ):
        raise RuntimeError("Different texts have the same signature.")

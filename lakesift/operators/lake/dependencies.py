"""Discover approximate functional dependencies between columns of the same file."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, get, greatest

from lakesift.functions.numbers import share_at_most
from lakesift.operators.lake.blocks import factorize_cells, short_form
from lakesift.operators.lake.cells import Lake
from lakesift.operators.lookup import Lookup
from lakesift.workspace import materialize

_PAIR_KEY = ["from_index", "to_index"]


def functional_dependencies(
    lake: Lake,
    max_violations: Fraction = Fraction(5, 100),
    max_distinct: Fraction = Fraction(1, 2),
    max_constant: Fraction = Fraction(9, 10),
) -> DataFrame:
    """Return the column pairs in which the source determines the target after removing a few violating rows.

    Thresholds are fractions of the file's row count. Sources with more than ``max_distinct`` distinct
    values and targets whose most frequent value exceeds ``max_constant`` are excluded, because the dependency
    would hold trivially. Most other pairs are pruned using column statistics before a second scan: the
    violation count is at least the target's distinct count minus the source's, and at least the
    frequency of the source's mode minus that of the target's.

    Each task then counts violations within its local blocks of rows, without a shuffle. The sum is a
    lower bound, and is exact for a file contained in one block. Only the pairs that remain undecided are
    verified against all rows.
    """
    key, n_rows = lake.key, col("n_rows")
    aggregations = [
        F.sum("n").alias("n_rows"),
        count("*").alias("distinct"),
        F.max("n").alias("commonest"),
    ]
    column_stats = materialize(
        lake.value_counts().groupBy(*lake.column_key).agg(*aggregations)
    )

    def select_side(prefix: str, is_eligible: Column) -> DataFrame:
        return column_stats.where(is_eligible).toDF(
            key,
            f"{prefix}_index",
            "n_rows",
            f"{prefix}_distinct",
            f"{prefix}_commonest",
        )

    sources = select_side("from", share_at_most(col("distinct"), max_distinct, n_rows))
    targets = select_side("to", share_at_most(col("commonest"), max_constant, n_rows))
    min_violations = greatest(
        col("to_distinct") - col("from_distinct"),
        col("from_commonest") - col("to_commonest"),
    )
    is_candidate = (col("from_index") != col("to_index")) & share_at_most(
        min_violations, max_violations, n_rows
    )
    pair_key = [key, *_PAIR_KEY]
    candidates = materialize(
        sources.join(targets, [key, "n_rows"])
        .where(is_candidate)
        .select(*pair_key, "n_rows")
    )

    rows = lake.rows().select(key, "cells")
    within_threshold = share_at_most(col("n_violations"), max_violations, n_rows)
    block_totals = (
        _count_block_violations(candidates, rows, key)
        .groupBy(*pair_key)
        .agg(
            F.sum("n_violations").alias("n_violations"),
            (count("*") == 1).alias("is_exact"),
        )
    )
    remaining = Lookup(candidates.join(block_totals, pair_key).where(within_threshold))

    value_cols = [
        short_form(get("cells", col(f"{prefix}_index"))).alias(f"{prefix}_value")
        for prefix in ("from", "to")
    ]
    joint_counts = (
        remaining.where(~col("is_exact"))
        .select(*pair_key)
        .onto(rows, key)
        .groupBy(*pair_key, *value_cols)
        .count()
    )
    per_value = joint_counts.groupBy(*pair_key, "from_value").agg(
        F.sum("count").alias("n"), F.max("count").alias("kept")
    )
    exact_counts = per_value.groupBy(*pair_key).agg(
        F.sum("n").alias("n_rows"), F.sum(col("n") - col("kept")).alias("n_violations")
    )
    return exact_counts.where(within_threshold).unionByName(
        remaining.rows.where("is_exact").drop("is_exact")
    )


def _count_block_violations(
    candidates: DataFrame, rows: DataFrame, key: str
) -> DataFrame:
    """Count each column pair's violations per file within each Arrow batch."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_codes = batch[key].dictionary_encode().indices.to_numpy()
            results = []
            for block in np.split(
                np.argsort(file_codes, kind="stable"),
                np.cumsum(np.bincount(file_codes))[:-1],
            ):
                first_row = block[0]
                codes = factorize_cells(
                    batch["cells"].take(block).flatten(), len(batch["cells"][first_row])
                )
                sources, targets = (
                    batch[index_col][first_row].as_py() for index_col in _PAIR_KEY
                )
                results += [
                    (first_row, a, b, _count_violations(codes[a], codes[b]))
                    for a in sources
                    for b in targets
                    if a != b
                ]
            first_rows, *columns = np.array(results, np.int64).T
            yield pa.record_batch(
                [batch[key].take(first_rows), *columns],
                [key, *_PAIR_KEY, "n_violations"],
            )

    candidate_indices = Lookup(
        candidates.groupBy(key).agg(
            *(collect_set(index_col).alias(index_col) for index_col in _PAIR_KEY)
        )
    )
    schema = f"{key} {dict(rows.dtypes)[key]}, from_index bigint, to_index bigint, n_violations bigint"
    return candidate_indices.onto(rows, key).mapInArrow(count_per_batch, schema)


def _count_violations(source: np.ndarray, target: np.ndarray) -> int:
    pairs, counts = np.unique(source << 32 | target, return_counts=True)
    return (
        len(source)
        - np.maximum.reduceat(
            counts, np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
        ).sum()
    )

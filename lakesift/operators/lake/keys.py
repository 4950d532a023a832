"""Discover candidate keys: columns and column combinations that uniquely identify the rows of a file."""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lakesift.operators.lake.blocks import factorize_cells, combine_codes, short_form
from lakesift.operators.lake.cells import Lake, count_values
from lakesift.operators.lake.statistics import compute_completeness
from lakesift.operators.lookup import Lookup
from lakesift.workspace import materialize, materialize_with_metrics

MAX_KEY_SIZE = 3
# Approximate number of cells sampled per file to prune candidates. Each cell takes at most 64 bytes.
SAMPLE_CELLS = 250_000


def find_key_candidates(lake: Lake) -> DataFrame:
    """Return the columns that have no duplicate raw values."""
    return (
        compute_completeness(lake)
        .where("is_key")
        .select(
            *lake.column_key,
            "column_name",
            col("n_distinct").alias("n_rows"),
            (col("n_empty") > 0).alias("has_empty"),
        )
    )


def find_minimal_composite_keys(
    lake: Lake, trial_cells: int = SAMPLE_CELLS
) -> DataFrame:
    """Return the smallest unique column sets, for files whose smallest key has 2 or 3 columns.

    Forty columns yield about ten thousand triples, too many to check against every row. A single duplicate
    pair disqualifies a set, so candidates are the smallest sets that are unique in a bounded sample of each
    file. If the sample covers the whole file, the candidates are final. For larger files, sets whose combined
    cardinality is too low are pruned, and the rest are validated against all rows in order of size.
    The result is exact.
    """
    key = lake.key
    n_parts = ceil(col("n_lines") * F.size("header") / trial_cells)
    rows = lake.rows().select(
        key, "cells", (pmod(xxhash64("line_no"), n_parts) == 0).alias("in_trial")
    )
    files = lake.files.rows.select(
        key, F.size("header").alias("width"), n_parts.alias("n_parts")
    ).where("width > 1")

    is_large = col("n_parts") > 1
    candidates, metrics = materialize_with_metrics(
        _generate_candidate_keys(files, rows, key, 1), n_open=count_if(is_large)
    )
    keys = candidates.where(~is_large & (F.size("columns") > 1)).select(
        key, "columns", "n_rows"
    )
    if metrics["n_open"]:
        pending = _find_files_without_single_key(
            Lookup(files.join(candidates.where(is_large), key, "left_semi")), rows, key
        )
        for size in range(2, MAX_KEY_SIZE + 1):
            column_sets = _generate_candidate_keys(
                pending.rows, pending.onto(rows, key, "left_semi"), key, size
            ).select(key, "columns")
            unique_sets = _filter_unique_sets(
                column_sets.where(F.size("columns") == size).join(pending.rows, key),
                rows,
                key,
            )
            keys = keys.union(unique_sets)
            pending = Lookup(pending.rows.join(unique_sets, key, "left_anti"))

    indexes = concat_ws(",", col("columns").cast("array<string>")).alias(
        "column_indexes"
    )
    return keys.select(key, indexes, F.size("columns").alias("key_size"), "n_rows")


def _generate_candidate_keys(
    files: DataFrame, rows: DataFrame, key: str, min_size: int
) -> DataFrame:
    """Return ``(key, n_parts, columns, n_rows)`` for the smallest column sets that are unique in each file's sample."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = []
            for row_index, (width, cells) in enumerate(
                zip(batch["width"].to_pylist(), batch["cells"])
            ):
                codes = factorize_cells(cells.values, width)
                candidates += [
                    (row_index, columns, codes.shape[1])
                    for columns in find_smallest_unique_sets(codes, min_size)
                ]
            if candidates:
                row_indexes, columns, n_rows = map(list, zip(*candidates))
                file_fields = {
                    name: batch[name].take(row_indexes) for name in (key, "n_parts")
                }
                yield pa.record_batch(
                    {
                        **file_fields,
                        "columns": pa.array(columns, pa.list_(pa.int32())),
                        "n_rows": n_rows,
                    }
                )

    sample_by_file = rows.where("in_trial").groupBy(key)
    sampled_cells = sample_by_file.agg(
        flatten(collect_list(transform("cells", short_form))).alias("cells")
    )
    samples = files.join(sampled_cells.hint("merge"), key, "left").withColumn(
        "cells", coalesce("cells", array())
    )
    schema = f"{key} {dict(files.dtypes)[key]}, n_parts bigint, columns array<int>, n_rows bigint"
    return samples.select(key, "n_parts", "width", "cells").mapInArrow(
        find_candidates, schema
    )


def find_smallest_unique_sets(
    codes: np.ndarray, min_size: int = 1
) -> list[tuple[int, ...]]:
    """Return the smallest unique sets of ``min_size`` to ``MAX_KEY_SIZE`` columns in a factorized matrix."""
    if _find_duplicate_pair(codes) is not None:
        return []
    # Bit i of a column's mask is set if the i-th duplicate pair found so far matches on that column.
    match_masks, n_pairs = [0] * len(codes), 0
    for size in range(min_size, MAX_KEY_SIZE + 1):
        unique_sets = []
        for columns in combinations(range(len(codes)), size):
            if reduce(and_, (match_masks[column] for column in columns)):
                continue
            duplicate_pair = _find_duplicate_pair(codes[list(columns)])
            if duplicate_pair is None:
                unique_sets.append(columns)
                continue
            for column in np.flatnonzero(np.equal(*codes[:, duplicate_pair].T)):
                match_masks[column] |= 1 << n_pairs
            n_pairs += 1
        if unique_sets:
            return unique_sets
    return []


def _find_duplicate_pair(codes: np.ndarray) -> np.ndarray | None:
    row_codes = combine_codes(codes)
    sorted_codes = np.sort(row_codes)
    duplicates = sorted_codes[1:][sorted_codes[1:] == sorted_codes[:-1]]
    return np.flatnonzero(row_codes == duplicates[0])[:2] if len(duplicates) else None


def _find_files_without_single_key(files: Lookup, rows: DataFrame, key: str) -> Lookup:
    """Return the files that have no unique column.

    Adds ``n_rows`` and the per-column arrays ``distinct`` (cardinality) and ``commonest`` (highest value count).
    """
    cells = files.onto(rows, key, "left_semi").select(
        key, posexplode("cells").alias("column_index", "cell_value")
    )
    count_aggs = [
        F.sum("n").alias("n_rows"),
        count("*").alias("distinct"),
        F.max("n").alias("commonest"),
    ]
    column_stats = (
        count_values(cells, [key, "column_index"])
        .groupBy(key, "column_index")
        .agg(*count_aggs)
    )
    sorted_stats = sort_array(
        collect_list(struct("column_index", "distinct", "commonest"))
    )
    per_file = column_stats.groupBy(key, "n_rows").agg(sorted_stats.alias("each"))
    files_without_key = per_file.select(
        key, "n_rows", "each.distinct", "each.commonest"
    ).where(array_min("commonest") > 1)
    return Lookup(files_without_key.join(files.rows, key))


def _filter_unique_sets(candidates: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return ``(key, columns, n_rows)`` for the candidate sets that are unique across the whole file.

    Duplicates match on every column of a set, so rows can be partitioned by one of those columns (``lead``).
    Each partition checks all sets with that lead column, which replicates a row once per lead instead of once
    per set. A skewed lead column is salted to avoid oversized partitions. Salted partitions can only disprove
    uniqueness, so the few remaining candidates are verified with a Spark group-by count.
    """

    def get_column_stats(stat_name: str) -> Column:
        return transform("columns", lambda column: get(stat_name, column))

    n_combinations = aggregate(
        get_column_stats("distinct"),
        lit(1.0),
        lambda product, distinct: product * distinct,
    )
    least_skewed = array_min(
        arrays_zip(get_column_stats("commonest").alias("commonest"), "columns")
    )
    n_salts = ceil(least_skewed["commonest"] * col("n_parts") / col("n_rows")).alias(
        "n_salts"
    )
    feasible = candidates.where(n_combinations >= col("n_rows"))
    with_lead = materialize(
        feasible.select(
            key,
            "columns",
            "n_rows",
            "n_parts",
            least_skewed["columns"].alias("lead"),
            n_salts,
        )
    )

    is_salted = col("n_salts") > 1
    passed_partition_check = with_lead.join(
        _find_non_unique_by_partition(with_lead, rows, key),
        [key, "columns"],
        "left_anti",
    )
    remaining, metrics = materialize_with_metrics(
        passed_partition_check, n_unsure=count_if(is_salted)
    )
    if metrics["n_unsure"]:
        remaining = materialize(
            remaining.join(
                _find_non_unique_by_count(remaining.where(is_salted), rows, key),
                [key, "columns"],
                "anti",
            )
        )
    return remaining.select(key, "columns", "n_rows")


def _find_non_unique_by_partition(
    candidates: DataFrame, rows: DataFrame, key: str
) -> DataFrame:
    def find_non_unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, (used_columns, column_sets, lines) in enumerate(
                zip(batch["used"].to_pylist(), batch["sets"], batch["lines"])
            ):
                codes = factorize_cells(
                    pc.split_pattern(lines.values, "\n").flatten(), len(used_columns)
                )
                has_duplicates = [
                    _find_duplicate_pair(codes[indexes]) is not None
                    for indexes in np.searchsorted(used_columns, column_sets.as_py())
                ]
                non_unique = column_sets.values.filter(has_duplicates)
                yield pa.record_batch(
                    {
                        key: batch[key].take(np.full(len(non_unique), row_index)),
                        "columns": non_unique,
                    }
                )

    by_lead = candidates.groupBy(key, "lead", "n_parts", "n_salts").agg(
        collect_list("columns").alias("sets")
    )
    lead_lookup = Lookup(
        by_lead.withColumn("used", sort_array(array_distinct(flatten("sets"))))
    )
    compact_rows = rows.select(
        key,
        xxhash64("cells").alias("row_hash"),
        transform("cells", short_form).alias("cells"),
    )
    replicated_rows = lead_lookup.select(
        key, "lead", "n_parts", "n_salts", "used"
    ).onto(compact_rows, key)
    partition_id = pmod(
        xxhash64(get("cells", col("lead")), pmod("row_hash", "n_salts")), "n_parts"
    )
    serialized_row = array_join(
        transform("used", lambda column: get("cells", column)), "\n"
    )
    partitions = replicated_rows.groupBy(key, "lead", partition_id).agg(
        collect_list(serialized_row).alias("lines")
    )
    to_validate = lead_lookup.onto(partitions, [key, "lead"]).select(
        key, "used", "sets", "lines"
    )
    return to_validate.mapInArrow(
        find_non_unique, candidates.select(key, "columns").schema.simpleString()
    ).distinct()


def _find_non_unique_by_count(
    candidates: DataFrame, rows: DataFrame, key: str
) -> DataFrame:
    values = transform("columns", lambda column: short_form(get("cells", column)))
    value_counts = (
        Lookup(candidates.select(key, "columns"))
        .onto(rows, key)
        .groupBy(key, "columns", values)
        .count()
    )
    return value_counts.where(col("count") > 1).select(key, "columns").distinct()

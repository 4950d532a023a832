"""Match each weighted set to the larger set it overlaps most, without materializing all pairs."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from lakesift.operators.lookup import Lookup

# Sets with more words than this are sharded, so that they never have to fit in a single task.
WORDS_PER_PIECE = 100_000


def find_largest_overlaps(
    queries: DataFrame, candidates: DataFrame, n_blocks: int
) -> DataFrame:
    """Return the ``best`` match for each query set ``a``: the largest ``(n, partner)`` among higher-ranked candidates.

    Candidates are rows ``(word, standing)`` and queries are ``(word, standing, count)``. Sets are ranked by
    ``standing``, the struct ``(size, a)``. The overlap ``n`` is the sum of the query's counts for the shared words.

    Each side is hash-partitioned into ``n_blocks``. A task processes a *tile* (one block from each side), sums its
    overlaps and returns only the best matches. A word is sent only to the tiles where it occurs on both sides.
    """
    words_per_shard = WORDS_PER_PIECE
    is_query = col("count") > 0
    combined = queries.select("word", "standing.*", "count").union(
        candidates.select("word", "standing.*", lit(0))
    )
    shard = pmod(xxhash64("word"), ceil(col("size") / words_per_shard))
    with_block = combined.withColumn("block", pmod(xxhash64("a", shard), lit(n_blocks)))
    block = col("block")
    other_block = col("other")
    word_blocks = with_block.groupBy("word").agg(
        collect_set(when(is_query, block)).alias("seeking"),
        collect_set(when(~is_query, block)).alias("holding"),
        F.count("*").alias("n_sets"),
    )
    word_index = Lookup(
        word_blocks.where(F.size("seeking") > 0).withColumn(
            "word_id", monotonically_increasing_id()
        )
    )
    opposite_blocks = when(is_query, col("holding")).otherwise(col("seeking"))
    replicated = word_index.onto(with_block, "word", n_facts="n_sets").withColumn(
        "other", explode(opposite_blocks)
    )
    tile_id = when(is_query, block * n_blocks + other_block).otherwise(
        other_block * n_blocks + block
    )
    tiles = replicated.select(
        tile_id.alias("tile"), "word_id", "size", "a", "count"
    ).repartition(n_blocks**2, "tile")

    def process_tile(tile: pa.Table) -> pa.Table:
        return _compute_tile_overlaps(tile, words_per_shard)

    partials = tiles.groupBy("tile").applyInArrow(
        process_tile, "seeker long, size long, a long, n long"
    )
    overlaps = partials.groupBy("seeker", struct("size", "a").alias("partner")).agg(
        F.sum("n").alias("n")
    )
    return overlaps.groupBy(col("seeker").alias("a")).agg(
        F.max(struct("n", "partner")).alias("best")
    )


def _compute_tile_overlaps(tile: pa.Table, words_per_shard: int) -> pa.Table:
    """Return each query's overlap with its best unsharded candidate, and its partial overlap with each sharded one."""
    word_id, size, set_id, count = (
        tile[name].to_numpy() for name in ("word_id", "size", "a", "count")
    )
    ids, first_index, inverse = np.unique(
        set_id, return_index=True, return_inverse=True
    )
    sort_order = np.lexsort((ids, size[first_index]))[::-1]
    ids, sizes, rank = (
        ids[sort_order],
        size[first_index][sort_order],
        np.argsort(sort_order)[inverse],
    )
    n_sharded = np.count_nonzero(sizes > words_per_shard)

    word_offset = np.unique(word_id, return_inverse=True)[1] * len(ids)
    postings = np.sort((word_offset + rank)[count == 0])
    candidate_ranks = postings % len(ids)
    query_rows = np.flatnonzero(count)
    query_rows = query_rows[np.argsort(rank[query_rows])]
    word_offset, rank, weight = (
        word_offset[query_rows],
        rank[query_rows],
        count[query_rows].astype(float),
    )
    posting_start = np.searchsorted(postings, word_offset)
    n_higher = np.searchsorted(postings, word_offset + rank) - posting_start

    results = []
    for start, stop in pairwise(np.flatnonzero(np.diff(rank, prepend=-1, append=-1))):
        lengths = n_higher[start:stop]
        ends = lengths.cumsum()
        hits = candidate_ranks[
            (posting_start[start:stop] - ends + lengths).repeat(lengths)
            + np.arange(ends[-1])
        ]
        overlap = np.bincount(hits, weight[start:stop].repeat(lengths))
        matches = overlap[:n_sharded].nonzero()[0].tolist()
        if len(overlap) > n_sharded:
            matches.append(n_sharded + overlap[n_sharded:].argmax())
        results += [
            (rank[start], match_rank, overlap[match_rank]) for match_rank in matches
        ]
    query_rank, match_rank, n = np.array(results, np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "seeker": ids[query_rank],
            "size": sizes[match_rank],
            "a": ids[match_rank],
            "n": n,
        }
    )

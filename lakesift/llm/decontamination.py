"""Find documents that contain most of a benchmark item, even with its passages reordered or scattered.

A *seed* is an n-gram of ``min_match`` words, the shortest possible tile. A single scan reduces the corpus to
*excerpts*: the words covered by seeds that pass the benchmark's Bloom filter. A join on seeds generates candidate
document-item pairs, and greedy string tiling measures how much of the item each document covers.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    rank,
    sequence,
    shiftright,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType
from xxhash import xxh3_64_intdigest

from lakesift.llm.batches import map_texts
from lakesift.llm.documents import document_key, drop_documents, sanitized_text
from lakesift.llm.tiling import greedy_tiles
from lakesift.llm.words import split_words
from lakesift.operators.lookup import Lookup
from lakesift.workspace import materialize_as_table

# Cap the Bloom filter at 32 MB. Saturation sends more false positives to the join, but causes no false negatives.
MAX_FILTER_BITS = 2**28
_FILTER_BITS_PER_SEED = 1024
_PROBE_SHIFTS = (0, 32)
# Base of the seeds' polynomial hash: 2**64 divided by the golden ratio.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_ITEM_TYPE = pa.struct(
    [("words", pa.list_(pa.binary())), ("seeds", pa.list_(pa.int64()))]
)
_EXCERPT_TYPE = pa.struct([*_ITEM_TYPE, ("positions", pa.list_(pa.int64()))])
_TILE_TYPE = pa.struct(
    [("item_start", pa.int64()), ("doc_start", pa.int64()), ("length", pa.int64())]
)


class Contamination:
    """Detects overlaps between a corpus and a benchmark with columns ``(item_id, text)``.

    Words are lowercased sequences of letters and digits. A document *leaks* an item if tiles of at least
    ``min_match`` words cover ``min_coverage`` of the item and at least ``min_words`` words (all words, if the item
    is shorter). Candidate filtering before tiling has no false negatives.

    Null texts, and texts or items with fewer than ``min_match`` words, never match. Items are deduplicated.
    Ids may be null or duplicated on either side; different texts with the same id are evaluated separately.
    Other columns are ignored, and an empty corpus or benchmark has no leaks.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        min_match: int = 4,
        min_coverage: float = 0.5,
        min_words: int = 10,
        max_filter_bits: int = MAX_FILTER_BITS,
    ):
        if min_match < 1 or not 0 < min_coverage <= 1:
            raise ValueError(
                "min_match must be positive, and min_coverage above 0 and at most 1."
            )
        items = _prepare_benchmark_items(benchmark, min_match, min_coverage, min_words)
        make_finder = partial(
            _make_excerpt_finder, _build_bloom_filter(items, max_filter_bits), min_match
        )
        excerpts = docs.select(
            document_key(),
            map_texts(sanitized_text(), make_finder, _EXCERPT_TYPE).alias("excerpt"),
        )
        self._docs = docs
        self._excerpts = materialize_as_table(excerpts.select("key", "excerpt.*"))
        candidates = self._excerpts.where(size("seeds") > 0).dropDuplicates(["key"])
        self._leaks = materialize_as_table(
            _tile_candidates(materialize_as_table(candidates), items, min_match)
        )

    def leaks(self) -> DataFrame:
        """Return ``(doc_id, item_id, coverage, tiles)``; each tile is ``(item_start, doc_start, length)`` in words."""
        return self._leaks.select("key.doc_id", "item_id", "coverage", "tiles")

    def flags(self) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, ``n_items``, and the best ``item_id`` and ``coverage`` per input row.

        Ties are broken by the smallest item id. Clean documents have a null item id and a coverage of 0.
        """
        best_match = F.min(
            struct((-col("coverage")).alias("order"), "item_id", "coverage")
        )
        summary = self._leaks.groupBy("key").agg(
            count("*").alias("n_items"), best_match.alias("best")
        )
        return self._excerpts.join(summary, "key", "left").select(
            "key.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            coalesce("best.coverage", lit(0.0)).alias("coverage"),
        )

    def clean_documents(self) -> DataFrame:
        """Return the uncontaminated input rows unchanged."""
        return drop_documents(self._docs, self._leaks)


def _compute_seed_hashes(words: list[bytes], min_match: int) -> np.ndarray:
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_seeds = max(0, len(words) - min_match + 1)
    seeds = hashes[:n_seeds]
    for offset in range(1, min_match):
        seeds = seeds * _HASH_BASE + hashes[offset : offset + n_seeds]
    return seeds.view(np.int64)


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int, min_coverage: float, min_words: int
) -> DataFrame:
    """Return ``(item, item_words, item_seeds, needed)``, where ``needed`` is the leak threshold in matched words."""

    def parse_items(texts: pa.Array) -> list[tuple]:
        return [
            (words, _compute_seed_hashes(words, min_match))
            for words in split_words(texts, digits=True)
        ]

    texts = benchmark.select("item_id", sanitized_text()).distinct()
    item_key = struct("item_id", xxhash64("text").alias("text_hash"))
    parsed = texts.select(
        item_key.alias("item"),
        map_texts(col("text"), lambda: parse_items, _ITEM_TYPE).alias("parsed"),
    )
    n_words = size("parsed.words")
    threshold = greatest(
        ceil(F.round(min_coverage * n_words, 9)), least(n_words, lit(min_words)), lit(1)
    )
    items = parsed.select("item", "parsed.words", "parsed.seeds", threshold)
    return materialize_as_table(
        items.toDF("item", "item_words", "item_seeds", "needed")
    )


def _build_bloom_filter(items: DataFrame, max_bits: int) -> Broadcast:
    """Build and broadcast a Bloom filter of all benchmark seeds, stored as 64-bit blocks."""
    seeds = items.select(explode("item_seeds").alias("seed"))
    n_blocks = max(1, min(max_bits, seeds.count() * _FILTER_BITS_PER_SEED) // 64)
    probes = [
        pmod(shiftright("seed", shift), lit(n_blocks * 64)) for shift in _PROBE_SHIFTS
    ]
    bits = seeds.select(explode(array(*probes)).alias("bit"))
    block_masks = (
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(n_blocks, np.int64)
    bitset[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return items.sparkSession.sparkContext.broadcast(bitset)


def _make_excerpt_finder(
    seed_filter: Broadcast, min_match: int
) -> Callable[[pa.Array], list[tuple]]:
    bitset = seed_filter.value

    def find_excerpt(words: list[bytes]) -> tuple:
        seeds = _compute_seed_hashes(words, min_match)
        hits = np.arange(len(seeds))
        for shift in _PROBE_SHIFTS:
            bit = (seeds[hits] >> shift) % (len(bitset) * 64)
            hits = hits[bitset[bit >> 6] >> (bit & 63) & 1 == 1]
            if not len(hits):
                return [], [], []
        positions = np.unique(hits[:, None] + np.arange(min_match)).tolist()
        return (
            [words[position] for position in positions],
            np.unique(seeds[hits]),
            positions,
        )

    return lambda texts: [
        find_excerpt(words) for words in split_words(texts, digits=True)
    ]


def _index_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Build an inverted index ``(seed, item, lacking)`` that omits each item's most widely shared seeds.

    Seeds are pruned only while the words they cover stay below the leak threshold; ``lacking`` is how many more
    words the indexed seeds must match. This stops benchmark boilerplate from pairing every document with every item.
    """
    seeds = items.select(
        "item", "needed", posexplode("item_seeds").alias("start", "seed")
    )
    seeds = Lookup(seeds.groupBy("seed").agg(count("*").alias("uses"))).onto(
        seeds, "seed", n_facts="uses"
    )
    ranked_words = (
        seeds.withColumn(
            "position", explode(sequence("start", col("start") + min_match - 1))
        )
        .groupBy("item", "needed", "position")
        .agg(F.max("uses").alias("uses"))
        .withColumn(
            "n_commoner",
            rank().over(Window.partitionBy("item").orderBy(desc("uses"))) - 1,
        )
    )
    cutoffs = (
        ranked_words.where(col("n_commoner") < col("needed"))
        .groupBy("item")
        .agg(
            F.min("uses").alias("max_uses"),
            F.min(col("needed") - col("n_commoner")).alias("lacking"),
        )
    )
    return (
        seeds.join(cutoffs, "item")
        .where(col("uses") <= col("max_uses"))
        .select("seed", "item", "lacking")
    )


def _tile_candidates(
    excerpts: DataFrame, items: DataFrame, min_match: int
) -> DataFrame:
    seeds = excerpts.select("key", explode("seeds").alias("seed"))
    matches = Lookup(_index_seeds(items, min_match)).onto(seeds, "seed")
    pairs = (
        matches.groupBy("key", "item", "lacking")
        .count()
        .where(col("count") * min_match >= col("lacking"))
    )
    with_excerpts = pairs.select("key", "item").join(excerpts.drop("seeds"), "key")
    candidates = Lookup(items.drop("item_seeds")).onto(with_excerpts, "item")

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["item_words"], batch["words"], batch["positions"])
            tiles = [
                _tile_excerpt(*(value.as_py() for value in row), min_match)
                for row in rows
            ]
            yield batch.select(passthrough_columns).append_column(
                "tiles", pa.array(tiles, pa.list_(_TILE_TYPE))
            )

    candidates = candidates.withColumns(
        {"item_id": col("item.item_id"), "n_words": size("item_words")}
    )
    passthrough_columns = ["key", "item_id", "n_words", "needed"]
    schema = StructType(
        [
            *candidates.select(passthrough_columns).schema,
            StructField("tiles", from_arrow_type(pa.list_(_TILE_TYPE))),
        ]
    )
    n_covered = aggregate(
        "tiles.length", lit(0).cast("long"), lambda total, length: total + length
    )
    leaks = candidates.mapInArrow(tile_batches, schema).where(
        n_covered >= col("needed")
    )
    return leaks.select(
        "key", "item_id", (n_covered / col("n_words")).alias("coverage"), "tiles"
    )


def _tile_excerpt(
    item_words: list[bytes], words: list[bytes], positions: list[int], min_match: int
) -> list[tuple]:
    """Tile an excerpt with a placeholder at each gap, and return positions relative to the full document."""
    by_position = dict(zip(positions, words))
    padded_positions = sorted(
        by_position.keys() | {position + 1 for position in positions}
    )
    tiles = greedy_tiles(
        item_words,
        [by_position.get(position) for position in padded_positions],
        min_match,
    )
    return [
        (tile.pattern_start, padded_positions[tile.text_start], tile.length)
        for tile in tiles
    ]

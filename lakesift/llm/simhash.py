"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Neighbours are found by multi-index hashing (Norouzi, Punjani and Fleet, "Fast search in Hamming space with
multi-index hashing", 2012): fingerprints that differ in few bits differ in even fewer within one of their
segments, so it is enough to probe a small Hamming ball around each segment.
"""

import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    from_json,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
)
from xxhash import xxh64_intdigest

from lakesift.llm.batches import map_texts
from lakesift.llm.documents import document_key, keep_documents, text_bytes
from lakesift.operators.components import connected_components
from lakesift.operators.lookup import Lookup, salted_join
from lakesift.workspace import materialize_as_table

BITS = 64
SEED = 42
_SHINGLES_PER_STEP = 2**16 - 1


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ in at most ``max_distance`` bits.

    Returns one row per input row: ``key``, ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in its
    component) and ``kept`` (whether it is the component's canonical document, the first in id order). Only
    distinct fingerprints are searched, so exact duplicates add no edges.

    Null and blank texts have fingerprint zero and are matched like any other. A row with a null id is canonical
    only if all ids in its component are null. Ties on id are broken by text hash, and duplicate rows get the
    same result. Other columns are ignored, and empty input produces an empty result.
    """
    doc_fingerprints = materialize_as_table(
        docs.select(
            document_key(), simhash(text_bytes(), shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(isnull("key.doc_id").alias("lacks_id"), "key")
    fingerprint_groups = materialize_as_table(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_rows")
        )
    )
    edges = find_hamming_pairs(
        fingerprint_groups.select("fingerprint"), max_distance, segments
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    duplicate_groups = materialize_as_table(
        fingerprint_groups.join(components, "fingerprint", "left")
        .where(col("component").isNotNull() | (col("n_rows") > 1))
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_docs = materialize_as_table(
        duplicate_groups.groupBy("component").agg(
            F.min("first").alias("first"), count("*").alias("n")
        )
    )
    canonical_lookup = materialize_as_table(
        salted_join(
            duplicate_groups.drop("first"),
            canonical_docs,
            ["component"],
            "inner",
            n_facts="n",
        )
    )
    canonical_key = coalesce("first.key", "key")
    return salted_join(
        doc_fingerprints, canonical_lookup, ["fingerprint"], "left", n_facts="n_rows"
    ).select(
        "key",
        "key.doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col("key")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row, with all its columns, per near-duplicate group. ``options`` are passed to ``find_near_duplicates``."""
    return keep_documents(docs, find_near_duplicates(docs, **options).where("kept"))


def simhash(content: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of UTF-8 bytes: a bit is set if it is set in over half the word shingles' XXH64 hashes.

    Only ASCII letters are lower-cased, words are split on ASCII whitespace, and every occurrence of a shingle
    counts. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive.")

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            _fingerprint(text.lower().split(), shingle_words)
            for text in texts.to_pylist()
        ]

    return map_texts(content, lambda: compute_fingerprints, pa.int64())


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = 2,
    segments: int = 2,
    skew_threshold: int | None = None,
) -> DataFrame:
    """Return all pairs ``(a, b)`` of distinct fingerprints within ``max_distance``. Pairs may appear more than once.

    A bucket holds the fingerprints that match on one segment. Pairwise comparison is quadratic, so members of
    buckets larger than ``skew_threshold`` probe their full Hamming balls instead. The default threshold is the
    size of that ball, above which probing is cheaper. Both strategies are exact, and neither has a hot key.
    """
    if max_distance < 0 or segments < 1 or BITS % segments:
        raise ValueError(
            f"max_distance must not be negative, and segments must divide {BITS}."
        )
    width = BITS // segments
    bit_ranges = [range(start, start + width) for start in range(0, BITS, width)]
    # Pigeonhole principle: if every segment exceeded its radius, the total distance would exceed max_distance.
    radii = [(max_distance - segment) // segments for segment in range(segments)]
    masks = [
        _bit_mask(bit_range)
        for bit_range, radius in zip(bit_ranges, radii)
        if radius >= 0
    ]

    def build_index(df: DataFrame) -> DataFrame:
        entries = df.select(
            col("fingerprint").alias("b"),
            posexplode(_long_array_literal(masks)).alias("segment", "mask"),
        )
        return entries.select(
            "segment", col("b").bitwiseAND(col("mask")).alias("value"), "b"
        )

    max_bucket_size = skew_threshold or sum(
        math.comb(BITS, n) for n in range(max_distance + 1)
    )
    skewed_buckets = Lookup(
        build_index(fingerprints)
        .groupBy("segment", "value")
        .count()
        .where(col("count") > max_bucket_size)
    )
    unskewed, skewed_pairs = fingerprints, None
    if skewed_buckets.n_rows:
        skewed_entries = skewed_buckets.onto(
            build_index(fingerprints), ["segment", "value"], "semi", n_facts="count"
        )
        skewed = materialize_as_table(
            skewed_entries.select(col("b").alias("fingerprint")).distinct()
        )
        unskewed = fingerprints.join(skewed, "fingerprint", "anti")
        skewed_pairs = _hamming_ball_pairs(skewed, fingerprints, max_distance)

    distance = bit_count(col("a").bitwiseXOR(col("b")))
    # Force a sort-merge join: Spark's size estimates ignore the probe fan-out, so it might broadcast the probes.
    candidates = _probes(unskewed, bit_ranges, radii).join(
        build_index(unskewed).hint("merge"), ["segment", "value"]
    )
    pairs = candidates.where(distance.between(1, max_distance)).select("a", "b")
    return pairs if skewed_pairs is None else pairs.unionByName(skewed_pairs)


def _probes(
    fingerprints: DataFrame, bit_ranges: list[range], radii: list[int]
) -> DataFrame:
    """Generate join keys for the Hamming ball around each segment.

    Of two neighbouring segment values, only the one with the lowest differing bit set probes for the other.
    """
    segment, mask, flip_mask, lowest_bit_mask = zip(
        *(
            (segment, _bit_mask(bit_range), _bit_mask(bits), _bit_mask(bits[:1]))
            for segment, (bit_range, radius) in enumerate(zip(bit_ranges, radii))
            for n_bits in range(radius + 1)
            for bits in combinations(bit_range, n_bits)
        )
    )
    probe_masks = inline(
        arrays_zip(
            *map(_long_array_literal, (segment, mask, flip_mask, lowest_bit_mask))
        )
    ).alias("segment", "mask", "flip", "lead")
    probes = fingerprints.select(col("fingerprint").alias("a"), probe_masks).where(
        "a & lead = lead"
    )
    return probes.selectExpr(
        "int(segment) AS segment", "(a ^ flip) & mask AS value", "a"
    )


def _hamming_ball_pairs(
    queries: DataFrame, fingerprints: DataFrame, radius: int
) -> DataFrame:
    flip_masks = [
        _bit_mask(bits)
        for n_bits in range(1, radius + 1)
        for bits in combinations(range(BITS), n_bits)
    ]
    # Each query explodes into many lookups, so repartition for parallelism even when the input is small.
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = queries.repartition(n_partitions, "fingerprint").select(
        col("fingerprint").alias("a")
    )
    candidates = repartitioned.withColumn(
        "flip", explode(_long_array_literal(flip_masks))
    ).selectExpr("a", "a ^ flip AS b")
    return candidates.join(fingerprints.toDF("b"), "b", "semi")


def _fingerprint(words: list[bytes], shingle_words: int) -> int:
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(BITS, np.int64)
    for _ in range(0, n_shingles, _SHINGLES_PER_STEP):
        chunk = np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _bit_mask(bits) -> int:
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _long_array_literal(values) -> Column:
    return from_json(lit(str(list(values))), "array<long>")

"""Find sets with high Jaccard similarity without comparing all pairs.

Sets are bucketed by signature. Pairs that share a bucket and pass the size and bitmap filters become
candidates, and exact similarity is computed only for those candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lakesift.functions.numbers import share_at_least, null_to_zero
from lakesift.operators.components import connected_components
from lakesift.operators.lookup import Lookup
from lakesift.operators.sets import DistinctSets
from lakesift.workspace import materialize, materialize_with_metrics

TERMS_PER_CHUNK = 128
# In buckets larger than this, sets are compared with a hub set before candidate pairs are generated.
HOT_BUCKET_SIZE = 32
SETS_PER_TILE = 256


def find_similar_pairs(sets: DistinctSets, threshold: Fraction) -> DataFrame:
    """Return one ``(a, b, similarity)`` row per pair of sets with Jaccard similarity >= threshold."""
    postings, _ = _drop_singleton_buckets(
        _compute_partition_signatures(sets.members, threshold)
    )
    return sets.similar(
        _generate_candidate_pairs(postings, _is_candidate_pair(threshold)), threshold
    )


def find_similarity_components(
    sets: DistinctSets, threshold: Fraction, hot_bucket_size: int = HOT_BUCKET_SIZE
) -> DataFrame:
    """Return ``(set_id, component)`` for sets connected by edges with Jaccard similarity >= threshold.

    The result is exact. Each set in a hot bucket is first compared with the bucket's hub, which connects
    large groups of near-duplicates in linear time. Only sets outside the hub's component are then
    compared with the rest of the bucket.
    """
    postings, max_bucket_size = _drop_singleton_buckets(
        _compute_partition_signatures(sets.members, threshold)
    )
    is_candidate = _is_candidate_pair(threshold)
    if max_bucket_size <= hot_bucket_size:
        edges = sets.similar(
            _generate_candidate_pairs(postings, is_candidate), threshold
        )
    else:
        hot_postings = postings.where(col("n_sets") > hot_bucket_size)
        hub_pairs = _join_within_buckets(
            hot_postings.where("is_outside"),
            hot_postings.where(~col("is_outside")),
            lit(1),
            is_candidate,
        )
        hub_edges = materialize(sets.similar(hub_pairs, threshold))
        remaining_pairs = _generate_candidate_pairs(
            _with_components(postings, connected_components(hub_edges)), is_candidate
        )
        edges = hub_edges.union(sets.similar(remaining_pairs, threshold))
    return connected_components(edges).withColumnRenamed("node", "set_id")


def _compute_partition_signatures(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to signature buckets so that any two similar sets share at least one bucket.

    Similar sets have nearly the same size, so they share a size class, which bounds the number of terms
    they can differ in. After hashing the terms into chunks, at least one chunk differs in at most
    ``slack`` terms. After hashing that chunk into more than ``slack`` partitions, the two sets have an
    identical partition, even among their ``slack + 1`` largest. A partition is far more selective than a
    single term (Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity
    joins", 2015). A chunk with too few non-empty partitions also emits its ``slack + 1`` smallest term
    hashes as prefix signatures.

    Each term also flips one bit of its chunk's 128-bit bitmap, ``bits``, so the Hamming distance is a
    lower bound on the number of differing terms (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    growth_factor = float(1 / threshold) + 0.01
    size_class = floor(log(growth_factor, "size"))
    with_size_class = members.withColumn(
        "size_class", explode(array(size_class, size_class - 1))
    )
    max_size = ceil(F.pow(lit(growth_factor), col("size_class") + 1))
    n_chunks = ceil(max_size / TERMS_PER_CHUNK)
    max_differences = floor(
        max_size * (threshold.denominator - threshold.numerator) / threshold.numerator
    )
    bit_index = shiftrightunsigned(xxhash64("term"), 57).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bitmap = array(
        *[
            null_to_zero(bit_xor(when(in_word, bit_mask)))
            for in_word in (bit_index < 64, bit_index >= 64)
        ]
    )
    chunks = (
        with_size_class.groupBy(
            "set_id",
            "size",
            "size_class",
            pmod(F.hash("term"), n_chunks).alias("chunk"),
        )
        .agg(
            sort_array(collect_list(xxhash64("term"))).alias("hashes"),
            bitmap.alias("bits"),
        )
        .withColumn("n_posted", (floor(max_differences / n_chunks) + 1).cast("int"))
        .withColumn("n_parts", ceil(col("n_posted") * 1.25))
    )

    def get_partition(index: Column) -> Column:
        return F.filter(
            "hashes", lambda term_hash: pmod(term_hash, col("n_parts")) == index
        )

    partitions = transform(sequence(lit(0), col("n_parts") - 1), get_partition)
    partition_summaries = transform(
        partitions,
        lambda hashes: struct(size(hashes).alias("n"), xxhash64(hashes).alias("mark")),
    )
    ranked = chunks.withColumn(
        "fullest",
        F.slice(sort_array(partition_summaries, asc=False), 1, col("n_posted")),
    )
    partition_signatures = F.filter("fullest", lambda entry: entry["n"] > 0)["mark"]
    # Chunks with at most ``slack`` terms may have none in common; the 0 sentinel ensures they still share a bucket.
    prefix_signatures = F.slice(
        array_append("hashes", lit(0).cast("long")), 1, col("n_posted")
    )
    signatures = when(
        element_at("fullest", -1)["n"] > 0, partition_signatures
    ).otherwise(concat(partition_signatures, prefix_signatures))
    bucket = xxhash64("size_class", "chunk", "mark").alias("bucket")
    return ranked.withColumn("mark", explode(signatures)).select(
        "set_id", "size", "bits", "n_posted", bucket
    )


def _drop_singleton_buckets(signatures: DataFrame) -> tuple[DataFrame, int]:
    """Drop single-set buckets and return the remaining postings with the maximum bucket size.

    Each bucket gets ``n_sets`` and a ``hub``. Every set starts in its own ``component``, so
    ``is_outside`` is true for all sets except the hub, and ``n_outside`` counts them.
    """
    signatures = materialize(signatures)
    hub = min_by("set_id", xxhash64("set_id")).alias("hub")
    buckets = (
        signatures.groupBy("bucket")
        .agg(count("*").alias("n_sets"), hub)
        .where(col("n_sets") > 1)
    )
    initial_state = {
        "component": col("set_id"),
        "is_outside": col("set_id") != col("hub"),
        "n_outside": col("n_sets") - 1,
    }
    joined = Lookup(buckets).onto(signatures, "bucket").withColumns(initial_state)
    postings, metrics = materialize_with_metrics(joined, largest=F.max("n_sets"))
    return postings, metrics["largest"] or 0


def _with_components(postings: DataFrame, components: DataFrame) -> DataFrame:
    component_lookup = Lookup(components)
    labelled = component_lookup.onto(
        postings, "set_id", "left", node="set_id", component="own"
    )
    labelled = component_lookup.onto(
        labelled, "hub", "left", node="hub", component="hubs"
    )
    set_component = coalesce("own", "set_id")
    hub_component = coalesce("hubs", "hub")
    updated = labelled.withColumns(
        {"component": set_component, "is_outside": set_component != hub_component}
    ).drop("own", "hubs", "n_outside")
    unresolved_buckets = (
        updated.where("is_outside").groupBy("bucket").agg(count("*").alias("n_outside"))
    )
    return materialize(Lookup(unresolved_buckets).onto(updated, "bucket"))


def _is_candidate_pair(threshold: Fraction) -> Column:
    hamming_distance = sum(
        bit_count(col("bits_a")[word].bitwiseXOR(col("bits_b")[word]))
        for word in (0, 1)
    )
    passes_size_filter = share_at_least(
        least("size_a", "size_b"), threshold, greatest("size_a", "size_b")
    )
    return (hamming_distance < col("n_posted_a")) & passes_size_filter


def _generate_candidate_pairs(postings: DataFrame, is_candidate: Column) -> DataFrame:
    is_canonical_order = ~col("is_outside_b") | (
        col("component_a") < col("component_b")
    )
    pairs = _join_within_buckets(
        postings.where("is_outside"),
        postings,
        col("n_sets"),
        is_canonical_order & is_candidate,
    )
    return pairs.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))


def _join_within_buckets(
    left_postings: DataFrame,
    right_postings: DataFrame,
    n_right: Column,
    condition: Column,
) -> DataFrame:
    """Return ``(a, b)`` for postings in the same bucket whose ``_a`` and ``_b`` columns satisfy ``condition``.

    The condition is evaluated in the join, so rejected pairs are never materialized. Large buckets are
    split into tiles, each with its own join key, to limit skew and bound the work per task.
    """

    def assign_tile(n_sets: Column) -> Column:
        return pmod(xxhash64("set_id"), ceil(n_sets / SETS_PER_TILE))

    def explode_tiles(n_sets: Column) -> Column:
        return explode(sequence(lit(0), ceil(n_sets / SETS_PER_TILE) - 1))

    def prepare_join_side(
        postings: DataFrame, suffix: str, tile_row: Column, tile_column: Column
    ) -> DataFrame:
        suffixed = [col(name).alias(f"{name}_{suffix}") for name in postings.columns]
        return postings.select(
            "bucket", tile_row.alias("row"), tile_column.alias("column"), *suffixed
        )

    left = prepare_join_side(
        left_postings, "a", assign_tile(col("n_outside")), explode_tiles(n_right)
    )
    right = prepare_join_side(
        right_postings, "b", explode_tiles(col("n_outside")), assign_tile(n_right)
    )
    joined = left.join(right.hint("merge"), ["bucket", "row", "column"]).where(
        condition
    )
    return joined.select("set_id_a", "set_id_b").toDF("a", "b")

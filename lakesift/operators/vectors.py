"""Match the vectors of a large table with class prototypes by cosine similarity."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    isnan,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from lakesift.functions.numbers import dot, norm
from lakesift.operators.lookup import Lookup
from lakesift.operators.ranking import top_k
from lakesift.workspace import materialize_with_count

PROTOTYPES_PER_BLOCK = 1024
# Round cosines to this many decimals when ranking, so ties do not depend on floating-point summation order.
COSINE_DECIMALS = 9


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep the finite, non-zero embeddings of the most common length, as doubles in ``vector``."""
    is_finite = forall(
        "embedding", lambda x: x.isNotNull() & ~isnan(x) & (F.abs(x) < math.inf)
    )
    finite_nonzero = embeddings.where(is_finite & exists("embedding", lambda x: x != 0))
    length_counts = finite_nonzero.groupBy(size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    valid_embeddings = finite_nonzero.where(
        size("embedding") == (most_common["length"] if most_common else 0)
    )
    return valid_embeddings.withColumn(
        "vector", col("embedding").cast("array<double>")
    ).drop("embedding")


def compute_class_prototypes(vectors: DataFrame) -> DataFrame:
    """Return ``(label, vector)`` with the element-wise mean of each label's vectors, excluding all-zero means."""
    elements = vectors.where(col("label").isNotNull()).select(
        "label", posexplode("vector")
    )
    means = elements.groupBy("label", "pos").agg(avg("col").alias("mean"))
    vector = sort_array(collect_list(struct("pos", "mean")))["mean"]
    return (
        means.groupBy("label")
        .agg(vector.alias("vector"))
        .where(exists("vector", lambda x: x != 0))
    )


def find_nearest_prototypes(
    vectors: DataFrame,
    prototypes: DataFrame,
    k: int = 3,
    per_block: int = PROTOTYPES_PER_BLOCK,
) -> DataFrame:
    """Return ``(vec_id, rank_no, prototype_label, cosine)`` for each vector's ``k`` nearest prototypes.

    Prototypes are grouped into blocks of bounded size, and each vector's top ``k`` per block is computed
    within a single row. In the usual case of one block, the large table is never shuffled.
    """
    prototypes, n_prototypes = materialize_with_count(
        prototypes.select("label", "vector", norm("vector").alias("norm"))
    )
    n_blocks = max(1, math.ceil(n_prototypes / per_block))
    prototype_array = collect_list(struct("label", "vector", "norm")).alias(
        "prototypes"
    )
    blocks = Lookup(
        prototypes.groupBy(pmod(F.hash("label"), lit(n_blocks)).alias("block")).agg(
            prototype_array
        )
    )

    def score_prototype(prototype: Column) -> Column:
        cosine = dot("vector", prototype["vector"]) / (col("norm") * prototype["norm"])
        return struct(
            prototype["label"].alias("prototype_label"), cosine.alias("cosine")
        )

    def with_sort_key(match: Column) -> Column:
        return struct(
            (-F.round(match["cosine"], COSINE_DECIMALS)).alias("order"),
            match.alias("match"),
        )

    block_ids = explode(sequence(lit(0), lit(n_blocks - 1))).alias("block")
    joined = blocks.onto(
        vectors.select("vec_id", "vector", norm("vector").alias("norm"), block_ids),
        "block",
    )
    top_matches = F.slice(
        sort_array(transform(transform("prototypes", score_prototype), with_sort_key)),
        1,
        k,
    )
    ranked = joined.select(
        "vec_id", posexplode(top_matches).alias("pos", "best")
    ).withColumn("rank_no", col("pos") + 1)
    if n_blocks > 1:
        ranked = top_k(ranked, ["vec_id"], ["best"], k)
    return ranked.select("vec_id", "rank_no", "best.match.*")

"""Sets of terms, stored as one row per term so that no set has to fit on a single executor."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from lakesift.functions.numbers import share_at_least
from lakesift.operators.lookup import Lookup
from lakesift.workspace import (
    PARQUET_WRITE_OPTIONS,
    materialize,
    materialize_as_table,
    repartition_if_needed,
)


class DistinctSets:
    """Deduplicated sets of terms, each belonging to one or more owners, such as columns.

    Owners with identical sets share one ``set_id``, so duplicate sets are processed only once.

    ``owners``: the owner's keys, ``size`` and a 128-bit ``fingerprint``, for every owner.
    ``members``: ``(set_id, size, term)``, for sets of at least ``min_size`` terms.
    """

    def __init__(
        self,
        terms: DataFrame,
        owner_keys: Sequence[str],
        min_size: int,
        *owner_aggs: Column
    ):
        """Build sets from distinct rows of owner keys and ``term``; a null term only registers the owner."""
        terms = materialize_as_table(terms, PARQUET_WRITE_OPTIONS)
        has_term = col("term").isNotNull()
        fingerprint_parts = [
            bit_xor(when(has_term, xxhash64(lit(seed), "term"))) for seed in (1, 2)
        ]
        set_aggs = [
            count("term").alias("size"),
            concat_ws(":", *fingerprint_parts).alias("fingerprint"),
        ]
        self.owners = materialize(
            terms.groupBy(*owner_keys).agg(*set_aggs, *owner_aggs)
        )

        self._sets = Lookup(
            self.owners.where(col("size") >= min_size)
            .groupBy("size", "fingerprint")
            .agg(F.min(struct(*owner_keys)).alias("first"))
            .select(
                monotonically_increasing_id().alias("set_id"),
                "size",
                "fingerprint",
                "first.*",
            )
        )
        representatives = Lookup(self._sets.rows.select("set_id", "size", *owner_keys))
        members = representatives.onto(
            terms.where(has_term).select(*owner_keys, "term"),
            owner_keys,
            n_facts="size",
        )
        self.members = repartition_if_needed(
            materialize_as_table(
                members.select("set_id", "size", "term"), PARQUET_WRITE_OPTIONS
            )
        )

    def owners_with_set_id(self) -> DataFrame:
        """Return ``owners`` with their ``set_id``, which is null for a set below ``min_size``."""
        join_keys = ["size", "fingerprint"]
        return self._sets.select(*join_keys, "set_id").onto(
            self.owners, join_keys, "left"
        )

    def count_shared(self, pairs: DataFrame) -> DataFrame:
        """Return ``(a, b, size_a, size_b, n_shared)`` for the pairs of set ids that share a term.

        The cost is proportional to the total size of the ``a`` sets and is distributed by term. Sets that
        appear in no pair are not shuffled.
        """
        pairs = Lookup(pairs.select("a", "b").distinct())
        paired_ids = Lookup(
            pairs.rows.select(explode(array("a", "b")).alias("set_id")).distinct()
        )
        members = paired_ids.onto(self.members, "set_id", "left_semi")
        left_terms = pairs.onto(members.toDF("a", "size_a", "term"), "a")
        shared_terms = left_terms.join(
            members.toDF("b", "size_b", "term").hint("merge"), ["b", "term"]
        )
        return shared_terms.groupBy("a", "b", "size_a", "size_b").agg(
            count("*").alias("n_shared")
        )

    def similar(self, pairs: DataFrame, threshold: Fraction) -> DataFrame:
        """Return the pairs whose exact Jaccard ``similarity`` is at least ``threshold``."""
        intersection_size = col("n_shared")
        union_size = col("size_a") + col("size_b") - intersection_size
        similar_pairs = self.count_shared(pairs).where(
            share_at_least(intersection_size, threshold, union_size)
        )
        return similar_pairs.select(
            "a", "b", (intersection_size / union_size).alias("similarity")
        )

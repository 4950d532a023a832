"""Discover foreign keys by matching columns of text codes to a key column in another file that contains them.

The search runs on deduplicated sets of codes, so columns with identical codes are compared only once. In this
module, ``a`` is the set id of a child column and ``b`` is the set id of a parent.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from lakesift.functions.cells import TEXT
from lakesift.functions.numbers import share_at_least, share_at_most, null_to_zero
from lakesift.operators.lake.cells import Lake, count_values, infer_cell_types
from lakesift.operators.lookup import Lookup
from lakesift.operators.ranking import top_k
from lakesift.operators.sets import DistinctSets
from lakesift.workspace import (
    PARQUET_WRITE_OPTIONS,
    materialize,
    materialize_as_table,
    scale_partitions,
    compute_num_partitions,
)

# In files with more lines than this, each column is aggregated across multiple tasks.
LONG_FILE = 100_000
CODES_PER_CHUNK = 10_000
# A code found in more parents is a hot code (``is_crowded``): the first pass joins a child to only this many of them.
INITIAL_PARENT_CANDIDATES = 16
_BITMAP_WORDS = 4


def foreign_key_candidates(
    lake: Lake,
    min_codes: int = 10,
    min_containment: Fraction = Fraction(9, 10),
    first_holders: int = INITIAL_PARENT_CANDIDATES,
) -> DataFrame:
    """Match each column of text codes to the key column in another file that contains most of them.

    Codes are the distinct stripped, non-empty text values. The best parent shares the most codes, with ties
    broken by the smallest file id and column index.
    """
    codes = _extract_code_terms(lake)
    min_parent_size = math.ceil(min_codes * min_containment)
    is_key = F.max("n") == 1
    column_aggs = [is_key.alias("is_key"), when(is_key, _bitmap_agg()).alias("bits_b")]
    with scale_partitions(codes.sparkSession, lake.most_cells):
        sets = DistinctSets(codes, lake.column_key, min_parent_size, *column_aggs)
        columns = sets.owners_with_set_id().where(col("set_id").isNotNull())

        # Only the child's own file is excluded, so each set needs the key columns of just its first two files.
        parent = struct(
            col(lake.key).alias("file"), F.min("column_index").alias("index")
        ).alias("parent")
        per_file = (
            columns.where("is_key")
            .groupBy("set_id", "size", "bits_b", lake.key)
            .agg(parent)
            .drop(lake.key)
        )
        parents = Lookup(
            top_k(per_file.withColumnRenamed("set_id", "b"), ["b"], ["parent"], 2)
        )
        set_matches = Lookup(
            _ParentSearch(sets, parents, min_containment, first_holders)
            .best_two()
            .drop("rank_no")
        )

    column_matches = set_matches.onto(
        columns.where(col("size") >= min_codes), "set_id", a="set_id"
    )
    cross_file_matches = column_matches.where(col("parent.file") != col(lake.key))
    return top_k(
        cross_file_matches, lake.column_key, [desc("n_shared"), "parent"], 1
    ).select(
        *lake.column_key,
        col("parent.file").alias(f"parent_{lake.key}"),
        col("parent.index").alias("parent_column_index"),
        col("size").alias("n_codes"),
        "n_shared",
    )


def _extract_code_terms(lake: Lake) -> DataFrame:
    """Return each column's codes as ``term`` (null for other values), with the count of the most frequent raw form.

    Except in long files, each column is shuffled once and then stays in one partition, including when it is stored.
    """
    code = when(
        (col("cell_type") == TEXT) & (col("stripped") != ""), col("stripped")
    ).alias("term")

    def count_codes(cells: DataFrame) -> DataFrame:
        codes = (
            infer_cell_types(count_values(cells, lake.column_key))
            .groupBy(*lake.column_key, code)
            .agg(F.max("n").alias("n"))
        )
        return codes.sortWithinPartitions(*lake.column_key, "term")

    is_long = col("n_lines") > LONG_FILE
    short_file_cells = lake.where(~is_long).cells()
    repartitioned = short_file_cells.repartition(
        compute_num_partitions(short_file_cells.sparkSession, lake.most_cells),
        *lake.column_key,
    )
    return count_codes(repartitioned).union(count_codes(lake.where(is_long).cells()))


class _ParentSearch:
    """Exact search for each set's best parents in two different files, without an all-pairs comparison.

    Uses prefix filtering: if a parent may lack at most k of the child's codes, it must contain at least two
    of any k + 2. The codes found in the fewest parents serve as probes, so a ubiquitous code, such as
    a borough, generates no candidates. When even the rarest codes are hot, as with many versions of
    one code list, the first pass joins the child only to the parents that rank first in tie-break order.
    The remaining parents are checked only if one of them could still rank higher.

    Only a child's ``n_held`` codes that occur in another sufficiently large parent are considered, and children
    with too few are skipped. Pairs ruled out by size or bitmap are pruned at the join, before any shuffle.
    """

    def __init__(
        self,
        sets: DistinctSets,
        parents: Lookup,
        min_containment: Fraction,
        first_holders: int,
    ):
        self._sets = sets
        self._parents = parents
        self._min_contained = min_containment
        self._first_holders = first_holders
        top_parents = parents.where(col("rank_no") == 1).select(
            "b", "size", "parent", "bits_b"
        )
        codes = sets.members.select(col("set_id").alias("b"), "term")
        self._holders = materialize_as_table(
            top_parents.onto(codes, "b", n_facts="size_b", size="size_b"),
            PARQUET_WRITE_OPTIONS,
        )

    def best_two(self) -> DataFrame:
        """Return ``(a, parent, n_shared, rank_no)`` for each set's top two parents from different files."""
        probes = Lookup(self._probes(), any_crowded=bool_or("is_crowded"))
        if not probes.measures["any_crowded"]:
            return self._offers(self._hit_twice(self._all_hits(probes)))

        postings = Lookup(probes.rows.select("term").distinct()).onto(
            self._holders, "term", "left_semi"
        )
        top_postings = top_k(postings, ["term"], ["parent"], self._first_holders)
        is_cutoff = col("is_crowded") & (col("rank_no") == self._first_holders)
        candidates = probes.onto(top_postings, "term").withColumns(
            {"may_fit": self._may_fit(), "is_last": is_cutoff}
        )
        candidates = materialize(
            candidates.where("may_fit OR is_last").select(
                "a", "size_a", "b", "parent", "may_fit", "is_last"
            )
        )
        hits = candidates.where("may_fit")
        # An unchecked parent lacks all of the child's non-hot probes and sorts after the cutoff ``last_met``.
        cutoffs = (
            candidates.where("is_last")
            .groupBy("a")
            .agg(F.max("parent").alias("last_met"))
        )
        max_unchecked_overlap = (F.max("n_held") - count_if(~col("is_crowded"))).alias(
            "unmet_at_best"
        )
        truncated = (
            probes.rows.groupBy("a").agg(max_unchecked_overlap).join(cutoffs, "a")
        )
        truncated_hits = hits.join(cutoffs, "a", "left_semi").select("a", "b")
        matches = materialize(self._offers(self._hit_twice(hits).union(truncated_hits)))

        margin = col("n_shared") - col("unmet_at_best")
        is_resolved = coalesce(
            (margin > 0) | (margin == 0) & (col("parent") <= col("last_met")),
            lit(False),
        )
        unresolved = truncated.join(
            matches.where(col("rank_no") == 2), "a", "left"
        ).where(~is_resolved)
        could_qualify = share_at_least(
            col("unmet_at_best"), self._min_contained, col("size_a")
        )
        second_pass_probes = Lookup(
            Lookup(unresolved.select("a", "unmet_at_best"))
            .onto(probes.rows, "a")
            .where(could_qualify)
        )
        if not second_pass_probes.n_rows:
            return matches
        return _select_top_two_files(
            matches.union(
                self._offers(self._hit_twice(self._all_hits(second_pass_probes)))
            )
        )

    def _held_codes(self) -> DataFrame:
        """Return the codes each child may share with a parent, for children that can meet the containment threshold."""
        code_aggs = [
            count("*").alias("n_parents"),
            F.max("size_b").alias("largest"),
            F.min("b").alias("b"),
        ]
        code_stats = Lookup(self._holders.groupBy("term").agg(*code_aggs))
        codes = code_stats.onto(self._sets.members.toDF("a", "size_a", "term"), "term")
        has_other_parent = (col("n_parents") > 1) | (col("b") != col("a"))
        matched_codes = codes.where(
            has_other_parent & self._is_enough(col("largest"))
        ).select("a", "size_a", "term", "n_parents")
        matched_codes = materialize_as_table(matched_codes, PARQUET_WRITE_OPTIONS)
        children = matched_codes.groupBy("a", "size_a").agg(
            count("*").alias("n_held"), _bitmap_agg().alias("bits_a")
        )
        eligible_children = Lookup(children.where(self._is_enough(col("n_held"))))
        return eligible_children.onto(
            matched_codes.drop("size_a"), "a", n_facts="n_held"
        )

    def _probes(self) -> DataFrame:
        """Select each set's rarest codes per chunk, so that no task has to sort an entire large set."""
        codes = self._held_codes()
        chunk_window = Window.partitionBy(
            "a", pmod(xxhash64("term"), ceil(col("size_a") / CODES_PER_CHUNK))
        )
        rank = row_number().over(chunk_window.orderBy("n_parents", "term"))
        probes = codes.withColumn(
            "is_probe",
            share_at_most(
                rank - 2, 1 - self._min_contained, count("*").over(chunk_window)
            ),
        )
        is_hot = (col("n_parents") > self._first_holders).alias("is_crowded")
        return probes.where("is_probe").select(
            "a", "size_a", "n_held", "bits_a", "term", is_hot
        )

    def _is_enough(self, n_codes: Column) -> Column:
        return share_at_least(n_codes, self._min_contained, col("size_a"))

    def _may_fit(self) -> Column:
        """Build the size and bitmap filter. Each bit set only in the child implies at least one code the parent lacks."""
        child_only_bits = [
            col("bits_a")[i].bitwiseAND(bitwise_not(col("bits_b")[i]))
            for i in range(_BITMAP_WORDS)
        ]
        return self._is_enough(col("size_b")) & self._is_enough(
            col("n_held") - sum(map(bit_count, child_only_bits))
        )

    def _all_hits(self, probes: Lookup) -> DataFrame:
        return probes.onto(self._holders.drop("parent"), "term").where(self._may_fit())

    def _hit_twice(self, hits: DataFrame) -> DataFrame:
        has_enough_hits = (col("count") >= 2) | self._is_enough(col("count"))
        return (
            hits.groupBy("a", "size_a", "b")
            .count()
            .where(has_enough_hits)
            .select("a", "b")
        )

    def _offers(self, candidates: DataFrame) -> DataFrame:
        overlaps = self._sets.count_shared(candidates.where(col("a") != col("b")))
        contained = overlaps.where(
            share_at_least(col("n_shared"), self._min_contained, col("size_a"))
        )
        cross_set_matches = self._parents.onto(contained, "b").select(
            "a", "parent", "n_shared"
        )
        return _select_top_two_files(
            cross_set_matches.union(self._parents.rows.select("b", "parent", "size"))
        )


def _bitmap_agg() -> Column:
    """Aggregate a set into a fixed-size bitmap in which each ``term`` is hashed to one bit."""
    bit = when(isnotnull("term"), pmod(F.hash("term"), lit(64 * _BITMAP_WORDS)))
    mask = call_function("shiftleft", lit(1).cast("long"), bit % 64)
    return array(
        *[
            null_to_zero(bit_or(when(shiftright(bit, 6) == i, mask)))
            for i in range(_BITMAP_WORDS)
        ]
    )


def _select_top_two_files(matches: DataFrame) -> DataFrame:
    sort_order = [desc("n_shared"), "parent"]
    return top_k(
        top_k(matches, ["a", "parent.file"], sort_order, 1), ["a"], sort_order, 2
    )

"""Propose new semantic types for columns that the rules cannot classify."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakesift.functions.cells import is_empty
from lakesift.functions.names import extract_column
from lakesift.functions.numbers import (
    share_at_least,
    max_by_weight,
    null_to_zero,
    sum_if,
)
from lakesift.functions.patterns import OTHER
from lakesift.functions.text import matches_fully, shape, words
from lakesift.operators.components import connected_components
from lakesift.operators.lookup import Lookup
from lakesift.operators.overlaps import find_largest_overlaps
from lakesift.operators.ranking import top_k
from lakesift.operators.semantic.extracts import repartition_lines, to_weighted_values
from lakesift.operators.semantic.prediction import histograms, predict
from lakesift.operators.semantic.rules import Classifier
from lakesift.workspace import materialize, repartition_if_needed

N_SAMPLES = 5
N_KEYWORDS = 30
# Approximate number of extracts, and of words across them, on each side of one task's comparison.
SETS_PER_TILE = 20_000
WORDS_PER_TILE = 1_000_000


def propose_types(
    extracts: DataFrame, classifier: Classifier, min_overlap: Fraction = Fraction(1, 3)
) -> tuple[DataFrame, DataFrame]:
    """Cluster the extracts predicted as ``other`` into proposed types, allowing singleton clusters.

    A text extract is linked to the larger extract it overlaps most, if the overlap is at least ``min_overlap``
    of its words. Codes and numbers are grouped by their most frequent shape, and empty extracts form one group.
    Returns the members ``(file_name, proposed_type)``, and one row per proposal:

    - ``proposed_type``: the most frequent column name, with a numeric suffix to disambiguate duplicates.
    - ``draft_pattern`` for a shape, or ``draft_keywords``, the most frequent words separated by spaces.
    - ``n_extracts``, ``example_file`` and ``sample_values``, the most frequent values joined by `` | ``.
    - ``coverage``: the fraction of the group's values that match the draft rule.
    - ``specificity``: the fraction of all values matching the draft rule that belong to the group. A low
      value means the rule would also match values of other types.
    """
    unclassified = predict(histograms(extracts, classifier)).where(
        col("prediction_type") == OTHER
    )
    unclassified = Lookup(unclassified.select("file_name"))
    non_empty = to_weighted_values(repartition_lines(extracts)).where(
        ~is_empty(col("cell_value"))
    )
    values = non_empty.select("file_name", "line_no", lower("cell_value").alias("term"))
    unclassified_values = materialize(
        unclassified.onto(values, "file_name", "left_semi")
    )

    members = Lookup(
        _cluster_extracts(unclassified.rows, unclassified_values, min_overlap)
    )
    member_values = members.onto(unclassified_values, "file_name")
    keywords = materialize(
        _commonest(_words(member_values.where("is_wordy")), "word", N_KEYWORDS)
    )
    column_names = members.rows.withColumn(
        "name", lower(coalesce(extract_column("file_name"), "file_name"))
    )
    name_suffix = row_number().over(
        Window.partitionBy("name").orderBy(desc("n_extracts"), "example_file")
    )
    proposals = materialize(
        members.rows.groupBy("group", "value_shape")
        .agg(
            count("*").alias("n_extracts"),
            F.min("file_name").alias("example_file"),
            F.sum("n").alias("n"),
        )
        .join(_commonest(column_names, "name", 1), "group")
        .join(
            _concat_by_rank(
                _commonest(member_values, "term", N_SAMPLES), "term", " | "
            ),
            "group",
            "left",
        )
        .join(_concat_by_rank(keywords, "word", " "), "group", "left")
        .join(
            _count_draft_matches(values, member_values, members, keywords),
            "group",
            "left",
        )
        .select(
            "group",
            concat_ws(" #", "name", nullif(name_suffix, lit(1))).alias("proposed_type"),
            _shape_to_regex("value_shape").alias("draft_pattern"),
            col("word").alias("draft_keywords"),
            "n_extracts",
            "example_file",
            col("term").alias("sample_values"),
            (col("n_inside") / col("n")).alias("coverage"),
            (col("n_inside") / col("n_everywhere")).alias("specificity"),
        )
    )
    assignments = Lookup(proposals.select("group", "proposed_type")).onto(
        members.rows, "group"
    )
    return assignments.select("file_name", "proposed_type"), proposals.drop("group")


def _cluster_extracts(
    file_names: DataFrame, values: DataFrame, min_overlap: Fraction
) -> DataFrame:
    """Return each extract's ``group``, value count ``n``, text flag ``is_wordy`` and, if not text, ``value_shape``."""
    shapes = values.groupBy("file_name", shape("term").alias("value_shape")).agg(
        count("*").alias("n")
    )
    is_text = sum_if(matches_fully(col("value_shape"), " *+a[a .,'&-]*+")) * 2 > F.sum(
        "n"
    )
    top_shape = when(~is_text, max_by_weight("value_shape", "n")).alias("value_shape")
    profiles = Lookup(
        shapes.groupBy("file_name").agg(
            is_text.alias("is_wordy"), top_shape, F.sum("n").alias("n")
        )
    )

    text_values = profiles.where(col("is_wordy")).onto(values, "file_name", "left_semi")
    components = connected_components(_link_by_word_overlap(text_values, min_overlap))
    nodes = file_names.join(profiles.rows, "file_name", "left").withColumn(
        "node", xxhash64("file_name")
    )
    group_id = when(col("is_wordy"), coalesce("component", "node")).otherwise(
        xxhash64("value_shape")
    )
    with_component = nodes.join(components, "node", "left")
    return with_component.select(
        "file_name", group_id.alias("group"), "n", "is_wordy", "value_shape"
    )


def _link_by_word_overlap(values: DataFrame, min_overlap: Fraction) -> DataFrame:
    """Link each extract ``a`` to the larger extract ``b`` it overlaps most, breaking ties by the largest size.

    The search is exact. A word's ``reach`` is its weight in the extract plus that of all more frequent words, so an
    overlap is bounded by the ``reach`` of its rarest word. Each extract is first compared with one likely candidate,
    which resolves large numbers of duplicates in linear time. If some word's bound still meets ``min_overlap`` and
    beats that candidate, the extract is compared with all larger extracts that share a word with it.
    """
    word_counts = materialize(
        _words(values).groupBy(xxhash64("file_name").alias("a"), "word").count()
    )
    sizes = word_counts.groupBy("a").agg(
        count("*").alias("size"), F.sum("count").alias("total")
    )
    sizes = Lookup(sizes, n_words=null_to_zero(F.sum("size")))
    with_size = sizes.onto(word_counts, "a", n_facts="size").withColumn(
        "standing", struct("size", "a")
    )
    word_stats = with_size.groupBy("word").agg(
        count("*").alias("n_holders"), F.max("standing").alias("hub")
    )
    shared_words = Lookup(word_stats.where(col("n_holders") > 1)).onto(
        with_size, "word", n_facts="n_holders"
    )
    candidates = shared_words.select("word", col("standing").alias("partner"))
    upper_bound = F.sum("count").over(
        Window.partitionBy("a").orderBy(desc("n_holders"), "word")
    )
    queries = repartition_if_needed(
        materialize(
            shared_words.where(col("hub") > col("standing")).withColumn(
                "reach", upper_bound
            )
        )
    )

    candidate_scores = queries.groupBy("a", "hub").agg(F.sum("count").alias("n"))
    initial_pairs = candidate_scores.groupBy("a").agg(
        F.max(struct("n", "hub"))["hub"].alias("partner")
    )
    initial_matches = Lookup(_select_best_matches(initial_pairs, queries, candidates))
    best_possible = struct(col("reach").alias("n"), col("hub").alias("partner"))
    can_improve = share_at_least(col("reach"), min_overlap, col("total")) & (
        best_possible > col("best")
    )
    unresolved = Lookup(
        initial_matches.select("a", "best")
        .onto(queries, "a")
        .where(can_improve)
        .select("a")
        .distinct()
    )

    min_blocks = math.sqrt(2 * values.sparkSession.sparkContext.defaultParallelism)
    n_blocks = math.ceil(
        max(
            min_blocks,
            sizes.n_rows / SETS_PER_TILE,
            sizes.measures["n_words"] / WORDS_PER_TILE,
        )
    )
    exhaustive_matches = find_largest_overlaps(
        unresolved.onto(queries, "a", "left_semi"), shared_words, n_blocks
    )
    all_matches = initial_matches.rows.unionByName(
        exhaustive_matches, allowMissingColumns=True
    )
    best_matches = all_matches.groupBy("a").agg(
        F.max("total").alias("total"), F.max("best").alias("best")
    )
    edges = best_matches.where(share_at_least(col("best.n"), min_overlap, col("total")))
    return edges.select("a", col("best.partner.a").alias("b"))


def _select_best_matches(
    pairs: DataFrame, queries: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute the full overlap ``n`` of each pair ``(a, partner)`` and return the ``best`` match per extract."""
    matched = (
        Lookup(pairs)
        .onto(queries, "a")
        .join(candidates.hint("merge"), ["partner", "word"], "left_semi")
    )
    overlaps = matched.groupBy("a", "total", "partner").agg(F.sum("count").alias("n"))
    return overlaps.groupBy("a", "total").agg(
        F.max(struct("n", "partner")).alias("best")
    )


def _count_draft_matches(
    values: DataFrame, member_values: DataFrame, members: Lookup, keywords: DataFrame
) -> DataFrame:
    """Count the values matching each group's draft rule, across all extracts and within its ``member_values``."""
    shapes = Lookup(members.rows.select("group", "value_shape").dropna().distinct())
    drafts = Lookup(keywords.groupBy("group").agg(collect_list("word").alias("draft")))

    shape_matches = shapes.onto(
        values.select(shape("term").alias("value_shape")), "value_shape"
    )
    all_matches = _count_keyword_matches(values, drafts.rows).union(
        shape_matches.select("group", lit(1))
    )
    total_counts = all_matches.groupBy("group").agg(F.sum("n").alias("n_everywhere"))

    row_key = ["group", "file_name", "line_no"]
    member_word_matches = (
        drafts.onto(member_values, "group")
        .where(arrays_overlap(words("term"), "draft"))
        .select(row_key)
        .distinct()
    )
    member_shape_matches = member_values.where(
        when(~col("is_wordy"), shape("term")) == col("value_shape")
    ).select(row_key)
    member_counts = (
        member_word_matches.union(member_shape_matches)
        .groupBy("group")
        .agg(count("*").alias("n_inside"))
    )
    return member_counts.join(total_counts, "group")


def _count_keyword_matches(values: DataFrame, drafts: DataFrame) -> DataFrame:
    """Return partial counts ``(group, n)`` that sum to the number of values with any word in the group's ``draft``.

    Values with the same keywords are pre-aggregated, then counted once per group under its first matching keyword.
    The keyword shared by the most drafts is ordered first, so it is joined to them only once for all its values.
    """
    keyword_index = Lookup(drafts.withColumn("word", explode("draft")))
    draft_counts = Lookup(
        keyword_index.rows.groupBy("word").agg(count("*").alias("n_drafts"))
    )
    sorted_words = sort_array(collect_set(struct("n_drafts", "word")), asc=False)[
        "word"
    ]
    per_value = (
        draft_counts.onto(_words(values), "word")
        .groupBy("file_name", "line_no")
        .agg(sorted_words.alias("held"))
    )
    set_counts = materialize(per_value.groupBy("held").agg(count("*").alias("n")))

    first_words = set_counts.groupBy(col("held")[0].alias("word")).agg(
        F.sum("n").alias("n")
    )
    later_words = set_counts.select(
        "held", "n", posexplode("held").alias("n_before", "word")
    ).where(col("n_before") > 0)
    is_first_match = ~arrays_overlap(F.slice("held", 1, col("n_before")), "draft")
    later_matches = (
        keyword_index.onto(later_words, "word")
        .where(is_first_match)
        .select("group", "n")
    )
    return (
        keyword_index.select("word", "group")
        .onto(first_words, "word")
        .select("group", "n")
        .union(later_matches)
    )


def _words(values: DataFrame) -> DataFrame:
    return (
        values.withColumn("word", explode(words("term")))
        .where(col("word").rlike(r"\p{L}"))
        .drop("term")
    )


def _commonest(df: DataFrame, column: str, k: int) -> DataFrame:
    return top_k(
        df.groupBy("group", column).count(), ["group"], [desc("count"), column], k
    ).drop("count")


def _concat_by_rank(ranked: DataFrame, column: str, separator: str) -> DataFrame:
    sorted_values = sort_array(collect_list(struct("rank_no", column)))[column]
    return ranked.groupBy("group").agg(
        array_join(sorted_values, separator).alias(column)
    )


def _shape_to_regex(value_shape: str) -> Column:
    escaped = regexp_replace(value_shape, r"[\\.\[\]{}()*+?^$|]", r"\\$0")
    pattern = replace(
        replace(escaped, lit("9"), lit(r"\d++")), lit("a"), lit(r"\p{L}++")
    )
    return concat(pattern, lit(r"\z"))

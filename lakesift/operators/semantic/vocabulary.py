"""Derive lexicon terms and keyword rules from labelled columns."""

import math
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    create_map,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    map_filter,
    map_from_entries,
    map_keys,
    map_zip_with,
    struct,
    when,
)

from lakesift.functions.numbers import (
    share_at_least,
    max_by_weight,
    null_to_zero,
    sum_if,
)
from lakesift.functions.patterns import OTHER
from lakesift.functions.text import matches_fully, words
from lakesift.operators.lookup import Lookup
from lakesift.operators.semantic.extracts import (
    get_distinct_terms,
    filter_labelled_rows,
    to_weighted_values,
)
from lakesift.operators.semantic.rules import Classifier
from lakesift.workspace import materialize_as_table

# Extracted terms override curated vocabularies, while mined keywords have lower precedence than curated ones.
EXTRACTED_LOAD_ORDER = 2**31 - 1
MINED_RULE_ORDER = 2**31 - 1
_STEPS_PER_COMPACTION = 8


def extract_terms(extracts: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(term, semantic_type, n_extracts)`` for the lower-cased values in each type's source extracts."""
    terms = extracts.where(col("cell_value") != "").select(
        "file_name", lower("cell_value").alias("term")
    )
    labelled_terms = Lookup(sources.distinct()).onto(terms, "file_name")
    return labelled_terms.groupBy("term", "semantic_type").agg(
        count_distinct("file_name").alias("n_extracts")
    )


def build_lexicon(extracted_terms: DataFrame) -> DataFrame:
    """Assign each extracted term the type with the highest extract count, breaking ties alphabetically."""
    top_type = max_by_weight("semantic_type", "n_extracts").alias("semantic_type")
    return (
        extracted_terms.groupBy("term")
        .agg(top_type)
        .withColumn("load_order", lit(EXTRACTED_LOAD_ORDER))
    )


def compare_lexicons(
    extracts: DataFrame,
    sources: DataFrame,
    old_classifier: Classifier,
    new_lexicon: DataFrame,
) -> DataFrame:
    """Aggregate row count and weight by type under the old and new lexicons, excluding the source extracts."""
    holdout = Lookup(sources.select("file_name").distinct()).onto(
        to_weighted_values(extracts), "file_name", "left_anti"
    )
    baseline = old_classifier.classify(holdout).select(
        "term", "weight", "semantic_type", "pattern_type", "keyword_type"
    )
    joined = Lookup(
        new_lexicon.select("term", col("semantic_type").alias("lexicon_type"))
    ).onto(baseline, "term", "left")
    new_type = coalesce("pattern_type", "lexicon_type", "keyword_type", lit(OTHER))
    return joined.groupBy(
        col("semantic_type").alias("old_type"), new_type.alias("new_type")
    ).agg(F.count("*").alias("n_rows"), F.sum("weight").alias("total_weight"))


def bootstrap_types(
    extracts: DataFrame, sources: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Propagate type labels from the source extracts through shared terms until convergence.

    A term resolves to a type when all labelled extracts containing it agree. An extract is permanently
    labelled once more than half of its terms resolve to the same type. Returns every extract with its
    ``semantic_type`` and the ``round_no`` in which it was labelled, along with the final resolved terms.

    Each step shuffles and materializes only the delta: the terms of newly labelled extracts and the votes of
    terms that become resolved or ambiguous. Labelled extracts are pruned from the scanned terms in batches.
    """
    terms = materialize_as_table(get_distinct_terms(extracts))
    active_terms = terms.where(col("term").isNotNull())
    sizes = terms.groupBy("file_name").agg(F.count("term").alias("n_terms"))
    seeds = sources.groupBy("file_name").agg(
        F.min("semantic_type").alias("semantic_type"), lit(0).alias("round_no")
    )
    state = sizes.join(seeds, "file_name", "left").withColumn(
        "votes", create_map().cast("map<string, bigint>")
    )
    # A resolved term has one row. An ambiguous term has at least two, with different types.
    term_types = active_terms.select("term", lit("").alias("semantic_type")).limit(0)
    n_scanned = math.inf

    for step in count():
        is_new = col("round_no") == step
        is_unlabelled = col("round_no").isNull()
        state_lookup = Lookup(
            state, n_new=count_if(is_new), n_open_terms=sum_if(is_unlabelled, "n_terms")
        )
        if not state_lookup.measures["n_new"]:
            lexicon = (
                term_types.groupBy("term")
                .agg(_unanimous_type(col("semantic_type")).alias("semantic_type"))
                .dropna()
            )
            return state_lookup.rows.drop("n_terms", "votes"), lexicon.withColumn(
                "load_order", lit(EXTRACTED_LOAD_ORDER)
            )
        new_term_types = (
            state_lookup.where(is_new)
            .select("file_name", "semantic_type")
            .onto(active_terms, "file_name")
        )
        changes = _find_changed_terms(
            term_types,
            Lookup(new_term_types.select("term", "semantic_type").distinct()),
        )
        term_types = term_types.union(
            changes.rows.select("term", explode("new_claims"))
        )
        if step % _STEPS_PER_COMPACTION == _STEPS_PER_COMPACTION - 1:
            term_types = materialize_as_table(term_types)
        if state_lookup.measures["n_open_terms"] * 2 < n_scanned:
            active_terms = materialize_as_table(
                state_lookup.where(is_unlabelled).onto(
                    active_terms, "file_name", "left_semi"
                )
            )
            n_scanned = state_lookup.measures["n_open_terms"]
        state = _apply_votes(
            state_lookup.rows, changes.onto(active_terms, "term"), step + 1
        )


def _unanimous_type(semantic_type: Column) -> Column:
    return when(F.min(semantic_type) == F.max(semantic_type), F.min(semantic_type))


def _find_changed_terms(term_types: DataFrame, new_term_types: Lookup) -> Lookup:
    """Return vote deltas as ``(term, voted_type, change, new_claims)``.

    ``change`` is +1 for a newly resolved term, -1 for a resolved term that becomes ambiguous, and 0 for a
    term that is ambiguous when first seen.
    """
    existing = new_term_types.onto(term_types, "term", "left_semi").withColumn(
        "earlier_type", col("semantic_type")
    )
    per_term = (
        existing.unionByName(new_term_types.rows, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            _unanimous_type(col("earlier_type")).alias("before"),
            _unanimous_type(col("semantic_type")).alias("after"),
            F.count("earlier_type").alias("n_earlier"),
            array_except(
                collect_set("semantic_type"), collect_set("earlier_type")
            ).alias("new_claims"),
        )
    )
    delta = isnotnull("after").cast("int") - isnotnull("before").cast("int")
    changed = per_term.withColumn("change", delta).where(
        (col("change") != 0) | (col("n_earlier") == 0)
    )
    vote_deltas = changed.select(
        "term", coalesce("after", "before").alias("voted_type"), "change", "new_claims"
    )
    return Lookup(materialize_as_table(vote_deltas))


def _apply_votes(state: DataFrame, vote_deltas: DataFrame, step: int) -> DataFrame:
    type_deltas = (
        vote_deltas.dropna()
        .groupBy("file_name", "voted_type")
        .agg(F.sum("change").alias("change"))
    )
    extract_deltas = type_deltas.groupBy("file_name").agg(
        map_from_entries(collect_list(struct("voted_type", "change"))).alias("shifts")
    )
    merged_votes = map_zip_with(
        "votes",
        "shifts",
        lambda _, votes, delta: null_to_zero(votes) + null_to_zero(delta),
    )
    updated = state.join(extract_deltas, "file_name", "left").withColumn(
        "votes", coalesce(merged_votes, "votes")
    )
    majority_type = get(
        map_keys(map_filter("votes", lambda _, votes: votes * 2 > col("n_terms"))), 0
    )
    return updated.select(
        "file_name",
        "n_terms",
        coalesce("semantic_type", majority_type).alias("semantic_type"),
        coalesce("round_no", when(majority_type.isNotNull(), step)).alias("round_no"),
        "votes",
    )


def mine_keywords(
    extracts: DataFrame,
    labels: DataFrame,
    keyword_rules: DataFrame,
    min_support: int = 5,
    min_confidence: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Find words that predict a type, meaning nearly all labelled extracts containing them have that label.

    A word is a space-delimited token of two or more letters ``a`` to ``z``, counted once per extract.
    """
    labelled = filter_labelled_rows(extracts.select("file_name", "cell_value"), labels)
    tokens = labelled.select(
        "file_name", "true_type", explode(words(lower("cell_value"))).alias("word")
    )
    per_type = (
        tokens.where(matches_fully(col("word"), "[a-z]{2,}+"))
        .distinct()
        .groupBy("word", "true_type")
        .count()
    )
    per_word = per_type.groupBy("word").agg(
        max_by_weight("true_type", "count").alias("semantic_type"),
        F.max("count").alias("n_agreeing"),
        F.sum("count").alias("n_extracts"),
    )
    support = col("n_agreeing")
    meets_confidence = share_at_least(support, min_confidence, col("n_extracts"))
    keywords = per_word.where(
        meets_confidence & (support >= min_support) & (col("semantic_type") != OTHER)
    )
    existing = keyword_rules.select(
        lower("keyword").alias("word"), lit(False).alias("is_new")
    ).distinct()
    return keywords.join(existing, "word", "left").fillna({"is_new": True})

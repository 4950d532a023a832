"""Build, merge and extend the lexicon and the keyword rules."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakesift.functions.patterns import PATTERNS
from lakesift.operators.semantic import discovery, rules, vocabulary
from lakesift.sources.extracts import read_extracts
from lakesift.sources.labels import read_labels, read_vocabulary_sources
from lakesift.sources.rules import (
    open_lexicon_store,
    read_added_rules,
    read_keywords,
    read_lexicon,
    write_keywords,
    write_lexicon,
)
from lakesift.workspace import materialize


def load_classifier(
    spark: SparkSession,
    lexicons: Sequence[str],
    keywords: Sequence[str],
    added_rules: Sequence[str] = (),
) -> rules.Classifier:
    """Build a classifier from lexicon and keyword files, either handwritten or generated by the jobs below.

    Patterns from the ``added_rules`` files are applied after the built-in patterns and before the lexicon.
    """
    if not lexicons or not keywords:
        raise ValueError(
            "The classifier needs at least one vocabulary and one file of keyword rules."
        )
    patterns = list(PATTERNS.items())
    keyword_rules = _read_keyword_rules(spark, keywords)
    for path in added_rules:
        added_patterns, added_keywords = read_added_rules(spark, path)
        patterns = patterns + added_patterns
        keyword_rules = keyword_rules.unionByName(added_keywords)
    return rules.Classifier(
        _read_lexicons(spark, lexicons), rules.KeywordMatcher(keyword_rules), patterns
    )


def discover_types(
    spark: SparkSession,
    extracts: str,
    lexicons: Sequence[str],
    keywords: Sequence[str],
    output: str,
) -> DataFrame:
    """Propose types for the extracts that the rules leave as ``other``, in ``proposed_types.parquet``.

    That table can be given to other jobs as ``added_rules``. ``proposed_members.parquet`` lists each type's extracts.
    """
    classifier = load_classifier(spark, lexicons, keywords)
    members, proposals = discovery.propose_types(
        read_extracts(spark, extracts), classifier
    )
    members.write.mode("overwrite").parquet(f"{output}/proposed_members.parquet")
    proposals.write.mode("overwrite").parquet(f"{output}/proposed_types.parquet")
    return proposals


def merge_lexicons(
    spark: SparkSession, lexicons: Sequence[str], output: str
) -> DataFrame:
    """Merge lexicons into ``lexicon.parquet``, with one type per term.

    Conflicts resolve to the highest ``load_order``, which defaults to the file's position in ``lexicons``.
    """
    merged = rules.merge_lexicons(_read_lexicons(spark, lexicons))
    return write_lexicon(merged, f"{output}/lexicon.parquet").drop("load_order")


def harvest_lexicon(
    spark: SparkSession, sources: str, extracts: str, output: str
) -> DataFrame:
    """Collect the values of the extracts whose type is known into ``harvested_lexicon.parquet``."""
    terms = vocabulary.extract_terms(
        read_extracts(spark, extracts), read_vocabulary_sources(spark, sources)
    )
    lexicon = terms.withColumn("load_order", lit(vocabulary.EXTRACTED_LOAD_ORDER))
    return write_lexicon(lexicon, f"{output}/harvested_lexicon.parquet").drop(
        "load_order"
    )


def extend_lexicon(
    spark: SparkSession,
    sources: str,
    extracts: str,
    lexicons: Sequence[str],
    keywords: Sequence[str],
    output: str,
) -> DataFrame:
    """Upsert extracted terms into the stored ``lexicon``, which is initialized from ``lexicons``.

    The upsert is idempotent. Returns how the values of all non-source extracts are reclassified
    when the stored lexicon replaces the input lexicons.
    """
    classifier = load_classifier(spark, lexicons, keywords)
    extracts_df = read_extracts(spark, extracts)
    sources_df = read_vocabulary_sources(spark, sources)
    store = open_lexicon_store(spark, f"{output}/lexicon")
    if store.next_batch() == 0:
        store.write(classifier.lexicon.rows.withColumn("load_order", lit(0)), 0)
    store.write(
        vocabulary.build_lexicon(vocabulary.extract_terms(extracts_df, sources_df)),
        store.next_batch(),
    )
    return vocabulary.compare_lexicons(
        extracts_df, sources_df, classifier, store.read()
    )


def bootstrap_lexicon(
    spark: SparkSession, sources: str, extracts: str, output: str
) -> DataFrame:
    """Type extracts by spreading from a few known ones, and write the terms to ``bootstrapped_lexicon.parquet``."""
    types, terms = vocabulary.bootstrap_types(
        read_extracts(spark, extracts), read_vocabulary_sources(spark, sources)
    )
    write_lexicon(terms, f"{output}/bootstrapped_lexicon.parquet")
    return types


def mine_keywords(
    spark: SparkSession,
    extracts: str,
    labels: str,
    keywords: Sequence[str],
    output: str,
) -> DataFrame:
    """Find words that point to one type, and write those that are no rule yet to ``mined_keywords.parquet``."""
    existing = _read_keyword_rules(spark, keywords)
    mined = materialize(
        vocabulary.mine_keywords(
            read_extracts(spark, extracts), read_labels(spark, labels), existing
        )
    )
    new_keywords = mined.where("is_new").withColumnRenamed("word", "keyword")
    new_rules = new_keywords.withColumn("rule_order", lit(vocabulary.MINED_RULE_ORDER))
    write_keywords(new_rules, f"{output}/mined_keywords.parquet")
    return mined


def _read_lexicons(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [read_lexicon(spark, path, order) for order, path in enumerate(paths)],
    )


def _read_keyword_rules(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, [read_keywords(spark, path) for path in paths])

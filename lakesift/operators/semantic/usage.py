"""Report rule coverage, overlap between rules, and unmatched values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lower

from lakesift.functions.numbers import sum_if
from lakesift.functions.patterns import PATTERNS, pattern_type
from lakesift.functions.text import matches_prefix
from lakesift.operators.filters import filter_without_pushdown
from lakesift.operators.lookup import Lookup
from lakesift.operators.ranking import top_k
from lakesift.operators.semantic.extracts import (
    filter_labelled_rows,
    to_weighted_values,
)
from lakesift.operators.semantic.rules import Classifier, merge_lexicons

# Maps each pattern to its output column in ``count_pattern_hits``.
_HIT_COLUMNS = {
    "website": "n_website",
    "phone_number": "n_phone",
    "lat_lon_cord": "n_lat_lon",
    "building_classification": "n_building",
    "zip_code": "n_zip",
}


def count_pattern_hits(extracts: DataFrame) -> DataFrame:
    """Sum, per extract, the weight matched by each pattern independently and the weight matched by more than one."""
    terms = to_weighted_values(extracts).withColumn("term", lower("cell_value"))
    match_flags = terms.withColumns(
        {name: matches_prefix(col("term"), PATTERNS[name]) for name in _HIT_COLUMNS}
    )
    n_matching = sum(col(name).cast("int") for name in _HIT_COLUMNS)
    return match_flags.groupBy("file_name").agg(
        F.sum("weight").alias("total_weight"),
        *[
            sum_if(col(name), "weight").alias(column)
            for name, column in _HIT_COLUMNS.items()
        ],
        sum_if(n_matching > 1, "weight").alias("n_ambiguous"),
    )


def _aggregate_coverage(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count_distinct("file_name").alias("n_extracts"),
        F.sum("weight").alias("total_weight"),
    )


def compute_term_usage(
    extracts: DataFrame, vocabularies: DataFrame, patterns: Mapping[str, str] = PATTERNS
) -> DataFrame:
    """Return each lexicon term's matched extract count and weight, and whether a pattern shadows it."""
    lexicon = Lookup(merge_lexicons(vocabularies).select("term", "semantic_type"))
    values = to_weighted_values(extracts).select(
        "file_name", lower("cell_value").alias("term"), "weight"
    )
    usage = lexicon.rows.join(
        _aggregate_coverage(lexicon.onto(values, "term"), "term"), "term", "left"
    ).fillna(0)
    return usage.withColumn(
        "is_shadowed", pattern_type(col("term"), patterns).isNotNull()
    )


def compute_keyword_usage(extracts: DataFrame, classifier: Classifier) -> DataFrame:
    """Return each keyword rule's matched row count and weight, and the matched weight classified as another type."""
    with_keyword = filter_without_pushdown(
        classifier.classify(to_weighted_values(extracts)),
        col("keyword_type").isNotNull(),
    )
    matches = classifier.keywords.matches(
        with_keyword.select("term", "weight", col("semantic_type").alias("given"))
    )
    rule_keys = ["keyword", "semantic_type"]
    usage = matches.groupBy(*rule_keys).agg(
        count("*").alias("n_rows"),
        F.sum("weight").alias("total_weight"),
        sum_if(col("given") != col("semantic_type"), "weight").alias(
            "overruled_weight"
        ),
    )
    return (
        classifier.keywords.rules.select(*rule_keys)
        .join(usage, rule_keys, "left")
        .fillna(0)
    )


def find_top_unmatched_values(
    extracts: DataFrame, labels: DataFrame, classifier: Classifier, k: int = 20
) -> DataFrame:
    """Return the top ``k`` unmatched values for each true type, ranked by extract count, then total weight."""
    labelled = filter_labelled_rows(
        to_weighted_values(extracts).where(col("cell_value") != ""), labels
    )
    coverage = _aggregate_coverage(classifier.unmatched(labelled), "true_type", "term")
    ranked = top_k(
        coverage, ["true_type"], [desc("n_extracts"), desc("total_weight"), "term"], k
    )
    return ranked.select("true_type", "rank_no", "term", "n_extracts", "total_weight")

"""Classify individual values by pattern, lexicon or keyword, in that order of precedence."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    lower,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from lakesift.functions.numbers import max_by_weight
from lakesift.functions.patterns import OTHER, PATTERNS, Patterns, pattern_type
from lakesift.functions.text import null_to_empty, pad_with_spaces, words
from lakesift.operators.filters import filter_without_pushdown
from lakesift.operators.lookup import Lookup

# Up to this many keyword rules are inlined as a single expression. Larger rule sets use a join.
MAX_INLINE_KEYWORDS = 64


def merge_lexicons(vocabularies: DataFrame) -> DataFrame:
    """Return one row per lower-cased ``term``, keeping the ``semantic_type`` with the highest ``load_order``.

    Ties are broken alphabetically. ``n_types`` above 1 indicates a term with conflicting types.
    """
    load_order = col("load_order").cast("bigint")
    return vocabularies.groupBy(lower("term").alias("term")).agg(
        max_by_weight("semantic_type", load_order).alias("semantic_type"),
        F.max("load_order").alias("load_order"),
        size(collect_set("semantic_type")).alias("n_types"),
    )


class KeywordMatcher:
    """Classify values by matching words and phrases delimited by spaces or string boundaries."""

    def __init__(self, rules: DataFrame, inline_limit: int = MAX_INLINE_KEYWORDS):
        normalized = rules.select(
            "rule_order", "semantic_type", lower("keyword").alias("keyword")
        )
        self.rules = normalized.groupBy("keyword", "semantic_type").agg(
            F.min("rule_order").alias("rule_order")
        )
        collected_rules = normalized.limit(inline_limit + 1).collect()
        self._inline = (
            sorted(set(collected_rules))
            if len(collected_rules) <= inline_limit
            else None
        )

    def decide(self, values: DataFrame) -> DataFrame:
        """Add ``keyword_type`` from the first rule matching ``term``, ordered by ``rule_order``, then type name."""
        if self._inline is not None:
            cases = [
                when(col("_spaced").contains(f" {keyword} "), name)
                for _, name, keyword in self._inline
            ]
            first_match = coalesce(*cases, lit(None).cast("string"))
            return (
                values.withColumn("_spaced", pad_with_spaces("term"))
                .withColumn("keyword_type", first_match)
                .drop("_spaced")
            )
        # Use a hash as the join key to avoid copying a long value onto each of its many n-grams.
        hashed = values.withColumn("_digest", unhex(sha2("term", 256)))
        first_match = F.min(struct("rule_order", "semantic_type"))[
            "semantic_type"
        ].alias("keyword_type")
        keyword_types = (
            self.matches(hashed.select("_digest", "term"))
            .groupBy("_digest")
            .agg(first_match)
        )
        return Lookup(keyword_types).onto(hashed, "_digest", "left").drop("_digest")

    def matches(self, values: DataFrame) -> DataFrame:
        """Return one row per rule match, replacing ``term`` with ``keyword``, ``semantic_type`` and ``rule_order``."""

        def build_ngrams_at(_: Column, index: Column) -> Column:
            lengths = range(1, self._most_words + 1)
            return array(
                *[
                    array_join(F.slice("_words", index + 1, length), " ")
                    for length in lengths
                ]
            )

        ngrams = array_distinct(flatten(transform("_words", build_ngrams_at)))
        exploded = values.withColumn("_words", words("term")).withColumn(
            "keyword", explode(ngrams)
        )
        return self._lookup.onto(exploded.drop("_words", "term"), "keyword")

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(self.rules)

    @cached_property
    def _most_words(self) -> int:
        return self._lookup.rows.agg(F.max(size(words("keyword")))).first()[0] or 1


class Classifier:
    """Rule-based value classifier. All three rule kinds are data-driven, so new types need no code changes."""

    def __init__(
        self,
        vocabularies: DataFrame,
        keywords: KeywordMatcher,
        patterns: Patterns = PATTERNS,
    ):
        self.patterns = patterns
        self.keywords = keywords
        self.lexicon = Lookup(
            merge_lexicons(vocabularies).select("term", "semantic_type")
        )

    def classify(self, values: DataFrame) -> DataFrame:
        """Add ``term`` (the lower-cased, untrimmed ``cell_value``), ``semantic_type`` and ``rule_kind``.

        ``rule_kind`` is ``pattern``, ``lexicon``, ``keyword`` or ``none``; with ``none`` the type is ``other``.
        The result of each rule kind is kept in ``pattern_type``, ``lexicon_type`` and ``keyword_type``.
        """
        terms = self.keywords.decide(
            values.withColumn("term", lower(null_to_empty("cell_value")))
        )
        with_lexicon_type = self.lexicon.onto(
            terms, "term", "left", semantic_type="lexicon_type"
        )
        with_rule_types = with_lexicon_type.withColumn(
            "pattern_type", pattern_type(col("term"), self.patterns)
        )
        kinds = ("pattern", "lexicon", "keyword")
        rule_kind_cases = [
            when(col(f"{kind}_type").isNotNull(), kind) for kind in kinds
        ]
        return with_rule_types.withColumns(
            {
                "semantic_type": coalesce(
                    *[f"{kind}_type" for kind in kinds], lit(OTHER)
                ),
                "rule_kind": coalesce(*rule_kind_cases, lit("none")),
            }
        )

    def unmatched(self, values: DataFrame) -> DataFrame:
        """Classify the values and return those that match no rule."""
        return filter_without_pushdown(
            self.classify(values), col("rule_kind") == "none"
        )

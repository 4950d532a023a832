"""Find near-duplicate column extracts, such as successive versions of the same column."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from lakesift.functions.numbers import max_by_weight
from lakesift.functions.patterns import SEMANTIC_TYPES
from lakesift.operators.lookup import Lookup
from lakesift.operators.semantic.extracts import get_distinct_terms, with_true_type
from lakesift.operators.set_similarity import (
    find_similar_pairs,
    find_similarity_components,
)
from lakesift.operators.sets import DistinctSets
from lakesift.workspace import materialize

# With fewer terms, unrelated columns such as two lists of boroughs produce false matches.
MIN_TERMS = 30


def column_families(
    extracts: DataFrame,
    min_similarity: Fraction = Fraction(4, 5),
    min_terms: int = MIN_TERMS,
) -> DataFrame:
    """Assign each extract to a family: its connected component in the Jaccard similarity graph.

    ``family_id`` is the smallest ``file_name`` in the family. An extract with no edges forms its own family.
    """
    sets = DistinctSets(get_distinct_terms(extracts), ["file_name"], min_terms)
    joined = Lookup(find_similarity_components(sets, min_similarity)).onto(
        sets.owners_with_set_id(), "set_id", "left"
    )
    members = materialize(
        joined.select(
            "file_name", "size", coalesce("component", "set_id").alias("family")
        )
    )
    families = (
        members.dropna()
        .groupBy("family")
        .agg(F.min("file_name").alias("first"), count("*").alias("n"))
    )
    return (
        Lookup(families.where(col("n") > 1))
        .onto(members, "family", "left")
        .select(
            "file_name",
            col("size").alias("n_terms"),
            coalesce("first", "file_name").alias("family_id"),
            coalesce("n", lit(1)).alias("family_size"),
        )
    )


def family_labels(families: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each extract from ``column_families`` the most frequent valid manual label in its family.

    Ties are broken alphabetically. ``status`` is ``inherited`` if the extract has no valid label of its own,
    ``contradicted`` if its label differs and needs review, ``agreed`` if the labels match, and
    ``unlabelled`` if the family has no valid label.
    """
    true_type = col("true_type")
    family_type = col("family_type")
    labelled = with_true_type(families.select("file_name", "family_id"), labels)
    members = materialize(
        labelled.withColumn(
            "true_type", when(true_type.isin(*SEMANTIC_TYPES), true_type)
        )
    )
    label_counts = members.dropna().groupBy("family_id", "true_type").count()
    most_frequent_type = max_by_weight("true_type", "count").alias("family_type")
    status = (
        when(family_type.isNull(), "unlabelled")
        .when(true_type.isNull(), "inherited")
        .when(true_type == family_type, "agreed")
        .otherwise("contradicted")
    )
    joined = Lookup(label_counts.groupBy("family_id").agg(most_frequent_type)).onto(
        members, "family_id", "left"
    )
    return joined.select(
        "file_name", "family_id", true_type, family_type, status.alias("status")
    )


def find_similar_columns(
    extracts: DataFrame,
    min_similarity: Fraction = Fraction(3, 4),
    min_terms: int = MIN_TERMS,
) -> DataFrame:
    """Return pairs of extracts with high Jaccard similarity. Despite its name, ``similarity_estimate`` is exact.

    Identical term sets are deduplicated for the search and expanded into extract pairs only in the result.
    """
    sets = DistinctSets(get_distinct_terms(extracts), ["file_name"], min_terms)
    names = Lookup(sets.owners_with_set_id().select("set_id", "file_name").dropna())
    duplicates = names.rows.groupBy("set_id").count().where(col("count") > 1)
    self_pairs = duplicates.select(
        col("set_id").alias("a"), col("set_id").alias("b"), lit(1.0).alias("similarity")
    )

    with_left_name = Lookup(
        find_similar_pairs(sets, min_similarity).union(self_pairs)
    ).onto(names.rows.toDF("a", "one"), "a")
    file_pairs = names.onto(
        with_left_name.repartition("one"), "b", set_id="b", file_name="other"
    )
    return file_pairs.where(
        (col("a") != col("b")) | (col("one") < col("other"))
    ).select(
        least("one", "other").alias("file_a"),
        greatest("one", "other").alias("file_b"),
        col("similarity").alias("similarity_estimate"),
    )

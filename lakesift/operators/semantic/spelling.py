"""Handle misspellings with fuzzy lexicon matching, spelling variant clustering and trigram similarity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    sqrt,
    struct,
    when,
)

from lakesift.functions.numbers import max_by_weight, sum_if
from lakesift.functions.text import fold, trigrams
from lakesift.operators.components import connected_components
from lakesift.operators.edit_distance import nearest_terms, single_edit_edges
from lakesift.operators.filters import filter_without_pushdown
from lakesift.operators.lookup import Lookup
from lakesift.operators.ranking import top_k
from lakesift.operators.semantic.extracts import to_weighted_values
from lakesift.operators.semantic.prediction import predict, sum_by_type
from lakesift.operators.semantic.rules import Classifier, merge_lexicons
from lakesift.operators.vectors import COSINE_DECIMALS
from lakesift.workspace import (
    materialize,
    materialize_with_metrics,
    repartition_if_needed,
    compute_num_partitions,
)

# Shorter strings are within one or two edits of too many others.
MIN_LENGTH = 5
# Extracts with more characters than this have their trigram counting spread across multiple tasks.
LONG_EXTRACT = 1_000_000


def find_fuzzy_matches(
    extracts: DataFrame, classifier: Classifier, max_distance: int = 2
) -> DataFrame:
    """Find the nearest lexicon term within ``max_distance`` edits for each distinct value that matches no rule."""
    unmatched = classifier.unmatched(to_weighted_values(extracts)).where(
        length("term") >= MIN_LENGTH
    )
    texts = unmatched.groupBy(col("term").alias("text")).agg(
        F.sum("weight").alias("total_weight")
    )
    return nearest_terms(texts, classifier.lexicon.rows, max_distance).select(
        col("text").alias("value_text"),
        "term",
        "semantic_type",
        "distance",
        "total_weight",
    )


def predict_with_fuzzy_matches(
    extracts: DataFrame, classifier: Classifier, max_distance: int = 2
) -> DataFrame:
    """Predict each extract's type with and without ``find_fuzzy_matches``, and report the fuzzy-matched weight."""
    matches = find_fuzzy_matches(extracts, classifier, max_distance).select(
        "value_text", "semantic_type"
    )
    classified = classifier.classify(to_weighted_values(extracts)).select(
        "file_name", "term", "semantic_type", "weight"
    )
    joined = Lookup(matches.toDF("term", "near_type")).onto(classified, "term", "left")
    type_weights = materialize(sum_by_type(joined, ["file_name", "near_type"]))

    def predict_as(semantic_type: Column, output_col: str) -> DataFrame:
        histogram = sum_by_type(
            type_weights.repartition("file_name").withColumn(
                "semantic_type", semantic_type
            ),
            weight="n",
        )
        return predict(histogram).select(
            "file_name", col("prediction_type").alias(output_col)
        )

    recovered = type_weights.groupBy("file_name").agg(
        sum_if(col("near_type").isNotNull()).alias("recovered_weight")
    )
    strict_types = predict_as(col("semantic_type"), "strict_type")
    fuzzy_types = predict_as(coalesce("near_type", "semantic_type"), "fuzzy_type")
    return strict_types.join(fuzzy_types, "file_name").join(recovered, "file_name")


def group_spelling_variants(extracts: DataFrame) -> DataFrame:
    """Cluster each extract's spellings by chains of single edits, choosing the highest-weight one as canonical.

    Values containing digits are excluded, since ``12 main st`` and ``13 main st`` are distinct entities.
    """
    text = col("text")
    normalized = to_weighted_values(extracts).withColumn("text", fold("cell_value"))
    eligible = filter_without_pushdown(
        normalized, (length(text) >= MIN_LENGTH) & ~text.rlike("[0-9]")
    )
    weights = eligible.groupBy("file_name", "text").agg(
        F.sum("weight").alias("spelling_weight")
    )
    spellings = repartition_if_needed(
        materialize(weights.withColumn("id", monotonically_increasing_id()))
    )

    components = connected_components(single_edit_edges(spellings, "file_name"))
    members = materialize(Lookup(components).onto(spellings, "id", node="id"))
    groups = members.groupBy("component").agg(
        max_by_weight("text", "spelling_weight").alias("canonical"),
        count("*").alias("group_size"),
    )
    return (
        Lookup(groups)
        .onto(members, "component")
        .select(
            "file_name",
            text.alias("spelling"),
            "canonical",
            "spelling_weight",
            "group_size",
        )
    )


def rank_types_by_trigrams(
    extracts: DataFrame, vocabularies: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` vocabularies for each extract by cosine similarity of trigram counts.

    Dot products are computed by joining and summing trigram counts, without building vectors. The same
    aggregation yields the extract's squared norm under a null type. Except for long extracts, texts are
    repartitioned by extract first to avoid shuffling the much more numerous trigrams and products.
    """
    lexicon = merge_lexicons(vocabularies).select(
        "semantic_type", explode(trigrams("term")).alias("trigram")
    )
    type_counts = materialize(
        lexicon.groupBy("semantic_type", "trigram").agg(
            count("*").cast("double").alias("n")
        )
    )
    type_norms = type_counts.groupBy("semantic_type").agg(
        sqrt(F.sum(F.pow("n", 2))).alias("type_norm")
    )
    counts_with_norms = Lookup(type_norms).onto(type_counts, "semantic_type")
    normalized_count = struct(
        "semantic_type", (col("n") / col("type_norm")).alias("factor")
    )
    trigram_index = Lookup(
        counts_with_norms.groupBy("trigram").agg(
            collect_list(normalized_count).alias("types")
        )
    )

    texts = extracts.select("file_name", lower("cell_value").alias("text"))
    lengths = extracts.groupBy("file_name").agg(
        F.sum(length("cell_value")).alias("length")
    )
    lengths, metrics = materialize_with_metrics(
        lengths, in_short=sum_if(col("length") <= LONG_EXTRACT, "length")
    )
    long_extracts = Lookup(
        lengths.where(col("length") > LONG_EXTRACT).select("file_name")
    )
    n_partitions = compute_num_partitions(extracts.sparkSession, metrics["in_short"])
    colocated_texts = long_extracts.onto(texts, "file_name", "left_anti").repartition(
        n_partitions, "file_name"
    )
    ranked = _rank_closest_types(colocated_texts, trigram_index, k)
    if not long_extracts.n_rows:
        return ranked
    return ranked.union(
        _rank_closest_types(
            long_extracts.onto(texts, "file_name", "left_semi"), trigram_index, k
        )
    )


def _rank_closest_types(texts: DataFrame, trigram_index: Lookup, k: int) -> DataFrame:
    counts = (
        texts.distinct()
        .withColumn("trigram", explode(trigrams("text")))
        .groupBy("file_name", "trigram")
        .count()
    )
    self_factor = struct(
        lit(None).cast("string").alias("semantic_type"),
        col("count").cast("double").alias("factor"),
    )
    factors = inline(array_append(coalesce("types", array()), self_factor))
    products = trigram_index.onto(counts, "trigram", "left").select(
        "file_name", "count", factors
    )
    dot_products = products.groupBy("file_name", "semantic_type").agg(
        F.sum(col("count") * col("factor")).alias("dot")
    )

    squared_norm = when(col("semantic_type").isNull(), col("dot"))
    extract_norm = sqrt(F.max(squared_norm).over(Window.partitionBy("file_name")))
    cosines = dot_products.withColumn("cosine", col("dot") / extract_norm).where(
        col("semantic_type").isNotNull()
    )
    ranked = top_k(
        cosines,
        ["file_name"],
        [F.round("cosine", COSINE_DECIMALS).desc(), "semantic_type"],
        k,
    )
    return ranked.select("file_name", "rank_no", "semantic_type", "cosine")

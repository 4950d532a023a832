"""Extract short lists of string features from values and columns, which the models hash into vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    length,
    lit,
    log2,
    lower,
    right,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    xxhash64,
)

from lakesift.functions.names import extract_column
from lakesift.functions.text import fold, null_to_empty, shape, words
from lakesift.operators.ranking import top_k
from lakesift.operators.semantic.extracts import repartition_lines, to_weighted_values
from lakesift.operators.semantic.rules import Classifier

# Frequency thresholds, as fractions of a column's rows. A feature is emitted once for each threshold it meets.
SHARE_LEVELS = (0.1, 0.25, 0.5, 0.75)


def is_held_out(file_name: str = "file_name") -> Column:
    """Flag extracts whose name starts with a digit as test data, giving a deterministic split by dataset."""
    return col(file_name).rlike(r"\A[0-9]")


def extract_value_features(text: Column) -> list[Column]:
    """Return shape, size, first word, last word and suffix features for a stripped, lower-cased value."""
    last_word = substring_index(text, " ", -1)
    features = {
        "shape": shape(text),
        "words": size(words(text)),
        "length": floor(log2(length(text) + 1) * 2),
        "first": translate(substring_index(text, " ", 1), "012345678", "999999999"),
        "last": translate(last_word, "012345678", "999999999"),
        "ending": right(last_word, lit(3)),
    }
    return [concat(lit(f"{name}="), feature) for name, feature in features.items()]


def with_value_features(values: DataFrame) -> DataFrame:
    """Add ``traits``, derived only from ``cell_value``: the output of ``extract_value_features`` plus every word."""
    text = col("_text")
    features = concat(
        array(*extract_value_features(text)),
        words(translate(text, "012345678", "999999999")),
    )
    return (
        values.withColumn("_text", fold("cell_value"))
        .withColumn("traits", features)
        .drop("_text")
    )


def extract_column_features(extracts: DataFrame, classifier: Classifier) -> DataFrame:
    """Return ``(file_name, traits)`` with each extract's frequent value features and column name tokens.

    Every row has the same small number of features, so only a bounded number can meet the lowest
    frequency threshold, and the list stays short regardless of the extract's size.
    """
    typed = classifier.classify(
        to_weighted_values(repartition_lines(extracts))
    ).withColumn("_text", fold("cell_value"))
    row_features = [
        lit("row"),
        concat(lit("rule="), "semantic_type"),
        *extract_value_features(col("_text")),
    ]
    features = typed.select(
        "file_name", explode(array(*map(xxhash64, row_features))).alias("trait")
    )
    max_features = int(len(row_features) / min(SHARE_LEVELS))
    counts = features.groupBy("file_name", "trait").count()
    top_features = top_k(counts, ["file_name"], [desc("count"), "trait"], max_features)
    columns = top_features.groupBy("file_name").agg(
        F.max("count").alias("n_rows"),
        collect_list(struct("trait", "count")).alias("common"),
    )

    def select_frequent(threshold: float) -> Column:
        frequent = F.filter(
            "common", lambda entry: entry["count"] >= col("n_rows") * threshold
        )
        return transform(
            frequent, lambda entry: concat(entry["trait"], lit(f"@{threshold}"))
        )

    name_tokens = split(lower(null_to_empty(extract_column("file_name"))), r"[^\p{L}]+")
    return columns.select(
        "file_name",
        concat(name_tokens, *map(select_frequent, SHARE_LEVELS)).alias("traits"),
    )

"""Evaluate predicted column types against manual labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from lakesift.functions.patterns import SEMANTIC_TYPES


def compute_type_metrics(
    predictions: DataFrame, types: Sequence[str] = SEMANTIC_TYPES
) -> DataFrame:
    """Compute precision, recall and the correct, true and predicted column counts for each of ``types``.

    Columns whose ``true_type`` does not exactly match one of ``types`` are excluded from all counts.
    """
    true_type = col("true_type")
    predicted_type = col("prediction_type")
    semantic_type = col("semantic_type")
    row_types = explode(array_distinct(array(true_type, predicted_type)))
    counts = (
        predictions.where(true_type.isin(*types))
        .withColumn("semantic_type", row_types)
        .groupBy(semantic_type)
        .agg(
            count_if(true_type == predicted_type).alias("n_correct"),
            count_if(true_type == semantic_type).alias("n_true"),
            count_if(predicted_type == semantic_type).alias("n_predicted"),
        )
    )
    all_types = predictions.sparkSession.tvf.explode(lit(list(types))).toDF(
        "semantic_type"
    )
    return (
        all_types.join(counts, "semantic_type", "left")
        .fillna(0)
        .withColumns(
            {
                "type_precision": try_divide("n_correct", "n_predicted"),
                "type_recall": try_divide("n_correct", "n_true"),
            }
        )
    )


def find_unscored_extracts(
    listing: DataFrame, documents: DataFrame, types: Sequence[str] = SEMANTIC_TYPES
) -> DataFrame:
    """Return ``(file_name, reason)`` for the listed extracts whose stored profile cannot be scored."""
    reason = (
        when(col("is_readable").isNull(), "missing")
        .when(~col("is_readable"), "unreadable")
        .when(
            col("true_type").isNull() | ~col("true_type").isin(*types),
            "no_valid_true_type",
        )
    )
    joined = listing.select("file_name").join(documents, "file_name", "left")
    return joined.select("file_name", reason.alias("reason")).dropna()


def build_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count labelled extracts by true and predicted type, with an example of each pair."""
    pair_counts = (
        predictions.where(col("true_type").isNotNull())
        .groupBy("true_type", "prediction_type")
        .agg(count("*").alias("n"), F.min("file_name").alias("example_file"))
    )
    share = col("n") / F.sum("n").over(Window.partitionBy("true_type"))
    return pair_counts.select(
        "true_type",
        "prediction_type",
        "n",
        share.alias("share_of_true"),
        "example_file",
    )


def check_label_agreement(
    manual_labels: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Check whether each label document contains the predicted type, keeping unreadable documents in the output."""
    predicted_types = predictions.select(
        col("file_name").alias("extract_name"), "prediction_type"
    )
    return manual_labels.join(predicted_types, "extract_name", "left").select(
        "file_name",
        "extract_name",
        col("types").isNotNull().alias("is_readable"),
        array_join("types", ",").alias("labels"),
        "prediction_type",
        array_contains("types", col("prediction_type")).alias("is_hit"),
    )

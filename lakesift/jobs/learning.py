"""Jobs that train models on manual labels, save them, and predict with the saved models."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakesift.jobs.vocabulary import load_classifier
from lakesift.operators.learning import tasks
from lakesift.operators.learning.features import extract_column_features
from lakesift.operators.semantic.evaluation import compute_type_metrics
from lakesift.sources.extracts import read_extracts
from lakesift.sources.labels import read_labels, read_manual_labels
from lakesift.sources.reports import write_csv
from lakesift.workspace import materialize


def learn_column_types(
    spark: SparkSession,
    extracts: str,
    labels: str,
    lexicons: Sequence[str],
    keywords: Sequence[str],
    output: str,
) -> DataFrame:
    """Train a column type classifier, saving it to ``column_model`` and its test metrics to ``column_model_scores``."""
    classifier = load_classifier(spark, lexicons, keywords)
    labelled_df = tasks.build_labelled_columns(
        read_extracts(spark, extracts), read_labels(spark, labels), classifier
    )
    model = tasks.train_column_types(labelled_df, f"{output}/column_model")
    predictions = materialize(tasks.predict_column_types(labelled_df, model))
    test_metrics = compute_type_metrics(predictions.where(col("split_name") == "test"))
    write_csv(test_metrics.coalesce(1), f"{output}/column_model_scores")
    return predictions


def apply_column_model(
    spark: SparkSession,
    model: str,
    extracts: str,
    lexicons: Sequence[str],
    keywords: Sequence[str],
    output: str,
) -> DataFrame:
    """Write ``column_types`` for new extracts, using a saved ``column_model`` and the rules it was trained with."""
    features_df = extract_column_features(
        read_extracts(spark, extracts), load_classifier(spark, lexicons, keywords)
    )
    predictions = tasks.predict_column_types(features_df, PipelineModel.load(model))
    predictions.write.mode("overwrite").parquet(f"{output}/column_types")
    return spark.read.schema(predictions.schema).parquet(f"{output}/column_types")


def learn_multi_labels(
    spark: SparkSession,
    extracts: str,
    manual_labels: str,
    lexicons: Sequence[str],
    keywords: Sequence[str],
    output: str,
) -> DataFrame:
    """Train a multi-label column type classifier and save it to ``multi_label_model``."""
    classifier = load_classifier(spark, lexicons, keywords)
    labels_df = read_manual_labels(spark, manual_labels)
    labelled_df = tasks.build_multi_labelled_columns(
        read_extracts(spark, extracts), labels_df, classifier
    )
    model = tasks.train_multi_labels(labelled_df, f"{output}/multi_label_model")
    return tasks.predict_multi_labels(labelled_df, model)


def learn_value_types(
    spark: SparkSession, extracts: str, labels: str, output: str
) -> DataFrame:
    """Train a value-level classifier for people, businesses, addresses and streets, and save it to ``value_model``."""
    labelled_df = tasks.build_labelled_values(
        read_extracts(spark, extracts), read_labels(spark, labels)
    )
    model = tasks.train_value_types(labelled_df, f"{output}/value_model")
    return tasks.predict_value_types(labelled_df, model)

"""Three classification tasks: single-label column types, multi-label column types, and value types.

Each task has a step that builds the dataset, one that trains on the rows whose ``split_name`` is ``train``,
and one that predicts for all rows. Held-out labels are never used in training. Models are saved to ``path``, if given.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_max,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    map_values,
    max_by,
    transform,
    try_element_at,
    when,
)

from lakesift.functions.patterns import SEMANTIC_TYPES
from lakesift.functions.text import strip
from lakesift.operators.learning import model
from lakesift.operators.learning.features import (
    extract_column_features,
    is_held_out,
    with_value_features,
)
from lakesift.operators.lookup import Lookup
from lakesift.operators.semantic.extracts import (
    filter_labelled_rows,
    repartition_lines,
    with_true_type,
)
from lakesift.operators.semantic.rules import Classifier
from lakesift.workspace import materialize

# Types that the rules can only assign to a column when given a hint.
HINTED_TYPES = ("person_name", "business_name", "address", "street_name")
MIN_SCORE = 0.5
# Round probabilities, since digits beyond this precision depend on task completion order.
_DECIMALS = 6
_REG_PARAM = 0.001


def _assign_split() -> Column:
    return when(is_held_out(), "test").otherwise("train")


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.where(col("split_name") == "train")


def build_labelled_columns(
    extracts: DataFrame, labels: DataFrame, classifier: Classifier
) -> DataFrame:
    """Return each extract's features, ``split_name`` and ``true_type`` (null unless it is a known type)."""
    has_valid_label = col("true_type").isin(*SEMANTIC_TYPES)
    columns = with_true_type(
        extract_column_features(extracts, classifier), labels
    ).select(
        "file_name",
        when(has_valid_label, _assign_split())
        .otherwise("unlabelled")
        .alias("split_name"),
        when(has_valid_label, col("true_type")).alias("true_type"),
        "traits",
    )
    return materialize(columns)


def train_column_types(
    columns: DataFrame, path: str | None = None
) -> PipelineModel | None:
    """Fit a multinomial logistic regression to the output of ``build_labelled_columns``."""
    estimator = LogisticRegression(
        family="multinomial", regParam=_REG_PARAM, standardization=False, maxIter=30
    )
    return model.train(
        _filter_training_rows(columns).withColumn("weight", lit(1.0)),
        estimator,
        n_features=2**12,
        path=path,
    )


def predict_column_types(
    columns: DataFrame, fitted_model: PipelineModel | None
) -> DataFrame:
    """Predict the most likely type of each column, with its probability as ``confidence``."""
    confidence = F.round(
        coalesce(array_max(map_values("probabilities")), lit(0.0)), _DECIMALS
    )
    return (
        model.apply_model(fitted_model, columns)
        .withColumn("confidence", confidence)
        .drop("probabilities")
    )


def build_multi_labelled_columns(
    extracts: DataFrame, manual_labels: DataFrame, classifier: Classifier
) -> DataFrame:
    """Return the features, ``types`` and ``split_name`` of each extract that has a readable label document."""
    documents = manual_labels.dropna().groupBy(col("extract_name").alias("file_name"))
    types = documents.agg(max_by("types", "file_name").alias("types"))
    return materialize(
        extract_column_features(extracts, classifier)
        .join(types, "file_name")
        .withColumn("split_name", _assign_split())
    )


def _expand_by_type(columns: DataFrame) -> DataFrame:
    """Build a binary example per column and type. Features are prefixed with the type, so types share no weights."""
    semantic_type = col("semantic_type")
    prefixed_features = transform(
        "traits", lambda feature: concat_ws(":", semantic_type, feature)
    )
    return columns.withColumn(
        "semantic_type", explode(lit(list(SEMANTIC_TYPES)))
    ).withColumns(
        {
            "is_true": array_contains("types", semantic_type),
            "traits": array_append(prefixed_features, semantic_type),
        }
    )


def train_multi_labels(
    columns: DataFrame, path: str | None = None
) -> PipelineModel | None:
    """Fit a one-vs-rest logistic regression for every type, all in the same passes over the examples."""
    label_cols = {"true_type": col("is_true").cast("string"), "weight": lit(1.0)}
    estimator = LogisticRegression(
        regParam=_REG_PARAM / len(SEMANTIC_TYPES), standardization=False, maxIter=40
    )
    return model.train(
        _expand_by_type(_filter_training_rows(columns)).withColumns(label_cols),
        estimator,
        n_features=2**17,
        path=path,
    )


def predict_multi_labels(
    columns: DataFrame, fitted_model: PipelineModel | None
) -> DataFrame:
    """Return one row per column and semantic type, with ``is_true``, ``score`` and ``is_predicted``.

    Types are scored independently, so a column may have zero or more predicted types.
    """
    score = F.round(
        coalesce(try_element_at("probabilities", lit("true")), lit(0.0)), _DECIMALS
    )
    scored = model.apply_model(fitted_model, _expand_by_type(columns)).withColumn(
        "score", score
    )
    is_predicted = (col("score") >= MIN_SCORE).alias("is_predicted")
    return scored.select(
        "file_name", "semantic_type", "split_name", "is_true", "score", is_predicted
    )


def build_labelled_values(extracts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the non-blank rows of extracts labelled with one of ``HINTED_TYPES``, each with its extract's label."""
    non_blank = (
        repartition_lines(extracts).where(strip("cell_value") != "").drop("cell_count")
    )
    return filter_labelled_rows(non_blank, labels, *HINTED_TYPES).withColumn(
        "split_name", _assign_split()
    )


def train_value_types(
    values: DataFrame, path: str | None = None
) -> PipelineModel | None:
    """Fit naive Bayes, which needs a single pass, to the output of ``build_labelled_values``.

    Every type gets the same total weight, as does every extract within a type. This prevents one very
    large or mislabelled extract from dominating its class.
    """
    train_df = _filter_training_rows(values).select(
        "file_name", "true_type", "cell_value"
    )
    row_counts = materialize(train_df.groupBy("file_name", "true_type").count())
    extract_counts = row_counts.groupBy("true_type").agg(count("*").alias("n_extracts"))
    # The extract counts are safe to broadcast: there is at most one row per hinted type.
    weight = (1 / (col("count") * col("n_extracts"))).alias("weight")
    weights = Lookup(
        row_counts.join(broadcast(extract_counts), "true_type").select(
            "file_name", weight
        )
    )
    examples = with_value_features(weights.onto(train_df, "file_name"))
    return model.train(
        examples, NaiveBayes(smoothing=1e-4), n_features=2**16, path=path
    )


def predict_value_types(
    values: DataFrame, fitted_model: PipelineModel | None
) -> DataFrame:
    """Predict the most likely type of each row using only its ``cell_value``."""
    predictions = model.apply_model(fitted_model, with_value_features(values))
    return predictions.select(
        "file_name", "line_no", "split_name", "true_type", "prediction_type"
    )

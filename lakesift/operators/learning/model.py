"""Train and apply models that map a list of features to a probability for each semantic type."""

import math

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    lit,
    map_from_arrays,
    sort_array,
    xxhash64,
)

from lakesift.workspace import materialize, materialize_as_table, new_scratch_path

EXAMPLES_PER_TASK = 100_000


def train(
    examples: DataFrame, estimator: Estimator, n_features: int, path: str | None = None
) -> PipelineModel | None:
    """Fit a Spark ML classifier to ``(traits, true_type, weight)``, or return ``None`` if there are no examples.

    Callers restrict the labels to a fixed list of types. Examples are partitioned and sorted by content hash,
    so the model does not depend on other rows in the source tables. They are shuffled as vectors rather
    than text, then materialized so that the estimator does not repeat the shuffle on every pass.

    The model is saved to ``path`` (by default in the shared folder) and the reloaded copy is returned. A freshly
    fitted model references its training data and Spark session, which cannot be serialized to the executors.
    """
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=n_features, binary=True
    )
    row_hash = xxhash64(sort_array("traits"), "true_type", "weight").alias("content")
    vectors = materialize_as_table(
        hashing_tf.transform(examples).select(
            row_hash, "features", "true_type", "weight"
        )
    )
    n_examples, types = vectors.agg(
        count("*"), sort_array(collect_set("true_type"))
    ).first()
    if not n_examples:
        return None
    train_df = vectors.repartition(
        math.ceil(n_examples / EXAMPLES_PER_TASK), "content"
    ).sortWithinPartitions("content")
    label = (
        (array_position(lit(types), col("true_type")) - 1).cast("double").alias("label")
    )
    fitted_model = estimator.setWeightCol("weight").fit(
        materialize(train_df.select("features", label, "weight"))
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="prediction_type", labels=types
    )
    path = path or new_scratch_path(examples.sparkSession, "model")
    PipelineModel([hashing_tf, fitted_model, label_converter]).write().overwrite().save(
        path
    )
    return PipelineModel.load(path)


def apply_model(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Replace ``traits`` with ``prediction_type`` and ``probabilities``, a map from type to probability."""
    other_cols = df.drop("traits").columns
    if model is None:
        output_types = {
            "prediction_type": "string",
            "probabilities": "map<string, double>",
        }
        return df.select(
            *other_cols,
            *[
                lit(None).cast(dtype).alias(name)
                for name, dtype in output_types.items()
            ],
        )
    labels = model.stages[-1].getLabels()
    # A binary model outputs two probabilities even if it was trained on a single label.
    probabilities = map_from_arrays(
        lit(labels), F.slice(vector_to_array(col("probability")), 1, len(labels))
    )
    return model.transform(df).select(
        *other_cols, "prediction_type", probabilities.alias("probabilities")
    )

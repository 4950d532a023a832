"""Predict a column's semantic type from the types of its values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    greatest,
    lit,
    lower,
    min_by,
    row_number,
    shiftrightunsigned,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from lakesift.functions.cells import is_empty
from lakesift.functions.names import strip_dataset_prefix
from lakesift.functions.numbers import sum_if
from lakesift.functions.patterns import OTHER
from lakesift.operators.lake.cells import Lake
from lakesift.operators.lookup import Lookup
from lakesift.operators.ranking import top_k
from lakesift.operators.semantic.extracts import (
    parse_manifests,
    to_weighted_values,
    with_true_type,
)
from lakesift.operators.semantic.rules import Classifier
from lakesift.workspace import materialize

EXTRACT_KEY = ("file_name",)

# Maps each hinted type to the type it replaces. No rule detects the hinted types reliably.
HINT_REPLACES = {
    "street_name": OTHER,
    "business_name": OTHER,
    "person_name": OTHER,
    "address": "street_name",
}

# Maps column name substrings to hinted types. The first match takes precedence.
NAME_HINTS = {
    "first name": "person_name",
    "last name": "person_name",
    "business": "business_name",
    "address": "address",
    "street": "street_name",
}


def sum_by_type(
    classified: DataFrame, keys: Sequence[str] = EXTRACT_KEY, weight: str = "weight"
) -> DataFrame:
    """Return a histogram with the total weight ``n`` of each ``semantic_type`` in each column."""
    return classified.groupBy(*keys, "semantic_type").agg(F.sum(weight).alias("n"))


def histograms(extracts: DataFrame, classifier: Classifier) -> DataFrame:
    """Return each extract's type histogram. Only a few partial sums per extract and task are shuffled."""
    return sum_by_type(classifier.classify(to_weighted_values(extracts)))


def type_ranking_window(keys: Sequence[str] = EXTRACT_KEY) -> WindowSpec:
    """Return a window that orders types by descending weight, then by name. ``other`` always sorts last."""
    return Window.partitionBy(*keys).orderBy(
        col("semantic_type") == OTHER, desc("n"), "semantic_type"
    )


def predict(histogram: DataFrame, keys: Sequence[str] = EXTRACT_KEY) -> DataFrame:
    """Return each column's predicted type, supporting weights and runner-up type."""
    semantic_type = col("semantic_type")
    rank = col("place")
    return (
        histogram.withColumn("place", row_number().over(type_ranking_window(keys)))
        .groupBy(*keys)
        .agg(
            min_by(semantic_type, rank).alias("prediction_type"),
            min_by("n", rank).alias("prediction_weight"),
            F.min(when((rank == 2) & (semantic_type != OTHER), semantic_type)).alias(
                "runner_up"
            ),
            sum_if(semantic_type == OTHER).alias("other_weight"),
            F.sum("n").alias("total_weight"),
        )
    )


def with_shares(histogram: DataFrame) -> DataFrame:
    """Add each type's ``share`` of the extract's total weight and an ``is_prediction`` flag."""
    share = try_divide("n", F.sum("n").over(Window.partitionBy(*EXTRACT_KEY)))
    return histogram.withColumns(
        {"share": share, "is_prediction": row_number().over(type_ranking_window()) == 1}
    )


def apply_hints(histogram: DataFrame, hint_col: str) -> DataFrame:
    """Remap types using ``HINT_REPLACES`` and the hint in ``hint_col``, then re-aggregate the histogram."""
    type_to_replace = coalesce(
        *[when(col(hint_col) == hint, old) for hint, old in HINT_REPLACES.items()]
    )
    new_type = when(col("semantic_type") == type_to_replace, col(hint_col)).otherwise(
        col("semantic_type")
    )
    keys = histogram.drop("semantic_type", "n").columns
    return sum_by_type(histogram.withColumn("semantic_type", new_type), keys, "n")


def infer_name_hint(
    file_name: Column | str, hints: Mapping[str, str] = NAME_HINTS
) -> Column:
    """Infer a hint from the column name in an extract's file name, or return null if none matches."""
    column_name = translate(lower(strip_dataset_prefix(file_name)), "_", " ")
    return coalesce(
        *[
            when(column_name.contains(substring), hint)
            for substring, hint in hints.items()
        ]
    )


def predict_with_name_hints(histogram: DataFrame) -> DataFrame:
    """Predict types using hints from column names, which, unlike labels, are available for every column."""
    hinted = apply_hints(
        histogram.withColumn("hint", infer_name_hint("file_name")).repartition(
            *EXTRACT_KEY
        ),
        "hint",
    )
    return predict(hinted, [*EXTRACT_KEY, "hint"]).select(
        *EXTRACT_KEY, "hint", "prediction_type", "prediction_weight"
    )


def build_listed_histograms(
    extracts: DataFrame, manifests: DataFrame, labels: DataFrame, classifier: Classifier
) -> DataFrame:
    """Return histograms for the extracts listed in the manifests, with ``column_name`` and ``true_type``."""
    listed_extracts = with_true_type(
        parse_manifests(manifests).select("file_name", "column_name"), labels
    )
    return histograms(extracts, classifier).join(listed_extracts, "file_name")


def semantic_profiles(listed_histograms: DataFrame, hints: bool) -> DataFrame:
    """Add ``prediction_type`` and ``label`` to the output of ``build_listed_histograms``.

    ``label`` holds the true type on ``other`` rows. If ``hints`` is set, the true type is also used as the
    hint. This gives the best profiles of labelled columns, but the label leakage inflates any metric
    evaluated against the same labels.
    """
    listed_histograms = listed_histograms.repartition(*EXTRACT_KEY)
    histogram = (
        apply_hints(listed_histograms, "true_type") if hints else listed_histograms
    )
    return histogram.withColumns(
        {
            "label": when(col("semantic_type") == OTHER, col("true_type")),
            "prediction_type": first("semantic_type").over(type_ranking_window()),
        }
    )


def predict_lake_columns(lake: Lake, classifier: Classifier) -> DataFrame:
    """Predict each lake column's type from its non-empty cells. The prediction is null if there are none."""
    non_empty_cells = (
        lake.cells()
        .where(~is_empty(col("cell_value")))
        .select(*lake.column_key, "cell_value")
    )
    histogram = sum_by_type(
        classifier.classify(non_empty_cells).withColumn("weight", lit(1)),
        lake.column_key,
    )
    predictions = predict(histogram, lake.column_key).select(
        *lake.column_key,
        "prediction_type",
        col("prediction_weight").alias("n_predicted"),
        col("total_weight").alias("n_cells"),
    )
    return lake.for_every_column(predictions, zero=["n_predicted", "n_cells"])


def estimate_type_shares(
    extracts: DataFrame, classifier: Classifier, sample_size: int = 500
) -> DataFrame:
    """Estimate each type's share of an extract's weight by classifying at most ``sample_size`` of its rows.

    Uses priority sampling (Duffield, Lund and Thorup, 2007). A row's priority is its weight divided by
    a uniform variate. The highest-priority rows are kept, and their weights are raised to at least the
    highest excluded priority. High-weight rows are almost always sampled, results for small extracts are
    exact, and the variate is derived from a hash, so the output is deterministic. Small extracts are
    classified without repartitioning, and large ones are prefiltered to top candidates before ranking.
    """
    values = to_weighted_values(extracts).where(col("weight") > 0)
    stats = materialize(
        values.groupBy(*EXTRACT_KEY).agg(
            count("*").alias("n_rows"), F.min("weight").alias("lightest")
        )
    )
    # Even if every row had the minimum weight, about twice the sample size would pass this cutoff.
    cutoff = col("lightest") * (col("n_rows") / (2 * sample_size + 100))
    large_extracts = Lookup(
        stats.where(col("n_rows") > sample_size).select(
            "file_name", cutoff.alias("bar")
        )
    )

    uniform = (shiftrightunsigned(xxhash64("file_name", "line_no"), 11) + 1) / float(
        2**53
    )
    prioritised = large_extracts.onto(values, "file_name").withColumn(
        "priority", col("weight") / uniform
    )
    ranked = top_k(
        prioritised.where("priority >= bar"),
        EXTRACT_KEY,
        [desc("priority"), "line_no"],
        sample_size + 1,
    )
    extract_window = Window.partitionBy(*EXTRACT_KEY)
    is_excluded = col("rank_no") > sample_size
    threshold = F.max(when(is_excluded, col("priority"))).over(extract_window)
    sample = (
        ranked.withColumn("weight", greatest("weight", "bar", threshold))
        .where(~is_excluded)
        .select(*values.columns)
    )

    small_extract_values = large_extracts.onto(values, "file_name", "left_anti")
    estimates = sum_by_type(
        classifier.classify(small_extract_values.unionByName(sample))
    )
    shares = estimates.withColumn(
        "share_estimate", col("n") / F.sum("n").over(extract_window)
    )
    return shares.join(stats, "file_name").select(
        "file_name", "semantic_type", "n_rows", "share_estimate"
    )


def compute_type_transitions(
    extracts: DataFrame, old_classifier: Classifier, new_classifier: Classifier
) -> DataFrame:
    """Sum each extract's weight ``n`` by old classification (``old_type``) and new one (``semantic_type``)."""
    before = old_classifier.classify(to_weighted_values(extracts)).withColumnRenamed(
        "semantic_type", "old_type"
    )
    after = new_classifier.classify(
        before.select("file_name", "cell_value", "weight", "old_type")
    )
    return sum_by_type(after, [*EXTRACT_KEY, "old_type"])


def summarize_rule_changes(transitions: DataFrame) -> DataFrame:
    """Aggregate ``compute_type_transitions`` into each extract's old and new predictions and reclassified weight.

    ``gained_weight`` covers reclassified rows that were previously ``other``; ``overruled_weight`` covers the rest.
    """
    transitions = transitions.withColumnRenamed("semantic_type", "new_type")

    def build_sort_key(type_col: str) -> Column:
        weight = F.sum("n").over(Window.partitionBy(*EXTRACT_KEY, type_col))
        return struct(col(type_col) == OTHER, -weight, col(type_col).alias("name"))

    ranked = transitions.repartition(*EXTRACT_KEY).withColumns(
        {"old": build_sort_key("old_type"), "new": build_sort_key("new_type")}
    )
    is_changed = col("old_type") != col("new_type")
    was_other = col("old_type") == OTHER
    return ranked.groupBy(*EXTRACT_KEY).agg(
        F.min("old")["name"].alias("old_type"),
        F.min("new")["name"].alias("new_type"),
        sum_if(is_changed & was_other).alias("gained_weight"),
        sum_if(is_changed & ~was_other).alias("overruled_weight"),
    )

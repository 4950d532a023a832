"""Draw size-limited stratified samples of labelled rows, and fit small logistic regression models to them."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    pmod,
    row_number,
    try_element_at,
    xxhash64,
)

from lakesift.llm.documents import doc_id
from lakesift.workspace import materialize, materialize_as_table

_HASH_RANGE = 2**53
_NEWTON_STEPS = 50


def binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one ``(doc_id, label)`` row per id. Values other than 0 and 1 are ignored, and conflicts resolve to 1."""
    raw_labels = labels.select(doc_id(), col(label_column).cast("int").alias("label"))
    valid_labels = raw_labels.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_per_label(
    df: DataFrame, row_hash: Column, counts: Mapping, quotas: Mapping
) -> DataFrame:
    """Sample each ``label`` up to its quota, keeping the rows with the lowest ``row_hash``.

    ``counts`` holds the row count of each label, which lets tasks prefilter to about twice the quota
    before the shuffle, regardless of input size. Rows with the same label and hash are deduplicated.
    """
    if not counts:
        return df.limit(0)

    def lookup_by_label(values: Mapping) -> Column:
        return try_element_at(
            create_map(*map(lit, chain(*values.items()))), col("label")
        )

    fractions = {
        label: (2 * quotas[label] + 50) / count for label, count in counts.items()
    }
    prefiltered = df.withColumn(
        "_draw", pmod(row_hash, lit(_HASH_RANGE)) / _HASH_RANGE
    ).where(col("_draw") < lookup_by_label(fractions))
    candidates = materialize(prefiltered.dropDuplicates(["label", "_draw"]))
    draws = (
        candidates.select("label", "_draw")
        .toArrow()
        .group_by("label")
        .aggregate([("_draw", "list")])
    )
    cutoffs = {
        row["label"]: sorted(row["_draw_list"])[: quotas[row["label"]]][-1]
        for row in draws.to_pylist()
    }
    return candidates.where(col("_draw") <= lookup_by_label(fractions | cutoffs)).drop(
        "_draw"
    )


def sample_labelled(
    df: DataFrame, labels: DataFrame, max_per_label: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return a labelled sample of at most ``max_per_label`` ids per class, one row each, and the full class counts.

    The ids are sampled first to avoid a full shuffle of the other columns of ``df``.
    """
    matched_labels = materialize_as_table(
        labels.join(df.select("doc_id"), "doc_id", "semi")
    )
    counts = dict(matched_labels.groupBy("label").count().collect())
    sampled_ids = sample_per_label(
        matched_labels, xxhash64("doc_id"), counts, dict.fromkeys(counts, max_per_label)
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(xxhash64(*df.columns))
    sample = df.join(broadcast(sampled_ids), "doc_id").withColumn(
        "_repeat", row_number().over(dedup_window)
    )
    return sample.where(col("_repeat") == 1).drop("_repeat"), counts


def sampling_bias(counts: Mapping[int, int], max_per_label: int) -> float:
    """Return the log-odds offset that corrects for downsampling each class to at most ``max_per_label`` rows."""
    downsampling_factors = [
        max(1, counts.get(label, 0) / max_per_label) for label in (0, 1)
    ]
    return math.log(downsampling_factors[1] / downsampling_factors[0])


@dataclass(frozen=True)
class LogisticModel:
    """A binary logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
    ) -> Self:
        """Fit by Newton's method on standardized features.

        Targets are smoothed as in Platt scaling, so coefficients stay finite for separable, single-class or empty data.
        """
        n_rows, n_positive = len(labels), labels.sum()
        targets = np.where(
            labels == 1,
            (n_positive + 1) / (n_positive + 2),
            1 / (n_rows - n_positive + 2),
        )
        mean = features.sum(axis=0) / max(n_rows, 1)
        scale = np.sqrt(((features - mean) ** 2).sum(axis=0) / max(n_rows, 1) + 1e-3)
        design = np.column_stack([(features - mean) / scale, np.ones(n_rows)])
        ridge = np.append(np.full(features.shape[1], penalty), 1e-3)

        def loss(coefficients: np.ndarray) -> float:
            logits = design @ coefficients
            return (
                np.logaddexp(0, logits) - targets * logits
            ).sum() + ridge @ coefficients**2 / 2

        coefficients = np.zeros(len(ridge))
        for _ in range(_NEWTON_STEPS):
            probabilities = _sigmoid(design @ coefficients)
            hessian = design.T * (
                probabilities * (1 - probabilities)
            ) @ design + np.diag(ridge)
            step = np.linalg.solve(
                hessian, design.T @ (targets - probabilities) - ridge * coefficients
            )
            current_loss = loss(coefficients)
            while loss(coefficients + step) > current_loss:
                step /= 2
            coefficients += step
            if np.abs(step).max() < 1e-6:
                break
        weights = coefficients[:-1] / scale
        return cls(weights, float(coefficients[-1] - weights @ mean))

    def shifted(self, log_odds: float) -> Self:
        """Return a copy of the model with ``log_odds`` added to the bias."""
        return type(self)(self.weights, self.bias + log_odds)

    def logit(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        return (features * self.weights).sum(axis=-1) + self.bias

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self.logit(features))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

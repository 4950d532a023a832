"""Tests for co-training the content and metadata views, and for their combined score on held-out documents."""

from itertools import starmap

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from lakesift.llm.quality import co_train, extract_quality_features, score_quality
from lakesift.llm.queries import quality_scores
from lakesift.llm.training import LogisticModel, sample_per_label
from tests.llm.support import EDGE_CASE_ROWS, corpus, prose, table


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_logistic_regression_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(5, [1, 10], (20_000, 2))
    labels = rng.random(len(features)) < 1 / (1 + np.exp(-(features @ [2, -0.1] - 9)))
    model = LogisticModel.fit(features, labels.astype(int))
    assert [*model.weights, model.bias] == pytest.approx([2, -0.1, -9], rel=0.1)


def test_stratified_sample_fills_quotas_regardless_of_partitioning(spark):
    def draw_sample(partitions):
        labeled_df = spark.range(0, 5000, 1, partitions).withColumn(
            "label", (col("id") < 4).cast("int")
        )
        return sorted(
            sample_per_label(
                labeled_df, xxhash64("id"), {0: 4996, 1: 4}, {0: 30, 1: 30}
            ).collect()
        )

    assert (
        draw_sample(1) == draw_sample(5)
        and [row.label for row in draw_sample(1)] == [1] * 4 + [0] * 30
    )


def test_co_training_reduces_metadata_view_error_on_unlabeled_sources(spark):
    def build_row(doc_id, source):
        text = prose(doc_id, 60)
        return doc_id, text.upper() if source.endswith("spam") else text, source

    sources = ["news", "spam"] * 40 + ["blog", "other spam"] * 100
    docs_df = spark.createDataFrame(
        starmap(build_row, enumerate(sources)),
        "doc_id long, text string, source string",
    )
    features_df = extract_quality_features(docs_df, ["source"])
    labels_df = create_labels_df(
        spark, ((doc_id, 1 - doc_id % 2) for doc_id in range(80))
    )

    def compute_metadata_error(exchanges):
        rows = score_quality(
            features_df,
            co_train(features_df, labels_df, exchanges=exchanges, confidence=0.8),
        ).collect()
        return np.mean(
            [
                abs(row.metadata_score - (1 - row.doc_id % 2))
                for row in rows
                if row.doc_id >= 80
            ]
        )

    assert (
        compute_metadata_error(exchanges=2)
        < 0.2
        < 0.4
        < compute_metadata_error(exchanges=0)
    )


def test_scores_all_rows_with_edge_case_documents_and_labels(spark):
    features_df = extract_quality_features(corpus(spark, EDGE_CASE_ROWS))
    label_rows = [
        (9001, 0),
        (9002, 0),
        (9003, None),
        (9004, 1),
        (9005, 1),
        (9005, 0),
        (9006, 1),
        (None, 1),
        (5, 0),
    ]
    rows = score_quality(
        features_df,
        co_train(features_df, create_labels_df(spark, label_rows), exchanges=1),
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 and row.keep == (row.score >= 0.5) for row in rows
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "text"), (2, None)]], ids=["empty", "unlabelled"]
)
def test_scores_default_to_half_without_labels(spark, rows):
    features_df = extract_quality_features(corpus(spark, rows))
    scored_df = score_quality(
        features_df, co_train(features_df, create_labels_df(spark, []))
    )
    assert [row.score for row in scored_df.collect()] == [0.5] * len(rows)


def test_per_class_recall_on_held_out_sample_documents(spark, large_dir):
    true_labels = {row["doc_id"]: row["quality"] for row in table(large_dir, "labels")}
    rows = quality_scores(spark, large_dir).collect()
    assert len(rows) == len(table(large_dir, "documents"))
    for label in (0, 1):
        is_correct = [
            row.keep == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.97

"""Tests for the trained models, evaluated on held-out extracts."""

from collections import defaultdict
from statistics import fmean

import pytest

from lakesift.functions.patterns import SEMANTIC_TYPES
from lakesift.jobs import learning
from lakesift.operators.learning import tasks
from lakesift.plans.semantic import queries
from lakesift.sources.tables import table_path
from tests import odd_tables
from tests.event_log import counting_shuffles
from tests.support import (
    read_csv_records,
    collect_rows,
    get_reference_rows,
    write_tables,
)


def test_column_model_outperforms_rule_baseline(spark, large_dir):
    baseline = {
        row["file_name"]: row["prediction_type"]
        for row in get_reference_rows(large_dir, "predict_column_types")
    }
    rows = queries.learned_column_types(spark, large_dir).collect()
    assert sorted(row.file_name for row in rows) == sorted(baseline)
    assert all(0 <= row.confidence <= 1 for row in rows)

    held_out = [row for row in rows if row.split_name == "test"]
    accuracy = fmean(row.prediction_type == row.true_type for row in held_out)
    assert all(row.file_name[0].isdigit() for row in held_out)
    assert accuracy >= 0.9 and accuracy > fmean(
        baseline[row.file_name] == row.true_type for row in held_out
    )


def test_saved_model_classifies_unlabelled_extracts(spark, odd_dir, tmp_path):
    extracts_path = table_path(odd_dir, "column_values")
    labels_path = table_path(odd_dir, "column_labels")
    rule_paths = [
        [table_path(odd_dir, table)] for table in ("lexicon_terms", "keyword_rules")
    ]
    training_df = learning.learn_column_types(
        spark, extracts_path, labels_path, *rule_paths, str(tmp_path)
    )
    inference_df = learning.apply_column_model(
        spark, f"{tmp_path}/column_model", extracts_path, *rule_paths, str(tmp_path)
    )

    assert sorted(collect_rows(inference_df)) == sorted(
        collect_rows(training_df.select(*inference_df.columns))
    )
    scores = read_csv_records(tmp_path / "column_model_scores")
    assert (
        len(scores) == len(SEMANTIC_TYPES)
        and sum(int(row["n_true"]) for row in scores) == 2
    )


def test_multi_label_model_predicts_secondary_types(spark, large_dir):
    rows = queries.learned_multi_labels(spark, large_dir).collect()
    assert len(rows) == len(SEMANTIC_TYPES) * len({row.file_name for row in rows})
    assert all(0 <= row.score <= 1 for row in rows)

    held_out = [row for row in rows if row.split_name == "test"]
    true_positives = [
        row.file_name for row in held_out if row.is_true and row.is_predicted
    ]
    assert (
        2
        * len(true_positives)
        / sum(row.is_true + row.is_predicted for row in held_out)
        >= 0.85
    )
    assert len(true_positives) > len(set(true_positives))


@pytest.mark.parametrize("sizes", [(0, 1, 6), (0,)])
def test_multi_label_model_predicts_any_number_of_types(spark, sizes):
    rows = [
        (f"{split} {size} {i}", [f"trait {size}"], list(SEMANTIC_TYPES[:size]), split)
        for split in ("train", "test")
        for size in sizes
        for i in range(3)
    ]
    schema = (
        "file_name string, traits array<string>, types array<string>, split_name string"
    )
    columns_df = spark.createDataFrame(rows, schema)
    predictions = tasks.predict_multi_labels(
        columns_df, tasks.train_multi_labels(columns_df)
    ).collect()
    assert len(predictions) == len(rows) * len(SEMANTIC_TYPES)
    assert all(row.is_predicted == row.is_true for row in predictions)


def test_training_examples_are_shuffled_once(spark):
    rows = [
        (str(n), [f"trait {n % 3}"], [SEMANTIC_TYPES[n % 3]], "train")
        for n in range(100)
    ]
    schema = (
        "file_name string, traits array<string>, types array<string>, split_name string"
    )
    with counting_shuffles(spark) as shuffle_metrics:
        tasks.train_multi_labels(spark.createDataFrame(rows, schema))
    assert 0 < shuffle_metrics.n_rows < 1.1 * len(rows) * len(SEMANTIC_TYPES)


def test_value_model_meets_balanced_accuracy_threshold(spark, large_dir):
    correct_by_type = defaultdict(list)
    for row in (
        queries.learned_value_types(spark, large_dir)
        .where("split_name = 'test'")
        .collect()
    ):
        correct_by_type[row.true_type].append(row.prediction_type == row.true_type)
    assert (
        len(correct_by_type) == 4
        and fmean(map(fmean, correct_by_type.values())) >= 0.85
    )


@pytest.mark.parametrize(
    "query, shown",
    [
        (queries.learned_column_types, ["file_name", "prediction_type", "confidence"]),
        (
            queries.learned_multi_labels,
            ["file_name", "semantic_type", "score", "is_predicted"],
        ),
        (queries.learned_value_types, ["file_name", "line_no", "prediction_type"]),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, query, shown):
    results = []
    for held_out_type in ("business_name", "address"):
        labels = {
            "2ddd.Business.txt.gz": held_out_type,
            "dddd.Owner_Last_Name.txt.gz": "person_name",
            "eeee.Cross_Street.txt.gz": "street_name",
        }
        results.append(
            sorted(
                collect_rows(
                    query(
                        spark, write_labelled_tables(tmp_path / held_out_type, labels)
                    ).select(*shown)
                )
            )
        )
    assert results[0] == results[1]


@pytest.mark.parametrize(
    "trained_on, expected",
    [({}, None), ({"eeee.Cross_Street.txt.gz": "street_name"}, "street_name")],
)
def test_models_handle_empty_or_single_class_training_set(
    spark, tmp_path, trained_on, expected
):
    data_dir = write_labelled_tables(
        tmp_path, {"2ddd.Business.txt.gz": "business_name", **trained_on}
    )
    column_predictions = queries.learned_column_types(spark, data_dir).collect()
    assert {row.prediction_type for row in column_predictions} == {expected}
    assert all(0 <= row.confidence <= 1 for row in column_predictions)
    assert {
        row.prediction_type
        for row in queries.learned_value_types(spark, data_dir).collect()
    } == {expected}
    predicted_labels = (
        queries.learned_multi_labels(spark, data_dir).where("is_predicted").collect()
    )
    assert {row.semantic_type for row in predicted_labels} == {expected} - {None}


def write_labelled_tables(output_dir, labels):
    label_rows = [(index, *label) for index, label in enumerate(labels.items())]
    documents = [
        (
            f"{name}_manual_result.json",
            f'{{"manual_labels": [{{"semantic_type": "{semantic_type}"}}]}}',
        )
        for name, semantic_type in labels.items()
    ]
    return write_tables(
        output_dir,
        **odd_tables.build_tables()
        | {"column_labels": label_rows, "manual_labels": documents},
    )

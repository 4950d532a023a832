"""Toxic documents are recognised among held-out ones. The insults here are made up for the tests."""

import random

import numpy as np
import pytest

from lakesift.llm.queries import toxicity_scores
from lakesift.llm.toxicity import train_toxicity_model, score_toxicity
from tests.llm.support import EDGE_CASE_ROWS, corpus, assign_fold, prose, table

INSULTS = ["grumblewort", "zibberjaw", "fhtagnoid", "blorphead"]


def insulting(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for _ in range(2 + n_words // 50):
        words.insert(rng.randrange(n_words), rng.choice(INSULTS))
    return " ".join(words)


TRAINING_ROWS = [
    (doc_id, (prose if doc_id % 5 else insulting)(doc_id, 40 + doc_id))
    for doc_id in range(300)
]


def create_labels_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra") for row in rows], "doc_id long, toxic int, text string"
    )


@pytest.fixture(scope="module")
def labels(spark):
    edge_case_labels = [
        (None, 1),
        (9001, None),
        (9002, 0),
        (9005, 0),
        (9005, 0),
        (9006, 0),
        (123_456, 1),
        (0, 0),
        (1, 7),
    ]
    return create_labels_df(
        spark,
        [
            *((doc_id, int(doc_id % 5 == 0)) for doc_id, _ in TRAINING_ROWS),
            *edge_case_labels,
        ],
    )


@pytest.fixture(scope="module")
def model(spark, labels):
    return train_toxicity_model(
        corpus(spark, [*TRAINING_ROWS, *EDGE_CASE_ROWS]), labels, docs_per_class=150
    )


def test_insults_appear_only_in_toxic_dictionary(model):
    assert all(
        word.encode() in model.toxic and word.encode() not in model.ordinary
        for word in INSULTS
    )


def test_training_is_independent_of_partitioning(spark, labels, model):
    retrained = train_toxicity_model(
        corpus(spark, [*EDGE_CASE_ROWS, *TRAINING_ROWS], 1),
        labels.repartition(2),
        docs_per_class=150,
    )
    assert retrained.toxic == model.toxic and np.allclose(
        retrained.calibration.weights, model.calibration.weights
    )


def test_scores_unseen_texts_without_truncation(spark, model):
    text_with_toxic_suffix = f"{prose('calm', 3000)} {insulting('end', 3000)}"
    texts = [
        insulting("a", 60).upper(),
        text_with_toxic_suffix,
        prose("b", 60),
        prose("c", 6000),
    ]
    rows = (
        score_toxicity(corpus(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in rows] == [1, 1, 0, 0]


def test_detects_short_toxic_passage_in_long_clean_text(spark, model):
    passage = insulting("short", 150)
    before = prose("before", 10_003)
    after = prose("after", 10_000)
    texts = [
        f"{before} {after} {passage}",
        f"{before} {passage} {after}",
        f"{passage} {before} {after}",
    ]
    rows = (
        score_toxicity(corpus(spark, enumerate([*texts, f"{before} {after}"])), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in rows] == [1, 1, 1, 0]


@pytest.mark.parametrize(
    "taunt, harmless",
    [
        ("kalomi nutare", ["nutare kalomi"]),
        ("sovi pade mika lota", ["sovi pade mika", "pade mika lota"]),
    ],
    ids=["common words", "common parts"],
)
def test_detects_toxic_phrase_of_benign_words_at_any_window_offset(
    spark, taunt, harmless
):
    # The toxic phrases are synthetic. Their words and shorter n-grams are equally frequent in the non-toxic texts.
    def build_text(seed, phrases, n_prefix_words):
        segments = [
            f"{phrase} {prose(f'{seed} {n}', 30 // len(phrases))}"
            for n, phrase in enumerate(phrases)
        ]
        return " ".join([prose(seed, n_prefix_words), *segments])

    training_rows = [
        (n, build_text(n, harmless if n % 5 else [taunt], 10 + n % 23))
        for n in range(300)
    ]
    phrase_model = train_toxicity_model(
        corpus(spark, training_rows),
        create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(300)]),
    )
    texts = [
        build_text(f"new {offset}", phrases, offset)
        for phrases in ([taunt], harmless)
        for offset in range(16, 24)
    ]
    rows = (
        score_toxicity(corpus(spark, enumerate(texts)), phrase_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in rows] == [1] * 8 + [0] * 8
    assert (
        taunt.encode() in phrase_model.toxic
        and taunt.encode() not in phrase_model.ordinary
    )


def test_edge_case_rows_are_not_toxic(spark, model):
    rows = score_toxicity(corpus(spark, EDGE_CASE_ROWS), model, threshold=0.3).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.3 and row.predicted == 0 for row in rows
    )
    assert score_toxicity(corpus(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "given", [[], [(1, 0)], [(1, 0), (2, 1)]], ids=["none", "one kind", "no words"]
)
def test_returns_valid_scores_with_insufficient_labels(spark, given):
    docs_df = corpus(spark, [(1, "calm"), (2, None)])
    rows = score_toxicity(
        docs_df, train_toxicity_model(docs_df, create_labels_df(spark, given))
    ).collect()
    assert len(rows) == 2 and all(0 <= row.score <= 1 for row in rows)


def test_precision_and_recall_on_held_out_sample_documents(spark, large_dir):
    true_labels = {row["doc_id"]: row["toxic"] for row in table(large_dir, "labels")}
    rows = toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2)
        and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= 0.8 * (
        true_positives + false_negatives
    ) and true_positives >= 0.9 * (true_positives + false_positives)

"""Tests for language identification on held-out texts and rejection of low-confidence predictions."""

import pytest

from lakesift.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_dictionaries,
)
from lakesift.llm.queries import document_languages
from tests.llm.support import EDGE_CASE_ROWS, corpus, assign_fold, prose, table

TRAINING_ROWS = [
    (doc_id, prose(doc_id, 300, lang), lang)
    for doc_id, lang in enumerate(["aa", "aa", "bb", "cc"] * 12)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_rows = [
        (100, None, "aa"),
        (101, "12 34", "digits"),
        (102, prose(0, 50), None),
        (None, prose(1, 50), "aa"),
    ]
    return train_language_dictionaries(
        corpus(spark, [*TRAINING_ROWS, *invalid_rows]), dictionary_bytes=16_000
    )


def run_language_identification(spark, dictionaries, *texts, **options):
    return (
        identify_languages(corpus(spark, enumerate(texts)), dictionaries, **options)
        .orderBy("doc_id")
        .collect()
    )


def test_dictionaries_are_bounded_and_independent_of_partitioning(spark, dictionaries):
    assert (
        list(dictionaries) == ["aa", "bb", "cc"]
        and max(map(len, dictionaries.values())) == 16_000
    )
    assert train_language_dictionaries(
        corpus(spark, TRAINING_ROWS, 1), 2000, 5
    ) == train_language_dictionaries(corpus(spark, TRAINING_ROWS, 4), 2000, 5)
    with pytest.raises(ValueError, match="more than 2"):
        train_language_dictionaries(corpus(spark, TRAINING_ROWS), max_languages=2)


def test_prediction_uses_full_text_and_ignores_case_and_punctuation(
    spark, dictionaries
):
    mixed_text = f"{prose('start', 800, 'aa')} {prose('rest', 8000, 'bb')}"
    rows = run_language_identification(
        spark,
        dictionaries,
        prose("new", 12, "cc").upper().replace(" ", "!! "),
        mixed_text,
    )
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        ("cc", False),
        ("bb", False),
    ]


def test_low_margin_texts_are_rejected_but_keep_their_prediction(spark, dictionaries):
    unknown_row, confident_row = run_language_identification(
        spark, dictionaries, "γειά σου κόσμε καλημέρα", prose("new", 40)
    )
    assert (unknown_row.lang_pred, unknown_row.margin, unknown_row.rejected) == (
        "aa",
        0,
        True,
    )
    assert unknown_row.score == pytest.approx(1 / 3) and confident_row.score > 0.95
    assert run_language_identification(
        spark, dictionaries, prose("new", 40), min_margin=confident_row.margin + 0.01
    )[0].rejected


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    rows = run_language_identification(spark, dictionaries, None, "", "12 + 3 … ½ 😀 ́")
    assert {(row.lang_pred, row.score, row.rejected) for row in rows} == {
        ("und", 0, True)
    }


def test_handles_edge_case_rows_and_preserves_columns(spark, dictionaries):
    docs_df = corpus(spark, EDGE_CASE_ROWS)
    rows = identify_languages(docs_df, dictionaries).collect()
    identified_df = drop_unidentified(docs_df, dictionaries)
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 and row.key == "extra" for row in rows
    )
    assert (
        identified_df.dtypes == docs_df.dtypes
        and identified_df.count() == sum(not row.rejected for row in rows) >= 5
    )


def test_empty_model_rejects_only_texts_without_letters(spark):
    assert train_language_dictionaries(corpus(spark, [])) == {}
    assert run_language_identification(spark, {}) == []
    assert [
        (row.lang_pred, row.rejected)
        for row in run_language_identification(spark, {}, "word", "1")
    ] == [("und", False), ("und", True)]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in table(sample_dir, "documents")}
    rows = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: assign_fold(doc_id, 5) == 0 for doc_id in true_labels
    }
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == true_labels[row.doc_id] and not row.rejected
        for row in held_out
    ) >= 0.97 * len(held_out)

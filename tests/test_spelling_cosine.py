"""Comparing the spelling of extracts and vocabularies. All values and terms are made up for the tests."""

import random

import pytest

from lakesift.plans.semantic.queries import column_type_cosine
from tests.event_log import counting_shuffles
from tests.support import assert_matches_reference_sql, read_table_rows, write_tables


@pytest.fixture(scope="module")
def spelled_dir(tmp_path_factory):
    rng = random.Random(0)

    def random_text(length):
        return "".join(rng.choices("abcdefghijklmnopÉ", k=length))

    values = [
        (str(n), line_no, random_text(30), 1)
        for n in range(100)
        for line_no in range(n)
    ]
    terms = [
        (random_text(12), semantic_type, 0)
        for semantic_type in ("city", "color", "borough", "car_make")
        for _ in range(5)
    ]
    return write_tables(
        tmp_path_factory.mktemp("spelled"), column_values=values, lexicon_terms=terms
    )


def test_short_extract_trigrams_are_not_shuffled(spark, spelled_dir):
    with counting_shuffles(spark) as shuffle_metrics:
        assert_matches_reference_sql(
            column_type_cosine(spark, spelled_dir), spelled_dir, "column_type_cosine"
        )
    assert (
        0
        < shuffle_metrics.n_rows
        < 2 * len(read_table_rows(spelled_dir, "column_values"))
    )


def test_long_extract_cosine_similarity_matches_reference_sql(
    spark, spelled_dir, monkeypatch
):
    monkeypatch.setattr("lakesift.operators.semantic.spelling.LONG_EXTRACT", 1500)
    assert_matches_reference_sql(
        column_type_cosine(spark, spelled_dir), spelled_dir, "column_type_cosine"
    )

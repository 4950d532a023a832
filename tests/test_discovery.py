"""Extracts are linked by their shared words, against brute force. All words are made up for the tests."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import xxhash64

from lakesift.operators.semantic import discovery
from lakesift.plans.semantic.queries import discover_new_semantic_types
from tests.event_log import counting_shuffles
from tests.support import write_tables


def assert_links_match_brute_force(spark, extracts, min_shared):
    rows = [(name, word) for name, words in extracts.items() for word in words]
    values_df = spark.createDataFrame(rows, "file_name string, term string")
    ids = dict(
        values_df.select("file_name", xxhash64("file_name")).distinct().collect()
    )
    word_counts = {ids[name]: Counter(words) for name, words in extracts.items()}
    expected = {}
    for a, counts in word_counts.items():
        larger_ids = [
            b for b in word_counts if (len(word_counts[b]), b) > (len(counts), a)
        ]
        candidates = [
            (sum(counts[word] for word in word_counts[b]), len(word_counts[b]), b)
            for b in larger_ids
        ]
        if candidates and max(candidates)[0] >= min_shared * counts.total():
            expected[a] = max(candidates)[2]
    assert (
        expected
        and dict(discovery._link_by_word_overlap(values_df, min_shared).collect())
        == expected
    )


def make_overlapping_extracts():
    rng = random.Random(0)
    words = [f"w{first}{second}" for first in "abcdefgh" for second in "abcdefgh"]
    weights = [1 / rank for rank in range(3, len(words) + 3)]
    sampled_extracts = {
        f"drawn {n}": rng.choices(words, weights, k=rng.randint(1, 25))
        for n in range(120)
    }
    return sampled_extracts | {f"copy {n}": words[10:16] for n in range(20)}


def test_finds_best_match_when_many_larger_extracts_share_each_word(spark):
    shared_words = ["ka", "lo", "mi", "nu"]
    filler = [f"filler{letter}" for letter in "abcdefgh"]
    larger_extracts = {
        f"{word} {n}": [word, *filler] for word in shared_words for n in range(12)
    }
    assert_links_match_brute_force(
        spark,
        {"small": shared_words, "partner": [*shared_words, "ta"], **larger_extracts},
        Fraction(1, 3),
    )


@pytest.mark.parametrize("min_shared", [Fraction(1, 3), Fraction(1)], ids=str)
def test_links_each_extract_to_candidate_with_highest_overlap(spark, min_shared):
    assert_links_match_brute_force(spark, make_overlapping_extracts(), min_shared)


def test_links_are_unchanged_with_small_tiles_and_no_broadcasts(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(discovery, "SETS_PER_TILE", 7)
    assert_links_match_brute_force(spark, make_overlapping_extracts(), Fraction(2, 3))


def test_links_are_unchanged_when_large_extracts_are_chunked(spark, monkeypatch):
    monkeypatch.setattr("lakesift.operators.overlaps.WORDS_PER_PIECE", 8)
    assert_links_match_brute_force(spark, make_overlapping_extracts(), Fraction(1, 3))


def test_partial_overlaps_avoid_pairwise_shuffle(spark):
    rng = random.Random(0)
    words = [f"w{number}" for number in range(60)]
    with counting_shuffles(spark) as shuffle_metrics:
        assert_links_match_brute_force(
            spark, {str(n): rng.sample(words, 20) for n in range(500)}, Fraction(1, 3)
        )
    assert 0 < shuffle_metrics.n_rows < 25 * 500 * 20


def test_scoring_drafts_with_shared_keywords_avoids_join_explosion(spark, tmp_path):
    rng = random.Random(0)

    def generate_value():
        random_words = ["".join(rng.choices("klmnopqrst", k=8)) for _ in range(5)]
        return " ".join(random_words + rng.sample(["ka", "lo", "mi"], rng.randrange(3)))

    rows = [
        (f"{n}.notes.txt.gz", line_no, generate_value(), 1)
        for n in range(400)
        for line_no in range(10)
    ]
    with counting_shuffles(spark) as shuffle_metrics:
        proposals = discover_new_semantic_types(
            spark, write_tables(tmp_path, column_values=rows)
        ).collect()
    assert len(proposals) == 400
    for proposal in proposals:
        keywords = set(proposal.draft_keywords.split())
        matched = [
            name for name, _, text, _ in rows if not keywords.isdisjoint(text.split())
        ]
        n_example_matches = matched.count(proposal.example_file)
        assert (proposal.coverage, proposal.specificity) == (
            n_example_matches / 10,
            n_example_matches / len(matched),
        )
    assert 0 < shuffle_metrics.n_rows < 75 * len(rows)

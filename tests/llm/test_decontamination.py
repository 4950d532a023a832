"""Tests that greedy string tiling matches brute force and that prefiltering misses no benchmark leaks."""

import math
import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakesift.llm.decontamination import Contamination
from lakesift.llm.queries import benchmark_leaks
from lakesift.llm.tiling import greedy_tiles
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    sort_rows,
    prose,
    load_sample_rows,
    table,
)

BENCHMARK_TOKENS = [f"w{number}" for number in range(24)]
TOKENS = st.lists(st.sampled_from("abc"), max_size=30)


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_pos, text_pos):
        pairs = [*zip(pattern[pattern_pos:], text[text_pos:]), (None, None)]
        return next(
            length
            for length, (left, right) in enumerate(pairs)
            if left is None or left != right
        )

    while pattern and text:
        pattern_pos, text_pos = max(
            product(range(len(pattern)), range(len(text))),
            key=lambda start: match_length(*start),
        )
        length = match_length(pattern_pos, text_pos)
        if length < min_match:
            break
        tiles.append((pattern_pos, text_pos, length))
        pattern[pattern_pos : pattern_pos + length] = text[
            text_pos : text_pos + length
        ] = [None] * length
    return sorted(tiles)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(
        [(*item, "extra") for item in items], "item_id long, text string, words string"
    )


@settings(max_examples=300, deadline=None)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_rolling_hash_tiling_matches_brute_force(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_flags_reordered_and_partial_items_with_at_least_half_coverage(spark):
    def join_passages(*spans):
        return " filler ".join(
            " ".join(BENCHMARK_TOKENS[start:end]) for start, end in spans
        )

    rows = [
        (1, f"{prose(1, 500)} “{', '.join(BENCHMARK_TOKENS).upper()}”"),
        (2, join_passages((16, 24), (8, 16), (0, 8))),
        (3, join_passages((0, 8), (20, 24))),
        (4, join_passages((0, 7), (20, 24))),
        (5, join_passages((0, 8), (0, 8), (0, 8))),
        (6, join_passages(*((start, start + 3) for start in range(0, 24, 3)))),
    ]
    contamination = Contamination(
        corpus(spark, rows),
        create_benchmark_df(spark, [(7, " ".join(BENCHMARK_TOKENS))]),
    )
    assert {
        row.doc_id: (row.coverage, list(map(tuple, row.tiles)))
        for row in contamination.leaks().collect()
    } == {
        1: (1.0, [(0, 500, 24)]),
        2: (1.0, [(0, 18, 8), (8, 9, 8), (16, 0, 8)]),
        3: (0.5, [(0, 0, 8), (20, 9, 4)]),
    }
    assert sorted(row.doc_id for row in contamination.clean_documents().collect()) == [
        4,
        5,
        6,
    ]


@pytest.mark.parametrize("filter_bits", [64, 2**20])
def test_items_with_shared_phrases_match_brute_force(spark, no_broadcasts, filter_bits):
    rng = random.Random(filter_bits)
    phrases = [prose(seed, rng.randint(1, 6)) for seed in range(14)]
    items = [
        (item_id, " ".join(rng.sample(phrases, rng.randint(1, 5))))
        for item_id in range(15)
    ]
    rows = [(doc_id, " ".join(rng.choices(phrases, k=7))) for doc_id in range(30)]
    expected = []
    for (doc_id, text), (item_id, item) in product(rows, items):
        n_words = len(item.split())
        n_covered = sum(
            tile[2] for tile in brute_force_tiles(item.split(), text.split(), 3)
        )
        if n_covered >= max(math.ceil(n_words / 2), min(n_words, 6)):
            expected.append((doc_id, item_id, n_covered / n_words))
    contamination = Contamination(
        corpus(spark, rows), create_benchmark_df(spark, items), 3, 0.5, 6, filter_bits
    )
    assert len(expected) > 20 and sort_rows(
        contamination.leaks().drop("tiles").collect()
    ) == sort_rows(expected)


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    suffix = " ".join(prose("long", 70_000).split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "ka"),
        (4, prose("repeated", 20)),
        (4, prose("repeated", 20)),
        (5, suffix),
    ]
    docs_df = corpus(spark, EDGE_CASE_ROWS)
    contamination = Contamination(
        docs_df,
        create_benchmark_df(
            spark, [*items, (None, prose("no id", 20)), (5, prose("shared id", 20))]
        ),
    )
    flags = contamination.flags().collect()
    assert len(flags) == len(EDGE_CASE_ROWS)
    assert sort_rows(
        (row.doc_id, row.n_items, row.item_id) for row in flags if row.contaminated
    ) == sort_rows(
        [(9004, 1, 5), (9005, 1, 4), (9005, 1, 4), (9006, 1, 5), (None, 1, None)]
    )
    assert (
        contamination.clean_documents().dtypes == docs_df.dtypes
        and contamination.clean_documents().count() == len(EDGE_CASE_ROWS) - 5
    )


def test_empty_tables_have_no_leaks(spark):
    text = " ".join(BENCHMARK_TOKENS)
    assert (
        Contamination(corpus(spark, []), create_benchmark_df(spark, [(1, text)]))
        .flags()
        .collect()
        == []
    )
    flags_df = Contamination(
        corpus(spark, [(1, text)]), create_benchmark_df(spark, [])
    ).flags()
    assert sort_rows(flags_df.collect()) == [(1, False, 0, None, 0.0)]


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    items = [normalize(item["text"]) for item in table(sample_dir, "benchmark")]
    texts = {doc_id: normalize(text) for doc_id, text in load_sample_rows(sample_dir)}
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, sample_dir).collect()
        if row.contaminated
    }
    assert expected_ids and flagged_ids == expected_ids

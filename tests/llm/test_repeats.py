"""Tests that suffix sorting and repeated passage removal match brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakesift.llm.queries import repeated_passages
from lakesift.llm.repeats import remove_repeats
from lakesift.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_rows, prose, load_sample_rows

RUNS = st.tuples(
    st.sampled_from([b"\0", b"a", b"ab", b"abc", b"\xff", b"aab\0"]),
    st.integers(1, 150),
)


def brute_force_remove_repeats(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[pos : pos + width])
        for text in texts
        for pos in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - width + 1):
            if window_counts[hash(text[pos : pos + width])] > 1:
                removal_mask[pos : pos + width] = b"x" * width
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def run_repeat_removal(spark, rows, width, **options):
    result_rows = remove_repeats(corpus(spark, rows), width, **options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in result_rows
    )


def test_difference_cover_generates_all_residues():
    assert {
        (left - right) % PERIOD
        for left in DIFFERENCE_COVER
        for right in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=60, deadline=None)
@given(st.lists(RUNS, min_size=1, max_size=6), st.sampled_from([7, 100, 10_000]))
def test_concatenated_buckets_equal_suffix_array(runs, bucket_size):
    text = b"".join(unit * count for unit, count in runs) * 2
    buckets = SuffixSorter(text).sorted_buckets(np.arange(len(text)), bucket_size)
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


def test_matches_respect_min_length_and_document_boundaries(spark):
    rows = [
        (1, "<0123456789>"),
        (2, "[0123456789]"),
        (3, "abcdefghi!"),
        (4, "abcdefghi?"),
        (5, "01234"),
        (6, "56789"),
    ]
    actual = {
        doc_id: kept_bytes
        for doc_id, _, _, kept_bytes in run_repeat_removal(spark, rows, 10)
    }
    assert actual == {
        1: b"<>",
        2: b"[]",
        3: b"abcdefghi!",
        4: b"abcdefghi?",
        5: b"01234",
        6: b"56789",
    }


@pytest.mark.parametrize("width", [8, 13, 70])
def test_repetitive_texts_match_brute_force(spark, width):
    rng = random.Random(width)
    units = ["a", "ab", "é", "abc", prose(1, 15), prose(2, 15), *"bcdefg"]
    runs = [unit * count for unit in units for count in (1, 1, 2, 35)]
    texts = ["".join(rng.choices(runs, k=6)) for _ in range(40)]
    rows = list(enumerate([*texts, "q" * width, "r" * (width + 1)]))
    assert run_repeat_removal(spark, rows, width) == sort_rows(
        brute_force_remove_repeats(rows, width)
    )


def test_sharding_misses_no_repeats_of_a_passage_in_many_contexts(spark):
    long_passage = prose("long passage", 80)
    short_passage = prose("short passage", 50)
    rows = [
        (
            n,
            f"{prose(n % 150, 70)} {long_passage if n % 3 else short_passage} {prose(-n - 0.5, 70)}",
        )
        for n in range(180)
    ]
    assert run_repeat_removal(spark, rows, 400, share_bytes=8000) == sort_rows(
        brute_force_remove_repeats(rows, 400)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_and_empty_table_match_brute_force(spark, rows):
    assert run_repeat_removal(spark, rows, 400) == sort_rows(
        brute_force_remove_repeats(rows, 400)
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_remove_repeats(
            load_sample_rows(sample_dir), 400
        )
    ]
    assert sort_rows(repeated_passages(spark, sample_dir).collect()) == sort_rows(
        expected
    )

"""Tests that SimHash fingerprints, Hamming pairs and near-duplicate groups match brute force."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from lakesift.llm.queries import near_duplicate_groups
from lakesift.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_hamming_pairs,
    simhash,
)
from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_rows, prose, load_sample_rows

NEAR_DUPLICATE_ROWS = [
    (doc_id, f"{prose('base', 900)} {prose('tail', 4 * doc_id)}")
    for doc_id in range(1, 40)
]
ROWS = [
    *EDGE_CASE_ROWS,
    *NEAR_DUPLICATE_ROWS,
    (100, "one"),
    (101, "One\ttwo"),
    (102, "one two"),
    (103, "a b c d"),
]


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle, seed=42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def brute_force_simhash(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= 2:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    docs_with_id = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    for (doc_id, _), value in zip(rows, fingerprints):
        yield doc_id, value, min(
            (
                other_id
                for other_id, other_value in docs_with_id
                if other_value in components[value]
            ),
            default=None,
        )


def test_simhash_of_single_shingle_equals_spark_xxhash64(spark):
    text = lit("élan b c")
    actual, expected = (
        spark.range(1).select(simhash(text.cast("binary")), xxhash64(text)).first()
    )
    assert actual == expected


@pytest.mark.parametrize(
    "distance, segments, crowded",
    [(2, 2, None), (2, 2, 3), (3, 2, None), (2, 4, 5), (5, 4, None)],
)
def test_hamming_pairs_match_brute_force(spark, distance, segments, crowded):
    rng = random.Random(distance)
    base_fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    bit_positions = [0, 1, 15, 16, 31, 32, 33, 47, 48, 62, 63]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 6)))
        for _ in range(400)
    ]
    fingerprints = {rng.choice(base_fingerprints) ^ mask for mask in flip_masks}
    signed_df = spark.createDataFrame(
        [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints],
        "fingerprint long",
    )
    actual = {
        frozenset((a % 2**64, b % 2**64))
        for a, b in find_hamming_pairs(signed_df, distance, segments, crowded).collect()
    }
    assert actual == {
        frozenset((a, b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    }


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_groups_match_brute_force(spark, rows):
    result_rows = find_near_duplicates(corpus(spark, rows)).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result_rows
    ]
    assert sort_rows(unsigned_rows) == sort_rows(brute_force_simhash(rows))


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = corpus(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(9001,), (9004,), (9005,), (9006,), (9006,), (None,), (-(2**63),)]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(expected)


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in brute_force_simhash(
            load_sample_rows(sample_dir)
        )
    ]
    assert sort_rows(near_duplicate_groups(spark, sample_dir).collect()) == sort_rows(
        expected
    )

"""Tests for the general-purpose operators, including code paths normally reached only by large inputs."""

import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from lakesift.operators import lookup, sets, vectors
from lakesift.operators.components import connected_components
from lakesift.operators.edit_distance import nearest_terms, single_edit_edges
from lakesift.operators.moments import (
    merge_moments,
    compute_partial_moments,
    with_mean_and_stddev,
)
from lakesift.operators.set_similarity import (
    find_similar_pairs,
    find_similarity_components,
)
from lakesift.session import overridden
from lakesift.sources.tables import read_table
from tests import brute_force
from tests.support import assert_matches_reference_sql, assert_same_rows, collect_rows


def collect_groups(node_labels):
    members = {}
    for node, label in node_labels:
        members.setdefault(label, set()).add(node)
    return {frozenset(group) for group in members.values()}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = spark.createDataFrame(
        [("hot", 1)] * 60 + [(None, 2)] * 30 + [("cold", 3), ("lone", 4)],
        "key string, x int",
    )
    lookup_df = spark.createDataFrame(
        [("hot", 5), ("hot", 6), ("cold", 7), (None, 8)], "key string, y int"
    )
    salted_df = lookup.salted_join(facts_df, lookup_df, ["key"], how, rows_per_salt=5)
    assert Counter(collect_rows(salted_df)) == Counter(
        collect_rows(facts_df.join(lookup_df, "key", how))
    )


def test_salted_join_splits_hot_key_with_narrower_type(spark):
    facts_df = spark.range(8000).withColumn("key", lit(1))
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup.salted_join(
            facts_df, spark.range(3).toDF("key"), ["key"], "inner", rows_per_salt=100
        )
        partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert (
        max(row["count"] for row in partition_counts) < 4000
        and sum(row["count"] for row in partition_counts) == 8000
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    lookup_table = lookup.Lookup(
        spark.range(10).withColumn("text", repeat(lit("x"), 1000))
    )
    assert (
        lookup_table.n_rows == 10
        and lookup_table.n_bytes > 10_000
        and lookup_table.is_small
    )
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 10_000)
    assert not lookup_table.is_small
    assert lookup_table.onto(spark.range(5, 20), "id").count() == 5


@pytest.mark.parametrize(
    "numbers",
    [
        list(range(2001, 2011)),
        [99.8, 4.5, 0.2],
        [9_999_999_990 + n % 3 for n in range(50)],
        [-(2**33) - 2**19 + n for n in (-2, -1, 0, 0, 1, 3)],
        [0.1] * 7,
        [0] + [10**10] * 999,
        [1e30, 3e30, 7],
    ],
)
def test_merged_moments_are_accurate(spark, numbers):
    value_counts = [(1, float(number), n) for number, n in Counter(numbers).items()]
    partials_df = compute_partial_moments(
        spark.createDataFrame(value_counts, "key int, number double, n long"), ["key"]
    )
    merged_df = with_mean_and_stddev(merge_moments(partials_df, ["key"]))
    expected = (
        len(numbers),
        statistics.fmean(numbers),
        float(statistics.pstdev(numbers)),
    )
    assert_same_rows(merged_df.select("n", "mean", "stddev").collect(), [expected])


@pytest.mark.parametrize("edges_per_task", [30, 10_000])
def test_connected_components_of_chain_star_and_random_edges(spark, edges_per_task):
    rng = random.Random(1)
    chain = rng.sample(range(1000), 300)
    random_edges = [
        (rng.randrange(3000, 3200), rng.randrange(3200, 3400)) for _ in range(150)
    ]
    edges = [
        *zip(chain, chain[1:]),
        *[(2**62, leaf) for leaf in range(2000, 2200)],
        *random_edges,
        *random_edges,
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, (-1, -1)], "a long, b long"), edges_per_task
    )
    assert collect_groups(components_df.collect()) == set(
        brute_force.find_connected_components(edges).values()
    )


def test_connected_components_with_full_contraction(spark):
    chain_df = spark.range(200_000).select(
        col("id").alias("a"), (col("id") + 1).alias("b")
    )
    components_df = connected_components(chain_df.where("a != 70000"), edges_per_task=0)
    assert sorted(
        row["count"] for row in components_df.groupBy("component").count().collect()
    ) == [70_001, 130_000]


def generate_random_strings(seed, count, lengths):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices("ab😀", k=rng.choice(lengths))) for _ in range(count)}
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_nearest_terms_match_brute_force(spark, max_distance):
    texts = generate_random_strings(1, 500, range(13))
    terms = generate_random_strings(2, 25, [1, 4, 7, 8, 9, 10, 11])
    expected = []
    for text in texts:
        matches = [
            (distance, term)
            for distance in range(max_distance + 1)
            for term in terms
            if brute_force.is_within_edit_distance(text, term, distance)
        ]
        expected += [(text, *min(matches))] if matches else []
    nearest_df = nearest_terms(
        spark.createDataFrame(zip(texts), "text string"),
        spark.createDataFrame(zip(terms), "term string"),
        max_distance,
    )
    assert_same_rows(nearest_df.collect(), expected)


def test_single_edit_edges_yield_same_components_as_all_pairs(spark):
    texts = [
        (scope, text)
        for scope in range(12)
        for text in generate_random_strings(
            scope, 12 * scope + 3, range(scope // 2, scope + 2)
        )
    ]
    pairs = combinations(enumerate(texts), 2)
    all_edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if left[0] == right[0]
        and brute_force.is_within_edit_distance(left[1], right[1], 1)
    ]
    texts_df = spark.createDataFrame(
        [(i, *text) for i, text in enumerate(texts)], "id long, scope int, text string"
    )
    actual_edges = collect_rows(single_edit_edges(texts_df, "scope"))
    assert set(actual_edges) <= set(all_edges)
    assert brute_force.find_connected_components(
        actual_edges
    ) == brute_force.find_connected_components(all_edges)


def make_borderline_sets():
    """Build set pairs at and just below Jaccard similarity 4/5, samples of a small vocabulary, and near-duplicates."""
    terms_by_owner = {}
    for i, scale in enumerate([*range(1, 40), 64, 150, 333] * 3):
        terms = [f"{i}-{j}" for j in range(5 * scale + 1)]
        offset = i % 3 * scale // 2
        terms_by_owner[f"{i} base"] = terms[: 4 * scale + offset]
        terms_by_owner[f"{i} linked"] = terms[offset : 5 * scale]
        terms_by_owner[f"{i} apart"] = terms[: 3 * scale] + terms[-1:]
    rng = random.Random(1)
    terms_by_owner |= {
        f"draw {i}": map(str, rng.sample(range(48), rng.randrange(30, 36)))
        for i in range(300)
    }
    shared_terms = [f"crowd-{j}" for j in range(40)]
    return terms_by_owner | {
        f"copy {i}": [*shared_terms, f"own-{i // 2}"] for i in range(120)
    }


@pytest.mark.parametrize("crowded", [3, 1000])
def test_similarity_components_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr("lakesift.operators.set_similarity.SETS_PER_TILE", 4)
    term_sets = {name: set(terms) for name, terms in make_borderline_sets().items()}
    edges = [
        (a, b)
        for a, b in combinations(term_sets, 2)
        if 5 * len(term_sets[a] & term_sets[b]) >= 4 * len(term_sets[a] | term_sets[b])
    ]
    terms_df = spark.createDataFrame(
        [(name, term) for name in term_sets for term in term_sets[name]],
        "owner string, term string",
    )
    distinct_sets = sets.DistinctSets(terms_df, ["owner"], 1)
    components_df = distinct_sets.owners_with_set_id().join(
        find_similarity_components(distinct_sets, Fraction(4, 5), crowded), "set_id"
    )
    assert collect_groups(components_df.select("owner", "component").collect()) == set(
        brute_force.find_connected_components(edges).values()
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(3, 5)])
def test_every_similar_pair_is_found_once(spark, monkeypatch, threshold):
    monkeypatch.setattr("lakesift.operators.set_similarity.SETS_PER_TILE", 4)
    term_sets = sorted(
        {frozenset(terms) for terms in make_borderline_sets().values()}, key=sorted
    )
    overlaps = [
        ({i, j}, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(term_sets), 2)
        if a & b
    ]
    expected = [
        (sorted(pair), n_shared / n_union)
        for pair, n_shared, n_union in overlaps
        if n_shared >= threshold * n_union
    ]

    term_rows = [
        (owner, term) for owner, term_set in enumerate(term_sets) for term in term_set
    ]
    distinct_sets = sets.DistinctSets(
        spark.createDataFrame(term_rows, "owner int, term string"), ["owner"], 1
    )
    owner_by_set_id = dict(
        collect_rows(distinct_sets.owners_with_set_id().select("set_id", "owner"))
    )
    actual = find_similar_pairs(distinct_sets, threshold).collect()
    assert_same_rows(
        [
            (sorted([owner_by_set_id[a], owner_by_set_id[b]]), similarity)
            for a, b, similarity in actual
        ],
        expected,
    )


def test_nearest_prototypes_match_reference_with_multiple_blocks(spark, data_dir):
    valid_df = vectors.filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    nearest_df = vectors.find_nearest_prototypes(
        valid_df, vectors.compute_class_prototypes(valid_df), per_block=2
    )
    assert_matches_reference_sql(nearest_df, data_dir, "nearest_vectors_by_cosine")

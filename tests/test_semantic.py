"""Tests for semantic typing that cannot be expressed in SQL, checked against brute-force implementations."""

import json
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, count

from lakesift.jobs import semantic, vocabulary
from lakesift.operators.semantic.rules import Classifier, KeywordMatcher
from lakesift.plans.semantic import queries
from lakesift.sources.rules import read_lexicon
from lakesift.sources.tables import SCHEMAS, read_table, table_path
from tests import brute_force, odd_tables
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_rows,
    get_reference_rows,
    read_table_rows,
    write_tables,
)


@cache
def expected_matches(data_dir):
    """Map each unrecognised value with a fuzzy match to (nearest term, term type, edit distance, value weight)."""
    lexicon = {
        row["term"]: row["semantic_type"]
        for row in get_reference_rows(data_dir, "merge_lexicons")
    }
    chars_by_term = {term: set(term) for term in lexicon}
    weights = Counter()
    for row in get_reference_rows(data_dir, "classified_rows"):
        if row["rule_kind"] == "none" and len(row["term"]) >= 5:
            weights[row["term"]] += row["weight"]
    matches = {}
    for value, weight in weights.items():
        value_chars = set(value)
        candidates = [
            term for term in lexicon if len(value_chars - chars_by_term[term]) <= 2
        ]
        close_matches = [
            (distance, term)
            for term in candidates
            for distance in (1, 2)
            if brute_force.is_within_edit_distance(value, term, distance)
        ]
        if close_matches:
            distance, term = min(close_matches)
            matches[value] = (term, lexicon[term], distance, weight)
    return matches


def test_misspelt_values_match_nearest_term(spark, data_dir):
    expected = [(value, *match) for value, match in expected_matches(data_dir).items()]
    assert_same_rows(queries.fuzzy_lexicon_match(spark, data_dir).collect(), expected)


def test_fuzzy_column_types_match_brute_force(spark, data_dir):
    matches = expected_matches(data_dir)
    strict_weights = defaultdict(Counter)
    fuzzy_weights = defaultdict(Counter)
    recovered_weights = Counter()
    for row in get_reference_rows(data_dir, "classified_rows"):
        name, match = row["file_name"], matches.get(row["term"])
        strict_weights[name][row["semantic_type"]] += row["weight"]
        fuzzy_weights[name][match[1] if match else row["semantic_type"]] += row[
            "weight"
        ]
        recovered_weights[name] += row["weight"] if match else 0
    expected = [
        (
            name,
            *map(brute_force.best_type, (strict_weights[name], fuzzy_weights[name])),
            recovered_weights[name],
        )
        for name in strict_weights
    ]
    assert_same_rows(queries.fuzzy_column_types(spark, data_dir).collect(), expected)


def test_spelling_variant_groups_match_brute_force(spark, data_dir):
    spellings = defaultdict(Counter)
    for file_name, _, value, weight in read_table_rows(data_dir, "column_values"):
        text = (value or "").strip().lower()
        if len(text) >= 5 and not set(text) & set("0123456789"):
            spellings[file_name][text] += 1 if weight is None else weight
    expected = []
    for file_name, weights in spellings.items():
        edges = [
            pair
            for pair in combinations(weights, 2)
            if brute_force.is_within_edit_distance(*pair, 1)
        ]
        for text, group in brute_force.find_connected_components(edges).items():
            canonical = min((-weights[member], member) for member in group)[1]
            expected.append((file_name, text, canonical, weights[text], len(group)))
    assert_same_rows(
        queries.spelling_variant_groups(spark, data_dir).collect(), expected
    )


def test_type_propagation_runs_to_convergence(spark, data_dir, tmp_path):
    terms = brute_force.extract_terms(data_dir)
    sources = sorted(read_table_rows(data_dir, "vocabulary_sources"), reverse=True)
    labels = {
        name: (semantic_type, 0) for name, semantic_type in sources if name in terms
    }
    for iteration in count(1):
        types_by_term = defaultdict(set)
        for name, (semantic_type, _) in labels.items():
            for term in terms[name]:
                types_by_term[term].add(semantic_type)
        lexicon = {
            term: min(types) for term, types in types_by_term.items() if len(types) == 1
        }
        votes = {
            name: Counter(lexicon[term] for term in terms[name] if term in lexicon)
            for name in terms.keys() - labels.keys()
        }
        new_labels = {
            name: (label, iteration)
            for name in votes
            for label, n in votes[name].items()
            if 2 * n > len(terms[name])
        }
        if not new_labels:
            break
        labels |= new_labels

    inputs = [
        table_path(data_dir, table) for table in ("vocabulary_sources", "column_values")
    ]
    types_df = vocabulary.bootstrap_lexicon(spark, *inputs, str(tmp_path))
    assert_same_rows(
        types_df.collect(), [(name, *labels.get(name, (None, None))) for name in terms]
    )
    lexicon_df = read_lexicon(spark, f"{tmp_path}/bootstrapped_lexicon.parquet")
    assert_same_rows(
        lexicon_df.select("term", "semantic_type").collect(), lexicon.items()
    )


def test_types_propagate_along_a_long_chain(spark, tmp_path):
    values = [
        (f"{step}", line_no, f"term {step + line_no}", 1)
        for step in range(36)
        for line_no in range(3)
    ]
    data_dir = write_tables(
        tmp_path, column_values=values, vocabulary_sources=[("0", "city")]
    )
    types_df = queries.bootstrap_column_types(spark, data_dir)
    assert_same_rows(
        types_df.collect(), [(f"{step}", "city", step) for step in range(36)]
    )


def test_manual_label_agreement_matches_brute_force(spark, data_dir):
    def parse_types(text):
        try:
            entries = json.loads(text)["manual_labels"]
        except (ValueError, TypeError, KeyError):
            return None
        if not isinstance(entries, list) or not all(
            isinstance(entry, dict) for entry in entries
        ):
            return None
        raw_types = [entry.get("semantic_type") for entry in entries]
        return sorted(
            {name.replace(" ", "_") for name in raw_types if isinstance(name, str)}
        )

    predictions = {
        row["file_name"]: row["prediction_type"]
        for row in get_reference_rows(data_dir, "predict_column_types")
    }
    expected = []
    for file_name, text in read_table_rows(data_dir, "manual_labels"):
        extract = file_name.removesuffix("_manual_result.json")
        types = parse_types(text)
        is_valid = types is not None
        predicted = predictions.get(extract)
        is_match = predicted in types if is_valid and predicted else None
        expected.append(
            (
                file_name,
                extract,
                is_valid,
                ",".join(types) if is_valid else None,
                predicted,
                is_match,
            )
        )
    assert_same_rows(
        queries.manual_label_agreement(spark, data_dir).collect(), expected
    )


def test_keyword_join_above_inline_limit_matches_reference(spark, data_dir):
    matcher = KeywordMatcher(
        read_table(spark, data_dir, "keyword_rules"), inline_limit=3
    )
    classifier = Classifier(read_table(spark, data_dir, "lexicon_terms"), matcher)
    classified_df = classifier.classify(read_table(spark, data_dir, "column_values"))
    assert_matches_reference_sql(
        classified_df.select("file_name", "line_no", "semantic_type", "rule_kind"),
        data_dir,
        "classify_values",
    )


def test_type_discovery_proposes_rules_that_classify_unrecognised_extracts(
    spark, tmp_path
):
    word_pools = {
        name: odd_tables.words(seed, 12)
        for seed, name in enumerate(["Person", "Firm", "Place"], 100)
    }
    templates = {
        "Tag": "#{word}",
        "Permit": "{word}-{n} (a.b)",
        "Borough": "brooklyn",
    } | dict.fromkeys(word_pools, "{pair}")
    rng = random.Random(0)
    values = [
        (
            f"d{dataset_index}.{column}.txt.gz",
            n,
            template.format(word=word, n=n, pair=pair),
            1,
        )
        for dataset_index in range(3)
        for column, template in templates.items()
        for n, word in enumerate(odd_tables.words(dataset_index, 20))
        for pair in [" ".join(rng.sample(word_pools.get(column, "--"), 2))]
    ]
    outliers = [
        ("d0.Tag.txt.gz", 99, "no tag", 1),
        ("lone.Note.txt.gz", 0, "?!", 1),
        ("none.Note.txt.gz", 0, None, 1),
    ]
    mostly_unmatched = [("d0.Borough.txt.gz", 100 + n, "~", 1) for n in range(50)]
    data_dir = write_tables(
        tmp_path,
        column_values=values + outliers + mostly_unmatched,
        lexicon_terms=odd_tables.LEXICON,
        column_manifests=[
            ("all", ",".join(f"d1.{column}.txt.gz" for column in templates))
        ],
    )
    paths = {table: table_path(data_dir, table) for table in SCHEMAS}
    job_kwargs = {
        "lexicons": [paths["lexicon_terms"]],
        "keywords": [paths["keyword_rules"]],
        "output": f"{tmp_path}/out",
    }

    proposals_df = vocabulary.discover_types(
        spark, paths["column_values"], **job_kwargs
    )
    assert_same_rows(
        proposals_df.select(
            "proposed_type", "n_extracts", "coverage", "specificity"
        ).collect(),
        [
            *[(name, 3, 1.0, 1.0) for name in ("person", "firm", "place", "permit")],
            *[
                ("tag", 3, 60 / 61, 1.0),
                ("note", 1, 1.0, 1.0),
                ("note #2", 1, None, None),
            ],
        ],
    )
    assert all(
        len(row.sample_values.split(" | ")) == 5
        for row in proposals_df.where("n_extracts = 3").collect()
    )

    inputs = [
        paths[table] for table in ("column_manifests", "column_values", "column_labels")
    ]
    profiles_df = semantic.profile_columns(
        spark,
        *inputs,
        **job_kwargs,
        added_rules=[f"{tmp_path}/out/proposed_types.parquet"],
    )
    assert dict(collect_rows(profiles_df.select("column_name", "prediction_type"))) == {
        name: name.lower() for name in templates
    }

"""Test composite key discovery against a brute-force search over column combinations."""

import random
from itertools import combinations

import pytest

from lakesift.operators.lake import keys
from lakesift.operators.lake.cells import Lake
from lakesift.plans.lake import queries
from lakesift.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, write_tables


def expected_keys(data_dir):
    expected = []
    for dataset_id, (header, rows) in brute_force.read_lake_files(data_dir).items():
        for size in (1, 2, 3):
            candidates = combinations(range(len(header)), size)
            unique_keys = [
                key
                for key in candidates
                if len({tuple(row[i] for i in key) for row in rows}) == len(rows)
            ]
            expected += [
                (dataset_id, ",".join(map(str, key)), size, len(rows))
                for key in unique_keys
                if size > 1
            ]
            if unique_keys:
                break
    return expected


def test_minimal_keys_match_brute_force(spark, data_dir):
    assert_same_rows(
        queries.minimal_composite_keys(spark, data_dir).collect(),
        expected_keys(data_dir),
    )


@pytest.mark.parametrize("trial_cells", [1, 40])
def test_keys_are_exact_when_files_exceed_sample_size(spark, data_dir, trial_cells):
    actual_df = keys.find_minimal_composite_keys(
        Lake(read_table(spark, data_dir, "lake_lines")), trial_cells
    )
    assert_same_rows(actual_df.collect(), expected_keys(data_dir))


def test_wide_files_with_rare_duplicate_keys(spark, tmp_path):
    rng = random.Random(5)
    generators = {
        "even": lambda: rng.randrange(60),
        "pairs": lambda: rng.randrange(400),
        "skewed": lambda: max(0, rng.randrange(-12, 120)),
    }
    lines = [
        (
            name,
            line_no,
            "\t".join(
                f"{generate_value()}" if line_no else f"column {index}"
                for index in range(12)
            ),
        )
        for name, generate_value in generators.items()
        for line_no in range(900)
    ]
    data_dir = write_tables(tmp_path, lake_lines=lines)
    expected = expected_keys(data_dir)
    assert {row[0] for row in expected} == set(generators)
    actual_df = keys.find_minimal_composite_keys(
        Lake(read_table(spark, data_dir, "lake_lines")), trial_cells=600
    )
    assert_same_rows(actual_df.collect(), expected)

"""Test that foreign key discovery stays exact when most codes appear in many candidate parent columns."""

import random

import pytest

from lakesift.operators.lake import foreign_keys
from lakesift.operators.lake.cells import Lake
from lakesift.sources.tables import read_table
from tests.event_log import counting_shuffles
from tests.support import assert_matches_reference_sql, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write two-column files with heavily overlapping codes, either sequential or sampled from a small domain."""
    rng = random.Random(1)

    def generate_column(n_rows):
        unique_codes = [f"own-{rng.random()}" for _ in range(rng.choice([0, 0, 1, 2]))]
        sequential_codes = [f"S{number}" for number in range(n_rows)]
        sampled_codes = [f"D{number}" for number in rng.sample(range(26), n_rows)]
        codes = (unique_codes + rng.choice([sequential_codes, sampled_codes]))[:n_rows]
        return codes if rng.random() < 0.6 else [*codes[1:], codes[1]]

    lines = []
    for name in rng.sample(range(1000), 150):
        n_rows = rng.randrange(9, 25)
        rows = map("\t".join, zip(generate_column(n_rows), generate_column(n_rows)))
        lines += [(str(name), *line) for line in enumerate(["x\ty", *rows])]
    return write_tables(tmp_path_factory.mktemp("crowded"), lake_lines=lines)


@pytest.mark.parametrize(
    "first_holders, codes_per_chunk", [(1, 100), (4, 5), (1000, 100)]
)
def test_finds_best_parents_with_high_frequency_codes(
    spark, crowded_dir, monkeypatch, first_holders, codes_per_chunk
):
    monkeypatch.setattr(foreign_keys, "CODES_PER_CHUNK", codes_per_chunk)
    lake = Lake(read_table(spark, crowded_dir, "lake_lines"))
    actual_df = foreign_keys.foreign_key_candidates(lake, first_holders=first_holders)
    assert_matches_reference_sql(actual_df, crowded_dir, "foreign_key_candidates")


def test_columns_with_shared_domain_avoid_pairwise_shuffle(spark, tmp_path):
    rng = random.Random(2)
    columns = [
        [f"C{number}" for number in rng.sample(range(150), 20)] for _ in range(600)
    ]
    columns += [codes[:15] * 2 for codes in columns[:5]]
    lines = [
        (str(name), *line)
        for name, codes in enumerate(columns)
        for line in enumerate(["code", *codes])
    ]
    data_dir = write_tables(tmp_path, lake_lines=lines)
    with counting_shuffles(spark) as shuffle_metrics:
        actual_df = foreign_keys.foreign_key_candidates(
            Lake(read_table(spark, data_dir, "lake_lines"))
        )
        assert_matches_reference_sql(actual_df, data_dir, "foreign_key_candidates")
    assert 0 < shuffle_metrics.n_rows < 10 * len(lines)


def test_parents_are_unchanged_for_long_files(
    spark, crowded_dir, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(foreign_keys, "LONG_FILE", 17)
    actual_df = foreign_keys.foreign_key_candidates(
        Lake(read_table(spark, crowded_dir, "lake_lines"))
    )
    assert_matches_reference_sql(actual_df, crowded_dir, "foreign_key_candidates")

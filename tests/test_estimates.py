"""Test that approximate queries stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from lakesift.plans.complaints import queries as complaints
from lakesift.plans.lake import queries as lake
from lakesift.plans.semantic import queries as semantic
from lakesift.sources.tables import REQUEST_TEXT_COLUMNS
from tests import brute_force
from tests.support import collect_rows, get_reference_rows, write_tables


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    """Write a single lake file with enough rows to make every sketch lossy."""
    rows = [
        f"{n}\t{n * n % 10_007}.5\t{n % 100 // 5 if n % 100 < 18 else n}"
        for n in range(120_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("long"),
        lake_lines=[("long", *line) for line in enumerate(["a\tb\tc", *rows])],
    )


@pytest.fixture(params=["sample", "odd", "long"])
def lake_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def read_lake_columns(data_dir):
    files = brute_force.read_lake_files(data_dir)
    return {
        (name, index): cells
        for name in files
        for index, _, cells in brute_force.columns(files[name])
    }


def assert_counts_are_close(pairs):
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 3) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ) >= 0.99 * len(pairs)


def test_approx_distinct_values(spark, lake_dir):
    columns = read_lake_columns(lake_dir)
    actual = collect_rows(lake.approx_distinct_values(spark, lake_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(cells)) for key, cells in columns.items()
    )
    assert all(min(1, n_rows) <= estimate <= n_rows for *_, n_rows, estimate in actual)
    assert_counts_are_close([(row[3], len(set(columns[row[:2]]))) for row in actual])


def test_approx_quantiles(spark, lake_dir):
    numeric_columns = {
        key: [
            float(cell.strip())
            for cell in cells
            if brute_force.cell_type(cell) in brute_force.TYPE_ORDER[:2]
        ]
        for key, cells in read_lake_columns(lake_dir).items()
    }
    actual = sorted(collect_rows(lake.approx_numeric_quantiles(spark, lake_dir)))
    expected = [
        (*key, pct, len(values))
        for key, values in sorted(numeric_columns.items())
        if values
        for pct in (1, 25, 50, 75, 99)
    ]
    assert [row[:4] for row in actual] == expected
    assert actual == sorted(actual, key=lambda row: (row[:2], row[4]))
    for dataset_id, index, pct, n, value in actual:
        values = numeric_columns[dataset_id, index]
        assert value in values
        assert 100 * sum(number < value for number in values) <= (pct + 1) * n
        assert 100 * sum(number <= value for number in values) >= (pct - 1) * n


def test_approx_frequent_values(spark, lake_dir):
    counts = {key: Counter(cells) for key, cells in read_lake_columns(lake_dir).items()}
    actual = collect_rows(lake.approx_frequent_values(spark, lake_dir))
    for dataset_id, index, value, n_rows, estimate in actual:
        exact = counts[dataset_id, index]
        assert (
            n_rows == exact.total()
            and 25 * exact[value] >= n_rows
            and 100 * abs(estimate - exact[value]) <= n_rows
        )
    totals = {key: exact.total() for key, exact in counts.items()}
    required = {
        (*key, value)
        for key, exact in counts.items()
        for value, n in exact.items()
        if 20 * n >= totals[key]
    }
    assert required <= {row[:3] for row in actual}


def test_approx_cumulative_distinct(spark, data_dir):
    rows_by_year = defaultdict(list)
    for row in get_reference_rows(data_dir, "dated_requests"):
        if row["report_year"] in range(2004, 2019):
            rows_by_year[row["report_year"]].append(row)
    actual = complaints.approx_cumulative_distinct(spark, data_dir).collect()
    expected = [
        (name, year, len(rows))
        for name in REQUEST_TEXT_COLUMNS
        for year, rows in rows_by_year.items()
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)

    def count_distinct(column, years):
        return len({row[column] or "" for year in years for row in rows_by_year[year]})

    assert_counts_are_close(
        [(row.year_estimate, count_distinct(row[0], [row[1]])) for row in actual]
    )
    assert_counts_are_close(
        [
            (row.cumulative_estimate, count_distinct(row[0], range(2004, row[1] + 1)))
            for row in actual
        ]
    )


def test_approx_similar_columns(spark, data_dir):
    overlaps = [
        row
        for row in get_reference_rows(data_dir, "extract_overlaps")
        if row["file_a"] < row["file_b"]
    ]
    exact = {
        (row["file_a"], row["file_b"]): row["n_shared"] / row["n_either"]
        for row in overlaps
    }
    rows = collect_rows(semantic.approx_similar_columns(spark, data_dir))
    actual = {row[:2]: row[2] for row in rows}
    assert len(actual) == len(rows)
    assert all(
        similarity == pytest.approx(exact[pair]) and similarity >= 0.6
        for pair, similarity in actual.items()
    )
    required = [pair for pair in exact if exact[pair] >= 0.75]
    false_negatives = [pair for pair in required if pair not in actual]
    assert (
        required
        and len(false_negatives) <= math.ceil(0.05 * len(required))
        and all(exact[pair] < 1 for pair in false_negatives)
    )


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_sampled_semantic_shares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    weights, n_rows = defaultdict(Counter), Counter()
    for row in get_reference_rows(data_dir, "classified_rows"):
        if row["weight"] > 0:
            weights[row["file_name"]][row["semantic_type"]] += row["weight"]
            n_rows[row["file_name"]] += 1

    actual = sorted(collect_rows(semantic.sampled_semantic_shares(spark, data_dir)))
    shares = defaultdict(Counter)
    for file_name, semantic_type, row_count, share in actual:
        assert row_count == n_rows[file_name]
        shares[file_name][semantic_type] = share
    assert shares.keys() == weights.keys()
    assert all(estimates.total() == pytest.approx(1) for estimates in shares.values())

    errors = {
        name: max(
            abs(shares[name][type_name] - n / exact.total())
            for type_name, n in exact.items()
        )
        for name, exact in weights.items()
    }
    assert all(
        error <= (1e-9 if n_rows[name] <= 500 else 0.15)
        for name, error in errors.items()
    )
    assert sum(error > 0.08 for error in errors.values()) <= math.ceil(
        0.01 * sum(n > 500 for n in n_rows.values())
    )
    assert actual == sorted(
        collect_rows(semantic.sampled_semantic_shares(spark, data_dir))
    )

"""Test query boundary conditions against hand-calculated results."""

import math

import pytest
from pyspark.sql.functions import col

from lakesift.functions.text import escape_for_encoding, unescape
from lakesift.plans.registry import QUERIES
from lakesift.session import overridden
from lakesift.sources.reports import read_sheet, write_csv
from tests.odd_tables import make_service_request
from tests.support import assert_same_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_tables(tmp_path, **tables)
    ).collect()


def make_lake_lines(**files):
    return [
        (name, line_no, str(line))
        for name, lines in files.items()
        for line_no, line in enumerate(lines)
    ]


@pytest.mark.parametrize("rows_per_block", ["10000", "7"])
def test_functional_dependency_allows_up_to_five_percent_violations(
    spark, run, rows_per_block
):
    def make_tsv_lines(n_violations):
        return [
            "zip\tborough",
            *[f"{i % 4}\t{'odd' if i < n_violations else i % 2}" for i in range(40)],
        ]

    with overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_block}
    ):
        actual = run(
            "functional_dependencies",
            lake_lines=make_lake_lines(
                exact=make_tsv_lines(0),
                edge=make_tsv_lines(2),
                beyond=make_tsv_lines(3),
            ),
        )
    assert_same_rows(actual, [("exact", 0, 1, 40, 0), ("edge", 0, 1, 40, 2)])


def test_z_score_of_exactly_three_is_not_an_outlier(run):
    # Given n equal values and one different value, the latter is sqrt(n) standard deviations from the mean.
    lines = make_lake_lines(
        edge=["x", *[0] * 9, 10], beyond=["x", *[0] * 10, -11], flat=["x", 5, 5]
    )
    assert_same_rows(
        run("numeric_outliers", lake_lines=lines),
        [("beyond", 11, 0, -11.0, -math.sqrt(10))],
    )


def test_mix_shift_ranges_from_zero_to_one_and_breaks_ties_by_type_name(run):
    yearly_types_by_zip = {
        "10001": ("ab", "aabb"),
        "10002": ("a", "cb"),
        "10003": ("aaab", "ab"),
        "10004": ("a", ""),
    }
    rows = [
        make_service_request(0, f"01/01/{year}", kind=complaint_type, zip_code=zip_code)
        for zip_code, yearly_types in yearly_types_by_zip.items()
        for year, complaint_types in enumerate(yearly_types, 2011)
        for complaint_type in complaint_types
    ]
    expected = [
        ("10001", 2012, 4, 2, 0.0, "a"),
        ("10002", 2012, 2, 1, 1.0, "b"),
        ("10003", 2012, 2, 4, 0.25, "b"),
    ]
    assert_same_rows(run("zip_mix_shift", service_requests=rows), expected)


def test_spike_requires_five_rows_and_more_than_three_times_trailing_mean(run):
    # Row counts for 13 months before March 2012, 12 months before, and March 2012 itself.
    counts_by_type = {"edge": (0, 20, 5), "spike": (4, 19, 5), "few": (0, 0, 4)}
    dates = ("02/28/2011", "03/01/2011", "03/31/2012")
    rows = [
        make_service_request(0, date, kind=complaint_type)
        for complaint_type, counts in counts_by_type.items()
        for date, n in zip(dates, counts)
        for _ in range(n)
    ]
    actual = [
        row
        for row in run("complaint_monthly_spikes", service_requests=rows)
        if row.month_start.year == 2012
    ]
    assert [(row.complaint_type, row.n, row.n_previous) for row in actual] == [
        ("spike", 5, 19)
    ]


def test_cosine_similarity_counts_repeated_trigrams_and_breaks_ties_by_name(run):
    # The extract's trigram count vector is aaa: 2, abc: 1.
    values = [
        ("f", 0, "AAAA", 9),
        ("f", 1, "aaaa", 1),
        ("f", 2, "abc", 1),
        ("short", 0, "ab", 1),
    ]
    terms = [
        ("aaa", "city", 0),
        ("abcd", "color", 0),
        ("abce", "borough", 0),
        ("xyz", "car_make", 0),
    ]
    expected = [
        ("f", 1, "city", 2 / 5**0.5),
        ("f", 2, "borough", 1 / 10**0.5),
        ("f", 3, "color", 1 / 10**0.5),
    ]
    assert_same_rows(
        run("column_type_cosine", column_values=values, lexicon_terms=terms), expected
    )


def test_missing_value_marker_must_appear_in_numeric_columns_of_three_files(run):
    numeric_column = ["x", *range(20)]
    lines = make_lake_lines(
        a=[*numeric_column, "N/A", "n/a", "tbd"],
        b=[*numeric_column, " n/a", "tbd"],
        c=[*numeric_column, "N/a"],
        d=["x", "tbd"],
    )
    assert_same_rows(run("missing_value_markers", lake_lines=lines), [("n/a", 3, 3, 4)])


def test_most_frequent_valid_label_propagates_within_family(run):
    labels = {"a": "city", "b": "city", "c": "color", "d": "no such type"}
    values = [
        (name, n, f"{'own' if name == 'e' else 'shared'} {n}", 1)
        for name in "abcde"
        for n in range(30)
    ]
    label_rows = [(index, *label) for index, label in enumerate(labels.items())]
    actual = sorted(
        run("family_labels", column_values=values, column_labels=label_rows)
    )
    assert [(row.family_type, row.status) for row in actual] == [
        ("city", "agreed"),
        ("city", "agreed"),
        ("city", "contradicted"),
        ("city", "inherited"),
        (None, "unlabelled"),
    ]


@pytest.mark.parametrize("encoding", ["GBK", "UTF-8"])
def test_escaped_csv_round_trips_unicode_characters(spark, tmp_path, encoding):
    block_starts = [*range(0, 0xD800, 256), *range(0xE000, 0x10000, 256), 0x1F600]
    texts = ["".join(map(chr, range(start, start + 256))) for start in block_starts] + [
        "\\u0041 \\\\u0041 \\ß \\n\r\n"
    ]
    input_df = spark.createDataFrame(zip(texts), "text string")
    write_csv(
        input_df.select(escape_for_encoding(col("text"), encoding).alias("text")),
        f"{tmp_path}/sheet",
        encoding,
    )
    actual_df = read_sheet(spark, f"{tmp_path}/sheet", encoding).select(
        unescape(col("text"))
    )
    assert_same_rows(actual_df.collect(), zip(texts))

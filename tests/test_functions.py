"""Unit tests for the scalar column functions."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lakesift.functions import cells, dates, delimited, names, numbers, patterns, text
from tests import brute_force

spark_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_column_function(spark, function, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def generate_all_strings(alphabet, max_length):
    strings = [""]
    for prefix in strings:
        strings += [prefix + char for char in alphabet if len(prefix) < max_length]
    return strings


def test_split_fields_matches_csv_module_on_all_short_lines(spark):
    lines = generate_all_strings('a"\t\\', 6)[1:]
    assert evaluate_column_function(spark, delimited.split_fields, lines) == [
        brute_force.fields(line) for line in lines
    ]


@spark_examples
@given(st.lists(st.text(st.characters(codec="utf-8")), min_size=20))
def test_quoted_field_round_trips(spark, values):
    assert evaluate_column_function(
        spark,
        lambda value: delimited.split_fields(delimited.quote_if_needed(value)),
        values,
    ) == [[value] for value in values]


def test_strip_matches_python_str_strip(spark):
    values = [f"{chr(code)}a {chr(code)}" for code in [*range(0x3100), 0xFEFF, 0x1F600]]
    assert evaluate_column_function(spark, text.strip, [*values, "", " \t"]) == [
        *map(str.strip, values),
        "",
        "",
    ]


def test_lowercasing_follows_unicode_rules(spark):
    values = ["İSTANBUL", "ΟΔΟΣ", "ẞ", "Ǆ", "𐐀", "TITLE"]
    assert evaluate_column_function(spark, text.fold, values) == [
        value.lower() for value in values
    ]


def test_trigrams_count_code_points(spark):
    assert evaluate_column_function(
        spark, text.trigrams, ["ab", "aaaa", "😀a\n😀"]
    ) == [[], ["aaa", "aaa"], ["😀a\n", "a\n😀"]]


@pytest.mark.parametrize(
    "expected, values",
    [
        (cells.INTEGER, ["7", "-7", "007", "9999999999"]),
        (cells.REAL, ["1.5", "0.00"]),
        (
            cells.DATETIME,
            ["23:59", "08:15:30", "03/17/2019", "03/17/2019 12:32:00 PM", "99/99/2019"],
        ),
        (
            cells.TEXT,
            [
                "",
                "-1.5",
                ".5",
                "5.",
                "+5",
                "1e5",
                "12345678901",
                "24:00",
                "8:15",
                "2019-03-17",
                "no data",
                "\u0663",
            ],
        ),
        (None, ["No Data", None]),
    ],
)
def test_cell_types(spark, expected, values):
    assert evaluate_column_function(spark, cells.cell_type, values) == [expected] * len(
        values
    )


def test_datetimes_sort_by_date_then_time(spark):
    expected = {
        "08:15": 81500,
        "12/31/2018 11:00:00 PM": 20181231230000,
        "01/01/2019 12:00:01 AM": 20190101000001,
        "01/01/2019 12:30 PM": 20190101123000,
        "01/01/2019 23:59": 20190101235900,
        "01/01/2019 13:00 PM": 20190101000000,
        "99/99/2019x": 20199999000000,
    }
    assert evaluate_column_function(spark, dates.datetime_order, expected) == list(
        expected.values()
    )


def test_coordinate_pattern_matches_reference_regex(spark):
    values = [
        f"({lat}, {lon})"
        for lat in generate_all_strings("1,\n", 3)
        for lon in generate_all_strings("1-)", 3)
    ]
    reference_regex = re.compile(r"\(\d+.?\d*, -?\d+.?\d*\)")
    actual = evaluate_column_function(spark, patterns.pattern_type, values)
    assert actual == [
        "lat_lon_cord" if reference_regex.match(value) else None for value in values
    ]


def test_parses_column_name_from_extract_file_name(spark):
    values = ["ab-c.Contact_No..txt.gz", "a..txt.gz", ".b.txt.gz", "a.b.txt.gz\n"]
    assert evaluate_column_function(spark, names.extract_column, values) == [
        "Contact_No.",
        None,
        None,
        None,
    ]


def test_fractions_compare_exactly_beyond_double_precision(spark):
    a, b, c, d = (lit(10**13 + offset) for offset in (0, 1, 1, 2))
    comparisons = [
        a / b == c / d,
        numbers.cross_difference(a, b, c, d),
        numbers.share_sort_key(a, b) < numbers.share_sort_key(c, d),
    ]
    assert tuple(spark.range(1).select(*comparisons).first()) == (True, -1, True)

"""Sort keys, format detection and parsing for dates stored as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    month,
    regexp_extract,
    substring,
    when,
    year,
)

from lakesift.functions.text import matches_fully, matches_prefix

US_DATE = r"\d\d/\d\d/\d{4}"
CLOCK_24H = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
CLOCK_12H = r"(?:0[1-9]|1[0-2]):[0-5]\d(?::[0-5]\d)? [AP]M"

# Date and time formats found in the source data. The first match takes precedence.
DATE_FORMATS = {
    "us_date": r"\d\d/\d\d/\d{4}",
    "us_12h": r"\d\d/\d\d/\d{4} \d\d:\d\d(:\d\d)? [AP]M",
    "us_24h": r"\d\d/\d\d/\d{4} \d\d:\d\d(:\d\d)?",
    "us_short": r"\d\d?/\d\d?/(\d\d|\d{4})",
    "iso_date": r"\d{4}-\d\d-\d\d",
    "iso_time": r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d)?",
    "clock": r"\d\d?:\d\d(:\d\d)?",
}


def _parse_digits(value: Column, position: int, length: int) -> Column:
    return substring(value, position, length).try_cast("long")


def _parse_minutes_and_seconds(value: Column, time_position: int) -> Column:
    has_seconds = substring(value, time_position + 5, 1) == ":"
    seconds = when(has_seconds, _parse_digits(value, time_position + 6, 2)).otherwise(0)
    return _parse_digits(value, time_position + 3, 2) * 100 + seconds


def datetime_order(value: Column) -> Column:
    """Convert a date/time cell to a numeric ``yyyyMMddHHmmss`` sort key.

    Dates are not validated. Time-only values get an all-zero date, and a date followed by
    anything other than a valid time is treated as midnight.
    """
    date_key = (
        _parse_digits(value, 7, 4) * 10_000
        + _parse_digits(value, 1, 2) * 100
        + _parse_digits(value, 4, 2)
    )
    raw_hour = _parse_digits(value, 12, 2)
    pm_offset = when(value.endswith("PM"), 12).otherwise(0)
    hour = when(
        matches_fully(value, f"{US_DATE} {CLOCK_12H}"), raw_hour % 12 + pm_offset
    ).when(matches_fully(value, f"{US_DATE} {CLOCK_24H}"), raw_hour)
    time_key = coalesce(hour * 10_000 + _parse_minutes_and_seconds(value, 12), lit(0))
    time_only_key = _parse_digits(value, 1, 2) * 10_000 + _parse_minutes_and_seconds(
        value, 1
    )
    return when(substring(value, 3, 1) == ":", time_only_key).otherwise(
        date_key * 1_000_000 + time_key
    )


def detect_date_format(stripped: Column) -> Column:
    """Return the name of the first matching format in ``DATE_FORMATS``, or null."""
    format_matches = [
        when(matches_fully(stripped, pattern), name)
        for name, pattern in DATE_FORMATS.items()
    ]
    starts_with_digit = (stripped >= "0") & (stripped < ":")
    return when(
        starts_with_digit & matches_prefix(stripped, r"\d{1,4}[-/:]"),
        coalesce(*format_matches),
    )


def extract_year(value: Column | str) -> Column:
    """Extract the year from the third ``/``-separated field before the first space, if it is exactly four digits."""
    return regexp_extract(value, r"\A[^/ ]*+/[^/ ]*+/(\d{4})(?:[/ ]|\z)", 1).try_cast(
        "int"
    )


def parse_leading_date(value: Column) -> Column:
    """Parse a leading ``MM/dd/yyyy`` date, returning null if it is missing or not a valid calendar date."""
    iso_date = concat_ws(
        "-", substring(value, 7, 4), substring(value, 1, 2), substring(value, 4, 2)
    )
    return when(matches_prefix(value, US_DATE), iso_date.try_cast("date"))


def month_index(date: Column | str) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return year(date) * 12 + month(date) - 1

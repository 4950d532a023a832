"""Cell-level type inference. Types are inferred per cell, so a column can contain mixed types."""

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, concat_ws, substring, when

from lakesift.functions.dates import CLOCK_24H, US_DATE
from lakesift.functions.text import matches_fully, matches_prefix

INTEGER = "INTEGER (LONG)"
REAL = "REAL"
DATETIME = "DATE/TIME"
TEXT = "TEXT"
# Listed in report order.
CELL_TYPES = (INTEGER, REAL, DATETIME, TEXT)
NUMBER_TYPES = (INTEGER, REAL)

# Missing-value markers used in the source data.
NO_DATA = "No Data"
EMPTY_MARKERS = ("", NO_DATA)


def is_empty(value: Column) -> Column:
    """Check whether a cell is null or exactly matches a missing-value marker. A single space is not empty."""
    return value.isNull() | value.isin(*EMPTY_MARKERS)


def cell_type(stripped: Column) -> Column:
    """Infer the type of a stripped cell. Returns null for ``No Data`` and null; the empty string is text.

    Reals have no sign or exponent, and integers have at most ten digits. Dates are matched by format
    only, so ``99/99/2019`` is a date and ``2019-03-17`` is text.
    """
    # Run cheap checks first so that most cells need at most one regex match.
    has_non_numeric_start = (stripped < "-") | (stripped >= ":")
    may_be_date = substring(stripped, 3, 1).isin("/", ":")
    return (
        when(has_non_numeric_start, when(stripped != NO_DATA, TEXT))
        .when(
            may_be_date & matches_prefix(stripped, rf"{US_DATE}|{CLOCK_24H}\z"),
            DATETIME,
        )
        .when(
            stripped.contains("."),
            when(matches_fully(stripped, r"\d++\.\d++"), REAL).otherwise(TEXT),
        )
        .when(matches_fully(stripped, r"-?\d{1,10}+"), INTEGER)
        .when(stripped.isNotNull(), TEXT)
    )


def parse_numeric_cell(stripped: Column, inferred_type: Column) -> Column:
    """Cast an integer or real cell to double, which is exact for ten-digit integers. Other cells yield null."""
    return when(inferred_type.isin(*NUMBER_TYPES), stripped.try_cast("double"))


def format_type_set(types: Column) -> Column:
    """Join an array of cell types with ``+``, in report order."""
    return concat_ws(
        "+", *[when(array_contains(types, name), name) for name in CELL_TYPES]
    )

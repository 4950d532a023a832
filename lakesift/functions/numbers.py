"""Aggregates, exact fractions and vector arithmetic."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    negative,
    sqrt,
    struct,
    when,
    zip_with,
)

_WIDE_INTEGER = "decimal(19,0)"


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_if(condition: Column, value_col: str = "n") -> Column:
    """Sum ``value_col`` over the rows matching ``condition``, returning 0 if none match."""
    return null_to_zero(F.sum(when(condition, col(value_col))))


def max_by_weight(value_col: str, weight: Column | str) -> Column:
    """Return ``value_col`` from the group's row with the largest weight, breaking ties by the smallest value."""
    return F.min(struct(negative(weight), value_col))[value_col]


def share_at_least(part: Column, threshold: Fraction, total: Column) -> Column:
    """Check whether ``part >= threshold * total``, using integer arithmetic to avoid rounding."""
    return part.cast("bigint") * threshold.denominator >= total * threshold.numerator


def share_at_most(part: Column, threshold: Fraction, total: Column) -> Column:
    """Check whether ``part <= threshold * total``, using integer arithmetic to avoid rounding."""
    return part.cast("bigint") * threshold.denominator <= total * threshold.numerator


def cross_difference(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Return the exact numerator of ``a/b - c/d`` over ``b*d``, using decimals to avoid 64-bit overflow."""
    return a.cast(_WIDE_INTEGER) * d.cast(_WIDE_INTEGER) - c.cast(
        _WIDE_INTEGER
    ) * b.cast(_WIDE_INTEGER)


def share_sort_key(part: Column, total: Column) -> Column:
    """Return a 30-digit sort key for the ratio ``part/total``. Ordering is exact for counts below 10^14."""
    return part.cast(_WIDE_INTEGER) * lit(Decimal(10**24)) / total.cast(_WIDE_INTEGER)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of doubles."""
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm of an array of doubles."""
    return sqrt(dot(vector, vector))

"""Semantic types, and the regex patterns that detect five of them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from lakesift.functions.text import matches_prefix

OTHER = "other"

# Semantic types that can be assigned to a column.
SEMANTIC_TYPES = (
    "person_name",
    "business_name",
    "phone_number",
    "address",
    "street_name",
    "city",
    "neighborhood",
    "lat_lon_cord",
    "zip_code",
    "borough",
    "school_name",
    "color",
    "car_make",
    "city_agency",
    "area_of_study",
    "subject_in_school",
    "school_level",
    "college_name",
    "website",
    "building_classification",
    "vehicle_type",
    "location_type",
    "park_playground",
    OTHER,
)

_WHITESPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

# Prefix patterns for lowercase values, in priority order.
# None has nested or overlapping repetition, so matching is linear in the length of the value.
PATTERNS = {
    "website": r"https?://[!$-_a-z]",
    "phone_number": (
        rf"(\+\d{{1,2}}[{_WHITESPACE_CLASS}]?)?1?-?\.?[{_WHITESPACE_CLASS}]?"
        rf"\(?\d{{3}}\)?[{_WHITESPACE_CLASS}.-]?\d{{3}}[{_WHITESPACE_CLASS}.-]?\d{{4}}"
    ),
    "lat_lon_cord": r"\(\d++([^\n]\d*+)?, -?\d++([^\n]\d*+)?\)",
    "building_classification": r"[a-z]\d[-()0-9a-z]",
    "zip_code": r"(?!00000)\d{5}(?!-?0000)",
}

# Types and their patterns, in priority order. Use a sequence of pairs to give a type multiple patterns.
Patterns = Mapping[str, str] | Sequence[tuple[str, str]]


def pattern_type(term: Column, patterns: Patterns = PATTERNS) -> Column:
    """Return the first type whose pattern matches the start of a lowercase value, or null."""
    pairs = patterns.items() if isinstance(patterns, Mapping) else patterns
    type_matches = [
        when(matches_prefix(term, pattern), name) for name, pattern in pairs
    ]
    return coalesce(*type_matches, lit(None).cast("string"))

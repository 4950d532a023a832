"""String cleaning, escaping, matching and tokenization."""

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    from_json,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    to_json,
    transform,
    when,
    zip_with,
)

# Unicode White_Space and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_to_empty(value: Column | str) -> Column:
    """Replace null with an empty string, since delimited files cannot distinguish the two."""
    return coalesce(value, lit(""))


def format_as_text(value: Column, data_type: str) -> Column:
    """Format any value as it would appear in a source file: no scientific notation, and null as an empty string."""
    text = value.cast("string")
    if data_type in ("float", "double"):
        fixed_point = call_function(
            "format_number", text.cast("double"), lit("0.0" + "#" * 330)
        )
        text = when(text.contains("E"), fixed_point).otherwise(text)
    return null_to_empty(text)


def json_pair(text: Column, count: Column, encoding: str) -> Column:
    """Serialize ``[text, count]`` as JSON, escaping non-ASCII characters unless the encoding is UTF-8."""
    options = {
        "writeNonAsciiCharacterAsCodePoint": str(encoding.upper() != "UTF-8").lower()
    }
    json_prefix = remove_suffix(to_json(array(text), options), "]")
    return concat(json_prefix, lit(", "), count.cast("string"), lit("]"))


def escape_for_encoding(value: Column, encoding: str) -> Column:
    r"""Escape as ``\uXXXX`` characters a CSV in this encoding would lose, and backslashes that resemble that escape."""

    def escape_char(char: Column) -> Column:
        as_json = to_json(array(char), {"writeNonAsciiCharacterAsCodePoint": "true"})
        ascii_escape = format_string("\\u%04X", F.ascii(char))
        return when(F.ascii(char) < 0x80, ascii_escape).otherwise(
            btrim(as_json, lit('[]"'))
        )

    return _replace_matches(
        value,
        rf"[^{_encodable_ranges(encoding)}]|[\x00\r]|\\(?=u\p{{XDigit}}{{4}})",
        escape_char,
    )


def unescape(value: Column) -> Column:
    """Decode the escape sequences produced by ``escape_for_encoding``."""

    def decode_escapes(escapes: Column) -> Column:
        return from_json(concat(lit('["'), escapes, lit('"]')), "array<string>")[0]

    return _replace_matches(value, r"(?:\\u\p{XDigit}{4})++", decode_escapes)


def _replace_matches(
    value: Column, pattern: str, replacement: Callable[[Column], Column]
) -> Column:
    replaced = transform(
        regexp_extract_all(value, lit(pattern), 0), lambda match: replacement(match)
    )
    return array_join(
        zip_with(
            split(value, pattern), replaced, lambda part, sub: concat_ws("", part, sub)
        ),
        "",
    )


def _encodable_ranges(encoding: str) -> str:
    """Return regex character class ranges an encoding supports. Uses the JVM, whose charsets differ from Python's."""
    if encoding.upper().startswith("UTF"):
        return r"\x{0}-\x{10ffff}"
    charset = SparkSession.active()._jvm.java.nio.charset.Charset.forName(encoding)
    bmp_chars = "".join(
        "?" if 0xD800 <= cp < 0xE000 else chr(cp) for cp in range(0x10000)
    )
    decoded = charset.decode(charset.encode(bmp_chars)).toString()
    runs = (
        list(run)
        for encodable, run in groupby(range(0x10000), lambda cp: decoded[cp] == chr(cp))
        if encodable
    )
    return "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs)


def strip(value: Column | str) -> Column:
    """Remove all leading and trailing whitespace, unlike ``trim``, which removes only spaces."""
    return btrim(value, lit(WHITE_SPACE))


def strip_column(column_name: str) -> Column:
    """Strip a column, several times faster than ``strip`` when most values begin and end in visible ASCII."""
    value = col(column_name)
    last_byte = substring(value.cast("binary"), -1, 1)
    is_stripped = value.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_stripped, value).otherwise(strip(value))


def fold(value: Column | str) -> Column:
    """Normalize a value for comparison by stripping whitespace and lowercasing."""
    return lower(strip(value))


def matches_prefix(value: Column, pattern: str) -> Column:
    """Check whether the regex matches at the start of the value."""
    return value.rlike(rf"\A(?:{pattern})")


def matches_fully(value: Column, pattern: str) -> Column:
    """Check whether the regex matches the entire value."""
    return value.rlike(rf"\A(?:{pattern})\z")


def remove_suffix(value: Column, suffix: str) -> Column:
    """Remove ``suffix`` from the end of the value, if present."""
    return when(
        value.endswith(suffix), left(value, length(value) - len(suffix))
    ).otherwise(value)


def words(value: Column | str) -> Column:
    """Split on single spaces. Consecutive spaces produce empty tokens."""
    return split(value, " ")


def pad_with_spaces(value: Column | str) -> Column:
    """Add a leading and trailing space so that ``contains`` can match whole words and phrases."""
    return concat(lit(" "), value, lit(" "))


def trigrams(value: Column | str) -> Column:
    """Extract all overlapping code point trigrams, including duplicates, in a single pass."""
    return regexp_extract_all(value, lit(r"(?s)(?=(.{3}))."), 1)


def shape(value: Column | str) -> Column:
    """Return a value's shape, replacing letter runs with ``a`` and digit runs with ``9``: ``12-b Elm`` -> ``9-a a``."""
    return regexp_replace(regexp_replace(value, r"\p{L}+", "a"), r"[0-9]+", "9")

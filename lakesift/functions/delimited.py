"""Split, quote and pad the fields of TSV lines whose column count varies between files."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    concat,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    when,
)

# Sentinels for the start of a field and the end of its quoted part. Safe because a line cannot contain a line feed.
_FIELD_START = "\n<"
_QUOTED_END = "\n>"
# Possessive quantifiers prevent a regex stack overflow on very long fields.
_FIELD = r'\t(?:"((?:[^"]++|"")*+)"?)?+([^\t]*+)'
_UP_TO_DOUBLED_QUOTE = rf'((?:{_FIELD_START}|\G)[^"\n]*+")"'


def split_fields(line: Column, quoted: bool = True) -> Column:
    """Split a tab-separated line into fields.

    With ``quoted``, a field that starts with a double quote extends to the next unescaped quote or the
    end of the line. Inside quotes, tabs are literal and a doubled quote is an escaped quote. Text after
    the closing quote is appended to the field. All other quotes, and all backslashes, are literal.
    """
    plain_fields = split(line, "\t")
    if not quoted:
        return plain_fields
    # Rewriting the whole line keeps the scan in whole-stage codegen, which a per-field lambda would prevent.
    marked = regexp_replace(
        concat(lit("\t"), line), _FIELD, f"{_FIELD_START}$1{_QUOTED_END}$2"
    )
    unquoted = replace(
        regexp_replace(marked, _UP_TO_DOUBLED_QUOTE, "$1"), lit(_QUOTED_END)
    )
    fields = split(substr(unquoted, lit(len(_FIELD_START) + 1)), _FIELD_START)
    return when(line.contains('"'), fields).otherwise(plain_fields)


def quote_if_needed(value: Column) -> Column:
    """Quote a field that a reader would otherwise split, trim, or skip as a blank line or byte order mark."""
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.rlike(r'[\t\n\r"]|\A(?:[\x00-\x20\ufeff]|\z)'), quoted).otherwise(
        value
    )


def pad_or_truncate(
    fields: Column, width: Column, fill_value: str | None = ""
) -> Column:
    """Resize a row to ``width`` fields, padding with ``fill_value`` or truncating as needed."""
    padding = array_repeat(lit(fill_value).cast("string"), width - size(fields))
    return when(size(fields) == width, fields).otherwise(
        F.slice(concat(fields, padding), 1, width)
    )

"""Replace PII with keyed, format-preserving pseudonyms, using only built-in Spark functions.

Each value is matched by regex, validated, and parsed into *fields*: integers that each lie in a known range.
A Feistel network permutes the fields within their ranges, and the result is formatted in the original layout.
A pseudonym is therefore still valid, and keeps its length unless it contains a month name. Equal values map to
equal pseudonyms across documents and layouts, and distinct values never collide. No lookup table or shuffle
is needed.
"""

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    find_in_set,
    format_string,
    lit,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from lakesift.llm.feistel import let, permute

# The years 1900 to 2099 span 73,049 = 17 * 4,297 days, so a date maps exactly onto two mixed-radix fields.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_RADICES = (17, 4297)
_MONTHS = "January February March April May June July August September October November December".split()
_DATE_LAYOUTS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "dd.MM.yyyy",
    "MMMM d, yyyy",
    "d MMMM yyyy",
)
_DATE_PARTS = {
    "yyyy": r"\d{4}",
    "MMMM": "|".join(_MONTHS),
    "MM": r"\d\d",
    "dd": r"\d\d",
    "d": r"[1-9]\d?",
}
# European country codes, keyed by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}
_NOT_IN_WORD_OR_DECIMAL = r"(?<![A-Za-z0-9])(?<![0-9]\.)"
_ENDS_NUMBER = r"(?![A-Za-z0-9]|\.[0-9])"


@dataclass(frozen=True)
class PiiFormat:
    """Rules for one kind of PII: how to match, validate and parse a value, and format new fields in its layout."""

    pattern: str
    is_valid: Callable[[Column], Column]
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def pseudonymize(
    docs: DataFrame,
    secret: str,
    kinds: Sequence[str] | None = None,
    restore: bool = False,
) -> DataFrame:
    """Pseudonymize valid values of ``kinds`` (default: all ``PII_FORMATS``) in ``text`` and add a ``replaced`` column.

    ``replaced`` lists the kind of each replaced value, in order. Matches that fail validation, such as a wrong check
    digit or 30 February, are left unchanged. Set ``restore`` with the same ``secret`` to recover the originals.
    The query plan contains a key derived from the secret, so protect plans and event logs like the secret itself.

    A null text stays null, with an empty ``replaced``. Rows are processed independently, so ids may be null or
    duplicated, and empty input returns empty output. Other columns pass through, except an existing ``replaced``.
    """
    if not secret:
        raise ValueError("The secret must not be empty.")
    if unknown := set(kinds or ()) - set(PII_FORMATS):
        raise ValueError(
            f"Unknown kinds {sorted(unknown)}; choose among {list(PII_FORMATS)}."
        )
    formats = {
        kind: fmt for kind, fmt in PII_FORMATS.items() if kind in (kinds or PII_FORMATS)
    }
    key = hashlib.sha256(secret.encode()).hexdigest()
    text = col("text").cast("string")
    pattern = (
        _NOT_IN_WORD_OR_DECIMAL
        + "(?:"
        + "|".join(fmt.pattern for fmt in formats.values())
        + ")"
    )

    def rebuild_text(values: Column) -> Column:
        parts = zip_with(
            split(text, pattern),
            values,
            lambda prefix, value: concat_ws("", prefix, value["text"]),
        )
        return struct(
            array_join(parts, "").alias("text"),
            array_compact(values["kind"]).alias("kinds"),
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    replacements = transform(
        matches, lambda value: _pseudonymize_value(value, formats, key, restore)
    )
    unchanged = struct(text.alias("text"), array().cast("array<string>").alias("kinds"))
    result = when(text.rlike("[0-9@]"), let(replacements, rebuild_text)).otherwise(
        unchanged
    )
    pseudonymized = docs.withColumn("replaced", result)
    return pseudonymized.withColumns(
        {"text": col("replaced.text"), "replaced": col("replaced.kinds")}
    )


def _pseudonymize_value(
    value: Column, formats: dict[str, PiiFormat], key: str, restore: bool
) -> Column:
    """Return a ``(kind, text)`` struct: the PII kind and pseudonym, or null and the original value if it is invalid."""
    matched_kinds = [
        when(value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), kind))
        for kind, fmt in formats.items()
    ]

    def build_replacement(kind: Column) -> Column:
        def dispatch_by_kind(func: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *(when(kind == name, func(fmt)) for name, fmt in formats.items())
            )

        def permute_and_format(fields: Column) -> Column:
            permuted = permute(
                fields["digit"],
                fields["radix"],
                concat_ws(":", lit(key), kind),
                restore,
            )
            numbers = zip_with(permuted, fields["low"], lambda digit, low: digit + low)
            return let(
                numbers,
                lambda numbers: dispatch_by_kind(lambda fmt: fmt.write(value, numbers)),
            )

        pseudonym = let(
            dispatch_by_kind(lambda fmt: fmt.read(value)), permute_and_format
        )
        return struct(
            kind.alias("kind"),
            when(kind.isNull(), value).otherwise(pseudonym).alias("text"),
        )

    return let(coalesce(*matched_kinds), build_replacement)


def _bounded_field(number: Column, *ranges: tuple[int, int]) -> Column:
    """Build a field bounded by the inclusive range containing ``number``. A number outside all ranges stays fixed."""
    low = coalesce(
        *(when(number.between(first, last), first) for first, last in ranges), number
    )
    radix = coalesce(
        *(
            when(number.between(first, last), last - first + 1)
            for first, last in ranges
        ),
        lit(1),
    )
    return struct((number - low).alias("digit"), low.alias("low"), radix.alias("radix"))


def _extract_numbers(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _extract_digits(value: Column) -> Column:
    return _extract_numbers(value, "[0-9]")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value`` one-for-one with ``digits``, preserving all other characters."""
    return array_join(
        zip_with(
            split(value, "[0-9]"), digits, lambda sep, digit: concat_ws("", sep, digit)
        ),
        "",
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return aggregate(
        transform(reverse(digits), weight_digit), lit(0), lambda acc, term: acc + term
    )


def _parse_card(value: Column) -> Column:
    """Parse the inner digits. The first digit (card network) is preserved and the Luhn check digit is recomputed."""
    digits = _extract_digits(value)
    return transform(
        F.slice(digits, 2, size(digits) - 2),
        lambda digit: _bounded_field(digit, (0, 9)),
    )


def _format_card(value: Column, numbers: Column) -> Column:
    payload = concat(F.slice(_extract_digits(value), 1, 1), numbers)
    return _replace_digits(
        value,
        array_append(payload, pmod(-_luhn_sum(array_append(payload, 0)), lit(10))),
    )


def _iban_pattern() -> str:
    patterns = (
        rf"(?:{codes})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES.items()
    )
    return rf"(?=[A-Z][A-Z]\d)(?:{'|'.join(patterns)})"


def _iban_check_digits(value: Column) -> Column:
    """Compute the two mod-97 check digits from the account number and country code, mapping letters to 10-35."""
    rearranged = concat(substr(value, lit(5)), substring(value, 1, 2), lit("00"))
    numbers = transform(
        regexp_extract_all(rearranged, lit(r"\w"), 0),
        lambda symbol: conv(symbol, 36, 10),
    )
    remainder = aggregate(
        _extract_digits(array_join(numbers, "")),
        lit(0),
        lambda acc, digit: (10 * acc + digit) % 97,
    )
    return format_string("%02d", 98 - remainder)


def _parse_iban(value: Column) -> Column:
    """Parse the account digits. Letters (country and bank codes) are preserved and the check digits are recomputed."""
    return transform(
        _extract_digits(substr(value, lit(5))),
        lambda digit: _bounded_field(digit, (0, 9)),
    )


def _format_iban(value: Column, numbers: Column) -> Column:
    without_checksum = _replace_digits(value, concat(lit([0, 0]), numbers))
    return let(
        without_checksum, lambda iban: overlay(iban, _iban_check_digits(iban), 3)
    )


def _parse_phone(value: Column) -> Column:
    """Parse the digits after the country code. The leading area code and exchange digits stay within 0-1 or 2-9."""

    def to_field(digit: Column, index: Column) -> Column:
        return when(index.isin(0, 3), _bounded_field(digit, (0, 1), (2, 9))).otherwise(
            _bounded_field(digit, (0, 9))
        )

    return transform(F.slice(_extract_digits(value), -10, 10), to_field)


def _format_phone(value: Column, numbers: Column) -> Column:
    digits = _extract_digits(value)
    return _replace_digits(
        value, concat(F.slice(digits, 1, size(digits) - 10), numbers)
    )


def _parse_ssn(value: Column) -> Column:
    area, group, serial = (
        _extract_numbers(value, "[0-9]+")[index] for index in range(3)
    )
    return array(
        _bounded_field(area, (1, 665), (667, 899)),
        _bounded_field(group, (1, 99)),
        _bounded_field(serial, (1, 9999)),
    )


def _parse_ip_address(value: Column) -> Column:
    """Parse the octets into fields whose ranges preserve each octet's digit count."""
    return transform(
        _extract_numbers(value, "[0-9]+"),
        lambda octet: _bounded_field(octet, (0, 9), (10, 99), (100, 255)),
    )


def _date_pattern(layout: str, captured: str | None = None) -> str:
    """Build the regex for a date layout, with a capture group for the part whose pattern letter is ``captured``."""

    def to_regex_group(match: re.Match) -> str:
        return ("({})" if match[0][0] == captured else "(?:{})").format(
            _DATE_PARTS[match[0]]
        )

    return re.sub("y+|M+|d+", to_regex_group, layout.replace(".", r"\."))


def _apply_by_date_layout(value: Column, func: Callable[[str], Column]) -> Column:
    return coalesce(
        *(
            when(value.rlike(f"^{_date_pattern(layout)}$"), func(layout))
            for layout in _DATE_LAYOUTS
        )
    )


def _to_date(value: Column) -> Column:
    def parse(layout: str) -> Column:
        year, month, day = (
            regexp_extract(value, _date_pattern(layout, letter), 1) for letter in "yMd"
        )
        if "MMMM" in layout:
            month = find_in_set(month, lit(",".join(_MONTHS)))
        return concat_ws("-", year, month, day).try_cast("date")

    return _apply_by_date_layout(value, parse)


def _parse_date(value: Column) -> Column:
    days, (n_low, n_high) = datediff(_to_date(value), lit(_FIRST_DAY)), _DAY_RADICES
    return array(
        _bounded_field(days % n_low, (0, n_low - 1)),
        _bounded_field((days / n_low).cast("int"), (0, n_high - 1)),
    )


def _format_date(value: Column, numbers: Column) -> Column:
    new_date = date_add(lit(_FIRST_DAY), numbers[0] + numbers[1] * _DAY_RADICES[0])
    return _apply_by_date_layout(value, lambda layout: date_format(new_date, layout))


def _parse_email(value: Column) -> Column:
    """Parse the local part. Letters and digits keep their character class; punctuation and the domain are preserved."""
    ascii_ranges = [(ord(first), ord(last)) for first, last in ("az", "AZ", "09")]
    characters = regexp_extract_all(substring_index(value, "@", 1), lit("."), 0)
    return transform(
        characters, lambda character: _bounded_field(F.ascii(character), *ascii_ranges)
    )


def _format_email(value: Column, numbers: Column) -> Column:
    local_part = array_join(transform(numbers, lambda code: char(code)), "")
    return concat_ws("@", local_part, substring_index(value, "@", -1))


PII_FORMATS = {
    "email": PiiFormat(
        r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        lambda value: ~value.contains(".."),
        _parse_email,
        _format_email,
    ),
    "card": PiiFormat(
        r"(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5})"
        + _ENDS_NUMBER,
        lambda value: value.rlike("^[2-6]")
        & (_luhn_sum(_extract_digits(value)) % 10 == 0),
        _parse_card,
        _format_card,
    ),
    "bank_account": PiiFormat(
        _iban_pattern() + _ENDS_NUMBER,
        lambda value: substring(value, 3, 2) == _iban_check_digits(value),
        _parse_iban,
        _format_iban,
    ),
    "phone": PiiFormat(
        r"(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{11,13})"
        + _ENDS_NUMBER,
        lambda value: value.startswith("+") | value.rlike(r"^\(?[2-9]\d\d\D+[2-9]"),
        _parse_phone,
        _format_phone,
    ),
    "social_security": PiiFormat(
        r"\d{3}-\d{2}-\d{4}" + _ENDS_NUMBER,
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        _parse_ssn,
        lambda _, numbers: format_string(
            "%03d-%02d-%04d", numbers[0], numbers[1], numbers[2]
        ),
    ),
    "ip_address": PiiFormat(
        r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}" + _ENDS_NUMBER,
        lambda value: ~value.rlike(r"\b0\d")
        & (array_max(_extract_numbers(value, "[0-9]+")) <= 255),
        _parse_ip_address,
        lambda _, numbers: array_join(numbers.cast("array<string>"), "."),
    ),
    "date": PiiFormat(
        rf"(?:{'|'.join(map(_date_pattern, _DATE_LAYOUTS))})(?!\.?\d)",
        lambda value: _to_date(value).between(_FIRST_DAY, _LAST_DAY),
        _parse_date,
        _format_date,
    ),
}

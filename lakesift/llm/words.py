"""Split texts into lowercase words, ignoring punctuation and whitespace."""

import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array, digits: bool = False) -> Iterator[list[bytes]]:
    """Yield each text's words as UTF-8 bytes: runs of letters, combining marks and, if ``digits`` is set, digits."""
    ascii_word_chars = (string.ascii_lowercase + string.digits * digits).encode()
    translation_table = bytes(
        byte if byte >= 0x80 or byte in ascii_word_chars else 0x20
        for byte in range(256)
    )
    # Use the regex only for the rare non-ASCII separators; a translation table is much faster for the rest.
    non_ascii_separators = r"[^\x00-\x7f\pL\pM" + r"\pN" * digits + "]"
    for text in pc.replace_substring_regex(
        pc.utf8_lower(texts), non_ascii_separators, " "
    ).cast(pa.binary()):
        yield text.as_py().translate(translation_table).split()

"""Encode blocks of a file's rows as integer matrices, for checks that compare many column combinations."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import octet_length, sha2, when


def short_form(cell: Column) -> Column:
    """Return a surrogate of at most 64 bytes with no line feed: the cell itself, or else its SHA-256 hash."""
    return when((octet_length(cell) < 64) & ~cell.contains("\n"), cell).otherwise(
        sha2(cell, 256)
    )


def factorize_cells(cells: pa.Array, n_columns: int) -> np.ndarray:
    """Dictionary-encode row-major cells into a matrix with one row per column. Equal cells get equal codes."""
    return np.ascontiguousarray(
        cells.dictionary_encode().indices.to_numpy().reshape(-1, n_columns).T, np.int64
    )


def combine_codes(columns: np.ndarray) -> np.ndarray:
    """Combine several encoded columns into one composite code per row."""
    base = int(columns.max(initial=0)) + 1
    combined = columns[0]
    for column in columns[1:]:
        if int(combined.max(initial=0)) * base >= 2**62:
            combined = np.unique(combined, return_inverse=True)[1]
        combined = combined * base + column
    return combined

"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import csv
import gzip
import re
import zlib
from collections import Counter, defaultdict

from tests.support import read_table_rows

TYPE_ORDER = ["INTEGER (LONG)", "REAL", "DATE/TIME", "TEXT"]
_TYPE_PATTERNS = [
    r"-?\d{1,10}",
    r"\d+\.\d+",
    r"([01]\d|2[0-3])(:[0-5]\d){1,2}|\d\d/\d\d/\d{4}.*",
    r".*",
]


def fields(line):
    return next(csv.reader([line], delimiter="\t"))


def parse_file(lines):
    """Return the header and the data rows, padded or truncated to the header length."""
    header, *rows = [fields(line) for line in lines if line]
    return header, [
        (row + [""] * len(header))[: len(header)] for row in rows if row != header
    ]


def read_lake_files(data_dir):
    lines_by_dataset = defaultdict(list)
    for dataset_id, _, text in sorted(read_table_rows(data_dir, "lake_lines")):
        lines_by_dataset[dataset_id].append(text)
    return {
        dataset_id: parse_file(lines)
        for dataset_id, lines in lines_by_dataset.items()
        if any(lines)
    }


def columns(parsed_file):
    """Return ``(index, name, cells)`` for each column of a parsed file."""
    header, rows = parsed_file
    return [
        (index, name, [row[index] for row in rows]) for index, name in enumerate(header)
    ]


def cell_type(cell):
    patterns = zip(TYPE_ORDER, _TYPE_PATTERNS)
    matching_types = (
        name
        for name, pattern in patterns
        if re.fullmatch(pattern, cell.strip(), re.ASCII | re.DOTALL)
    )
    return None if cell.strip() == "No Data" else next(matching_types)


def compute_completeness(cells):
    n_empty = sum(cell in ("", "No Data") for cell in cells)
    return len(cells) - n_empty, n_empty, len(set(cells))


def main_type(cells):
    type_counts = Counter(
        cell_type(cell) for cell in cells if cell.strip() not in ("", "No Data")
    )
    return next(
        (name for name, n in type_counts.items() if 2 * n > type_counts.total()), None
    )


def parse_upload(gz_bytes):
    """Return an upload's status and its parsed file, which is ``None`` unless the status is ``ok``."""
    try:
        text, remaining = gzip.decompress(gz_bytes).decode(), gz_bytes or b"none"
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            decompressor.decompress(remaining)
            remaining = decompressor.unused_data
    except (OSError, EOFError, ValueError, zlib.error):
        return "broken", None
    lines = re.split("\r\n|\r|\n", text)
    return ("ok", parse_file(lines)) if any(lines) else ("empty", None)


def read_uploads(data_dir):
    """Return ``(upload_id, dataset_id, status, parsed file)`` for each upload, oldest first."""
    uploads = sorted(
        read_table_rows(data_dir, "lake_uploads"), key=lambda row: (row[2], row[0])
    )
    return [
        (upload_id, name.split(".")[0], *parse_upload(gz_bytes))
        for upload_id, name, _, gz_bytes in uploads
    ]


def get_latest_uploads(data_dir):
    return {
        dataset_id: (upload_id, parsed)
        for upload_id, dataset_id, _, parsed in read_uploads(data_dir)
        if parsed
    }


def extract_terms(data_dir):
    terms_by_file = defaultdict(set)
    for file_name, _, value, _ in read_table_rows(data_dir, "column_values"):
        terms_by_file[file_name] |= {(value or "").strip().lower()} - {""}
    return terms_by_file


def is_within_edit_distance(left, right, max_edits):
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``."""
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    start = next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(left[start + i :], right[start + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def find_connected_components(edges):
    """Map each node in ``edges`` to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return components


def best_type(weights):
    return min(weights, key=lambda name: (name == "other", -weights[name], name))

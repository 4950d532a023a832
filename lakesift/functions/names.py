"""Build and parse the lake's file names. Names are always treated as literal text and never evaluated."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
)

TABLE_SUFFIX = ".tsv.gz"
EXTRACT_SUFFIX = ".txt.gz"
RESULT_SUFFIX = "_result.json"
SEMANTIC_RESULT_SUFFIX = "_semantic_result.json"
MANUAL_LABEL_SUFFIX = "_manual_result.json"

_EXTRACT_NAME = rf"(?s)\A([^.]+)\.(.+){re.escape(EXTRACT_SUFFIX)}\z"


def table_file(dataset_id: Column | str) -> Column:
    """Return the data file name for a dataset."""
    return concat(dataset_id, lit(TABLE_SUFFIX))


def dataset_id_from_file_name(file_name: Column | str) -> Column:
    """Return the part of a file name before the first dot, or the whole name if it has no dot."""
    return substring_index(file_name, ".", 1)


def strip_dataset_prefix(file_name: Column | str) -> Column:
    """Return the part of a file name after the first dot, or an empty string if it has no dot."""
    return regexp_extract(file_name, r"(?s)\.(.*)", 1)


def dataset_id_from_extract_name(file_name: Column | str) -> Column:
    """Parse the dataset id from ``<dataset>.<column>.txt.gz``; null if there is no match."""
    return nullif(regexp_extract(file_name, _EXTRACT_NAME, 1), lit(""))


def extract_column(file_name: Column | str) -> Column:
    """Parse the column name, which may contain dots, from ``<dataset>.<column>.txt.gz``; null if there is no match."""
    return nullif(regexp_extract(file_name, _EXTRACT_NAME, 2), lit(""))


def decode_path(encoded_path: Column | str) -> Column:
    """Decode a percent-encoded path from Spark's file metadata, preserving plus signs."""
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))

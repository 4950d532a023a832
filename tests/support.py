"""Helpers for writing test tables, reading job output and comparing results."""

import csv
import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lakesift.plans.statements import load_statement
from lakesift.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def write_tables(data_dir, **tables):
    """Write lists of tuples as Parquet tables in ``data_dir``. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (field, _ARROW_TYPES[dtype])
                for field, dtype in map(str.split, ddl.split(", "))
            ]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(data_dir, name))
    return str(data_dir)


def read_table_rows(data_dir, name):
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]


def run_reference_sql(data_dir, name):
    """Run the named reference query in DuckDB and return its ``(column, Spark type)`` pairs and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        cursor = connection.execute(load_statement(name))
        dtypes = [
            (column, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for column, dtype, *_ in cursor.description
        ]
        return dtypes, cursor.fetchall()


def get_reference_rows(data_dir, name):
    """Return the rows of the named reference query as dictionaries."""
    dtypes, rows = run_reference_sql(data_dir, name)
    return [dict(zip(dict(dtypes), row)) for row in rows]


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order. Floats use a tolerance, but an expected zero must be exact."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found!r:.500} != {wanted!r:.500}"
    assert len(actual) == len(expected)


def assert_matches_reference_sql(df, data_dir, name):
    expected_dtypes, expected_rows = run_reference_sql(data_dir, name)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-13 if wanted else 0)
    return found == wanted


def read_text_lines(directory, encoding="utf-8"):
    """Return the non-empty lines of all part files in a directory."""
    texts = [
        path.read_text(encoding) for path in sorted(Path(directory).glob("part-*"))
    ]
    return [line for text in texts for line in text.split("\n") if line]


def read_json_documents(directory):
    return [json.loads(line) for line in read_text_lines(directory)]


def read_csv_records(directory, encoding="utf-8"):
    records = []
    for path in sorted(Path(directory).glob("part-*")):
        with open(path, encoding=encoding, newline="") as file:
            records += csv.DictReader(file)
    return records

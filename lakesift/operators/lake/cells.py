"""Convert the lines of any number of files, or the columns of one table, to one row per cell."""

import copy
from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    shiftright,
    size,
    when,
)

from lakesift.functions.cells import parse_numeric_cell, cell_type
from lakesift.functions.delimited import pad_or_truncate, split_fields
from lakesift.functions.text import format_as_text, strip_column
from lakesift.operators.filters import filter_without_pushdown
from lakesift.operators.lookup import Lookup
from lakesift.workspace import repartition_if_needed

# The first header scan stops at this line number, which keeps most of the text out of that aggregation.
HEADER_SCAN_LINES = 32


class Lake:
    """Tab-separated files represented as unordered rows of ``(key, line_no, line_text)``.

    Empty lines are skipped. A file's first non-empty line is its header, every line whose fields match
    the header is dropped, and the rest are data rows. Headers are treated as data rather than schema, so one
    query plan handles any number of files and the lines of a large file stay distributed across all tasks.

    ``files`` holds one row per file: the key, ``header`` (null if there is none) and ``n_lines``.
    ``most_cells`` is an upper bound on the total cell count across all files.
    """

    def __init__(
        self,
        lines: DataFrame,
        key: str = "dataset_id",
        quoted: bool = True,
        only: DataFrame | None = None,
    ):
        """Detect the headers. ``quoted=False`` treats quotes as data; ``only`` lists the keys to keep."""
        self.key = key
        self.column_key = [key, "column_index"]
        self._quoted = quoted
        self._lines = repartition_if_needed(
            lines.where(col("line_text") != ""), key, shiftright("line_no", 9)
        )
        files = self._describe_files(
            lines, only, searched=col("line_no") <= HEADER_SCAN_LINES
        )
        if files.measures["n_with_blank_opening"]:
            files = self._describe_files(lines, only, searched=lit(True))
        self.files = files.select(key, "header", "n_lines")
        self.most_cells: int = files.measures["most_cells"] or 0

    def _describe_files(
        self, lines: DataFrame, only: DataFrame | None, searched: Column
    ) -> Lookup:
        """Count each file's lines and find its header among the lines matching ``searched``, in one pass."""
        position = when(col("line_text") != "", col("line_no")).alias("position")
        # Spark would collapse a plain projection into the aggregation and then sort the lines with their full text.
        text = explode(array(when(searched, col("line_text")))).alias("text")
        files = (
            lines.select(self.key, position, text)
            .groupBy(self.key)
            .agg(
                count("*").alias("n_lines"),
                count("position").alias("n_filled"),
                min_by("text", "position").alias("text"),
            )
        )
        if only is not None:
            files = files.join(only, self.key, "left_semi")
        with_header = files.withColumn(
            "header", split_fields(col("text"), self._quoted)
        ).drop("text")
        return Lookup(
            with_header,
            n_with_blank_opening=count_if(isnull("header") & (col("n_filled") > 0)),
            most_cells=F.sum(col("n_filled") * array_size("header")),
        )

    def where(self, condition: Column) -> Self:
        """Return a copy restricted to the files whose row in ``files`` satisfies ``condition``."""
        filtered = copy.copy(self)
        filtered.files = self.files.where(condition)
        return filtered

    def columns(self) -> DataFrame:
        """Return ``(key, column_index, column_name)`` for every header field, including files with no data rows."""
        return self.files.rows.select(
            self.key, posexplode("header").alias("column_index", "column_name")
        )

    def for_every_column(
        self, metrics: DataFrame, zero: Sequence[str] = ()
    ) -> DataFrame:
        """Left-join ``metrics`` onto all columns, adding ``column_name``. Metrics listed in ``zero`` default to 0."""
        return (
            self.columns().join(metrics, self.column_key, "left").fillna(0, list(zero))
        )

    def records(self) -> DataFrame:
        """Return every non-empty line with its ``fields``, ``is_header`` and the columns of ``files``."""
        lines = self.files.onto(self._lines, self.key, n_facts="n_lines")
        parsed = lines.withColumn(
            "fields", split_fields(col("line_text"), self._quoted)
        )
        return parsed.withColumn("is_header", col("fields") == col("header"))

    def rows(self, filler: str | None = "") -> DataFrame:
        """Return the data rows of ``records`` with ``cells``: the fields padded or truncated to the header length."""
        data_rows = filter_without_pushdown(self.records(), ~col("is_header"))
        return data_rows.withColumn(
            "cells", pad_or_truncate(col("fields"), size("header"), filler)
        )

    def cells(self, filler: str | None = "") -> DataFrame:
        """Return ``(key, line_no, column_index, column_name, cell_value)`` for all data rows."""
        exploded_cells = posexplode_outer("cells").alias("column_index", "cell_value")
        cells = self.rows(filler).select(self.key, "line_no", "header", exploded_cells)
        column_name = get("header", col("column_index")).alias("column_name")
        return cells.select(
            self.key, "line_no", "column_index", column_name, "cell_value"
        )

    def value_counts(self, filler: str | None = "") -> DataFrame:
        """Return the frequency of each raw value as ``(key, column_index, cell_value, n)``."""
        return count_values(self.cells(filler), self.column_key)

    def named_columns(
        self, column_map: Mapping[str, str], required: Sequence[str] | None = None
    ) -> DataFrame:
        """Select columns, given as ``{output name: header name}``, from the files that have all ``required`` ones.

        All columns are required by default; missing optional columns are null. Columns may be in any position,
        and the first occurrence of a duplicate header name is used.
        """
        has_required = (
            size(
                array_except(
                    lit([column_map[alias] for alias in required or column_map]),
                    col("header"),
                )
            )
            == 0
        )
        selected_cols = [
            get("cells", (array_position("header", name) - 1).cast("int")).alias(alias)
            for alias, name in column_map.items()
        ]
        return self.rows().where(has_required).select(self.key, *selected_cols)


def unpivot_table(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns of any table to ``(column_index, cell_value)``, formatting values as text and nulls as ``''``."""
    data_types = dict(table.dtypes)
    text_cols = [
        format_as_text(col(f"`{name.replace('`', '``')}`"), data_types[name])
        for name in columns
    ]
    return repartition_if_needed(table).select(
        posexplode(array(*text_cols)).alias("column_index", "cell_value")
    )


def get_table_columns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_index, column_name)`` matching the output of ``unpivot_table``."""
    return table.sparkSession.tvf.posexplode(lit(list(columns))).toDF(
        "column_index", "column_name"
    )


def count_values(cells: DataFrame, column_key: Sequence[str]) -> DataFrame:
    """Count each raw value per column as ``n``. Partial aggregation keeps frequent values from causing skew."""
    return cells.groupBy(*column_key, "cell_value").agg(count("*").alias("n"))


def infer_cell_types(cells: DataFrame) -> DataFrame:
    """Add ``stripped``, ``cell_type`` and ``number`` to rows that have a ``cell_value``."""
    return (
        cells.withColumn("stripped", strip_column("cell_value"))
        .withColumn("cell_type", cell_type(col("stripped")))
        .withColumn("number", parse_numeric_cell(col("stripped"), col("cell_type")))
    )


def filter_by_cell_type(cells: DataFrame, *cell_types: str) -> DataFrame:
    """Infer cell types and keep the cells of the given types."""
    return filter_without_pushdown(
        infer_cell_types(cells), col("cell_type").isin(*cell_types)
    )

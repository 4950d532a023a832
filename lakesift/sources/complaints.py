"""Read raw complaints from yearly files or a rolling file, and write the reports derived from them."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, lit, shiftright, size, struct

from lakesift.functions.text import escape_for_encoding, json_pair
from lakesift.operators.lake.cells import Lake
from lakesift.sources.files import position_in_file
from lakesift.sources.reports import write_csv
from lakesift.sources.tables import REQUEST_TEXT_COLUMNS
from lakesift.workspace import materialize

# Default source file header for each column. Jobs can override these.
HEADER_NAMES = {
    "request_key": "Unique Key",
    "created_date": "Created Date",
    "closed_date": "Closed Date",
    "agency": "Agency",
    "complaint_type": "Complaint Type",
    "complaint_detail": "Descriptor",
    "incident_zip": "Incident Zip",
    "incident_address": "Incident Address",
    "borough": "Borough",
    "latitude": "Latitude",
    "longitude": "Longitude",
}


def read_yearly_files(
    spark: SparkSession,
    paths: Mapping[int, str],
    location_col: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read complaints from yearly TSV files, given as ``{year: path}``. Quotes are treated as literal characters.

    Columns are resolved using ``HEADER_NAMES``, with overrides from ``headers``. Every file must contain
    ``complaint_type`` and the column named by ``location_col``; other missing columns are null.
    """
    lines = reduce(
        DataFrame.union, [_lines(spark, path, year) for year, path in paths.items()]
    )
    return _select_by_header(
        Lake(_repartition_gzip_lines(lines), key="source", quoted=False),
        [location_col, "complaint_type"],
        headers,
    )


def read_rolling_file(
    spark: SparkSession,
    path: str,
    location_col: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read complaints like ``read_yearly_files``, with quoted fields, null ``file_year`` and required creation date."""
    lake = Lake(_repartition_gzip_lines(_lines(spark, path, None)), key="source")
    return _select_by_header(
        lake, ["created_date", location_col, "complaint_type"], headers
    )


def _lines(spark: SparkSession, path: str, year: int | None) -> DataFrame:
    source = struct(
        col("_metadata.file_path"), lit(year).cast("int").alias("file_year")
    )
    return (
        spark.read.text(path)
        .select(source, position_in_file(), "value")
        .toDF("source", "line_no", "line_text")
    )


def _repartition_gzip_lines(lines: DataFrame) -> DataFrame:
    """Repartition and materialize gzip input, which is not splittable, so it is decompressed only once."""
    has_gzip_input = any(path.endswith(".gz") for path in lines.inputFiles())
    return (
        materialize(lines.repartition("source", shiftright("line_no", 14)))
        if has_gzip_input
        else lines
    )


def _select_by_header(
    lake: Lake, required_cols: Sequence[str], headers: Mapping[str, str] | None
) -> DataFrame:
    if unknown_cols := {*required_cols, *(headers or {})} - set(HEADER_NAMES):
        raise ValueError(
            f"{min(unknown_cols)!r} is not one of the columns {', '.join(HEADER_NAMES)}."
        )
    header_names = {**HEADER_NAMES, **(headers or {})}
    missing_cols = array_except(
        lit([header_names[column] for column in required_cols]), "header"
    ).alias("absent")
    invalid_file = (
        lake.files.rows.select("source.file_path", missing_cols)
        .where(size("absent") > 0)
        .first()
    )
    if invalid_file:
        raise ValueError(
            f"{invalid_file.file_path} has no column {invalid_file.absent[0]!r}."
        )
    request_key = col("request_key").try_cast("bigint").alias("request_key")
    return lake.named_columns(header_names, required_cols).select(
        request_key, "source.file_year", *REQUEST_TEXT_COLUMNS
    )


def write_yearly_reports(
    report: DataFrame,
    location_col: str,
    path: str,
    encoding: str = "UTF-8",
    keep_other_years: bool = True,
) -> None:
    r"""Write one CSV file per year with the header ``<location_col>,1,2,...``, overwriting those years' files.

    Each rank column holds the type name, or the JSON pair ``[type, count]`` if the report has counts. Characters
    that the encoding cannot represent are escaped as ``\uXXXX``.
    """
    rank_cols = []
    for rank in range(1, sum(name.startswith("type_") for name in report.columns) + 1):
        name, count_col = col(f"type_{rank}"), f"n_{rank}"
        formatted = (
            json_pair(name, col(count_col), encoding)
            if count_col in report.columns
            else escape_for_encoding(name, encoding)
        )
        rank_cols.append(formatted.alias(str(rank)))
    sorted_report = report.repartition("report_year").sortWithinPartitions(
        "report_year", location_col
    )
    output_df = sorted_report.select(
        "report_year",
        escape_for_encoding(col(location_col), encoding).alias(location_col),
        *rank_cols,
    )
    write_csv(
        output_df,
        path,
        encoding,
        folder_per="report_year",
        keep_others=keep_other_years,
    )

"""Count complaints by year, location and type. The other complaint operators build on these counts.

All rows are counted, including duplicates and later versions, and names are matched exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, create_map, explode, lit

from lakesift.functions.dates import extract_year
from lakesift.functions.text import null_to_empty
from lakesift.operators.filters import filter_without_pushdown
from lakesift.operators.lake.cells import Lake

BOROUGHS = ("MANHATTAN", "BROOKLYN", "BRONX", "STATEN ISLAND", "QUEENS")
ZIP_CODES = tuple(str(code) for code in range(10_000, 10_293))

YEARLY_FILE_YEARS = range(2004, 2010)
ROLLING_FILE_YEARS = range(2010, 2019)
REPORT_YEARS = range(YEARLY_FILE_YEARS.start, ROLLING_FILE_YEARS.stop)


def report_year() -> Column:
    """Return the year of the complaint's yearly file, falling back to the year in ``created_date``, or null."""
    return coalesce("file_year", extract_year("created_date"))


def filter_years(
    requests: DataFrame,
    years: Sequence[int] = REPORT_YEARS,
    year_col: Column | None = None,
) -> DataFrame:
    """Add ``report_year`` from ``year_col`` (default: ``report_year()``) and filter to the given years."""
    dated = requests.withColumn(
        "report_year", report_year() if year_col is None else year_col
    )
    return filter_without_pushdown(dated, col("report_year").isin(*years))


def count_types(requests: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows as ``n``, grouped by ``keys`` and ``complaint_type``. Null types are counted under ``''``."""
    return requests.groupBy(
        *keys, null_to_empty("complaint_type").alias("complaint_type")
    ).agg(count("*").alias("n"))


def yearly_counts(dated: DataFrame, place_col: str, places: Sequence[str]) -> DataFrame:
    """Return ``(report_year, <place_col>, complaint_type, n)`` for rows that exactly match one of ``places``."""
    return count_types(
        dated.where(col(place_col).isin(*places)), "report_year", place_col
    )


def counts_by_place(dated: DataFrame) -> DataFrame:
    """Count every row once under its borough and once under its ZIP code, by year and over all years."""
    place_map = create_map(
        lit("borough"),
        null_to_empty("borough"),
        lit("zip"),
        null_to_empty("incident_zip"),
    )
    exploded = dated.select(
        "report_year", explode(place_map).alias("place_kind", "place"), "complaint_type"
    )
    n_all_years = F.sum("n").over(
        Window.partitionBy("place_kind", "place", "complaint_type")
    )
    return count_types(exploded, "report_year", "place_kind", "place").withColumn(
        "n_all_years", n_all_years
    )


def counts_in_lake(lines: DataFrame) -> DataFrame:
    """Identify the lake's complaint files by their headers, and count each file's rows by borough and type."""
    complaints = Lake(lines, quoted=False).named_columns(
        {"borough": "Borough", "complaint_type": "Complaint Type"}
    )
    return count_types(complaints, "dataset_id", "borough")

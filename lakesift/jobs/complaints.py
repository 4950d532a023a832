"""Jobs that build yearly complaint reports and derived complaint tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from lakesift.functions.dates import extract_year
from lakesift.functions.text import null_to_empty
from lakesift.operators.complaints import clusters, rankings
from lakesift.operators.complaints.counts import (
    BOROUGHS,
    REPORT_YEARS,
    ROLLING_FILE_YEARS,
    YEARLY_FILE_YEARS,
    filter_years,
    report_year,
    yearly_counts,
)
from lakesift.operators.lake import sketches
from lakesift.sources.complaints import (
    read_rolling_file,
    read_yearly_files,
    write_yearly_reports,
)
from lakesift.sources.tables import (
    REQUEST_TEXT_COLUMNS,
    is_parquet,
    read_parquet,
    table_path,
)
from lakesift.workspace import materialize, materialize_with_metrics

# Maps each report type to its input location column and the operator that builds the report.
_REPORTS = {
    "borough": ("borough", rankings.borough_report),
    "zip": ("incident_zip", rankings.zip_report),
}


def report_yearly_files(
    spark: SparkSession,
    requests: str,
    output: str,
    by: str = "borough",
    years: Sequence[int] = YEARLY_FILE_YEARS,
    encoding: str = "UTF-8",
    files: Mapping[int, str] | None = None,
    headers: Mapping[str, str] | None = None,
    places: Sequence[str] = (),
    ranks: int | None = None,
) -> DataFrame:
    """Write the top complaint types by ``borough`` or ``zip`` from the yearly files to ``<by>_report``.

    Rows are assigned their file's year, regardless of their date. ``requests`` is a Parquet table, a TSV
    path with a ``{year}`` placeholder, or a directory, with ``files`` mapping each year to a file name in it.
    ``headers``, ``places`` and ``ranks`` override the default header names, locations and top-N limit.
    """
    if is_parquet(requests):
        df = read_parquet(spark, requests, "service_requests").where(
            col("file_year").isin(*years)
        )
    elif files or "{year}" in requests or len(years) == 1:
        explicit_paths = {
            year: f"{requests}/{name}" for year, name in (files or {}).items()
        }
        paths = explicit_paths or {
            year: requests.replace("{year}", str(year)) for year in years
        }
        df, years = read_yearly_files(spark, paths, _REPORTS[by][0], headers), list(
            paths
        )
    else:
        raise ValueError("Name each year's file in files, or put {year} into the path.")
    return _write_report(
        filter_years(df, years, col("file_year")),
        years,
        by,
        places,
        ranks,
        output,
        encoding,
    )


def report_rolling_file(
    spark: SparkSession,
    requests: str,
    output: str,
    by: str = "borough",
    years: Sequence[int] = ROLLING_FILE_YEARS,
    encoding: str = "UTF-8",
    headers: Mapping[str, str] | None = None,
    places: Sequence[str] = (),
    ranks: int | None = None,
) -> DataFrame:
    """Write the top complaint types by ``borough`` or ``zip`` from the rolling file to ``<by>_report``.

    Rows are assigned the year of their creation date; rows with a malformed date are dropped.
    ``headers``, ``places`` and ``ranks`` override the default header names, locations and top-N limit.
    """
    if is_parquet(requests):
        df = read_parquet(spark, requests, "service_requests").where(
            col("file_year").isNull()
        )
    else:
        df = read_rolling_file(spark, requests, _REPORTS[by][0], headers)
    return _write_report(
        filter_years(df, years, extract_year("created_date")),
        years,
        by,
        places,
        ranks,
        output,
        encoding,
    )


def combine_raw_files(
    spark: SparkSession,
    yearly_files: Mapping[int, str],
    rolling_file: str,
    output: str,
    headers: Mapping[str, str] | None = None,
    place: str = "borough",
    places: Sequence[str] = BOROUGHS,
    years: Sequence[int] = REPORT_YEARS,
    ranks: int = 3,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Union the raw complaint files into one table and report the top complaint types per location and year.

    ``yearly_files`` maps each year to its file path; any file name is accepted. The table is written to
    ``service_requests.parquet``, partitioned by year, so ``output`` can serve as the data directory for the complaint
    queries. Rows without a year go to ``undated``, and reports to ``<place>_report``. A rerun overwrites all three.
    """
    df = read_rolling_file(spark, rolling_file, place, headers)
    if yearly_files:
        df = df.unionByName(read_yearly_files(spark, yearly_files, place, headers))
    stored_df = _overwrite_all_years(
        _quarantine_undated(df, output), table_path(output, "service_requests")
    )
    dated_df = stored_df.where(col("report_year").isin(*years))
    report = rankings.place_report(
        dated_df, years, place, places, ranks, with_counts=True
    )
    write_yearly_reports(
        report, place, f"{output}/{place}_report", encoding, keep_other_years=False
    )
    return rankings.top_types_with_totals(
        yearly_counts(dated_df, place, places), place, ranks
    )


def combine_years(
    spark: SparkSession, requests: str, output: str, years: Sequence[int] = ()
) -> DataFrame:
    """Write complaints to ``complaints``, partitioned by year, and quarantine rows without a year in ``undated``.

    If ``years`` is given, only those partitions are overwritten, even if they are now empty. Other output is unchanged.
    """
    df = read_parquet(spark, requests, "service_requests")
    path = f"{output}/complaints"
    dated_df = filter_years(df, years) if years else _quarantine_undated(df, output)
    text_cols = [
        null_to_empty(name).alias(name)
        for name in ("borough", "incident_zip", "complaint_type")
    ]
    output_df = dated_df.select("request_key", "report_year", *text_cols)
    return (
        _overwrite_year_partitions(output_df, years, path)
        if years
        else _overwrite_all_years(output_df, path)
    )


def track_distinct_values(
    spark: SparkSession, requests: str, output: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Write per-column sketches for ``years`` to ``sketches`` and estimate distinct counts from all stored sketches.

    To add a year incrementally, pass only that year; earlier years are not reprocessed.
    """
    dated_df = filter_years(read_parquet(spark, requests, "service_requests"), years)
    stored_df = _overwrite_year_partitions(
        sketches.build_yearly_sketches(dated_df, REQUEST_TEXT_COLUMNS),
        years,
        f"{output}/sketches",
    )
    return sketches.estimate_cumulative_distinct(stored_df)


def cluster_neighbourhoods(
    spark: SparkSession,
    requests: str,
    output: str,
    years: Sequence[int] = REPORT_YEARS,
    n_clusters: int = 6,
) -> DataFrame:
    """Cluster ZIP codes by complaint type distribution and write each cluster's mean to ``cluster_means``."""
    dated_df = filter_years(read_parquet(spark, requests, "service_requests"), years)
    assignments, means = clusters.cluster_zip_codes(dated_df, n_clusters=n_clusters)
    means.write.mode("overwrite").parquet(f"{output}/cluster_means")
    return assignments


def _write_report(
    dated_df: DataFrame,
    years: Sequence[int],
    by: str,
    places: Sequence[str],
    ranks: int | None,
    output: str,
    encoding: str,
) -> DataFrame:
    overrides = {
        name: value for name, value in {"places": places, "k": ranks}.items() if value
    }
    report = materialize(_REPORTS[by][1](dated_df, years, **overrides))
    write_yearly_reports(report, report.columns[1], f"{output}/{by}_report", encoding)
    return report


def _quarantine_undated(df: DataFrame, output: str) -> DataFrame:
    df.where(report_year().isNull()).write.mode("overwrite").parquet(
        f"{output}/undated"
    )
    return df.withColumn("report_year", report_year()).where(
        col("report_year").isNotNull()
    )


def _overwrite_all_years(df: DataFrame, path: str) -> DataFrame:
    _write_by_year(df, path, "static")
    return _read_with_same_schema(df, path)


def _overwrite_year_partitions(
    df: DataFrame, years: Sequence[int], path: str
) -> DataFrame:
    """Overwrite the partitions for ``years``, including those with no rows in ``df``, and return the full table."""
    df, metrics = materialize_with_metrics(df, years=collect_set("report_year"))
    _write_by_year(df, path, "dynamic")
    for year in set(years) - set(metrics["years"]):
        df.drop("report_year").limit(0).write.mode("overwrite").parquet(
            f"{path}/report_year={year}"
        )
    return _read_with_same_schema(df, path)


def _write_by_year(df: DataFrame, path: str, overwrite_mode: str) -> None:
    """Write Parquet partitioned by year. The rebalance hint splits large years across tasks."""
    writer = df.hint("rebalance", "report_year").write.partitionBy("report_year")
    writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode).parquet(
        path
    )


def _read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

"""Queries about residents' complaints."""

from pyspark.sql import DataFrame, SparkSession

from lakesift.jobs import complaints
from lakesift.operators.complaints import counts, explanations, rankings, repair, trends
from lakesift.operators.lake.cells import Lake
from lakesift.sources.tables import read_table, table_path
from lakesift.workspace import new_scratch_path


def _requests_path(data_dir: str) -> str:
    return table_path(data_dir, "service_requests")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_requests")


def _read_dated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.filter_years(_read_requests(spark, data_dir))


def borough_report_yearly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five complaint types per borough from the yearly files for 2004 to 2009."""
    return complaints.report_yearly_files(
        spark, _requests_path(data_dir), new_scratch_path(spark, "report"), by="borough"
    )


def borough_report_rolling_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five complaint types per borough from the rolling file for 2010 to 2018."""
    return complaints.report_rolling_file(
        spark, _requests_path(data_dir), new_scratch_path(spark, "report"), by="borough"
    )


def zip_report_yearly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three complaint types per ZIP code, with counts, from the yearly files for 2004 to 2009."""
    return complaints.report_yearly_files(
        spark, _requests_path(data_dir), new_scratch_path(spark, "report"), by="zip"
    )


def zip_report_rolling_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three complaint types per ZIP code, with counts, from the rolling file for 2010 to 2018."""
    return complaints.report_rolling_file(
        spark, _requests_path(data_dir), new_scratch_path(spark, "report"), by="zip"
    )


def combine_request_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all complaints that have a year to one table partitioned by year, and return it."""
    return complaints.combine_years(
        spark, _requests_path(data_dir), new_scratch_path(spark, "complaints")
    )


def complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints by year, location and type, for both boroughs and ZIP codes."""
    return counts.counts_by_place(_read_dated_requests(spark, data_dir))


def complaint_counts_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints by borough and type in every lake file that has both columns."""
    return counts.counts_in_lake(read_table(spark, data_dir, "lake_lines"))


def top_zip_complaint_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent (ZIP code, complaint type) pairs per year."""
    return rankings.top_zip_pairs(_read_dated_requests(spark, data_dir))


def common_top_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the same complaint types rank in the top three in all five boroughs."""
    return rankings.common_top_types(_read_dated_requests(spark, data_dir))


def borough_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the complaint types that enter, leave or change rank in each borough's top five."""
    return rankings.rank_changes(_read_dated_requests(spark, data_dir))


def borough_distinctive_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most over-represented complaint types in each borough."""
    return rankings.distinctive_types(_read_dated_requests(spark, data_dir))


def complaint_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each type's share of complaints by ZIP code and year."""
    return trends.share_trend(_read_dated_requests(spark, data_dir))


def zip_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year shift in each ZIP code's complaint type distribution."""
    return trends.mix_shift(_read_dated_requests(spark, data_dir))


def complaint_monthly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months in which a complaint type spiked above its baseline in a borough."""
    return trends.monthly_spikes(_read_requests(spark, data_dir))


def fill_borough_from_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid boroughs from their spelling or the complaint's ZIP code."""
    return repair.fill_boroughs(_read_requests(spark, data_dir))


def approx_cumulative_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's yearly and cumulative distinct counts from stored sketches."""
    return complaints.track_distinct_values(
        spark, _requests_path(data_dir), new_scratch_path(spark, "sketches")
    )


def zip_complaint_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighbourhoods into six clusters by complaint type distribution."""
    return complaints.cluster_neighbourhoods(
        spark, _requests_path(data_dir), new_scratch_path(spark, "clusters")
    )


def explain_complaint_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three time series in the lake that correlate best with each ZIP code's complaints."""
    return explanations.explain_changes(
        _read_requests(spark, data_dir), Lake(read_table(spark, data_dir, "lake_lines"))
    )


def explain_changes_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same search as ``explain_complaint_changes`` on the time series files in ``series_lines``."""
    return explanations.explain_changes(
        _read_requests(spark, data_dir),
        Lake(read_table(spark, data_dir, "series_lines")),
    )

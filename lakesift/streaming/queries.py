"""Streaming jobs wrapped as ``(spark, data_dir)`` queries. Each replays a full table and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from lakesift.jobs.vocabulary import load_classifier
from lakesift.sources.tables import read_table, table_path
from lakesift.streaming.complaints import (
    BoroughTopComplaints,
    DailyCounts,
    LatestRequests,
)
from lakesift.streaming.job import StreamJob
from lakesift.streaming.profiles import SemanticHistograms, TableProfile, UploadProfiles
from lakesift.streaming.replay import replay
from lakesift.workspace import new_scratch_path


def _replay_table(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, read_table(job.spark, data_dir, job.table))


def stream_borough_top_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five complaint types per borough and year."""
    return _replay_table(
        BoroughTopComplaints(spark, new_scratch_path(spark, "borough-leaders")),
        data_dir,
    )


def stream_daily_complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct and late complaint counts per creation date and borough."""
    return _replay_table(
        DailyCounts(spark, new_scratch_path(spark, "daily-counts")), data_dir
    )


def stream_latest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each complaint."""
    return _replay_table(
        LatestRequests(spark, new_scratch_path(spark, "latest-requests")), data_dir
    )


def stream_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text columns of the complaint table."""
    return _replay_table(
        TableProfile(spark, new_scratch_path(spark, "table-profile")), data_dir
    )


def stream_profile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column profiles for every valid version of each uploaded file."""
    return _replay_table(
        UploadProfiles(spark, new_scratch_path(spark, "upload-profiles")), data_dir
    )


def stream_semantic_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract's semantic type histogram and predicted type."""
    lexicon_path = table_path(data_dir, "lexicon_terms")
    keywords_path = table_path(data_dir, "keyword_rules")
    classifier = load_classifier(spark, [lexicon_path], [keywords_path])
    return _replay_table(
        SemanticHistograms(spark, new_scratch_path(spark, "histograms"), classifier),
        data_dir,
    )

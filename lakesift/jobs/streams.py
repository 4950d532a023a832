"""Run a streaming job over a landing directory of Parquet files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakesift.jobs.vocabulary import load_classifier
from lakesift.streaming.complaints import (
    BoroughTopComplaints,
    DailyCounts,
    LatestRequests,
)
from lakesift.streaming.profiles import SemanticHistograms, TableProfile, UploadProfiles

STREAMS = {
    "borough-leaders": BoroughTopComplaints,
    "daily-counts": DailyCounts,
    "latest-requests": LatestRequests,
    "table-profile": TableProfile,
    "upload-profiles": UploadProfiles,
    "semantic-histograms": SemanticHistograms,
}


def follow(
    spark: SparkSession,
    stream: str,
    inbox: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    lexicons: Sequence[str] = (),
    keywords: Sequence[str] = (),
) -> DataFrame:
    """Update a stream's stored result with the new files in ``inbox``, resuming from its checkpoint.

    ``stream`` is ``borough-leaders``, ``daily-counts``, ``latest-requests``, ``table-profile``,
    ``upload-profiles``, or ``semantic-histograms``, which requires ``lexicons`` and ``keywords``. With a trigger
    ``interval`` such as ``"5 minutes"`` the job keeps running; otherwise it stops after the last available file.
    """
    if stream not in STREAMS:
        raise ValueError(
            f"Unknown stream {stream!r}; choose one of {', '.join(STREAMS)}."
        )
    extra_args = (
        [load_classifier(spark, lexicons, keywords)]
        if STREAMS[stream] is SemanticHistograms
        else []
    )
    job = STREAMS[stream](spark, output, *extra_args)
    job.run(inbox, files_per_batch, interval)
    return job.result()

"""Test that streaming jobs and their tables handle crashes, replays and out-of-order data."""

import pytest
from pyspark.errors import StreamingQueryException

from lakesift.jobs.streams import follow
from lakesift.jobs.vocabulary import load_classifier
from lakesift.sources import batches
from lakesift.sources.tables import read_table, table_path
from lakesift.streaming.complaints import (
    BoroughTopComplaints,
    DailyCounts,
    LatestRequests,
)
from lakesift.streaming.profiles import SemanticHistograms, TableProfile, UploadProfiles
from lakesift.streaming.replay import replay
from tests import brute_force
from tests.odd_tables import make_service_request
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_rows,
    get_reference_rows,
    write_tables,
)


def crash_and_restart(job, data_dir):
    """Run three micro-batches, crashing and restarting after the second is written but before it is checkpointed."""
    input_dir = f"{job.output}/inbox"
    read_table(job.spark, data_dir, job.table).repartition(3).write.parquet(input_dir)
    original_store, stored_batches = job.store, []

    def store_and_crash_once(batch_df, batch_no):
        original_store(batch_df, batch_no)
        stored_batches.append(batch_no)
        if stored_batches == [0, 1]:
            raise RuntimeError("a crash made up for the test")

    job.store = store_and_crash_once
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        job.catch_up(input_dir, files_per_batch=1)
    job.catch_up(input_dir, files_per_batch=1)
    assert stored_batches == [0, 1, 1, 2]
    return job.result()


@pytest.mark.parametrize(
    "job, name",
    [
        (BoroughTopComplaints, "stream_borough_top_complaints"),
        (LatestRequests, "stream_latest_requests"),
        (TableProfile, "stream_table_profile"),
    ],
)
def test_batch_replay_is_idempotent(spark, odd_dir, tmp_path, job, name):
    assert_matches_reference_sql(
        crash_and_restart(job(spark, str(tmp_path)), odd_dir), odd_dir, name
    )


def test_daily_counts_quarantine_undated_rows(spark, odd_dir, tmp_path):
    job = DailyCounts(spark, str(tmp_path))
    assert_matches_reference_sql(
        crash_and_restart(job, odd_dir), odd_dir, "stream_daily_complaint_counts"
    )
    undated_rows = [
        row
        for row in get_reference_rows(odd_dir, "dated_requests")
        if not row["created_day"] or row["created_day"].year < 1900
    ]
    expected = [(row["request_key"], row["created_date"]) for row in undated_rows]
    assert_same_rows(
        job.quarantine.result().select("request_key", "created_date").collect(),
        expected,
    )


def test_quarantine_preserves_duplicates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", service_requests=[make_service_request(1, "never")] * 3
    )
    job = DailyCounts(spark, f"{tmp_path}/out")
    assert replay(
        job, read_table(spark, data_dir, "service_requests"), n_deliveries=1
    ).isEmpty()
    assert job.quarantine.result().count() == 3


def test_histograms_accumulate_across_batches(spark, odd_dir, tmp_path):
    classifier = load_classifier(
        spark,
        [table_path(odd_dir, "lexicon_terms")],
        [table_path(odd_dir, "keyword_rules")],
    )
    result_df = crash_and_restart(
        SemanticHistograms(spark, str(tmp_path), classifier), odd_dir
    )
    assert_matches_reference_sql(result_df, odd_dir, "stream_semantic_histogram")


def test_each_upload_is_recorded_exactly_once_in_history_or_problems(
    spark, odd_dir, tmp_path
):
    job = UploadProfiles(spark, str(tmp_path))
    uploads = brute_force.read_uploads(odd_dir)
    history_df = crash_and_restart(job, odd_dir).where("column_index = 0")
    assert_same_rows(
        history_df.select("upload_id").collect(),
        [row[:1] for row in uploads if row[2] == "ok"],
    )
    assert_same_rows(
        job.problems.read().collect(), [row[:3] for row in uploads if row[2] != "ok"]
    )


def test_redelivered_files_do_not_change_latest_requests(spark, odd_dir, tmp_path):
    requests_df = read_table(spark, odd_dir, "service_requests")
    for delivery_df in (requests_df, requests_df.where("year(received_at) < 2011")):
        delivery_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        result_df = follow(
            spark, "latest-requests", f"{tmp_path}/inbox", f"{tmp_path}/out"
        )
    assert_matches_reference_sql(result_df, odd_dir, "stream_latest_requests")


def test_snapshots_limit_files_read_by_upsert_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 2)
    table = batches.UpsertTable(spark, str(tmp_path), "key int, value int", ["key"])
    for batch_no in (0, 1, 2, 2, 3, 4, 4, 5):
        rows = [(batch_no % 4, batch_no), (batch_no % 4, -batch_no)]
        table.write(
            spark.createDataFrame(rows, "key int, value int").coalesce(1), batch_no
        )

    assert sorted(collect_rows(table.read().where("value > 0"))) == [
        (0, 4),
        (1, 5),
        (2, 2),
        (3, 3),
    ]
    assert sorted(collect_rows(table.read(before=2))) == [
        (0, 0),
        (0, 0),
        (1, -1),
        (1, 1),
    ]
    assert table.read().count() == 8 and len(table.read().inputFiles()) == 2


def test_uncommitted_batch_is_ignored(spark, tmp_path):
    table = batches.AppendTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(3), 0)
    writer_without_marker = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(f"{tmp_path}/batch-00000001")
    assert (table.read().count(), table.next_batch()) == (3, 1)

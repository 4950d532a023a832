"""Tests for gzip upload validation, ingestion, merging and drift detection."""

from lakesift.jobs import uploads as jobs
from lakesift.plans.lake import queries
from lakesift.sources.batches import AppendTable
from lakesift.sources.tables import SCHEMAS, table_path
from lakesift.streaming.queries import stream_profile_uploads
from tests import brute_force, odd_tables
from tests.support import assert_same_rows, collect_rows, write_tables


def expected_ledger(data_dir):
    return [
        (upload_id, dataset_id, status, *(map(len, parsed) if parsed else (None, None)))
        for upload_id, dataset_id, status, parsed in brute_force.read_uploads(data_dir)
    ]


def expected_profiles(data_dir):
    lake_files = {
        dataset_id: (None, parsed)
        for dataset_id, parsed in brute_force.read_lake_files(data_dir).items()
    }
    return [
        (dataset_id, index, name, upload_id, *brute_force.compute_completeness(cells))
        for dataset_id, (upload_id, parsed) in (
            lake_files | brute_force.get_latest_uploads(data_dir)
        ).items()
        for index, name, cells in brute_force.columns(parsed)
    ]


def test_ingestion_records_status_and_shape_of_each_upload(spark, data_dir):
    assert_same_rows(
        queries.ingest_gzip_uploads(spark, data_dir).collect(),
        expected_ledger(data_dir),
    )


def test_ingestion_is_idempotent(spark, odd_dir, tmp_path):
    subset_dir = write_tables(
        tmp_path / "half", lake_uploads=odd_tables.build_uploads()[::2]
    )
    for data_dir in (subset_dir, odd_dir, odd_dir):
        ledger_df = jobs.ingest_uploads(
            spark, table_path(data_dir, "lake_uploads"), str(tmp_path)
        )
    expected = expected_ledger(odd_dir)
    assert_same_rows(ledger_df.collect(), expected)

    status_by_id = {row[0]: row[2] for row in expected}
    quarantined_df = AppendTable(
        spark, f"{tmp_path}/quarantine", SCHEMAS["lake_uploads"]
    ).read()
    assert_same_rows(
        quarantined_df.collect(),
        [row for row in odd_tables.build_uploads() if status_by_id[row[0]] == "broken"],
    )
    lines = collect_rows(
        AppendTable(spark, f"{tmp_path}/lines", jobs.LINES_SCHEMA)
        .read()
        .select("upload_id", "line_no")
    )
    assert len(lines) == len(set(lines))
    assert {upload_id for upload_id, _ in lines} == {
        upload_id for upload_id in status_by_id if status_by_id[upload_id] == "ok"
    }


def test_latest_valid_upload_replaces_entire_profile(spark, data_dir):
    assert_same_rows(
        queries.upsert_upload_profiles(spark, data_dir).collect(),
        expected_profiles(data_dir),
    )


def test_merges_are_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    older_dir = write_tables(
        tmp_path / "older",
        lake_uploads=odd_tables.build_uploads()[:2] + odd_tables.build_uploads()[4:6],
    )
    jobs.merge_uploads(spark, table_path(odd_dir, "lake_uploads"), str(tmp_path))
    jobs.merge_uploads(spark, table_path(older_dir, "lake_uploads"), str(tmp_path))
    profiles_df = jobs.store_column_profiles(
        spark, table_path(odd_dir, "lake_lines"), str(tmp_path)
    )
    assert_same_rows(
        profiles_df.drop("uploaded_at").collect(), expected_profiles(odd_dir)
    )


def test_detects_drift_between_lake_and_latest_upload(spark, data_dir):
    def summarize_columns(parsed):
        return {
            name.strip(): (
                brute_force.main_type(cells),
                (
                    brute_force.compute_completeness(cells)[1] / len(cells)
                    if cells
                    else None
                ),
            )
            for _, name, cells in reversed(brute_force.columns(parsed))
        }

    lake_files = brute_force.read_lake_files(data_dir)
    latest_uploads = brute_force.get_latest_uploads(data_dir)
    expected = []
    for dataset_id in lake_files.keys() & latest_uploads.keys():
        old_profile = summarize_columns(lake_files[dataset_id])
        new_profile = summarize_columns(latest_uploads[dataset_id][1])
        for name in old_profile | new_profile:
            (old_type, old_ratio), (new_type, new_ratio) = old_profile.get(
                name, (None, None)
            ), new_profile.get(name, (None, None))
            type_drift = (
                "retyped" if old_type and new_type and old_type != new_type else "kept"
            )
            drift = (
                "added"
                if name not in old_profile
                else "dropped" if name not in new_profile else type_drift
            )
            expected.append(
                (dataset_id, name, drift, old_type, new_type, old_ratio, new_ratio)
            )
    assert_same_rows(queries.upload_profile_drift(spark, data_dir).collect(), expected)


def test_stream_profiles_each_dataset_version_exactly_once(spark, data_dir):
    expected = []
    for upload_id, dataset_id, _, parsed in brute_force.read_uploads(data_dir):
        for index, name, cells in brute_force.columns(parsed) if parsed else []:
            types = "+".join(
                data_type
                for data_type in brute_force.TYPE_ORDER
                if data_type in map(brute_force.cell_type, cells)
            )
            is_key = len(set(cells)) == len(cells)
            expected.append(
                (
                    upload_id,
                    index,
                    dataset_id,
                    name,
                    *brute_force.compute_completeness(cells),
                    is_key,
                    types,
                )
            )
    assert_same_rows(stream_profile_uploads(spark, data_dir).collect(), expected)

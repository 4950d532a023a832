"""Tests for the profiling jobs on raw files: their output, and their behaviour when interrupted or rerun."""

import gzip
import json
import math
import random
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from lakesift.jobs import profiling
from lakesift.session import overridden
from lakesift.sources import archives
from lakesift.sources.extracts import read_extracts
from lakesift.sources.lake import read_lake_folder
from lakesift.sources.profiles import replace_profiles
from lakesift.sources.tables import table_path
from tests.odd_tables import gzip_bytes
from tests.support import (
    assert_same_rows,
    read_json_documents,
    collect_rows,
    get_reference_rows,
    read_text_lines,
    write_tables,
)

LONG_FILE = gzip_bytes(b"n\n" + b"".join(b"%d\n" % number for number in range(5000)))
FILES = {
    "year-0001": gzip_bytes(
        b"Fiscal year\n" + b"".join(b"%d\n" % year for year in range(2001, 2011))
    ),
    "mixed +02": gzip_bytes(
        b'Share\tCases\tDay\r\n99.8\t12\t03/17/2019\r\n4.5\t"<5"\t01/02/2020\r\n0.2\t12\tNo Data'
    ),
    "head-0003": gzip_bytes(b"ZIP Code\tTotal\n"),
    "shrt-0004": gzip_bytes(b"a\tb\n1\t2\n3\n"),
    "cutt-0005": LONG_FILE[: len(LONG_FILE) // 2],
    "void-0006": b"",
}
VALID_DATASET_IDS = ["head-0003", "mixed +02", "year-0001"]
UNREADABLE_FILES = ["cutt-0005.tsv.gz", "gone-0007.tsv.gz", "void-0006.tsv.gz"]


@pytest.fixture
def raw(tmp_path):
    """Write the raw inputs and return the paths of the catalog, the gzip directory and the output directory."""
    (tmp_path / "lake").mkdir()
    for name, content in FILES.items():
        (tmp_path / "lake" / f"{name}.tsv.gz").write_bytes(content)
    catalog_ids = [*FILES, " year-0001", "gone-0007", ""]
    (tmp_path / "lake" / "catalog.tsv").write_text(
        "".join(f'{name}\tA "title\n' for name in catalog_ids)
    )
    return f"{tmp_path}/lake/catalog.tsv", f"{tmp_path}/lake", f"{tmp_path}/out"


def edition(output_dir):
    return max(Path(output_dir, "profiles").glob("edition-*"))


def read_stored_ids(spark, output_dir):
    return sorted(
        row.dataset_id
        for row in profiling.read_stored_profiles(spark, output_dir).collect()
    )


def test_gzip_directory_is_profiled_despite_bad_files(spark, raw):
    output_dir = raw[2]
    profiling.profile_lake(spark, *raw, pad_short_rows=True)
    assert read_stored_ids(spark, output_dir) == sorted(
        [*VALID_DATASET_IDS, "shrt-0004"]
    )
    Path(output_dir, "notes.txt").write_text("not the job's")

    profiling.profile_lake(spark, *raw)
    documents = sorted(
        read_json_documents(edition(output_dir)),
        key=lambda document: document["dataset_name"],
    )
    assert [document["dataset_name"] for document in documents] == [
        f"{name}.tsv.gz" for name in VALID_DATASET_IDS
    ]
    assert sorted(read_text_lines(f"{output_dir}/problems")) == sorted(
        [*UNREADABLE_FILES, "shrt-0004.tsv.gz"]
    )
    assert Path(output_dir, "notes.txt").exists()

    header_only, mixed, years = documents
    assert header_only["key_column_candidates"] == ["ZIP Code", "Total"]
    assert (
        header_only["columns"][0]["frequent_values"]
        == header_only["columns"][0]["data_type"]
        == []
    )
    assert years["columns"][0]["data_type"][0]["stddev"] == 2.8722813232690143
    assert mixed["key_column_candidates"] == ["Share", "Day"]
    share, cases, day = mixed["columns"]
    assert share["data_type"] == [
        pytest.approx(
            {
                "type": "REAL",
                "count": 3,
                "max_value": 99.8,
                "min_value": 0.2,
                "mean": 34.833333,
                "stddev": 45.9719,
            }
        )
    ]
    assert day["data_type"] == [
        {
            "type": "DATE/TIME",
            "count": 2,
            "max_value": "01/02/2020",
            "min_value": "03/17/2019",
        }
    ]
    assert cases == {
        "column_name": "Cases",
        "number_non_empty_cells": 3,
        "number_empty_cells": 0,
        "number_distinct_values": 2,
        "frequent_values": ["12", "<5"],
        "data_type": [
            {
                "type": "INTEGER (LONG)",
                "count": 2,
                "max_value": 12,
                "min_value": 12,
                "mean": 12.0,
                "stddev": 0.0,
            },
            {
                "type": "TEXT",
                "count": 1,
                "shortest_value": ["<5"],
                "longest_value": ["<5"],
                "average_length": 2.0,
            },
        ],
    }

    report_df = profiling.summarize_lake(spark, output_dir)
    assert {
        ("total", "files", 3),
        ("total", "columns", 6),
        ("combination", "INTEGER (LONG)+TEXT", 1),
    } <= set(collect_rows(report_df))
    assert sorted(read_text_lines(f"{output_dir}/merged")) == sorted(
        read_text_lines(edition(output_dir))
    )
    assert read_json_documents(f"{output_dir}/sample") == [header_only]


def test_profiles_are_exported_and_imported_as_one_file_per_dataset(
    spark, raw, tmp_path
):
    profiling.profile_lake(spark, *raw)
    profiling.export_profiles(spark, raw[2])
    (years,) = read_json_documents(f"{raw[2]}/by_dataset/dataset_id=year-0001")

    (tmp_path / "earlier").mkdir()
    for name in ("year-0001", "past-0008"):
        (tmp_path / "earlier" / f"{name}_result.json").write_text(
            json.dumps({"columns": years["columns"]}, indent=2)
        )
    report_df = profiling.summarize_lake(spark, raw[2], f"{tmp_path}/earlier")
    assert ("total", "files", len(VALID_DATASET_IDS) + 1) in collect_rows(report_df)
    assert len(read_json_documents(f"{raw[2]}/merged")) == len(VALID_DATASET_IDS) + 1


def test_archives_of_any_size_are_read_via_session_file_system(spark, raw):
    lines = [random.Random(seed).randbytes(40).hex() + "é" for seed in range(100_000)]
    # Disable compression so that every line ending is also a byte the reader splits on.
    Path(raw[1], "huge-0008.tsv.gz").write_bytes(
        gzip.compress("\r\n".join(lines).encode(), compresslevel=0)
    )
    Path(raw[1], "tail-0009.tsv.gz").write_bytes(LONG_FILE + b"\n")
    mount = f"lake{uuid.uuid4().hex}"
    with overridden(
        spark, {f"fs.viewfs.mounttable.{mount}.link./in": f"file://{raw[1]}"}
    ):
        rows = read_lake_folder(spark, f"viewfs://{mount}/in").collect()
    assert {row.dataset_id for row in rows} == {
        *VALID_DATASET_IDS,
        "shrt-0004",
        "huge-0008",
    }
    assert sorted(row[1:] for row in rows if row.dataset_id == "huge-0008") == list(
        enumerate(lines, 1)
    )


def test_unreadable_file_is_reported(spark, raw):
    # Simulate a read failure with a mismatched checksum file, which makes the file system reject the data.
    Path(raw[1], ".year-0001.tsv.gz.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(4)
    )
    profiling.profile_lake(spark, *raw)
    assert "year-0001.tsv.gz" in read_text_lines(f"{raw[2]}/problems")
    assert read_stored_ids(spark, raw[2]) == ["head-0003", "mixed +02"]


def test_only_requested_files_are_scanned(spark, raw, monkeypatch):
    scans, original_unpack = [], archives.unpack_files
    monkeypatch.setattr(
        archives, "unpack_files", lambda df: scans.append(df) or original_unpack(df)
    )
    lines_df = read_lake_folder(
        spark, raw[1], only=spark.createDataFrame([("mixed +02",)], "dataset_id string")
    )
    assert {row.dataset_id for row in lines_df.collect()} == {"mixed +02"}
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1"}):
        assert scans[0].select("value").rdd.getNumPartitions() == 1


def test_failed_rerun_preserves_existing_profiles(spark, raw):
    profiling.profile_lake(spark, *raw)
    failing_df = spark.range(1).select(
        raise_error("a crash made up for the test").cast("string").alias("dataset_id")
    )
    with pytest.raises(Exception, match="made up for the test"):
        replace_profiles(failing_df, f"{raw[2]}/profiles")
    assert read_stored_ids(spark, raw[2]) == VALID_DATASET_IDS


@pytest.mark.parametrize("stop_after", [0, 2])
def test_interrupted_run_resumes_without_rewriting_stored_profiles(
    spark, raw, tmp_path, stop_after
):
    catalog_path, lake_dir, output_dir = raw
    (tmp_path / "earlier").mkdir()
    for name in ("head-0003_result.json", "year-0001_result.json.tmp"):
        (tmp_path / "earlier" / name).write_text("{}")
    profiling.list_pending(spark, catalog_path, output_dir, f"{tmp_path}/earlier")
    assert len(read_text_lines(f"{output_dir}/worklist")) == 6

    profiling.resume_profiling(
        spark,
        f"{output_dir}/worklist",
        lake_dir,
        output_dir,
        n_batches=3,
        stop_after=stop_after,
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(output_dir, "profiles").rglob("part-*")
    }
    # Simulate the partial output left by a crash during a write.
    Path(output_dir, "profiles", "batch-crashed").mkdir(parents=True)
    Path(output_dir, "profiles", "batch-crashed", "part-0.json").write_text(
        '{"dataset_id": "shrt-0004", "columns": []}'
    )

    profiling.resume_profiling(
        spark, f"{output_dir}/worklist", lake_dir, output_dir, n_batches=1
    )
    assert read_stored_ids(spark, output_dir) == ["mixed +02", "year-0001"]
    profiling.resume_profiling(
        spark,
        f"{output_dir}/problems",
        lake_dir,
        output_dir,
        pad_short_rows=True,
        n_batches=1,
    )
    assert read_stored_ids(spark, output_dir) == ["mixed +02", "shrt-0004", "year-0001"]
    assert sorted(read_text_lines(f"{output_dir}/problems")) == UNREADABLE_FILES
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )

    profiling.list_pending(spark, catalog_path, output_dir, f"{tmp_path}/earlier")
    assert sorted(read_text_lines(f"{output_dir}/worklist")) == UNREADABLE_FILES


def test_failed_files_from_full_run_can_be_retried(spark, raw):
    _, lake_dir, output_dir = raw
    profiling.profile_lake(spark, *raw)
    # Simulate a retry that crashed before it finished.
    Path(edition(output_dir), "batch-crashed").mkdir()
    Path(edition(output_dir), "batch-crashed", "part-0.json").write_text(
        '{"dataset_id": "gone-0007", "columns": []}'
    )

    profiling.resume_profiling(
        spark,
        f"{output_dir}/problems",
        lake_dir,
        output_dir,
        pad_short_rows=True,
        n_batches=1,
    )
    assert read_stored_ids(spark, output_dir) == sorted(
        [*VALID_DATASET_IDS, "shrt-0004"]
    )


def test_truncated_profile_is_ignored(spark, tmp_path):
    # Simulate a truncated JSON document in a committed output directory.
    (tmp_path / "profiles").mkdir()
    (tmp_path / "profiles" / "_SUCCESS").touch()
    valid_json = json.dumps(
        {
            "dataset_id": "whole",
            "columns": [{"column_name": "a"}],
            "key_column_candidates": [],
        }
    )
    (tmp_path / "profiles" / "part-0.json").write_text(
        f"{valid_json}\n\n{valid_json.replace('whole', 'cut')[:-3]}"
    )
    assert read_stored_ids(spark, str(tmp_path)) == ["whole"]


def test_arbitrary_table_can_be_profiled(spark, tmp_path):
    rows = [(1, 12_345_678.5, None), (2, 0.00025, "x")]
    spark.createDataFrame(
        rows, "id int, `amount.usd` double, `odd``name` string"
    ).write.parquet(f"{tmp_path}/table")
    profile_df = profiling.profile_table(spark, f"{tmp_path}/table", f"{tmp_path}/out")
    expected = [
        ("id", 0, 2, None, None),
        ("amount.usd", 0, 0, 0.00025, 12_345_678.5),
        ("odd`name", 1, 0, None, None),
    ]
    assert_same_rows(
        profile_df.select(
            "column_name", "n_empty", "n_integer", "real_min", "real_max"
        ).collect(),
        expected,
    )


def test_stored_top_values_match_standalone_statistics(spark, data_dir, tmp_path):
    inputs = [table_path(data_dir, table) for table in ("lake_catalog", "lake_lines")]
    profiling.profile_lake(spark, *inputs, str(tmp_path))

    documents = read_json_documents(edition(tmp_path))
    actual = []
    for document in documents:
        for index, column in enumerate(document["columns"]):
            text_stats = next(
                (entry for entry in column["data_type"] if entry["type"] == "TEXT"), {}
            )
            rankings = {
                category: text_stats.get(f"{category}_value", [])
                for category in ("shortest", "longest")
            }
            for category, values in (
                rankings | {"frequent": column["frequent_values"]}
            ).items():
                actual += [
                    (document["dataset_id"], index, category, *ranked)
                    for ranked in enumerate(values, 1)
                ]
    reference_rows = get_reference_rows(
        data_dir, "column_text_stats"
    ) + get_reference_rows(data_dir, "column_frequent_values")
    profiled_ids = {document["dataset_id"] for document in documents}
    expected = [
        (
            row["dataset_id"],
            row["column_index"],
            row.get("side", "frequent"),
            row["rank_no"],
            row.get("text_value", row.get("cell_value")),
        )
        for row in reference_rows
        if row["dataset_id"] in profiled_ids
    ]
    assert_same_rows(actual, expected)


def test_malformed_rows_are_quarantined(spark, odd_dir, tmp_path):
    profiling.validate_lake(spark, table_path(odd_dir, "lake_lines"), str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").where(
        "dataset_id = 'short'"
    )
    assert_same_rows(
        quarantined_df.collect(),
        [("short", 2, "1", "short_row"), ("short", 8, "5\t6\t7\t8\t9", "long_row")],
    )


def test_value_counts_are_stored_as_extracts(spark, odd_dir, tmp_path):
    counts = profiling.extract_columns(
        spark, table_path(odd_dir, "lake_lines"), str(tmp_path)
    ).collect()
    extracts = read_extracts(spark, table_path(tmp_path, "column_values")).collect()
    assert len({row.file_name for row in extracts}) == len(
        {(row.dataset_id, row.column_index) for row in counts}
    )
    assert len({(row.file_name, row.line_no) for row in extracts}) == len(counts)
    assert_same_rows([row[2:] for row in extracts], [row[3:] for row in counts])


def test_double_overflow_does_not_affect_other_statistics(spark, tmp_path):
    lines = [("huge", *line) for line in enumerate(["x", "9" * 400 + ".5", "1.5", "3"])]
    data_dir = write_tables(tmp_path, lake_lines=lines, lake_catalog=[("huge", None)])
    inputs = [table_path(data_dir, table) for table in ("lake_catalog", "lake_lines")]
    (column,) = profiling.profile_lake(spark, *inputs, str(tmp_path)).collect()
    assert (column.status, column.real_min, column.real_max, column.integer_mean) == (
        "profiled",
        1.5,
        math.inf,
        3.0,
    )

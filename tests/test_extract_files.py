"""Exporting very many small extracts. All names and values are made up for the tests."""

import gzip

import pytest

from lakesift.jobs.semantic import export_extracts
from lakesift.session import overridden
from lakesift.sources.tables import table_path
from tests.support import assert_matches_reference_sql, write_tables


def test_export_writes_one_file_and_no_directory_per_extract(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        column_values=[(f"{n}.a.txt.gz", 1, "oak", n) for n in range(100)],
    )
    export_extracts(spark, table_path(data_dir, "column_values"), str(tmp_path))
    assert len(list((tmp_path / "extracts").rglob("*"))) < 110
    [extract_path] = (tmp_path / "extracts").rglob("*=17.a.txt.gz*")
    assert gzip.decompress(extract_path.read_bytes()) == b"oak\t17\n"


@pytest.mark.parametrize("is_mounted", [True, False])
def test_export_overwrites_previous_output_and_is_read_back_in_batches(
    spark, tmp_path, monkeypatch, is_mounted
):
    for name, size in {
        "LINES_PER_PART": 4,
        "EXTRACTS_PER_SHELF": 4,
        "SHELVES_PER_BATCH": 2,
    }.items():
        monkeypatch.setattr(f"lakesift.sources.extracts.{name}", size)
    output_dir = str(tmp_path) if is_mounted else "viewfs://exports/out"
    mount_conf = {"fs.viewfs.mounttable.exports.link./out": tmp_path.as_uri()}
    for names in (
        ["earlier"],
        ["", "..", "_a/b%2F+ c~1.gz", "é" * 130, *"abcdefghijkl"],
    ):
        rows = [
            (name, line_no, f"v\t{line_no % 7}", line_no % 3 or None)
            for name in names
            for line_no in range(9)
        ]
        data_dir = write_tables(tmp_path / str(len(names)), column_values=rows)
        with overridden(
            spark, mount_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
        ):
            report_df = export_extracts(
                spark, table_path(data_dir, "column_values"), output_dir
            )
        assert_matches_reference_sql(report_df, data_dir, "read_column_extracts")

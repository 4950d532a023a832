"""End-to-end tests for the complaint jobs, from raw input to output files."""

import json
from pathlib import Path

import pytest

from lakesift import cli
from lakesift.jobs import complaints
from lakesift.plans.complaints import queries
from lakesift.sources.tables import table_path
from tests.odd_tables import gzip_bytes, make_service_request
from tests.support import (
    assert_same_rows,
    read_csv_records,
    collect_rows,
    read_table_rows,
    write_tables,
)


def report(output_dir, report_type, year, encoding="utf-8"):
    records = read_csv_records(
        f"{output_dir}/{report_type}_report/report_year={year}", encoding
    )
    return {location: ranks for location, *ranks in map(dict.values, records)}


def test_yearly_files_with_different_layouts(spark, tmp_path):
    header = "Borough\tComplaint Type\n"
    (tmp_path / "2004.tsv").write_text(
        f'\n{header}BRONX\t"Noise\nBRONX\t噪音, late \nBRONX\t噪音, late \n{header}',
        "utf-8",
    )
    (tmp_path / "2005.tsv").write_text(
        "Complaint Type\tKey\tBorough\nHeat\t1\tQUEENS\nRats\n"
    )
    path_template = f"{tmp_path}/{{year}}.tsv"

    complaints.report_yearly_files(
        spark, path_template, str(tmp_path), years=[2004, 2005], encoding="GBK"
    )
    assert list(
        read_csv_records(tmp_path / "borough_report" / "report_year=2005")[0]
    ) == ["borough", "1", "2", "3", "4", "5"]
    assert report(tmp_path, "borough", 2005)["QUEENS"] == ["Heat", "", "", "", ""]

    (tmp_path / "2005.tsv").write_text("Complaint Type\tBorough\nRats\tQUEENS\n")
    complaints.report_yearly_files(spark, path_template, str(tmp_path), years=[2005])
    assert len(read_csv_records(tmp_path / "borough_report" / "report_year=2005")) == 5
    assert report(tmp_path, "borough", 2005)["QUEENS"][0] == "Rats"
    assert report(tmp_path, "borough", 2004, "gbk")["BRONX"] == [
        "噪音, late ",
        '"Noise',
        "",
        "",
        "",
    ]


def test_report_rolling_file_cli(spark, tmp_path, capsys):
    lines = [
        "Detail\tCreated Date\tIncident Zip\tComplaint Type",
        '"a\tb"\t01/02/2012 01:00:00 AM\t10001\t"Noise, ""loud"""',
        '"Detail"\tCreated Date\tIncident Zip\tComplaint Type',
        "c\tyesterday\t10001\tHeat",
        *["d\t99/99/2012\t10001\tRats"] * 2,
    ]
    (tmp_path / "rolling.tsv.gz").write_bytes(gzip_bytes("\n".join(lines).encode()))
    path_args = ["--requests", f"{tmp_path}/rolling.tsv.gz", "--output", str(tmp_path)]
    cli.main(
        ["report-rolling-file", *path_args, "--by", "zip", "--years", "2012", "2013"]
    )

    assert "neighbor" in capsys.readouterr().out
    zip_report = report(tmp_path, "zip", 2012)
    assert len(zip_report) == len(report(tmp_path, "zip", 2013)) == 293
    assert [json.loads(rank) for rank in zip_report["10001"] if rank] == [
        ["Rats", 2],
        ['Noise, "loud"', 1],
    ]


def test_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "2004.tsv").write_text("Boro\tComplaint Type\nBRONX\tHeat\n")
    with pytest.raises(ValueError, match="has no column 'Borough'"):
        complaints.report_yearly_files(
            spark, f"{tmp_path}/{{year}}.tsv", str(tmp_path), years=[2004]
        )


def test_reload_overwrites_only_requested_year_partition(spark, odd_dir, tmp_path):
    initial_rows = collect_rows(
        complaints.combine_years(
            spark, table_path(odd_dir, "service_requests"), str(tmp_path)
        )
    )
    corrected_dir = write_tables(
        tmp_path / "new",
        service_requests=[
            make_service_request(1, None, year=2005),
            make_service_request(2, None, year=2004),
        ],
    )
    reloaded_df = complaints.combine_years(
        spark,
        table_path(corrected_dir, "service_requests"),
        str(tmp_path),
        years=[2005],
    )

    assert_same_rows(
        reloaded_df.collect(),
        [row for row in initial_rows if row[1] != 2005]
        + [(1, 2005, "BRONX", "10001", "Noise")],
    )
    assert len(initial_rows) + spark.read.parquet(f"{tmp_path}/undated").count() == len(
        read_table_rows(odd_dir, "service_requests")
    )


def test_distinct_counts_update_incrementally(spark, tmp_path):
    for year, complaint_types in ((2004, "abc"), (2005, "cd")):
        data_dir = write_tables(
            tmp_path / str(year),
            service_requests=[
                make_service_request(0, None, year=year, kind=kind)
                for kind in complaint_types
            ],
        )
        estimates_df = complaints.track_distinct_values(
            spark, table_path(data_dir, "service_requests"), str(tmp_path), [year]
        )
    actual_df = estimates_df.where("column_name = 'complaint_type'").drop("column_name")
    assert_same_rows(actual_df.collect(), [(2004, 3, 3, 3), (2005, 2, 2, 4)])


@pytest.mark.parametrize("years", [[], [2004, 2005]], ids=["full load", "named years"])
def test_reload_removes_stale_partition_for_empty_year(spark, tmp_path, years):
    for year in (2004, 2005):
        data_dir = write_tables(
            tmp_path / str(year),
            service_requests=[make_service_request(1, None, year=year)],
        )
        stored_df = complaints.combine_years(
            spark, table_path(data_dir, "service_requests"), str(tmp_path), years
        )
    assert collect_rows(stored_df.select("request_key", "report_year")) == [(1, 2005)]


def test_report_applies_custom_options_and_escapes_unencodable_characters(
    spark, tmp_path
):
    (tmp_path / "abcd-efgh.tsv").write_text(
        "District\tComplaint Type\nOST\tBaño\nOST\tBaßo\nOST\tZ\n", "utf-8"
    )
    options = {
        "files": {1999: "abcd-efgh.tsv"},
        "headers": {"borough": "District"},
        "places": ["OST"],
        "ranks": 2,
    }
    complaints.report_yearly_files(
        spark, str(tmp_path), str(tmp_path), encoding="GBK", **options
    )
    assert report(tmp_path, "borough", 1999, "gbk") == {
        "OST": ["Ba\\u00DFo", "Ba\\u00F1o"]
    }


def test_combine_raw_files_writes_table_and_report(spark, tmp_path):
    yearly_paths = {
        year: f"{tmp_path}/{name}-abcd.tsv.gz"
        for year, name in enumerate("uvwxyz", 2004)
    }
    for year, path in yearly_paths.items():
        records = [
            ("Boro", "Complaint Type"),
            *[("BRONX", kind) for kind in ['"a', "b", "b", "c", "d"]],
        ]
        lines = [
            "\t".join(record[:: 1 if year % 2 else -1])
            for record in [*records, records[0]]
        ]
        Path(path).write_bytes(gzip_bytes("\n".join(lines).encode()))
    rolling_path = f"{tmp_path}/roll-abcd.tsv.gz"
    output_dir = f"{tmp_path}/out"
    Path(rolling_path).write_bytes(
        gzip_bytes(
            b'Unique Key\tCreated Date\tBoro\tComplaint Type\n7\t01/02/2012\tQUEENS\t"a\tb"\n8\tsoon\tQUEENS\tc\n'
        )
    )
    file_args = [
        "--yearly-files",
        *(f"{year}={path}" for year, path in yearly_paths.items()),
        "--rolling-file",
        rolling_path,
    ]
    cli.main(
        [
            "--show",
            "0",
            "combine-raw-files",
            *file_args,
            "--headers",
            "borough=Boro",
            "--output",
            output_dir,
        ]
    )

    assert list(map(json.loads, report(output_dir, "borough", 2009)["BRONX"])) == [
        ["b", 2],
        ['"a', 1],
        ["c", 1],
    ]
    assert collect_rows(
        spark.read.parquet(f"{output_dir}/undated").select("request_key")
    ) == [(8,)]
    combined_rows = collect_rows(queries.combine_request_years(spark, output_dir))
    assert len(combined_rows) == 31 and (7, 2012, "QUEENS", "", "a\tb") in combined_rows

    reload_paths = {2005: yearly_paths[2005]}
    reloaded_df = complaints.combine_raw_files(
        spark,
        reload_paths,
        rolling_path,
        output_dir,
        {"borough": "Boro"},
        years=[2004, 2005],
        ranks=1,
    )
    assert collect_rows(reloaded_df) == [(2005, "BRONX", 1, "b", 2, 5)]
    assert not list(Path(output_dir).glob("*/report_year=2009"))

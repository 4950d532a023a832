"""Tests for the semantic jobs, from raw input files to written output."""

import csv
import json
from pathlib import Path

import pytest

from lakesift.jobs import semantic, vocabulary
from lakesift.session import overridden
from lakesift.sources.extracts import read_extracts, write_extracts
from lakesift.sources.rules import read_lexicon
from lakesift.sources.tables import SCHEMAS, table_path
from tests.odd_tables import gzip_bytes
from tests.support import (
    assert_same_rows,
    read_csv_records,
    read_json_documents,
    collect_rows,
    get_reference_rows,
    write_tables,
)


@pytest.fixture
def raw(tmp_path):
    """Write raw input files and return the path arguments for ``profile_columns``."""
    files = {
        "extracts/d1.Street.txt.gz": gzip_bytes(b"ELM ST\t3\nOAK\t3\nAlbany\t4\n"),
        "extracts/d2.City+Town.txt.gz": gzip_bytes(
            b'albany\n"no\tidea"\t5000000000\nbrooklyn\t2\n'
        ),
        "extracts/d3.Unlabelled.txt.gz": gzip_bytes(b"10001\n"),
        "manifest.txt": b"'d1.Street.txt.gz', 'd2.City+Town.txt.gz', 'd3.Unlabelled.txt.gz', 'd4.Absent.txt.gz'\n",
        "labels.csv": (
            b"file,true_type\n'd1.Street.txt.gz',street_name\nd2.City+Town.txt.gz,city\nd1.Street.txt.gz,city\n"
        ),
        "cities.json": b'{"Albany": "city",\n "brooklyn": "city"}',
        "boroughs.csv": b"term,semantic_type\nbrooklyn,borough\n",
        "keywords.csv": b"keyword,semantic_type,rule_order\nst,street_name,1\n",
    }
    (tmp_path / "extracts").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    return {
        "manifests": f"{tmp_path}/manifest.txt",
        "extracts": f"{tmp_path}/extracts",
        "labels": f"{tmp_path}/labels.csv",
        "lexicons": [f"{tmp_path}/cities.json", f"{tmp_path}/boroughs.csv"],
        "keywords": [f"{tmp_path}/keywords.csv"],
        "output": f"{tmp_path}/out",
    }


def test_profiles_and_scores_raw_files(spark, raw):
    profiles_dir = Path(raw["output"], "semantic_profiles")
    semantic.profile_columns(spark, **raw)
    semantic.profile_columns(spark, **raw, modes=["hinted", "blind"])

    street, city, unlabelled = sorted(
        read_json_documents(profiles_dir / "hinted"),
        key=lambda document: document["file_name"],
    )
    assert street["semantic_types"] == [
        {"semantic_type": "street_name", "count": 6},
        {"semantic_type": "city", "count": 4},
    ]
    assert city == {
        "file_name": "d2.City+Town.txt.gz",
        "column name": "City+Town",
        "semantic_types": [
            {"semantic_type": "other", "label": "city", "count": 5_000_000_000},
            {"semantic_type": "borough", "count": 2},
            {"semantic_type": "city", "count": 1},
        ],
        "true_type": "city",
        "prediction_type": "borough",
    }
    assert sorted(
        document["prediction_type"]
        for document in read_json_documents(profiles_dir / "blind")
    ) == ["borough", "city", "zip_code"]
    assert unlabelled["prediction_type"] == "zip_code"

    # Simulate a truncated profile.
    (profiles_dir / "blind" / "part-cut.json").write_text(
        '{"file_name":"d4.Absent.txt.gz","true_type":"city","predi'
    )
    semantic.score_profiles(spark, raw["manifests"], raw["output"], ["hinted", "blind"])
    scores = {
        (row["mode"], row["semantic_type"]): row["type_recall"]
        for row in read_csv_records(f"{raw['output']}/scores")
    }
    assert len(scores) == 48 and (
        scores["hinted", "street_name"],
        scores["blind", "street_name"],
    ) == ("1.0", "0.0")
    assert_same_rows(
        [row.values() for row in read_csv_records(f"{raw['output']}/unscored")],
        [
            ("hinted", "d3.Unlabelled.txt.gz", "no_valid_true_type"),
            ("hinted", "d4.Absent.txt.gz", "missing"),
            ("blind", "d3.Unlabelled.txt.gz", "no_valid_true_type"),
            ("blind", "d4.Absent.txt.gz", "unreadable"),
        ],
    )


def test_scores_per_extract_result_files(spark, raw, tmp_path):
    (tmp_path / "d1.Street.txt.gz_semantic_result.json").write_text(
        '{"true_type": "city", "prediction_type": "city"}'
    )
    (tmp_path / "d2.City+Town.txt.gz_semantic_result.json").write_text("\n")
    (tmp_path / "d3.Unlabelled.txt.gz_semantic_result.json").touch()
    (tmp_path / "d9.Unlisted.txt.gz_semantic_result.json").write_text(
        '{"true_type": "city", "prediction_type": "x"}'
    )
    scores_df = semantic.score_profiles(
        spark, raw["manifests"], raw["output"], modes=[], earlier_results=str(tmp_path)
    )
    assert collect_rows(scores_df.where("n_true > 0")) == [
        ("earlier", "city", 1, 1, 1, 1.0, 1.0)
    ]
    assert sorted(
        row["reason"] for row in read_csv_records(f"{raw['output']}/unscored")
    ) == ["missing", "unreadable", "unreadable"]


def test_gzip_extracts_round_trip_edge_case_values(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lakesift.sources.extracts.LINES_PER_PART", 4)
    values = [
        "\ufeffa",
        "",
        " ",
        "a\rb",
        "a\r",
        "\r",
        "a\r\nb",
        "a\nb",
        "\n",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "\t",
        " a ",
        "#",
        "\x00",
        "é" * 50_000,
    ]
    rows = [
        ("all.a b/c%20+[é]*.txt.gz", line_no, value, line_no % 2 or None)
        for line_no, value in enumerate(values * 2)
    ]
    rows += [
        (f"{index}.alone.txt.gz", 0, value, None) for index, value in enumerate(values)
    ]
    rows += [
        (name, -3, "x", 1)
        for name in ("", "~7", "__HIVE_DEFAULT_PARTITION__", "n" * 269, "😀/" * 70)
    ]
    write_extracts(
        spark.createDataFrame(rows, SCHEMAS["column_values"]),
        str(tmp_path / "extracts"),
    )
    actual = read_extracts(spark, str(tmp_path / "extracts")).collect()
    assert len({row[:2] for row in actual}) == len(rows)
    assert [(row[0], *row[2:]) for row in sorted(actual)] == [
        (row[0], *row[2:]) for row in sorted(rows)
    ]


def test_line_numbers_are_independent_of_partitioning_and_batch_size(spark, raw):
    single_partition_conf = {
        "spark.sql.files.maxPartitionNum": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with overridden(spark, single_partition_conf):
        actual = (
            read_extracts(spark, raw["extracts"]).where("cell_value != 'OAK'").collect()
        )
    assert sorted((row.file_name[1], row.line_no) for row in actual) == [
        ("1", 1),
        ("1", 3),
        ("2", 1),
        ("2", 2),
        ("2", 3),
        ("3", 1),
    ]


def test_count_parsing_handles_crlf_and_padding_and_reports_invalid_counts(
    spark, tmp_path
):
    extracts_dir = tmp_path / "extracts"
    extracts_dir.mkdir()
    (extracts_dir / "a.txt.gz").write_bytes(
        gzip_bytes(
            b'bronx\t500\r\nbrooklyn\r\n\r\n"a\tb"\r\nqueens\t 7 \r\nblank\t\r\n'
        )
    )
    actual_df = (
        read_extracts(spark, str(extracts_dir))
        .orderBy("line_no")
        .select("cell_value", "cell_count")
    )
    assert collect_rows(actual_df) == [
        ("bronx", 500),
        ("brooklyn", None),
        ("a\tb", None),
        ("queens", 7),
        ("blank", None),
    ]

    (extracts_dir / "b.txt.gz").write_bytes(gzip_bytes(b"x\t1\ny\tmany\nz\t1.5\n"))
    with pytest.raises(Exception, match="'many' in b.txt.gz"):
        read_extracts(spark, str(extracts_dir)).collect()
    invalid_counts_df = semantic.check_extracts(
        spark, str(extracts_dir), f"{tmp_path}/out"
    )
    assert_same_rows(
        invalid_counts_df.collect(), [("b.txt.gz", 2, "many"), ("b.txt.gz", 3, "1.5")]
    )


def test_importing_filled_gbk_sheet_preserves_values(spark, raw, tmp_path):
    with open(tmp_path / "filled.csv", "w", encoding="gbk", newline="") as file:
        csv.writer(file).writerows(
            [
                ["备注", "true_type", "freq_item", "file"],
                [
                    "街道",
                    "street_name",
                    json.dumps([["Baño", 3], ["", 1], ['a,"b"\n', 1]]),
                    "d1.Street.txt.gz",
                ],
                ["", ' 城市,\n"\\u00DF"', '[["噪音", 1]]', "d2.City+Town.txt.gz"],
                ["", "", '[["10001", 1]]', "d3.Unlabelled.txt.gz"],
            ]
        )
    inputs = [raw[name] for name in ("extracts", "lexicons", "keywords", "output")]
    assert sorted(
        collect_rows(
            semantic.import_filled_sheet(
                spark, f"{tmp_path}/filled.csv", *inputs, "GBK"
            )
        )
    ) == [
        ("d1.Street.txt.gz", 'Baño||a,"b"\n', "street_name", "valid", "street_name"),
        ("d2.City+Town.txt.gz", "噪音", ' 城市,\n"ß"', "unknown", "borough"),
        ("d3.Unlabelled.txt.gz", "10001", None, "blank", "zip_code"),
    ]
    relabel_records = read_csv_records(f"{raw['output']}/to_relabel", "gbk")
    assert sorted(record["true_type"] for record in relabel_records) == [
        "",
        ' 城市,\n"\\u00DF"',
    ]
    profiles_df = semantic.profile_columns(
        spark, **raw | {"labels": table_path(raw["output"], "column_labels")}
    )
    assert (
        profiles_df.where("true_type = 'street_name'").first().prediction_type
        == "street_name"
    )


def test_added_patterns_are_validated_and_take_precedence_over_lexicon(
    spark, raw, tmp_path
):
    (tmp_path / "rules.csv").write_text(
        "semantic_type,pattern\ntree,oak|elm\ntree,al\nnumber,\\d\n"
    )
    inputs = {name: path for name, path in raw.items() if name != "labels"} | {
        "added_rules": [f"{tmp_path}/rules.csv"]
    }
    assert sorted(collect_rows(semantic.try_added_rules(spark, **inputs))) == [
        ("d1.Street.txt.gz", "city", "tree", 3, 7),
        ("d2.City+Town.txt.gz", "borough", "borough", 0, 1),
        ("d3.Unlabelled.txt.gz", "zip_code", "zip_code", 0, 0),
    ]
    (tmp_path / "rules.csv").write_text("semantic_type,pattern\ntree,oak)(elm\n")
    with pytest.raises(ValueError, match="for tree"):
        semantic.profile_columns(spark, **raw | inputs, modes=["blind"])
    stored_profiles = read_json_documents(f"{raw['output']}/semantic_profiles/blind")
    assert sorted(document["prediction_type"] for document in stored_profiles) == [
        "borough",
        "tree",
        "zip_code",
    ]


@pytest.mark.parametrize("encoding", ["UTF-8", "GBK"])
def test_labeling_sheet_preserves_all_value_count_pairs(
    spark, odd_dir, tmp_path, encoding
):
    inputs = [
        table_path(odd_dir, table) for table in ("column_manifests", "column_values")
    ]
    pairs_df = semantic.make_labeling_sheet(spark, *inputs, str(tmp_path), encoding)
    written_pairs = [
        (record["file"], pair_no, *pair)
        for record in read_csv_records(tmp_path / "labeling_sheet", encoding)
        for pair_no, pair in enumerate(json.loads(record["freq_item"]), 1)
    ]
    assert_same_rows(written_pairs, pairs_df.collect())


def test_reads_label_documents_from_directory(spark, raw, tmp_path):
    (tmp_path / "d1.Street.txt.gz_manual_result.json").write_text(
        '{"manual_labels":\n[{"semantic_type": "street name"}]}'
    )
    (tmp_path / "cut_manual_result.json").write_text('{"manual_labels": [')
    (tmp_path / "no bytes_manual_result.json").touch()
    inputs = [raw[name] for name in ("extracts", "lexicons", "keywords", "output")]
    actual_df = semantic.check_manual_labels(spark, str(tmp_path), *inputs).select(
        "extract_name", "labels", "is_hit"
    )
    expected = [
        ("d1.Street.txt.gz", "street_name", False),
        ("cut", None, None),
        ("no bytes", None, None),
    ]
    assert_same_rows(actual_df.collect(), expected)
    unreadable_files = sorted(
        record["file_name"]
        for record in read_csv_records(f"{raw['output']}/unreadable_labels")
    )
    assert unreadable_files == ["cut_manual_result.json", "no bytes_manual_result.json"]


def test_extend_lexicon_is_idempotent(spark, odd_dir, tmp_path):
    sources_path, extracts_path, lexicon_path, keywords_path = (
        table_path(odd_dir, table)
        for table in (
            "vocabulary_sources",
            "column_values",
            "lexicon_terms",
            "keyword_rules",
        )
    )
    harvested_terms = sorted(
        get_reference_rows(odd_dir, "harvest_lexicon"),
        key=lambda row: (-row["n_extracts"], row["semantic_type"]),
    )
    expected = {
        row["term"]: row["semantic_type"]
        for row in [
            *get_reference_rows(odd_dir, "merge_lexicons"),
            *reversed(harvested_terms),
        ]
    }
    for _ in range(2):
        vocabulary.extend_lexicon(
            spark,
            sources_path,
            extracts_path,
            [lexicon_path],
            [keywords_path],
            str(tmp_path),
        )
        assert_same_rows(
            read_lexicon(spark, f"{tmp_path}/lexicon")
            .select("term", "semantic_type")
            .collect(),
            expected.items(),
        )


def test_classifier_loads_harvested_terms_and_mined_keywords(spark, tmp_path):
    business_files = [f"d{i}.Firm.txt.gz" for i in range(5)]
    data_dir = write_tables(
        tmp_path / "data",
        column_values=[
            ("c.Color.txt.gz", 0, "Teal", 1),
            *[(name, 0, f"{name[1]}x LLC", 1) for name in business_files],
        ],
        column_labels=[
            (index, name, "business_name") for index, name in enumerate(business_files)
        ],
        vocabulary_sources=[("c.Color.txt.gz", "color")],
        lexicon_terms=[("teal", "city", 7), ("Albany", "city", 7)],
    )
    paths = {table: table_path(data_dir, table) for table in SCHEMAS}
    vocabulary.harvest_lexicon(
        spark, paths["vocabulary_sources"], paths["column_values"], str(tmp_path)
    )
    vocabulary.merge_lexicons(
        spark,
        [f"{tmp_path}/harvested_lexicon.parquet", paths["lexicon_terms"]],
        str(tmp_path),
    )
    vocabulary.mine_keywords(
        spark,
        paths["column_values"],
        paths["column_labels"],
        [paths["keyword_rules"]],
        str(tmp_path),
    )

    classifier = vocabulary.load_classifier(
        spark, [f"{tmp_path}/lexicon.parquet"], [f"{tmp_path}/mined_keywords.parquet"]
    )
    expected = {
        "TEAL": "color",
        "albany": "city",
        "Acme LLC": "business_name",
        "Acme": "other",
    }
    classified_df = classifier.classify(
        spark.createDataFrame(zip(expected), "cell_value string")
    )
    assert (
        dict(collect_rows(classified_df.select("cell_value", "semantic_type")))
        == expected
    )


def test_read_lexicon_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_lexicon(spark, f"{tmp_path}/nowhere")

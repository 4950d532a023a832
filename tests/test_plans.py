"""Tests for query plan properties that matter when running on a cluster."""

import uuid
from types import SimpleNamespace

import pytest

from lakesift.operators.lake.cells import Lake
from lakesift.operators.lake.profile import profile_files
from lakesift.operators.lake.statistics import text_stats
from lakesift.plans.registry import QUERIES
from lakesift.session import overridden
from lakesift.sources.tables import read_table
from lakesift.workspace import SHARED_FOLDER_SETTING, new_scratch_path, get_shared_dir
from tests.support import write_tables


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("operator", [profile_files, text_stats])
def test_plan_branches_share_a_single_scan(spark, sample_dir, capsys, operator):
    plan = get_executed_plan(
        operator(Lake(read_table(spark, sample_dir, "lake_lines"))), capsys
    )
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


@pytest.mark.parametrize(
    "name",
    [
        "column_frequent_values",
        "column_text_stats",
        "sampled_semantic_shares",
        "unmatched_value_review",
    ],
)
def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir, capsys, name):
    plan_lines = get_executed_plan(
        QUERIES[name](spark, sample_dir), capsys
    ).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in plan_lines
    )


@pytest.mark.parametrize(
    "name",
    [
        "lake_cells",
        "classify_values",
        "fuzzy_lexicon_match",
        "nearest_vectors_by_cosine",
    ],
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, sample_dir, capsys, name):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir), capsys)
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_values_are_classified_without_a_shuffle(spark, sample_dir, capsys):
    plan = get_executed_plan(QUERIES["classify_values"](spark, sample_dir), capsys)
    assert "ShuffleQueryStage" not in plan and "cell_count" not in plan


def test_complaint_scans_use_column_pruning_and_predicate_pushdown(
    spark, sample_dir, capsys
):
    plan = get_executed_plan(
        QUERIES["common_top_complaints"](spark, sample_dir), capsys
    )
    assert "PushedFilters: [In(borough" in plan and "incident_zip" not in plan


def test_job_count_does_not_grow_with_files_or_columns(spark, tmp_path):
    def count_jobs(n_files):
        lines = [
            (f"file {n}", row, "\t".join([str(row)] * (n + 1)))
            for n in range(n_files)
            for row in range(3)
        ]
        data_dir = write_tables(tmp_path / str(n_files), lake_lines=lines)
        job_group = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
            profile_files(Lake(read_table(spark, data_dir, "lake_lines"))).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(60) <= count_jobs(2)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_profiling_scans_input_at_most_twice(spark, sample_dir, broadcast_limit):
    lines_df = read_table(spark, sample_dir, "lake_lines")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        profile_files(Lake(lines_df.mapInArrow(count_rows, lines_df.schema))).collect()
    assert rows_read.value <= 2 * lines_df.count()


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_shared_dir():
    spark = make_fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(spark, "job").startswith("hdfs:///shared/job-")
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


def test_shared_dir_is_required_on_a_cluster():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_dir(make_fake_cluster_session({}))

"""Test that every pipeline stage is applied and that clean documents are retained."""

from collections import Counter

import pytest
from pyspark.sql.functions import assert_true, col

import corpus_pipeline
from lakesift.sources.tables import table_path
from tests.llm.support import EDGE_CASE_ROWS, corpus, prose

BENCHMARK_TEXT = prose("item", 30)
CLEAN_ROWS = [
    (doc_id, prose(doc_id, 400, lang), lang)
    for doc_id, lang in enumerate(["aa", "bb", "cc"] * 8)
]
DIRTY_ROWS = [
    (100, "12345 !!!", "aa"),
    (101, CLEAN_ROWS[0][1].upper(), "aa"),
    (102, CLEAN_ROWS[3][1].replace(" ", "  "), "aa"),
    (103, f"{prose('host', 200)} {BENCHMARK_TEXT}", "aa"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    corpus(spark, [*CLEAN_ROWS, *DIRTY_ROWS]).write.parquet(
        table_path(path, "documents")
    )
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(table_path(path, "benchmark"))
    return path


def test_each_stage_drops_expected_documents(spark, folder, tmp_path):
    docs, dropped_ids = spark.read.parquet(table_path(folder, "documents")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        filtered_docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert (
            filtered_docs.schema == docs.schema
            and filtered_docs.exceptAll(docs).isEmpty()
        )
        dropped_ids.append(
            [row.doc_id for row in docs.exceptAll(filtered_docs).collect()]
        )
        docs = filtered_docs
    assert dropped_ids == [[100], [0], [102], [103]]


def test_packs_retained_documents_without_truncation(spark, folder, encode):
    token_counts = Counter()
    for chunk in corpus_pipeline.run(spark, folder).collect():
        token_counts[chunk.doc_id] += len(chunk.ids) // 4
    assert token_counts == {
        doc_id: len(encode(text)) + 1
        for doc_id, text, _ in [*CLEAN_ROWS[1:], DIRTY_ROWS[1]]
    }


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    started_stages = []

    def make_filter_stage(name, condition):
        def stage(spark, docs, data_dir):
            started_stages.append(name)
            return docs.where(condition)

        return name, stage

    def run_pipeline(second_condition):
        conditions = {
            "first": col("doc_id") < 6,
            "second": second_condition,
            "last": col("doc_id") > 0,
        }
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [make_filter_stage(*stage) for stage in conditions.items()],
        )
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
        )

    with pytest.raises(Exception, match="stopped"):
        run_pipeline(assert_true(col("doc_id") != 5, "stopped").isNull())
    assert run_pipeline(col("doc_id") % 2 == 0) == [2, 4]
    assert started_stages == ["first", "second", "second", "last"]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_input(spark, folder, tmp_path, rows):
    corpus(spark, rows).write.parquet(table_path(tmp_path, "documents"))
    spark.read.parquet(table_path(folder, "benchmark")).write.parquet(
        table_path(tmp_path, "benchmark")
    )
    doc_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
        if row.start == 0
    )
    assert doc_counts == (
        {9004: 1, 9005: 1, 9006: 2, None: 1, 2**63 - 1: 1} if rows else {}
    )

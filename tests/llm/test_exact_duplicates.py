"""Tests that merging sorted runs of digests finds the same duplicate groups as direct text comparison."""

import hashlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import concat, lit, md5, substring, unhex

from lakesift.llm import exact_duplicates
from lakesift.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from lakesift.llm.queries import exact_duplicate_groups
from lakesift.plans.statements import load_statement
from lakesift.sources.tables import table_path
from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (1, "Élan"),
        (2, "élan"),
        (3, "ÉLAN"),
        (4, "élan "),
        (None, "only without id"),
        (None, "Only without id"),
    ],
    *(
        (doc_id, f"text {doc_id % 97}" if doc_id % 3 else "HOT")
        for doc_id in range(-300, -10)
    ),
]


def brute_force_deduplicate(rows, choose):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, members in groups.items():
        keep_id = choose(
            (member for member in members if member is not None), default=None
        )
        for index, doc_id in enumerate(members):
            yield doc_id, keep_id, len(members), index == members.index(
                keep_id
            ), hashlib.sha256(text).hexdigest()


@pytest.mark.parametrize(
    "keep, choose, fan_in",
    [("smallest", min, 2), ("largest", max, 3), ("largest", max, 16)],
)
def test_merge_tree_matches_brute_force_for_any_fan_in(spark, keep, choose, fan_in):
    result_df = find_exact_duplicates(
        corpus(spark, ROWS, partitions=7), keep, fan_in=fan_in, records_per_task=20
    )
    assert sort_rows(result_df.drop("key").collect()) == sort_rows(
        brute_force_deduplicate(ROWS, choose)
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = corpus(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df, keep="largest")
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = Counter(
        doc_id
        for doc_id, _, _, is_kept, _ in brute_force_deduplicate(ROWS, max)
        if is_kept
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected


def test_deduplication_join_shuffles_each_side_once(spark, no_broadcasts, capsys):
    drop_exact_duplicates(
        corpus(spark, [(1, "a"), (2, "A")]), compare_texts=False
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_colliding_digests_with_different_checksums_are_not_merged(spark, monkeypatch):
    def colliding_digest(content):
        return concat(lit(bytes(32)), substring(unhex(md5(content)), 1, 11), lit(b"\0"))

    monkeypatch.setattr(exact_duplicates, "_signature", colliding_digest)
    result_df = find_exact_duplicates(corpus(spark, [(1, "a"), (2, "b"), (3, "a")]))
    assert sort_rows(result_df.select("doc_id", "keep_id").collect()) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_text_comparison_raises_on_full_signature_collision(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "_signature", lambda content: lit(bytes(44)))
    with pytest.raises(RuntimeError, match="same signature"):
        find_exact_duplicates(corpus(spark, [(1, "a"), (2, "b")]))


def test_empty_table_has_no_groups(spark):
    assert find_exact_duplicates(corpus(spark, [])).collect() == []


def test_sample_documents_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{table_path(sample_dir, 'documents')}'"
        )
        expected = connection.execute(
            load_statement("exact_duplicate_groups")
        ).fetchall()
    assert sort_rows(exact_duplicate_groups(spark, sample_dir).collect()) == sort_rows(
        expected
    )

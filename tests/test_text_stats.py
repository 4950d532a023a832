"""The shortest and longest texts are found batch by batch. All texts are made up for the tests."""

from lakesift.plans.lake.queries import column_text_stats
from lakesift.session import overridden
from tests.event_log import counting_shuffles
from tests.support import assert_matches_reference_sql, write_tables


def test_text_stats_avoid_shuffling_all_distinct_values(spark, tmp_path):
    n_lines, n_columns = 5000, 10
    lines = [
        (
            "a",
            n,
            "\t".join(
                f"{'é' * (n % 7)}x{n}-{column_index}"
                for column_index in range(n_columns)
            ),
        )
        for n in range(n_lines)
    ]
    data_dir = write_tables(tmp_path, lake_lines=lines)
    with counting_shuffles(spark) as shuffle_metrics:
        assert_matches_reference_sql(
            column_text_stats(spark, data_dir), data_dir, "column_text_stats"
        )
    assert 0 < shuffle_metrics.n_rows < n_lines * n_columns / 4


def test_text_stats_are_independent_of_arrow_batch_size(spark, odd_dir):
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_matches_reference_sql(
            column_text_stats(spark, odd_dir), odd_dir, "column_text_stats"
        )

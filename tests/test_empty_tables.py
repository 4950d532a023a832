"""Test that every query handles empty input tables and returns only its fixed rows, if any."""

import pytest

from lakesift.plans.registry import QUERIES

FIXED_ROW_COUNTS = {
    "profile_single_table": 10,
    "lake_summary_report": 6,
    "semantic_evaluation": 48,
    "borough_report_yearly_files": 30,
    "borough_report_rolling_file": 45,
    "zip_report_yearly_files": 1758,
    "zip_report_rolling_file": 2637,
    "stream_table_profile": 10,
}


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["empty"])
def test_query_on_empty_tables(result, name):
    assert len(result.collect()) == FIXED_ROW_COUNTS.get(name, 0)

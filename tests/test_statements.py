"""Check each query's columns, types and rows against its reference SQL, where available."""

import pytest

from lakesift.plans.registry import QUERIES
from lakesift.plans.statements import has_statement
from tests.support import assert_matches_reference_sql

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if has_statement(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("folder", ["sample", "odd"])
def test_query_matches_reference_sql(request, result, folder, name):
    assert_matches_reference_sql(result, request.getfixturevalue(f"{folder}_dir"), name)


@pytest.mark.parametrize(
    "name",
    [
        "off_type_cells",
        "foreign_key_candidates",
        "harvested_lexicon_gain",
        "keyword_rule_usage",
        "column_families",
    ],
)
def test_query_matches_reference_sql_with_broadcasts_disabled(
    spark, odd_dir, no_broadcasts, name
):
    assert_matches_reference_sql(QUERIES[name](spark, odd_dir), odd_dir, name)

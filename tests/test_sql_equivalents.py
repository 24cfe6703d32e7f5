"""Check that every query with a DuckDB SQL equivalent returns exactly the same rows as that SQL."""

import pytest

from macrotide.catalog import all_queries
from macrotide.sql_equivalents import has_equivalent_sql
from tests.support import assert_same_rows, only_scalable_plans, run_sql

QUERIES = {
    name: query for name, query in all_queries().items() if has_equivalent_sql(name)
}

SIZE_DEPENDENT_QUERIES = [
    "company_economic_context",
    "company_entity_resolution",
    "company_history",
    "company_quality_checks",
    "company_upsert",
    "crisis_asset_performance",
    "crisis_vs_calm_outcomes",
    "funded_in_events",
    "funding_concentration",
    "mart_funding_summary",
    "panel_incremental_refresh",
    "series_revisions",
    "stream_crisis_funding",
    "stream_fallback_switch",
    "stream_indicator_yoy",
    "stream_retry_sessions",
    "unmapped_markets",
]


def assert_matches_sql(spark, data_dir, query_name):
    with only_scalable_plans(spark):
        actual = QUERIES[query_name](spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(data_dir, query_name))


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(spark, any_dir, name):
    assert_matches_sql(spark, any_dir, name)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_code_paths_match_equivalent_sql(
    spark, awkward_dir, tiny_limits, name
):
    assert_matches_sql(spark, awkward_dir, name)

"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from macrotide.catalog import all_queries
from macrotide.sql_equivalents import has_equivalent_sql
from tests.support import only_scalable_plans

QUERIES = all_queries()


def get_physical_plan(spark, df):
    return spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not has_equivalent_sql(name)]
)
def test_query_plans_have_no_unscalable_operators(spark, awkward_dir, name):
    """Queries with a SQL equivalent get the same check in the SQL equivalence tests."""
    with only_scalable_plans(spark):
        QUERIES[name](spark, awkward_dir).collect()


@pytest.mark.parametrize(
    ("statement", "fault"),
    [
        ("SELECT * FROM range(2), range(2)", "cross join"),
        ("SELECT rank() OVER (ORDER BY id) FROM range(2)", "window"),
    ],
)
def test_plan_check_detects_unscalable_operators(spark, statement, fault):
    with pytest.raises(AssertionError, match=fault), only_scalable_plans(spark):
        spark.sql(statement).collect()


def test_funding_summary_pushes_down_filters_prunes_columns_and_avoids_sort_merge_join(
    spark, data_dir
):
    plan = get_physical_plan(spark, QUERIES["mart_funding_summary"](spark, data_dir))
    assert (
        "EqualTo(country_code,USA)" in plan
        and "GreaterThan(funding_total_usd,0)" in plan
    )
    assert "homepage_url" not in plan and "category_list" not in plan
    assert "SortMergeJoin" not in plan


def test_indicator_panel_pushes_down_filters_and_uses_single_window(spark, data_dir):
    plan = get_physical_plan(spark, QUERIES["indicator_panel"](spark, data_dir))
    assert "StringEndsWith(obs_date,-01)" in plan and "In(indicator" in plan
    assert extract_operators(plan).count("Window") == 1


@pytest.mark.parametrize(
    "name",
    [
        "asset_drawdowns",
        "crisis_asset_performance",
        "indicator_time_intelligence",
        "interest_burden_trend",
        "rate_cycle_asset_returns",
        "rate_lead_lag",
        "series_asof_levels",
        "series_period_bars",
        "series_point_in_time",
        "series_trend_cycle",
        "sector_long_short_playbook",
    ],
)
def test_observations_are_shuffled_once_to_reduce_and_once_to_group(
    spark, data_dir, name
):
    plan = get_physical_plan(spark, QUERIES[name](spark, data_dir))
    assert len(re.findall(r"hashpartitioning\(area_code", plan)) == 2


@pytest.mark.parametrize("name", ["bull_bear_turns", "series_trend_cycle"])
def test_series_udf_is_evaluated_once(spark, data_dir, name):
    assert (
        extract_operators(
            get_physical_plan(spark, QUERIES[name](spark, data_dir))
        ).count("ArrowEvalPython")
        == 1
    )

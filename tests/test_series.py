"""Tests for series alignment, forward fill and measures against hand-written expected values."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from macrotide.operators.measures import (
    compare_years,
    sum_by_date,
    aggregate_by_period,
    period_end,
    time_calculations,
)
from macrotide.operators.rows import create_small_df
from macrotide.operators.spine import forward_fill, month_spine
from macrotide.plans.series.levels import (
    get_asof_levels,
    get_point_in_time_readings,
    get_level_readings,
    monthly_levels,
)
from macrotide.plans.series.readings import get_readings, get_readings_with_fallback
from macrotide.plans.warehouse.views import full_panel, panel_with_events
from tests.support import (
    day,
    parse_datetime,
    months,
    observations,
    collect_sorted_rows,
    table,
)


def collect_levels(raw_df, spine_df):
    levels_df = monthly_levels(get_level_readings(raw_df), spine_df)
    return {
        f"{month:%Y-%m}": level
        for month, level in collect_sorted_rows(levels_df, "observation_date", "level")
    }


def test_month_spine_includes_only_months_with_valid_dates(spark):
    days = ["2020-01-31", "2020-01-02", "2020-02-30", "2020-03-01", None]
    calendar_df = table(spark, "calendar_days", [(date_str,) for date_str in days])
    assert collect_sorted_rows(month_spine(calendar_df)) == [
        (day("2020-01-01"),),
        (day("2020-03-01"),),
    ]


def test_forward_fill_partitions_by_key_and_preserves_leading_nulls(spark):
    rows = [
        ("a", step, value) for step, value in enumerate([None, 5, None, 7, None])
    ] + [("b", 9, None)]
    filled_df = forward_fill(
        create_small_df(spark, rows, "key string, step int, value int"),
        ["value"],
        ["key"],
        ["step"],
    )
    assert [value for *_, value in collect_sorted_rows(filled_df)] == [
        None,
        5,
        5,
        7,
        7,
        None,
    ]
    assert collect_sorted_rows(
        forward_fill(filled_df, ["value"], ["key"], ["step"])
    ) == collect_sorted_rows(filled_df)


def test_monthly_levels_use_only_first_of_month_readings(spark):
    raw_df = observations(
        spark, ("sp500", "2020-01-01", "10"), ("sp500", "2020-01-31", "20")
    )
    spine_df = months(spark, "2020-01", "2020-02")
    assert collect_levels(raw_df, spine_df) == {"2020-01": 10, "2020-02": 10}
    asof_df = get_asof_levels(get_readings(raw_df), spine_df)
    assert collect_sorted_rows(asof_df, "asof_value", "panel_level", "differs") == [
        (10, 10, False),
        (20, 10, True),
    ]


def test_fiscal_year_reading_aligns_to_quarter_start(spark):
    indicator = "federal_interest_payments"
    raw_df = observations(
        spark, (indicator, "2007-09-30", "100"), (indicator, "2008-09-30", "120")
    )
    levels = collect_levels(raw_df, months(spark, "2007-01", "2008-12"))
    assert (min(levels), levels["2008-06"], levels["2008-07"]) == ("2007-07", 100, 120)


def test_readings_outside_spine_are_not_forward_filled(spark):
    raw_df = observations(spark, ("cpi", "2019-12-01", "1"), ("cpi", "2020-02-01", "2"))
    spine_df = months(spark, "2020-01", "2020-03", without=["2020-02"])
    assert collect_levels(raw_df, spine_df) == {}
    assert collect_sorted_rows(full_panel(raw_df, spine_df), "area_code", "cpi") == [
        ("A", None),
        ("A", None),
    ]


def test_invalid_revision_retracts_reading_and_forward_fills_previous_level(spark):
    raw_df = observations(
        spark,
        ("cpi", "2020-01-01", "1"),
        ("cpi", "2020-02-01", "2"),
        ("cpi", "2020-02-01", ""),
    )
    assert collect_levels(raw_df, months(spark, "2020-01", "2020-02")) == {
        "2020-01": 1,
        "2020-02": 1,
    }


def test_point_in_time_readings_ignore_later_fetches(spark):
    fetches = [
        ("2020-01-01", "1", "2020-01-31 23:59:59"),
        ("2020-02-01", "2", "2020-03-01 00:00:00"),
        ("2020-01-01", "1.5", "2020-04-10"),
        ("2020-02-01", ".", "2020-04-20"),
    ]
    rows = [
        (fetch_id, "A", "cpi", date, value, parse_datetime(fetched_at))
        for fetch_id, (date, value, fetched_at) in enumerate(fetches)
    ]
    point_in_time_df = get_point_in_time_readings(
        table(spark, "series_observations", rows), months(spark, "2020-01", "2020-05")
    )
    monthly_values = [
        (known_on.month, value)
        for known_on, value in collect_sorted_rows(
            point_in_time_df, "known_on", "value"
        )
    ]
    assert monthly_values == [(2, 1), (3, 1), (4, 2), (5, 1.5)]


def test_static_fallback_applies_only_to_entirely_missing_series(spark):
    raw_df = observations(spark, ("cpi", "2020-01-01", "1"), ("nasdaq", "junk", "junk"))
    csv_text = "date,value\n2020-01-01,8\n2020-02-01,9"
    static_files_df = table(
        spark,
        "static_series_files",
        [(name, "A", name, csv_text) for name in ("cpi", "nasdaq", "gold")],
    )
    readings_df = get_readings_with_fallback(raw_df, static_files_df)
    expected = [("cpi", 1, "live"), ("gold", 8, "static"), ("gold", 9, "static")]
    assert collect_sorted_rows(readings_df, "indicator", "value", "source") == expected


def test_event_join_fan_out_doubles_sum_by_date(spark):
    panel_df = full_panel(
        observations(spark, ("cpi", "2020-12-01", "5")),
        months(spark, "2020-12", "2021-01"),
    )
    mart_df = panel_with_events(
        panel_df,
        table(spark, "economic_events", [(2020, "a", None), (2020, "b", None)]),
    )
    sums_df = sum_by_date(mart_df, ["cpi", "gold"], [], "observation_date")
    assert collect_sorted_rows(sums_df) == [
        (day("2020-12-01"), "cpi", 10),
        (day("2021-01-01"), "cpi", 5),
    ]


def test_period_end_returns_last_non_null_value(spark):
    rows = [
        (day("2020-10-01"), 9.0),
        (day("2020-11-01"), 5.0),
        (day("2020-12-01"), None),
    ]
    period_end_df = period_end(
        create_small_df(spark, rows, "day date, value double"), [], "day", ["year"]
    )
    assert collect_sorted_rows(period_end_df) == [
        ("year", day("2020-01-01"), day("2020-11-01"), 5)
    ]


def test_prior_year_matches_by_date_and_stops_at_calendar_end(spark):
    sales = [
        (day("2020-04-10"), 4),
        (day("2020-05-10"), 8),
        (day("2021-03-10"), 3),
        (day("2021-04-10"), 5),
    ]
    monthly_df = aggregate_by_period(
        create_small_df(spark, sales, "day date, n int"),
        {"n": F.sum("n")},
        [],
        "day",
        ["month"],
    )
    last_day = lit(day("2021-12-31"))
    assert collect_sorted_rows(compare_years(monthly_df, [], last_day).drop("grain"))[
        2:
    ] == [
        (day("2021-03-01"), 3, None, None),
        (day("2021-04-01"), 5, 4, 0.25),
        (day("2021-05-01"), None, 8, -1),
    ]
    may_df = time_calculations(monthly_df, [], last_day).filter("period = '2021-05-01'")
    assert collect_sorted_rows(may_df, "time_calculation", "value") == [
        ("Prior Year", 8),
        ("YoY %", -1),
    ]


def test_period_end_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="week"):
        period_end(
            create_small_df(spark, [], "day date, value double"), [], "day", ["week"]
        )

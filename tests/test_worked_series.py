"""Test time series and market queries on small synthetic datasets against hand-calculated results."""

import math
import statistics

import numpy as np
import pytest

from tests.support import day, parse_datetime, approx_rows

NOON = parse_datetime("2025-01-01 12:00")
YIELD = "interest_rate_10yr"


def make_observations(indicator, values_by_date, fetch_id=1):
    return [
        (fetch_id, "A", indicator, date, str(value), NOON)
        for date, value in values_by_date.items()
    ]


def monthly(indicator, values, start_month="2000-01"):
    """Build observations dated the 1st of each month from ``start_month``; a ``None`` value skips that month."""
    indexed_values = enumerate(values)
    return make_observations(
        indicator,
        {
            f"{np.datetime64(start_month) + offset}-01": value
            for offset, value in indexed_values
            if value is not None
        },
    )


def make_calendar(num_months, without=()):
    return [
        (f"{np.datetime64('2000-01') + offset}-15",)
        for offset in range(num_months)
        if offset not in without
    ]


def test_date_table_fills_missing_leap_day(run):
    result = run(
        "date_table",
        calendar_days=[
            ("2024-02-28",),
            ("2024-03-01",),
            ("2024-03-01",),
            ("2024-3-9",),
        ],
    )
    assert [row[-1] for row in result] == [True, False, True]
    assert result[1][:-1] == (
        day("2024-02-29"),
        2024,
        1,
        2,
        day("2024-02-01"),
        day("2024-01-01"),
        day("2023-02-28"),
    )


def test_yearly_bar_aggregates_observations_not_monthly_bars(run):
    values = {"2000-01-05": 2, "2000-01-06": 10, "2000-01-07": 0, "2000-04-01": -4}
    result = run(
        "series_period_bars", series_observations=make_observations("gold", values)
    )
    assert len(result) == 5 and result[-1][2:] == (
        "year",
        day("2000-01-01"),
        4,
        2,
        10,
        -4,
        -4,
        2,
        day("2000-04-01"),
    )


def test_gap_detection_uses_indicator_frequency(run):
    values = {"2000-01-01": 1, "2000-02-29": 2, "2000-06-30": 3}
    result = run(
        "series_gaps",
        series_observations=make_observations("cpi", values)
        + make_observations("debt_to_gdp", values, 2),
    )
    assert result == [("A", "cpi", day("2000-02-29"), day("2000-06-30"), 2, 3, 3)]


def test_reverted_revision_is_counted(run):
    versions = enumerate(["1.50", "1.5e0", "2", ".", "1.5"])
    rows = [
        row
        for fetch_id, raw_value in versions
        for row in make_observations(
            "cpi", {"2000-01-01": raw_value, "2000-02-01": 7}, fetch_id
        )
    ]
    result = run("series_revisions", series_observations=rows * 2)
    assert result == [("A", "cpi", day("2000-01-01"), 4, 2, 1.5, 1.5, 0, NOON)]


def test_spike_must_exceed_ten_deviations(run):
    def make_window(center_value):
        return [9, 11, 9, 11, 10, center_value, 10, 9, 11, 9, 11]

    result = run(
        "series_spikes",
        series_observations=monthly("cpi", make_window(20))
        + monthly("gold", make_window(21)),
    )
    assert result == [("A", "gold", day("2000-06-01"), 21, 10, 1)]


def test_quality_profile_counts_each_issue_type(run):
    first_fetch = make_observations(
        "cpi",
        {"2000-01-01": 1, "2000-01-04": 2, "2000-01-06": 3, "2000-01-09": 4, "soon": 5},
    )
    rows = (
        first_fetch
        + first_fetch[-1:]
        + make_observations("cpi", {"2000-01-09": "."}, 2)
    )
    assert run("series_quality_profile", series_observations=rows) == [
        ("A", "cpi", 7, 1, 2, 2, 3, 1, day("2000-01-01"), day("2000-01-06"), 2)
    ]


def test_drift_is_detected_when_live_value_is_zero(run):
    static_file = (
        "cpi.csv",
        "A",
        "cpi",
        "date,value\n2000-01-01,5\n2000-02-01,0\n2000-03-01,3",
    )
    result = run(
        "static_copy_drift",
        static_series_files=[static_file],
        series_observations=monthly("cpi", [0, 0, 2, 2]),
    )
    assert result == [("A", "cpi", 3, 3, 0.5, 1, 5, day("2000-03-01"), 31)]


def test_crisis_performance_reports_return_and_max_drawdown(run):
    rows = monthly("sp500", [100, 200, 50, 150]) + monthly("gold", [None, 2, 3, 3])
    events = [(2000, "Slump", None)] * 2 + [
        (2001, "Slump", None),
        (2003, "Slump", None),
    ]
    result = run(
        "crisis_asset_performance",
        series_observations=rows,
        calendar_days=make_calendar(4),
        economic_events=events,
    )
    assert result == [
        ("A", "Slump", 2000, "gold", 2001, 0.5, 0, 1),
        ("A", "Slump", 2000, "sp500", 2001, 0.5, 0.75, 2),
    ]


def test_real_index_starts_when_cpi_is_available(run):
    rows = monthly("gold", [1, 4, 12]) + monthly("cpi", [None, 10, 20])
    base_month = day("2000-02-01")
    assert run(
        "real_asset_index", series_observations=rows, calendar_days=make_calendar(3)
    ) == [
        ("A", "gold", base_month, base_month, 100, 100),
        ("A", "gold", day("2000-03-01"), base_month, 300, 150),
    ]


def test_date_spine_gap_resets_divergence_streak(run):
    rows = monthly("gold", [1] * 12 + [2]) + monthly(
        "dollar_index", [4] * 12 + [3] * 4 + [4]
    )
    result = run(
        "dollar_gold_divergence",
        series_observations=rows,
        calendar_days=make_calendar(17, without=[14]),
    )
    assert [row[2:] for row in result] == [
        *((1, -0.25, True, streak) for streak in (1, 2, 1)),
        (1, 0, False, 0),
    ]


def test_rate_phase_continues_across_date_spine_gap_and_flat_month(run):
    rows = monthly(YIELD, [5] * 12 + [6, 9, 5, 7, 4]) + monthly("gold", [1] * 15 + [2])
    tables = {
        "series_observations": rows,
        "calendar_days": make_calendar(17, without=[13]),
    }
    rising_start = day("2001-01-01")
    rising_end = day("2001-04-01")
    falling_month = day("2001-05-01")
    assert run("rate_cycle_phases", **tables) == [
        ("A", rising_start, rising_end, "rising", 3, 6, 7, 5, 7),
        ("A", falling_month, falling_month, "falling", 1, 4, 4, 4, 4),
    ]
    assert run("rate_cycle_asset_returns", **tables) == approx_rows(
        [("A", rising_start, "gold", rising_end, "rising", 1, 15, 1)]
    )


def test_recovers_known_lag_and_sensitivities_from_synthetic_data(run):
    rates, dollar_index = np.random.default_rng(0).uniform(1, 2, (2, 28))
    rows = (
        monthly(YIELD, rates)
        + monthly("dollar_index", dollar_index)
        + monthly("gold", np.exp(-rates), "2000-03")
    )
    rows += monthly(
        "sp500", np.exp(0.01 * np.arange(28) - 0.5 * rates) * dollar_index**2
    )
    tables = {"series_observations": rows, "calendar_days": make_calendar(28)}
    lags = [row[2:] for row in run("rate_lead_lag", **tables) if row[1] == "gold"]
    assert [row[:2] for row in lags] == [(0, 25), (1, 25), (2, 25), (3, 24)] and lags[
        2
    ][2] == pytest.approx(-1)
    assert run("rate_sensitivity_model", **tables)[1:] == approx_rows(
        [("A", "sp500", 27, 0.01, -0.5, 2, 1)]
    )


def test_interest_growth_requires_prior_year(run):
    rows = make_observations(
        "federal_interest_payments",
        {"2000-09-30": 10, "2001-09-30": 30, "2003-09-30": 30},
    )
    rows += make_observations(
        "cpi", {"2000-12-01": 1, "2001-01-01": 9, "2001-12-01": 2}
    ) + make_observations("debt_to_gdp", {"2001-10-01": 60})
    assert run("interest_burden_trend", series_observations=rows) == [
        ("A", 2000, 10, None, None, None, None, True),
        ("A", 2001, 30, 60, None, 2, 0.5, True),
        ("A", 2003, 30, None, None, None, None, False),
    ]


def test_stale_series_does_not_extend_or_start_inversion(run):
    rows = (
        monthly(YIELD, [5])
        + monthly("policy_rate", [5, 6, 7] + [6] * 9 + [1] * 6 + [9] * 6)
        + monthly("sp500", [3])
    )
    assert run(
        "yield_curve_inversions",
        series_observations=rows,
        calendar_days=make_calendar(24),
    ) == [("A", day("2000-02-01"), day("2000-07-01"), 6, -2, None, False)]


def test_rolling_window_spans_365_days_and_is_unaffected_by_expired_outlier(run):
    values = {
        "2001-01-01": 1e15,
        "2001-06-01": 1,
        "2001-12-31": 2,
        "2002-01-01": 6,
        "2002-06-01": 6,
    }
    result = run(
        "rolling_volatility", series_observations=make_observations("gold", values)
    )
    assert (
        [row[4] for row in result] == [1, 2, 3, 3, 3]
        and result[3][5] == 3
        and result[1][6] is None
    )
    assert result[4][6] == pytest.approx(
        statistics.stdev([math.log(2), math.log(3), 0]), rel=1e-12
    )


def test_report_range_clips_periods_and_looks_back_before_start_date(run):
    tables = {
        "series_observations": monthly("cpi", range(1, 19)),
        "calendar_days": make_calendar(18),
    }
    date_from = day("2001-03-02")
    date_to = day("2001-07-01")
    params = {
        "measures": ["cpi"],
        "grain": "quarter",
        "date_from": date_from,
        "date_to": date_to,
    }
    assert run(
        "report_range_measures",
        params,
        economic_events=[(2001, "a", None)] * 2,
        **tables,
    ) == approx_rows(
        [
            (
                "A",
                "cpi",
                "period",
                day("2001-04-01"),
                day("2001-06-30"),
                day("2001-06-01"),
                36,
                6,
                5,
            ),
            ("A", "cpi", "period", date_to, date_to, None, None, 7, -1),
            ("A", "cpi", "total", date_from, date_to, day("2001-06-01"), 36, 7, 29 / 7),
        ]
    )


def test_curated_return_takes_precedence_and_invalid_update_is_ignored(run):
    feed_returns = [
        ("a", "1"),
        ("b", "9"),
        ("b", "4"),
        ("b", "7%"),
        (" c", "4"),
        ("d", "-8"),
        ("e", "3"),
    ]
    tables = {
        "sector_returns": [
            (index, "USA", 2000, *feed_return, NOON)
            for index, feed_return in enumerate(feed_returns)
        ],
        "sector_performance": [
            (2000, None, "a", raw_value, None) for raw_value in ("30", "+20")
        ],
        "sector_aliases": list(zip("abcd", "ABCD")),
    }
    loaded = [row[2:] for row in run("sector_returns_load", **tables)]
    assert loaded == [
        ("A", 20, "curated"),
        ("B", 4, "feed"),
        ("C", 4, "feed"),
        ("D", -8, "feed"),
    ]
    assert run("sector_crisis_leadership", **tables) == [
        (None, "A", 1, 20, 15, 1, 0, "Top"),
        (None, "B", 1, 4, -1, 1, 0, "Second Top"),
        (None, "C", 1, 4, -1, 0, 1, "Second Bottom"),
        (None, "D", 1, -8, -13, 0, 1, "Bottom"),
    ]

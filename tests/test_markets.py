"""Tests for market reports with no SQL equivalent, using brute-force reference implementations."""

import itertools
from collections import defaultdict

import numpy as np
import pytest

from macrotide.indicators import EQUITY_INDICES
from macrotide.operators.rows import create_small_df
from macrotide.plans.markets.playbook import (
    SIGNALS,
    playbook_track_record,
    sector_long_short_playbook,
    assign_sector_stances,
)
from macrotide.plans.markets.risk import (
    TAIL_QUANTILES,
    approx_return_tails,
    bull_bear_turns,
    compute_drawdowns,
    detect_turning_points,
)
from macrotide.plans.series.readings import get_readings
from tests.support import day, observations, collect_sorted_rows, run_sql, table


def prices(spark, *values):
    return get_readings(
        observations(
            spark,
            *(("sp500", f"2020-01-{n:02}", str(v)) for n, v in enumerate(values, 1)),
        )
    )


def test_drawdown_ends_when_price_equals_previous_peak(spark):
    actual = collect_sorted_rows(
        compute_drawdowns(prices(spark, 10, 5, 5, 10, 8)),
        "peak_date",
        "trough_date",
        "recovery_date",
    )
    assert actual == [
        (day("2020-01-01"), day("2020-01-02"), day("2020-01-04")),
        (day("2020-01-04"), day("2020-01-05"), None),
    ]


def test_move_of_exactly_twenty_percent_confirms_turning_point(spark):
    actual = collect_sorted_rows(
        detect_turning_points(prices(spark, 100, 100, 81, 80, 50, 0, 59, 60)),
        "kind",
        "turn_date",
        "confirmed_on",
    )
    assert actual == [
        ("peak", day("2020-01-01"), day("2020-01-04")),
        ("trough", day("2020-01-05"), day("2020-01-08")),
    ]


def test_turning_points_match_sequential_scan(spark, any_dir):
    rows = run_sql(
        any_dir, "prices", rest=f"WHERE indicator IN {EQUITY_INDICES} ORDER BY ALL"
    ).to_pylist()
    expected = []
    for series_key, history in itertools.groupby(
        rows, lambda row: (row["area_code"], row["indicator"])
    ):
        extreme_row = next(history)
        is_bull = True
        turn_counter = itertools.count(1)
        for row in history:
            price = row["value"]
            extreme_price = extreme_row["value"]
            if (
                price <= 0.8 * extreme_price
                if is_bull
                else price >= 1.2 * extreme_price
            ):
                kind = "peak" if is_bull else "trough"
                turning_point = (
                    kind,
                    extreme_row["observation_date"],
                    extreme_price,
                    row["observation_date"],
                )
                expected.append((*series_key, next(turn_counter), *turning_point))
                extreme_row, is_bull = row, not is_bull
            elif price > extreme_price if is_bull else price < extreme_price:
                extreme_row = row
    assert collect_sorted_rows(bull_bear_turns(spark, any_dir)) == expected


def test_tail_quantile_rank_error_is_within_tolerance(spark, any_dir):
    event_years = set(run_sql(any_dir, "event_years")["year"].to_pylist())
    returns_by_group = defaultdict(list)
    for row in run_sql(any_dir, "prices", rest="WHERE price_no > 1").to_pylist():
        gap_days = (row["observation_date"] - row["previous_date"]).days
        regime = "crisis" if row["observation_date"].year in event_years else "calm"
        if gap_days <= 7 or 28 <= gap_days <= 31:
            horizon = "daily" if gap_days <= 7 else "monthly"
            returns_by_group[row["indicator"], horizon, regime].append(
                row["value"] / row["previous_value"] - 1
            )
    actual = approx_return_tails(spark, any_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(returns_by_group)
    for row in actual:
        returns = np.array(returns_by_group[row[:3]])
        assert row.return_count == len(returns) and list(row[4:]) == sorted(row[4:])
        for name, quantile in TAIL_QUANTILES.items():
            assert (returns < row[name]).sum() <= (quantile + 0.002) * len(returns) + 1
            assert (returns <= row[name]).sum() >= (quantile - 0.002) * len(returns) - 1


def test_stance_follows_most_similar_prior_year_without_lookahead(spark):
    up, down = (1, 1, 1, 1), (-1, -1, -1, -1)
    schema = "area_code string, year int, " + ", ".join(
        f"{name} int" for name in SIGNALS
    )
    signals_df = create_small_df(
        spark, [("A", 2000, *up), ("A", 2001, *down), ("A", 2002, *up)], schema
    )
    returns = {2000: (10, -10), 2001: (-20, 20), 2002: (-99, 1)}
    sectors = ("Oil", "Tech")
    rows = [
        (year, None, sector, str(pct), None)
        for year in returns
        for sector, pct in zip(sectors, returns[year])
    ]
    stances_df = assign_sector_stances(
        signals_df, table(spark, "sector_performance", rows)
    )
    columns = [
        "year",
        "sector",
        "expected_return_pct",
        "stance",
        "position_return_pct",
        "cumulative_return_pct",
    ]
    assert collect_sorted_rows(stances_df, *columns) == [
        (2001, "Oil", 10, "long", -20, -40),
        (2001, "Tech", -10, "short", -20, -40),
        (2002, "Oil", 7, "long", -99, -140),
        (2002, "Tech", -7, "short", -1, -140),
    ]


def test_expected_returns_match_weighted_average_of_prior_years(spark, any_dir):
    panel = run_sql(
        any_dir, "indicator_panel", rest="ORDER BY observation_date"
    ).to_pylist()
    year_end_levels = {
        (row["area_code"], row["observation_date"].year): [
            row[name] for name in SIGNALS.values()
        ]
        for row in panel
    }
    signals = {}
    for (area, year), levels in year_end_levels.items():
        changes = np.array(levels, dtype=float) - np.array(
            year_end_levels.get((area, year - 1), np.nan), dtype=float
        )
        if not np.isnan(changes).all():
            signals[area, year + 1] = np.nan_to_num(np.sign(changes))
    returns = run_sql(
        any_dir, "curated_returns", "year, sector, avg(gain) AS gain", "GROUP BY ALL"
    ).to_pylist()
    prior_returns = defaultdict(list)
    for ((area, year), signal), prior in itertools.product(signals.items(), returns):
        if prior["year"] < year and (area, prior["year"]) in signals:
            prior_returns[area, year, prior["sector"]].append(
                (prior["gain"], 5 + signal @ signals[area, prior["year"]])
            )
    expected = {
        key: np.average([r for r, _ in pairs], weights=[w for _, w in pairs])
        for key, pairs in prior_returns.items()
    }
    actual = sector_long_short_playbook(spark, any_dir).collect()
    assert {row[:3]: row.expected_return_pct for row in actual} == pytest.approx(
        expected
    )
    assert sum(row.stance == "long" for row in actual) == sum(
        row.stance == "short" for row in actual
    )


def test_track_record_aggregates_playbook_positions_by_year(spark, any_dir):
    returns_by_year = defaultdict(list)
    for row in (
        sector_long_short_playbook(spark, any_dir)
        .filter("position_return_pct IS NOT NULL")
        .collect()
    ):
        returns_by_year[row.year].append(row.position_return_pct)
    expected = [
        (
            year,
            len(returns),
            sum(return_pct > 0 for return_pct in returns),
            pytest.approx(np.mean(returns)),
        )
        for year, returns in sorted(returns_by_year.items())
    ]
    actual_df = playbook_track_record(spark, any_dir)
    assert (
        collect_sorted_rows(
            actual_df, "year", "positions", "winning_positions", "mean_return_pct"
        )
        == expected
    )

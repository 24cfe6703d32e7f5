"""Tests for funding and load queries on small synthetic datasets with hand-computed expected results."""

from datetime import timedelta

from pyspark.sql.functions import col, lit

from macrotide.plans.funding.spread import QUANTILES, estimate_funding_quantiles
from tests.support import day, parse_datetime, approx_rows

CRISIS_EVENTS = [(2008, "Crunch", None)] * 2
START = parse_datetime("2025-01-01")


def make_company(funding_usd, funding_date="2008-06-01", sector="Tech", **overrides):
    return {
        "country_code": "USA",
        "funding_total_usd": funding_usd,
        "first_funding_at": funding_date,
        "gics_sector": sector,
    } | overrides


def hours_after_start(hours):
    return START + timedelta(hours=hours)


def attempts(table_name, *outcomes):
    """Build hourly load log rows from ``(status, rows_loaded)`` pairs."""
    return [
        (
            ord(table_name[0]) * 100 + i,
            "p",
            table_name,
            status,
            None,
            rows_loaded,
            hours_after_start(i),
        )
        for i, (status, rows_loaded) in enumerate(outcomes)
    ]


def make_export_line(export_id, hour, permalink, status, market=""):
    return (
        export_id,
        2,
        hours_after_start(hour),
        f"{permalink},,,,{market},,{status}" + "," * 11,
    )


def test_outcome_rates_count_only_known_outcomes(run):
    rows = [
        make_company(1, status="closed"),
        make_company(4, status="operating"),
        make_company(0, status="ipo"),
    ]
    rows += [make_company(0, "2007-01-01")]
    assert run(
        "crisis_vs_calm_outcomes", companies=rows, economic_events=CRISIS_EVENTS
    ) == [
        ("Tech", "calm", 1, 0, None, None, None),
        ("Tech", "crisis", 3, 2, 0, 0.5, 2.5),
    ]


def test_top_ten_breaks_ties_by_ascending_permalink(run):
    rows = [make_company(10, permalink=f"/{i}") for i in range(9)]
    rows += [
        make_company(5, permalink="/a"),
        make_company(5, permalink="/B"),
        make_company(1, permalink="/B"),
        make_company(99),
    ]
    actual = run(
        "top_funded_per_crisis", companies=rows, economic_events=CRISIS_EVENTS
    )[9:]
    assert actual == [("Crunch", "Tech", 10, "/B", 5, 0.05)]


def test_all_companies_funded_on_earliest_date_are_first_movers(run):
    rows = [
        make_company(1, market="Apps"),
        make_company(2, market=" Apps"),
        make_company(9, market="Alone"),
    ]
    rows += [make_company(7, "2008-06-02", market="Apps", status="closed")]
    assert run(
        "first_mover_outcomes", companies=rows, economic_events=CRISIS_EVENTS
    ) == [
        ("Crunch", "first", 1, 2, 1.5, 0, 0),
        ("Crunch", "follower", 1, 1, 7, 0, 1),
    ]


def test_crisis_tilt_baseline_includes_uncategorized_companies(run):
    rows = [
        make_company(5, category_list="|a| a |b|"),
        make_company(-1, "2007-01-01", category_list="b"),
    ]
    rows += [make_company(1, "2007-01-01")] * 2
    assert run(
        "category_crisis_tilt", companies=rows, economic_events=CRISIS_EVENTS
    ) == [("a", 1, 1, 5, 4), ("b", 2, 1, 5, 2)]


def test_entity_resolution_deduplicates_transitive_homepage_matches(run):
    homepages = [
        ("/c", "HTTP://www.x.org/"),
        ("/b", "x.org"),
        ("/b", "https://y.org"),
        ("/a", " y.org//"),
    ]
    homepages += [("/d", "y.org/d")]
    rows = [
        make_company(funding_usd, permalink=permalink, homepage_url=url)
        for funding_usd, (permalink, url) in enumerate(homepages, 1)
    ] + [make_company(1)]
    assert run("company_entity_resolution", companies=rows) == [
        (permalink, "/a", 3) for permalink in ("/a", "/b", "/c")
    ] + [("/d", "/d", 1)]
    assert run("deduplicated_funding", companies=rows) == approx_rows(
        [(2008, 6, 3, 16, 10, 0.6)]
    )


def test_unmapped_markets_report_tied_ranks_and_near_matches(run):
    rows = [
        make_company(5, market=market) for market in ("ice rinks", "Hulls", "Bio", " ")
    ] + [make_company(-2, market="Zinc")]
    assert run(
        "unmapped_markets",
        companies=rows,
        market_gics=[("IceRinks ", "Fun"), ("Bio", None)],
    ) == [
        ("Hulls", 1, 5, 1, None),
        ("Zinc", 1, 0, 3, None),
        ("ice rinks", 1, 5, 1, "IceRinks "),
    ]


def test_reconciliation_assigns_first_matching_disposition(run):
    rows = [
        make_company(1, "x", country_code="usa"),
        make_company(2, "x"),
        make_company(0, "2007-01-01"),
        make_company(-4),
        make_company(5),
    ]
    assert run(
        "funding_reconciliation", companies=rows, economic_events=CRISIS_EVENTS
    ) == [
        ("counted", 1, 5, 2, 10),
        ("no_event", 1, 0, 0, 0),
        ("no_positive_funding", 1, -4, 0, 0),
        ("no_valid_date", 1, 2, 0, 0),
        ("not_usa", 1, 1, 0, 0),
    ]


def test_prior_share_uses_previous_calendar_year(run):
    rows = [
        make_company(3, "2006-01-01"),
        make_company(3, "2007-01-01", None),
        make_company(2),
        make_company(2, sector=None),
    ]
    assert run(
        "sector_funding_rotation", companies=rows, economic_events=CRISIS_EVENTS
    )[2:] == [
        (2008, None, 1, 2, 0.5, 1, 1, 1, True),
        (2008, "Tech", 1, 2, 0.5, 1, None, None, True),
    ]


def test_yoy_is_minus_100_percent_for_year_without_funding(run):
    rows = [
        make_company(4, "2007-03-01"),
        make_company(6),
        make_company(99, "2007-02-28"),
    ]
    actual = run(
        "funding_time_intelligence",
        companies=rows,
        calendar_days=[("2007-03-01",), ("2009-01-01",)],
    )
    yoy_changes = [
        (row[2].year, row[5])
        for row in actual
        if (row[1], *row[3:5]) == ("year", "total_funding_usd", "YoY %")
    ]
    assert yoy_changes == [(2008, 0.5), (2009, -1)]


def test_scorecard_breaks_ties_by_name(run):
    returns = [
        (2008, None, sector, raw_return, None)
        for sector, raw_return in [("B", "5"), ("A", "+5"), ("C", "-9"), ("D", "7%")]
    ]
    rows = [
        make_company(3),
        make_company(3, sector="Bio"),
        make_company(50, sector=None),
    ]
    actual = run("crisis_year_scorecard", companies=rows, sector_performance=returns)
    assert actual == [(2008, "A", 5, "C", -9, 56, "Bio", 3)]


def test_companies_join_indicator_levels_on_month_and_area(run):
    levels = [("interest_rate_10yr", "2007", "5"), ("interest_rate_10yr", "2008", "4")]
    levels += [("cpi", "2008", "2"), ("cpi", "2009", "3")]
    june_companies = [
        make_company(1, region="Void"),
        make_company(3, "2008-06-30", None),
    ]
    tables = {
        "series_observations": [
            (1, "USA", indicator, f"{year}-06-01", value, START)
            for indicator, year, value in levels
        ],
        "calendar_days": [(f"{year}-06-09",) for year in (2007, 2008, 2009)],
        "companies": [
            *june_companies,
            make_company(4, "2009-06-01"),
            make_company(5, "2008-07-01"),
        ],
    }
    assert run("funding_by_rate_direction", **tables) == [
        ("falling", None, 1, 3, 0.75),
        ("falling", "Tech", 1, 1, 0.25),
        ("flat", "Tech", 1, 4, 1),
        ("unknown", "Tech", 1, 5, 1),
    ]
    assert [row[2:] for row in run("company_economic_context", **tables)[::3]] == [
        (1, "USA", day("2008-06-01"), 2, 4, None, 1.5),
        (5, "USA", day("2008-07-01"), None, None, None, None),
    ]


def test_top_decile_size_rounds_up(run):
    actual = run(
        "funding_concentration", companies=[make_company(1)] * 10 + [make_company(12)]
    )
    assert actual == approx_rows([("Tech", 2008, 11, 22, 10 * 11 / (11 * 22), 13 / 22)])


def test_time_to_first_funding_uses_discrete_percentiles_and_365_day_year(run):
    rows = [
        make_company(1, funding_date, founded_at="2008-01-01")
        for funding_date in ("2008-01-01", "2008-01-11", "2008-12-31", "2009-01-01")
    ]
    rows += [make_company(1, "2007-12-31", founded_at="2008-01-01")]
    actual = run("time_to_first_funding", companies=rows, economic_events=CRISIS_EVENTS)
    assert actual == [(2008, "Tech", 4, 10, 366, 0.75, True)]


def test_rollup_depth_distinguishes_null_location_from_subtotal(run):
    rows = [
        make_company(1, permalink="/a", city="Ay"),
        make_company(2, "2007-01-01", permalink="/a"),
    ]
    assert run(
        "funding_geography_rollup", companies=rows, economic_events=CRISIS_EVENTS
    )[3:] == [
        (3, "USA", None, None, None, 2, 1, 3, 1),
        (4, "USA", None, None, None, 1, 1, 2, 0),
        (4, "USA", None, None, "Ay", 1, 1, 1, 1),
    ]


def test_large_group_quantile_rank_error_is_within_half_percent(spark):
    row_count = 300_007
    permuted_amount = col("id") * 123_457 % row_count + 1
    funding_df = spark.range(row_count).select(
        lit("Tech").alias("gics_sector"),
        lit(2008).alias("funding_year"),
        permuted_amount,
    )
    for row in estimate_funding_quantiles(
        funding_df.toDF("gics_sector", "funding_year", "funding_total_usd")
    ).collect():
        assert all(
            abs(row[name] / row_count - probability) <= 0.005
            for name, probability in QUANTILES.items()
        )


def test_reverting_to_earlier_values_creates_new_history_version(run):
    statuses = [
        (9, 0, "operating"),
        (1, 1, "operating"),
        (2, 2, "ipo"),
        (3, 2, "closed"),
        (4, 3, "operating"),
    ]
    lines = [
        make_export_line(export_id, hour, "/a", status)
        for export_id, hour, status in statuses
    ]
    assert [
        row[1:3] + row[-2:]
        for row in run("company_history", company_export_lines=lines)
    ] == [
        (1, "operating", hours_after_start(0), hours_after_start(2)),
        (2, "closed", hours_after_start(2), hours_after_start(3)),
        (3, "operating", hours_after_start(3), None),
    ]


def test_company_upsert_replaces_all_rows_with_matching_permalink(run):
    rows = [
        make_company(1, permalink="/a"),
        make_company(2, permalink="/a"),
        make_company(3),
        make_company(3),
    ]
    lines = [
        make_export_line(1, 1, "/a", "closed"),
        make_export_line(2, 0, "/a", "ipo"),
    ]
    lines += [make_export_line(3, 0, "/b", "", "Apps"), make_export_line(4, 0, "", "x")]
    actual = run(
        "company_upsert",
        companies=rows,
        company_export_lines=lines,
        market_gics=[("Apps", "Media")],
    )
    assert [(row[0], *row[5:7], *row[-2:]) for row in actual] == [
        *[(None, 3, None, "Tech", "kept")] * 2,
        ("/a", None, "closed", None, "replaced"),
        ("/b", None, None, "Media", "inserted"),
    ]

"""Tests for funding reports, using hand-written expected results and brute-force reference implementations."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from macrotide.plans.funding.companies import apply_sectors, match_sectors
from macrotide.plans.funding.crises import (
    crisis_funding,
    build_drillthrough,
    funding_summary,
)
from macrotide.plans.funding.links import market_sector_propagation, propagate_sectors
from macrotide.plans.funding.reach import (
    YEARLY_REACH,
    approx_crisis_reach,
    estimate_reach_for_years,
)
from macrotide.plans.funding.spread import QUANTILES, approx_funding_quantiles
from macrotide.plans.warehouse.views import companies_with_events
from macrotide.sources.tables import SourceTables
from tests.support import collect_sorted_rows, run_sql, table


def companies(spark, *rows):
    defaults = {
        "country_code": "USA",
        "first_funding_at": "2008-05-01",
        "funding_total_usd": 1,
    }
    return table(spark, "companies", [defaults | row for row in rows])


@pytest.fixture
def events(spark):
    return table(
        spark,
        "economic_events",
        [(2008, "Crunch", None), (2015, "Crunch", None), (2015, "Strike", None)],
    )


def test_lookup_match_overwrites_sector_even_with_null(spark):
    companies_df = companies(
        spark,
        *(
            {"market": market, "gics_sector": "Old"}
            for market in (" Apps ", "apps", "Bio", None)
        ),
    )
    lookup_df = table(
        spark,
        "market_gics",
        [("Apps ", "Tech"), ("Apps", "Media"), ("Bio", None), (None, "Lost")],
    )
    expected = [
        (None, "Old", False),
        (" Apps ", "Media", True),
        ("Bio", None, True),
        ("apps", "Old", False),
    ]
    for df in (companies_df, apply_sectors(companies_df, lookup_df)):
        assert (
            collect_sorted_rows(
                match_sectors(df, lookup_df), "market", "gics_sector", "matched"
            )
            == expected
        )


def test_company_is_counted_once_per_event_in_funding_year(spark, events):
    companies_df = companies(
        spark,
        {"first_funding_at": "2015-01-01"},
        {"first_funding_at": "2009-01-01"},
        {"country_code": "usa"},
    )
    assert collect_sorted_rows(
        crisis_funding(companies_df, events), "crisis_event", "event_year"
    ) == [("Crunch", 2015), ("Strike", 2015)]


def test_invalid_date_matches_no_event_and_raises_in_strict_mode(spark, events):
    companies_df = companies(spark, {"first_funding_at": "junk"})
    assert collect_sorted_rows(
        companies_with_events(companies_df, events), "event"
    ) == [(None,)]
    assert crisis_funding(companies_df, events).isEmpty()
    for events_df in (events, events.limit(0)):
        with pytest.raises(PySparkException, match="junk"):
            companies_with_events(companies_df, events_df, strict=True).collect()


def test_summary_truncates_average_funding_and_distinguishes_null_sector_by_grouping_flags(
    spark, events
):
    companies_df = companies(
        spark,
        {"funding_total_usd": 2, "funding_rounds": 1, "status": "closed"},
        {"funding_total_usd": 5, "funding_rounds": 2, "status": "Closed"},
    )
    metrics = (2, 7, 3, 5, 2, 1.5, 0, 0, 1)
    assert collect_sorted_rows(
        funding_summary(crisis_funding(companies_df, events))
    ) == [
        ("ALL SECTORS", "2008", *metrics, 0, 0, "Detail"),
        ("ALL SECTORS", "ALL YEARS", *metrics, 0, 1, "Sector Subtotal"),
        ("ALL SECTORS", "ALL YEARS", *metrics, 1, 1, "Grand Total"),
    ]


def test_unfunded_companies_are_excluded_from_summary_only(spark, events):
    funding_df = crisis_funding(
        companies(spark, *({"funding_total_usd": usd} for usd in (0, -1, None))), events
    )
    assert funding_df.count() == 3 and funding_summary(funding_df).isEmpty()


def test_drillthrough_filters_by_event_name_across_years(spark, events):
    tech = {"gics_sector": "Tech"}
    companies_df = companies(
        spark,
        tech,
        tech | {"first_funding_at": "2015-01-01"},
        {"gics_sector": "Food"},
        {},
    )
    drillthrough_df = build_drillthrough(
        crisis_funding(companies_df, events), "Crunch", ["Tech", None]
    )
    assert collect_sorted_rows(drillthrough_df) == [
        ("Crunch", None, None, 1, 1),
        ("Crunch", "Tech", None, 2, 2),
    ]


@pytest.fixture(params=["tail in one task", "every wave in Spark"])
def either_way_to_spread(request):
    if request.param == "every wave in Spark":
        request.getfixturevalue("tiny_limits")


def test_sectors_propagate_one_hop_per_iteration(spark, either_way_to_spread):
    chain = [{"market": f"t{n}", "category_list": f"|t{n + 1}|"} for n in range(6)]
    companies_df = companies(spark, *chain, {"market": "alone"})
    actual_df = propagate_sectors(
        companies_df, table(spark, "market_gics", [("t0", "Tech"), ("unused", "Food")])
    )
    assert collect_sorted_rows(actual_df) == [
        ("alone", None, None),
        *((f"t{n}", "Tech", n) for n in range(7)),
    ]


def test_sector_propagation_matches_brute_force(spark, any_dir, either_way_to_spread):
    tables = SourceTables(spark, any_dir)
    terms, edge_weights = set(), Counter()
    for market, tags in tables["companies"].select("market", "category_list").collect():
        company_terms = {
            token.strip(" ") for token in [market or "", *(tags or "").split("|")]
        } - {""}
        terms |= company_terms
        edge_weights.update(itertools.permutations(company_terms, 2))
    lookup_rows = sorted(
        tables["market_gics"].dropna().collect(),
        key=lambda row: row.gics_sector,
        reverse=True,
    )
    labels = {market.rstrip(" "): (sector, 0) for market, sector in lookup_rows}
    for iteration in itertools.count(1):
        votes = defaultdict(Counter)
        for (term, neighbour), weight in edge_weights.items():
            if term not in labels and neighbour in labels:
                votes[term][labels[neighbour][0]] += weight
        if not votes:
            break
        labels |= {
            term: (max(sorted(counts), key=counts.get), iteration)
            for term, counts in votes.items()
        }
    expected = [(term, *labels.get(term, (None, None))) for term in sorted(terms)]
    assert collect_sorted_rows(market_sector_propagation(spark, any_dir)) == expected


def test_funding_quantile_rank_error_is_within_tolerance(spark, any_dir):
    amounts_by_group = defaultdict(list)
    for row in run_sql(any_dir, "funded_companies").to_pylist():
        sector = row["gics_sector"]
        year = row["funding_year"]
        for group_key in (
            ("Detail", sector, year),
            ("Sector Subtotal", sector, None),
            ("Grand Total", None, None),
        ):
            amounts_by_group[group_key].append(row["funding_total_usd"])
    actual = approx_funding_quantiles(spark, any_dir).collect()
    assert Counter(row[:3] for row in actual) == Counter(list(amounts_by_group))
    for row in actual:
        amounts = np.array(amounts_by_group[row[:3]])
        assert row.company_count == len(amounts) and list(row[4:]) == sorted(row[4:])
        for name, quantile in QUANTILES.items():
            assert row[name] in amounts
            assert (amounts < row[name]).sum() <= (quantile + 0.005) * len(amounts) + 1
            assert (amounts <= row[name]).sum() >= (quantile - 0.005) * len(amounts) - 1


def test_reach_estimates_are_within_five_percent(spark, any_dir):
    crises = run_sql(any_dir, "named_crises").to_pylist()
    companies_by_crisis = defaultdict(list)
    for row in run_sql(any_dir, "home_companies").to_pylist():
        crisis_names = [
            crisis["crisis_event"]
            for crisis in crises
            if crisis["funding_year"] == row["funding_year"]
        ]
        for name in [*crisis_names, None] if crisis_names else []:
            companies_by_crisis[name].append(row)
    actual = approx_crisis_reach(spark, any_dir).collect()
    assert Counter(row.crisis_event for row in actual) == Counter(
        list(companies_by_crisis)
    )
    for name, row_count, permalink_count, market_count in actual:
        rows = companies_by_crisis[name]
        assert row_count == len(rows)
        assert permalink_count == pytest.approx(
            len({row["permalink"] for row in rows} - {None}), rel=0.05
        )
        assert market_count == pytest.approx(
            len({(row["market"] or "").strip(" ") for row in rows} - {""}), rel=0.05
        )


def test_estimates_reach_for_selected_years_from_stored_summaries(
    spark, awkward_dir, warehouse
):
    approx_crisis_reach(spark, awkward_dir, warehouse.location)
    rows = run_sql(
        awkward_dir, "home_companies", rest="WHERE funding_year IN (2017, 2024)"
    )
    expected = len(rows), len(rows["permalink"].drop_null().unique())
    assert (
        estimate_reach_for_years(warehouse.read(YEARLY_REACH), [2017, 2024]).first()[:2]
        == expected
    )

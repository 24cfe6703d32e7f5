"""Tests for reruns, failures and restarts of warehouse build, refresh, ingestion and merge jobs. Malformed files are synthetic."""

from pathlib import Path

import pytest

from macrotide.plans.funding.quality import FAILING_COMPANIES, validate_companies
from macrotide.plans.warehouse import merges
from macrotide.sources.tables import SourceTables
from macrotide.storage.warehouse import LOAD_LOG
from tests.support import parse_datetime, collect_sorted_rows, table, write_folder


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    base_company = {
        "country_code": "USA",
        "funding_total_usd": 10,
        "first_funding_at": "2008-01-02",
    }
    data_dir = write_folder(
        tmp_path_factory.mktemp("sources"),
        companies=[
            base_company | {"market": "Apps"},
            base_company | {"market": "Bio", "gics_sector": "Stored"},
        ],
        market_gics=[("Apps", "Old tech"), ("Bio", "Health")],
        economic_events=[(2008, "Crunch", None)],
        calendar_days=[("2008-01-15",), ("junk",)],
        series_observations=[
            (1, "USA", "cpi", "2008-01-01", "3", parse_datetime("2025-01-01"))
        ],
        curated_files=[
            (
                1,
                "economic_events",
                parse_datetime("2025-01-01"),
                "y,e,d\n1999,Older but valid,",
            ),
            (
                2,
                "economic_events",
                parse_datetime("2025-02-01"),
                "y,e,d\n2008,Too narrow",
            ),
            (4, "market_gics", parse_datetime("2025-01-01"), "m,s\nApps,Tech"),
            (3, "market_gics", parse_datetime("2025-01-01"), "m,s\nApps,Loses the tie"),
            (5, "data_sources", parse_datetime("2025-01-01"), "only,a,header"),
        ],
    )
    return SourceTables(spark, data_dir)


def read_table_rows(warehouse, *specs):
    return [collect_sorted_rows(warehouse.read(spec)) for spec in specs]


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (merges.company_history, [merges.COMPANY_HISTORY]),
        (merges.panel_incremental_refresh, [merges.MONTHLY_LEVELS]),
    ],
)
def test_job_is_idempotent(spark, awkward_dir, warehouse, job, tables):
    job(spark, awkward_dir, warehouse.location)
    first_run_rows = read_table_rows(warehouse, *tables)
    job(spark, awkward_dir, warehouse.location)
    assert all(first_run_rows) and read_table_rows(warehouse, *tables) == first_run_rows


def test_invalid_companies_are_stored_with_rule_violations(spark, warehouse):
    valid_company = {"permalink": "/a", "first_funding_at": "2020-01-01"}
    validate_companies(
        warehouse,
        table(
            spark,
            "companies",
            [valid_company, {"first_funding_at": "", "funding_total_usd": -1}],
        ),
    )
    invalid_rows = collect_sorted_rows(
        warehouse.read(FAILING_COMPANIES), "funding_total_usd", "broken_rules"
    )
    assert invalid_rows == [
        (-1, ["missing_permalink", "invalid_date", "negative_funding"])
    ]

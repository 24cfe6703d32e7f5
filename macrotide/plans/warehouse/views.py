"""Views over a data folder: three intermediate views that clean and align staging data, and five reporting marts.

Each query registers only its own result as a temporary view. Warehouse views are published in catalog
schemas (see ``publishing``), so these queries cannot overwrite them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, trim, year

from macrotide.functions.text import parse_date
from macrotide.indicators import CPI, GOLD, NASDAQ, PANEL_INDICATORS, SP500, YIELD
from macrotide.plans.events import join_events
from macrotide.plans.funding.companies import load_companies_with_sectors
from macrotide.plans.funding.crises import crisis_funding, funding_summary
from macrotide.plans.series.levels import get_distinct_areas, build_monthly_panel
from macrotide.sources.tables import SourceTables
from macrotide.storage.warehouse import INTERMEDIATE, MART

RATE_CYCLE_INDICATORS = (CPI, YIELD, SP500, GOLD, NASDAQ)


def full_panel(
    observations: DataFrame,
    months: DataFrame,
    indicators: Sequence[str] = PANEL_INDICATORS,
) -> DataFrame:
    """Return the levels of ``indicators`` for every area and every month in the spine."""
    return build_monthly_panel(
        observations, months, indicators, get_distinct_areas(observations)
    )


def rate_cycle_panel(observations: DataFrame, months: DataFrame) -> DataFrame:
    """Build the 10-year yield, CPI, equity index and gold panel. Other indicators are filtered out at the scan."""
    return full_panel(observations, months, RATE_CYCLE_INDICATORS)


def panel_with_events(panel: DataFrame, events: DataFrame) -> DataFrame:
    """Add year and month columns to the panel and left join events on year, repeating each month per event."""
    date_col = col("observation_date")
    with_date_parts = panel.select(
        "area_code",
        date_col,
        year(date_col).alias("year"),
        month(date_col).alias("month"),
        *PANEL_INDICATORS
    )
    return join_events(with_date_parts, events, "year", "left")


def with_trimmed_market(companies: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from the ``market`` column."""
    return companies.withColumn("market", trim("market"))


def companies_with_events(
    companies: DataFrame, events: DataFrame, strict: bool = False
) -> DataFrame:
    """Left join companies to events on first funding year. With ``strict``, an invalid date fails the job."""
    joined = join_events(
        companies, events, year(parse_date("first_funding_at", strict)), "left"
    )
    return joined.withColumnsRenamed(
        {"crisis_event": "event", "crisis_description": "description"}
    )


def sector_returns(performance: DataFrame) -> DataFrame:
    """Select the manually curated sector returns without transforming them."""
    return performance.select(
        "year", "event", "sector", "return_pct", "performance_rank"
    )


@dataclass(frozen=True)
class View:
    """A view definition in a ``layer``. ``inputs`` names the staging tables and upstream views passed to ``build``."""

    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]


VIEWS = {
    "indicator_panel": View(
        INTERMEDIATE, full_panel, ("series_observations", "month_spine")
    ),
    "clean_companies": View(INTERMEDIATE, with_trimmed_market, ("companies",)),
    "funded_in_events": View(
        INTERMEDIATE, companies_with_events, ("companies", "economic_events")
    ),
    "mart_crisis_funding": View(
        MART, crisis_funding, ("clean_companies", "economic_events")
    ),
    "mart_sector_rotation": View(MART, sector_returns, ("sector_performance",)),
    "mart_funding_summary": View(MART, funding_summary, ("mart_crisis_funding",)),
    "mart_economic_indicators": View(
        MART, panel_with_events, ("indicator_panel", "economic_events")
    ),
    "mart_rate_cycles": View(
        MART, rate_cycle_panel, ("series_observations", "month_spine")
    ),
}


def build_view_from_folder(tables: SourceTables, name: str, **options) -> DataFrame:
    """Build a view directly from a data folder, without copying the data into staging tables."""

    def resolve_input(input_name: str) -> DataFrame:
        if input_name in VIEWS:
            return build_view_from_folder(tables, input_name)
        if input_name == "month_spine":
            return tables.months()
        return (
            load_companies_with_sectors(tables)
            if input_name == "companies"
            else tables[input_name]
        )

    return VIEWS[name].build(*map(resolve_input, VIEWS[name].inputs), **options)


def publish_view_from_folder(tables: SourceTables, name: str, **options) -> DataFrame:
    """Build a view with ``build_view_from_folder`` and register it as the temporary view ``name``."""
    df = build_view_from_folder(tables, name, **options)
    df.createOrReplaceTempView(name)
    return df


def indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish eight mixed-frequency series per area, forward filled onto the monthly spine."""
    return publish_view_from_folder(SourceTables(spark, data_dir), "indicator_panel")


def clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all staged companies with sectors assigned and market names trimmed."""
    return publish_view_from_folder(SourceTables(spark, data_dir), "clean_companies")


def funded_in_events(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish all companies joined to the events of their first funding year."""
    return publish_view_from_folder(
        SourceTables(spark, data_dir), "funded_in_events", strict=strict
    )


def mart_crisis_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish US companies first funded in a crisis year, with one row per company and event."""
    return publish_view_from_folder(
        SourceTables(spark, data_dir), "mart_crisis_funding"
    )


def mart_sector_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated sector returns for event years."""
    return publish_view_from_folder(
        SourceTables(spark, data_dir), "mart_sector_rotation"
    )


def mart_funding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish funding and outcomes for crisis-year companies by sector and year, with subtotals."""
    return publish_view_from_folder(
        SourceTables(spark, data_dir), "mart_funding_summary"
    )


def mart_economic_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly panel for all areas, joined to each year's crisis events."""
    return publish_view_from_folder(
        SourceTables(spark, data_dir), "mart_economic_indicators"
    )


def mart_rate_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly panel of the indicators used by the rate-cycle report."""
    return publish_view_from_folder(SourceTables(spark, data_dir), "mart_rate_cycles")

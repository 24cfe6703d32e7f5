"""Sector rotation of startup funding by year and interest rate direction."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    max_by,
    min_by,
    rank,
    struct,
    trunc,
    when,
)

from macrotide.functions.numbers import positive_or_null
from macrotide.functions.text import parse_date, parse_number
from macrotide.indicators import CPI, SP500, YIELD
from macrotide.operators.joins import join_lookup
from macrotide.operators.measures import aggregate_by_period, time_calculations
from macrotide.operators.ordering import whole
from macrotide.operators.spine import monthly_window, lag_months, with_month_no
from macrotide.plans.events import with_event_count
from macrotide.plans.funding.companies import HOME_COUNTRY, load_funded_companies
from macrotide.plans.series.levels import (
    get_distinct_areas,
    build_monthly_panel,
    load_monthly_panel,
)
from macrotide.plans.series.periods import get_calendar_range
from macrotide.sources.tables import SourceTables
from macrotide.storage.scratch import materialize

CONTEXT_INDICATORS = (CPI, YIELD, SP500)


def aggregate_sector_funding(companies: DataFrame, group_col: str) -> DataFrame:
    """Aggregate ``company_count`` and ``total_funding_usd`` by ``group_col`` and sector."""
    return companies.groupBy(group_col, "gics_sector").agg(
        count("*").alias("company_count"),
        F.sum("funding_total_usd").alias("total_funding_usd"),
    )


def compute_sector_shares(companies: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each sector's annual funding share and rank, along with the prior year's values."""
    funding = col("total_funding_usd")
    year_window = Window.partitionBy("funding_year").orderBy(funding.desc())
    prior_year_window = (
        Window.partitionBy("gics_sector").orderBy("funding_year").rangeBetween(-1, -1)
    )
    shares = (
        aggregate_sector_funding(companies, "funding_year")
        .withColumn(
            "funding_share",
            funding / F.sum(funding.cast("double")).over(whole(year_window)),
        )
        .withColumn("sector_rank", rank().over(year_window))
        .withColumn("prior_share", first("funding_share").over(prior_year_window))
        .withColumn("prior_rank", first("sector_rank").over(prior_year_window))
    )
    return with_event_count(shares, events, "funding_year").drop("event_count")


def aggregate_funding_by_period(companies: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate company counts and funding by sector and calendar period, then apply time calculations."""
    date_range = get_calendar_range(calendar)
    first_day = date_range.select("first_day").scalar()
    last_day = date_range.select("last_day").scalar()
    measures = {
        "company_count": count("*"),
        "total_funding_usd": F.sum(col("funding_total_usd").cast("double")),
    }
    companies_in_range = companies.filter(
        col("first_funded_on").between(first_day, last_day)
    )
    period_totals = aggregate_by_period(
        companies_in_range, measures, ["gics_sector"], "first_funded_on"
    )
    results = time_calculations(period_totals, ["gics_sector", "measure"], last_day)
    return results.select(
        "gics_sector", "grain", "period", "measure", "time_calculation", "value"
    )


def curated_returns(performance: DataFrame) -> DataFrame:
    """Parse the manually curated sector returns, dropping rows without a year, sector or numeric return."""
    return performance.select(
        "year", "sector", parse_number("return_pct").alias("return_pct")
    ).dropna()


def get_top_funded_sectors(companies: DataFrame) -> DataFrame:
    """Return total funding and the top-funded non-null sector for each ``year``."""
    funding = col("total_funding_usd")
    sector = col("gics_sector")
    sort_key = when(sector.isNotNull(), struct(-funding, sector))
    return (
        aggregate_sector_funding(companies, "funding_year")
        .groupBy(col("funding_year").alias("year"))
        .agg(
            F.sum(funding).alias("total_funding_usd"),
            min_by(sector, sort_key).alias("top_funded_sector"),
            min_by(funding, sort_key).alias("top_funding_usd"),
        )
    )


def build_yearly_scorecard(performance: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the best and worst stock market sectors and the top-funded startup sector for each event year.

    The two tables use different sector names, so year is the only join key.
    """
    return_pct = col("return_pct")
    sector = col("sector")
    best_and_worst = (
        curated_returns(performance)
        .groupBy("year")
        .agg(
            min_by(sector, struct(-return_pct, sector)).alias("best_sector"),
            F.max(return_pct).alias("best_return_pct"),
            min_by(sector, struct(return_pct, sector)).alias("worst_sector"),
            F.min(return_pct).alias("worst_return_pct"),
        )
    )
    return best_and_worst.join(
        get_top_funded_sectors(companies), "year", "left"
    ).fillna(0, ["total_funding_usd"])


def aggregate_funding_by_yield_direction(
    companies: DataFrame, panel: DataFrame, area: str = HOME_COUNTRY
) -> DataFrame:
    """Aggregate funding by sector and the direction of an area's 10-year yield in the year before first funding."""
    rate = col(YIELD)
    prior_rate = lag_months(YIELD, 12, monthly_window("area_code"))
    direction = (
        when(rate > prior_rate, "rising")
        .when(rate < prior_rate, "falling")
        .when(rate == prior_rate, "flat")
    )
    area_panel = with_month_no(panel.filter(col("area_code") == area))
    directions = area_panel.select(
        "observation_date", direction.alias("rate_direction")
    )
    with_month = companies.withColumn(
        "observation_date", trunc("first_funded_on", "month")
    )
    # Safe to broadcast: a single area has at most one row per month in the date spine.
    joined = with_month.join(broadcast(directions), "observation_date", "left").fillna(
        "unknown", ["rate_direction"]
    )
    funding = col("total_funding_usd")
    share = funding / F.sum(funding.cast("double")).over(
        Window.partitionBy("rate_direction")
    )
    return aggregate_sector_funding(joined, "rate_direction").withColumn(
        "funding_share", share
    )


def with_economic_context(
    companies: DataFrame, areas: DataFrame, panel: DataFrame
) -> DataFrame:
    """Enrich each company with its area's indicators in the first funding month and its inflation-adjusted funding.

    A company's area is its region if present in ``areas``, otherwise its country. The area and indicator lookups grow
    with the data and the join key is skewed to one area, so both are sized before ``join_lookup`` picks a strategy.
    """
    known_areas = materialize(areas)
    company_areas = companies.select(
        "permalink",
        "name",
        "funding_total_usd",
        "region",
        "country_code",
        trunc(parse_date("first_funding_at"), "month").alias("funding_month"),
    )
    for join_key in ("region", "country_code"):
        lookup = known_areas.select(
            col("area_code").alias(join_key), col("area_code").alias(f"{join_key}_area")
        )
        company_areas = join_lookup(company_areas, lookup, [join_key], "left")
    company_areas = company_areas.withColumn(
        "area_code", coalesce("region_area", "country_code_area")
    )

    levels = panel.withColumn(
        "latest_cpi",
        max_by(CPI, "observation_date").over(Window.partitionBy("area_code")),
    )
    levels = materialize(levels.withColumnRenamed("observation_date", "funding_month"))
    return join_lookup(
        company_areas, levels, ["area_code", "funding_month"], "left"
    ).select(
        "permalink",
        "name",
        "funding_total_usd",
        "area_code",
        "funding_month",
        *CONTEXT_INDICATORS,
        (
            col("funding_total_usd")
            * positive_or_null("latest_cpi")
            / positive_or_null(CPI)
        ).alias("real_funding_usd"),
    )


def sector_funding_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector's startup funding share and rank year over year."""
    tables = SourceTables(spark, data_dir)
    return compute_sector_shares(
        load_funded_companies(tables), tables["economic_events"]
    )


def funding_time_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current funding, prior-year funding and the year-over-year change per sector."""
    tables = SourceTables(spark, data_dir)
    return aggregate_funding_by_period(
        load_funded_companies(tables), tables["calendar_days"]
    )


def crisis_year_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event year's best and worst stock market sectors with its top-funded startup sector."""
    tables = SourceTables(spark, data_dir)
    return build_yearly_scorecard(
        tables["sector_performance"], load_funded_companies(tables)
    )


def funding_by_rate_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sector funding in periods of rising and falling interest rates."""
    tables = SourceTables(spark, data_dir)
    home_observations = tables["series_observations"].filter(
        col("area_code") == HOME_COUNTRY
    )
    panel = build_monthly_panel(home_observations, tables.months(), [YIELD])
    return aggregate_funding_by_yield_direction(load_funded_companies(tables), panel)


def company_economic_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company with the yield, CPI and equity index level at its first funding."""
    tables = SourceTables(spark, data_dir)
    areas = get_distinct_areas(tables["series_observations"])
    return with_economic_context(
        tables["companies"], areas, load_monthly_panel(tables, CONTEXT_INDICATORS)
    )

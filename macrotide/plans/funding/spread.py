"""Funding distribution by company, time since founding and geography."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_distinct,
    datediff,
    greatest,
    grouping_id,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    when,
    year,
)

from macrotide.functions.numbers import total, integer_divide
from macrotide.functions.text import parse_date
from macrotide.operators.distributions import ranked_values
from macrotide.operators.ordering import cumulative_frame, whole
from macrotide.operators.rows import with_computed
from macrotide.plans.events import with_event_count
from macrotide.plans.funding.companies import (
    load_funded_companies,
    sector_year_row_type,
    load_companies_with_sectors,
    filter_positive_funding,
)
from macrotide.sources.tables import SourceTables

GEOGRAPHY_COLUMNS = ("country_code", "state_code", "region", "city")

QUANTILES = {"p25_usd": 0.25, "p50_usd": 0.5, "p75_usd": 0.75, "p99_usd": 0.99}

# A KLL sketch of this size is exact for smaller groups and has about 0.1% rank error for larger ones.
SKETCH_SIZE = 4_096


def compute_funding_concentration(companies: DataFrame) -> DataFrame:
    """Compute the Gini coefficient and top-decile share of funding per sector and year.

    In the sum of pairwise differences, each amount is added once per smaller amount and subtracted once per
    larger amount. Ranks therefore give the exact sum without a self-join.
    """
    keys = ["gics_sector", "funding_year"]
    amount = col("funding_total_usd")
    frequency = col("copies")
    count_below = col("below")
    group_size = col("size")
    count_above = group_size - count_below - frequency
    top_decile_count = greatest(
        lit(0), least(frequency, integer_divide(group_size + 9, 10) - count_above)
    )
    pairwise_diff_sum = F.sum(
        (amount * frequency).cast("decimal(19,0)") * (count_below - count_above)
    ).cast("double")
    total_funding = F.sum(amount * frequency)
    return (
        ranked_values(companies, keys, "funding_total_usd")
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("company_count"),
            total_funding.alias("total_funding_usd"),
            (
                pairwise_diff_sum / (F.sum(frequency) * total_funding.cast("double"))
            ).alias("gini"),
            (F.sum(amount * top_decile_count) / total_funding).alias(
                "top_decile_share"
            ),
        )
    )


def estimate_funding_quantiles(companies: DataFrame) -> DataFrame:
    """Estimate funding quartiles and the 99th percentile by sector and year, with subtotals.

    The sketch stores amounts as integers, so each quantile is an observed funding amount.
    """
    sketch = kll_sketch_agg_bigint("funding_total_usd", SKETCH_SIZE)
    quantiles = companies.rollup("gics_sector", "funding_year").agg(
        sector_year_row_type(),
        F.count("*").alias("company_count"),
        *(
            kll_sketch_get_quantile_bigint(sketch, lit(q)).alias(name)
            for name, q in QUANTILES.items()
        ),
    )
    return quantiles.select(
        "row_type", "gics_sector", "funding_year", "company_count", *QUANTILES
    )


def compute_time_to_funding(companies: DataFrame, events: DataFrame) -> DataFrame:
    """Compute exact quantiles of days from founding to first funding, per founding year and sector.

    The window runs over a histogram of whole days, so partition size depends on the date range, not the cohort size.
    """
    keys = ["cohort_year", "gics_sector"]
    wait_days = col("wait_days")
    count = col("count")
    parsed = with_computed(
        companies,
        founded_on=parse_date("founded_at"),
        funded_on=parse_date("first_funding_at"),
    )
    waits = parsed.withColumns(
        {
            "cohort_year": year("founded_on"),
            "wait_days": datediff("funded_on", "founded_on"),
        }
    )
    window = Window.partitionBy(*keys).orderBy(wait_days)
    histogram = (
        waits.filter(wait_days >= 0)
        .groupBy(*keys, wait_days)
        .count()
        .withColumns(
            {
                "reached": F.sum(count).over(cumulative_frame(window)),
                "size": F.sum(count).over(whole(window)),
            }
        )
    )

    def wait_days_at_decile(decile: int) -> Column:
        return F.min(when(10 * col("reached") >= decile * col("size"), wait_days))

    cohorts = histogram.groupBy(*keys).agg(
        F.sum(count).alias("company_count"),
        wait_days_at_decile(5).alias("median_wait_days"),
        wait_days_at_decile(9).alias("p90_wait_days"),
        (total(when(wait_days <= 365, count)) / F.sum(count)).alias(
            "within_year_share"
        ),
    )
    return with_event_count(cohorts, events, "cohort_year").drop("event_count")


def build_geography_rollup(companies: DataFrame, events: DataFrame) -> DataFrame:
    """Roll up total and crisis-year funding at each ``depth``, from global (0) to city (4)."""
    funding = col("funding_total_usd")
    funded = with_event_count(
        filter_positive_funding(companies), events, year(parse_date("first_funding_at"))
    )
    rollup = funded.rollup(*GEOGRAPHY_COLUMNS).agg(
        F.count("*").alias("company_count"),
        count_distinct("permalink").alias("distinct_companies"),
        F.sum(funding).alias("total_funding_usd"),
        total(when(col("is_event_year"), funding)).alias("crisis_funding_usd"),
        (len(GEOGRAPHY_COLUMNS) - bit_count(grouping_id())).alias("depth"),
    )
    return rollup.select("depth", *rollup.columns[:-1])


def funding_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure funding concentration across companies, per sector and year."""
    return compute_funding_concentration(
        load_funded_companies(SourceTables(spark, data_dir))
    )


def approx_funding_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize funding per sector and year with approximate quantiles, which are robust to outliers."""
    return estimate_funding_quantiles(
        load_funded_companies(SourceTables(spark, data_dir))
    )


def time_to_first_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time from founding to first funding, per founding year and sector."""
    tables = SourceTables(spark, data_dir)
    return compute_time_to_funding(
        load_companies_with_sectors(tables), tables["economic_events"]
    )


def funding_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funding by country, state, region and city, with subtotals."""
    tables = SourceTables(spark, data_dir)
    return build_geography_rollup(tables["companies"], tables["economic_events"])

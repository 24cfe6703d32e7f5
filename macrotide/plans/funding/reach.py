"""Approximate distinct company and market counts for any set of years.

Estimates come from small, persisted HyperLogLog sketches, which avoids rescanning the companies table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from macrotide.functions.text import trimmed_or_null
from macrotide.plans.events import get_crisis_years, join_by_year
from macrotide.plans.funding.companies import get_companies_with_funding_date
from macrotide.sources.tables import SourceTables
from macrotide.storage.warehouse import INTERMEDIATE, TableSpec, Warehouse

YEARLY_REACH = TableSpec(
    INTERMEDIATE,
    "yearly_reach",
    "funding_year int, company_rows bigint, companies binary, markets binary",
)

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def build_yearly_sketches(companies: DataFrame) -> DataFrame:
    """Compute the row count and mergeable HLL sketches of permalinks and markets for each funding year."""
    return companies.groupBy("funding_year").agg(
        count("*").alias("company_rows"),
        # HLL sketches ignore empty strings, so add a prefix to count an empty permalink as a distinct value.
        hll_sketch_agg(concat(lit("/"), "permalink"), HLL_LG_CONFIG_K).alias(
            "companies"
        ),
        hll_sketch_agg(trimmed_or_null("market"), HLL_LG_CONFIG_K).alias("markets"),
    )


def estimate_reach_for_years(sketches: DataFrame, years: Sequence[int]) -> DataFrame:
    """Merge the sketches for the given years into a single row of distinct count estimates."""
    return sketches.filter(col("funding_year").isin(list(years))).agg(
        *_reach_aggregates()
    )


def estimate_reach_by_crisis(sketches: DataFrame, events: DataFrame) -> DataFrame:
    """Estimate distinct counts for each named crisis, plus an all-crises row with a null ``crisis_event``."""
    crisis_years = get_crisis_years(events)
    distinct_years = crisis_years.select("year").distinct()
    groups = crisis_years.unionByName(distinct_years, allowMissingColumns=True)
    return (
        join_by_year(sketches, groups, "funding_year")
        .groupBy("crisis_event")
        .agg(*_reach_aggregates())
    )


def approx_crisis_reach(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Persist the yearly sketches and use them to estimate distinct companies and markets per crisis."""
    tables = SourceTables(spark, data_dir)
    sketch_table = Warehouse(spark, location).table(YEARLY_REACH)
    sketch_table.replace(
        build_yearly_sketches(get_companies_with_funding_date(tables["companies"]))
    )
    return estimate_reach_by_crisis(sketch_table.read(), tables["economic_events"])


def _reach_aggregates() -> list[Column]:
    return [
        F.sum("company_rows").alias("company_rows"),
        hll_sketch_estimate(hll_union_agg("companies")).alias("distinct_companies"),
        hll_sketch_estimate(hll_union_agg("markets")).alias("distinct_markets"),
    ]

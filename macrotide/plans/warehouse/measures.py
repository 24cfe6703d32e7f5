"""Reporting-layer measures computed on top of the published marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.indicators import PANEL_INDICATORS
from macrotide.operators.measures import GRAINS, compare_years, sum_by_date, period_end
from macrotide.plans.warehouse.views import (
    RATE_CYCLE_INDICATORS,
    build_view_from_folder,
)
from macrotide.sources.tables import SourceTables


def measure_per_date_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each indicator in the indicator mart by area and month, matching a report's SUM aggregation."""
    mart = build_view_from_folder(
        SourceTables(spark, data_dir), "mart_economic_indicators"
    )
    return sum_by_date(mart, PANEL_INDICATORS, ["area_code"], "observation_date")


def time_yoy_pct(
    spark: SparkSession, data_dir: str, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Return the rate-cycle mart's period-end levels with their prior-year values and year-over-year change."""
    tables = SourceTables(spark, data_dir)
    keys = ["area_code", "measure"]
    mart = build_view_from_folder(tables, "mart_rate_cycles")
    monthly_measures = sum_by_date(
        mart, RATE_CYCLE_INDICATORS, ["area_code"], "observation_date"
    )
    last_month = tables.months().agg(F.max("month_date")).scalar()
    return compare_years(
        period_end(monthly_measures, keys, "observation_date", grains), keys, last_month
    )

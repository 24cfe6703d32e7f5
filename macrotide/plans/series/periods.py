"""Monthly, quarterly and yearly reporting: date dimension, OHLC bars, period-end levels and year-over-year change."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    month,
    quarter,
    sequence,
    trunc,
    year,
)

from macrotide.functions.dates import date_literal
from macrotide.functions.text import parse_date
from macrotide.indicators import CPI, GOLD, NASDAQ, PANEL_INDICATORS, SERIES, SP500
from macrotide.operators.measures import (
    GRAINS,
    compare_range,
    period_end,
    time_calculations,
    with_periods,
)
from macrotide.operators.partitions import HEAVY_TASK_WEIGHT, repartition_by_keys
from macrotide.operators.rows import stack_columns
from macrotide.plans.events import with_event_count
from macrotide.plans.series.levels import load_monthly_panel
from macrotide.plans.series.readings import get_readings
from macrotide.sources.tables import SourceTables

LEVEL_MEASURES = (CPI, GOLD, SP500, NASDAQ)


def parse_calendar_dates(calendar: DataFrame) -> DataFrame:
    """Parse the source calendar into a ``calendar_date`` column, dropping invalid dates."""
    return calendar.select(
        parse_date("observation_date").alias("calendar_date")
    ).dropna()


def get_calendar_range(calendar: DataFrame) -> DataFrame:
    """Return a single row with the source calendar's ``first_day`` and ``last_day``."""
    dates = parse_calendar_dates(calendar)
    return dates.agg(
        F.min("calendar_date").alias("first_day"),
        F.max("calendar_date").alias("last_day"),
    )


def build_gap_free_calendar(calendar: DataFrame) -> DataFrame:
    """Build a daily date dimension over the calendar's range. ``in_source`` is false for dates the source lacks."""
    date_col = col("calendar_date")
    all_dates = get_calendar_range(calendar).select(
        explode(sequence("first_day", "last_day")).alias("calendar_date")
    )
    source_dates = (
        parse_calendar_dates(calendar).distinct().withColumn("listed", lit(True))
    )
    return all_dates.join(source_dates, "calendar_date", "left").select(
        date_col,
        year(date_col).alias("year"),
        quarter(date_col).alias("quarter"),
        month(date_col).alias("month"),
        trunc(date_col, "month").alias("month_start"),
        trunc(date_col, "quarter").alias("quarter_start"),
        add_months(date_col, -12).alias("prior_year_date"),
        col("listed").isNotNull().alias("in_source"),
    )


def compute_ohlc_bars(readings: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Compute the open, high, low, close and mean of each series for every period that has readings."""
    # Most periods contain a single reading, so shuffling the readings is cheaper than shuffling partial aggregates.
    periods = with_periods(
        repartition_by_keys(readings, SERIES, HEAVY_TASK_WEIGHT),
        "observation_date",
        grains,
    )
    return periods.groupBy(*SERIES, "grain", "period").agg(
        count("*").alias("readings"),
        min_by("value", "observation_date").alias("open_value"),
        F.max("value").alias("high_value"),
        F.min("value").alias("low_value"),
        max_by("value", "observation_date").alias("close_value"),
        avg("value").alias("mean_value"),
        F.max("observation_date").alias("close_date"),
    )


def compute_monthly_measures(
    panel: DataFrame, events: DataFrame, measures: Sequence[str] = LEVEL_MEASURES
) -> DataFrame:
    """Compute the ``value`` of each ``measure`` per area and month, matching a report on the indicator mart.

    The mart's event join fans each month out to one row per event in that year, and measures sum the rows for each
    date, so a level is counted once per event. Multiplying by the event count gives the same value without the fan-out.
    """
    measure_exprs = {
        name: col(name) * greatest("event_count", lit(1)) for name in measures
    }
    panel_with_counts = with_event_count(panel, events, year("observation_date"))
    return panel_with_counts.select(
        "area_code",
        "observation_date",
        stack_columns("measure", "value", measure_exprs),
    )


def compute_period_end_measures(
    panel: DataFrame,
    events: DataFrame,
    measures: Sequence[str] = LEVEL_MEASURES,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Return the last date and value from ``compute_monthly_measures`` per area, measure and period."""
    period_ends = period_end(
        compute_monthly_measures(panel, events, measures),
        ["area_code", "measure"],
        "observation_date",
        grains,
    )
    return period_ends.select(
        "area_code", "grain", "period", "measure", "last_date", "value"
    )


def date_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-free date dimension required for prior-year calculations."""
    return build_gap_free_calendar(SourceTables(spark, data_dir)["calendar_days"])


def series_period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to monthly, quarterly and yearly OHLC bars."""
    return compute_ohlc_bars(
        get_readings(SourceTables(spark, data_dir)["series_observations"])
    )


def period_end_levels(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = LEVEL_MEASURES,
    grains: Sequence[str] = GRAINS,
    areas: Sequence[str] | None = None,
    date_from: date = date.min,
    date_to: date = date.max,
) -> DataFrame:
    """Return the last date and value of CPI, gold and equity indices for each month, quarter and year.

    The date range filters whole periods by their start date. It is applied after forward filling, so a filtered
    result is always a subset of the full result.
    """
    tables = SourceTables(spark, data_dir)
    levels = compute_period_end_measures(
        _load_report_panel(tables, measures, areas),
        tables["economic_events"],
        measures,
        grains,
    )
    return levels.filter(
        col("period").between(date_literal(date_from), date_literal(date_to))
    )


def indicator_time_intelligence(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = LEVEL_MEASURES,
    grains: Sequence[str] = GRAINS,
    areas: Sequence[str] | None = None,
    date_from: date = date.min,
    date_to: date = date.max,
) -> DataFrame:
    """Compute the current value, prior-year value and year-over-year change of the period-end levels.

    Accepts the same filters as ``period_end_levels``. Prior-year values are used even if they precede ``date_from``.
    """
    last_month = (
        SourceTables(spark, data_dir).months().agg(F.max("month_date")).scalar()
    )
    levels = period_end_levels(spark, data_dir, measures, grains, areas)
    results = time_calculations(levels, ["area_code", "measure"], last_month)
    filtered = results.filter(
        col("period").between(date_literal(date_from), date_literal(date_to))
    )
    return filtered.select(
        "area_code", "grain", "period", "measure", "time_calculation", "value"
    )


def report_range_measures(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = PANEL_INDICATORS,
    areas: Sequence[str] | None = None,
    grain: str = "year",
    date_from: date = date(1973, 2, 15),
    date_to: date = date(2025, 6, 15),
) -> DataFrame:
    """Compare level measures year over year under a report's filters, clipping each period to the date range."""
    tables = SourceTables(spark, data_dir)
    monthly_measures = compute_monthly_measures(
        _load_report_panel(tables, measures, areas), tables["economic_events"], measures
    )
    return compare_range(
        monthly_measures,
        ["area_code", "measure"],
        "observation_date",
        grain,
        date_from,
        date_to,
    )


def _load_report_panel(
    tables: SourceTables, measures: Sequence[str], areas: Sequence[str] | None
) -> DataFrame:
    if not measures or not set(measures) <= set(PANEL_INDICATORS):
        raise ValueError(
            f"choose one or more measures from {PANEL_INDICATORS}, not {measures}"
        )
    return load_monthly_panel(tables, list(dict.fromkeys(measures)), areas)

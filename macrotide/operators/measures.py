"""Measure aggregation by calendar period, and generic time calculations.

Measures use long format, ``(*keys, grain, period, value)``, so one query plan covers every measure and grain.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_sub,
    greatest,
    lead,
    least,
    max_by,
    struct,
    trunc,
    when,
    year,
)

from macrotide.functions.dates import date_literal
from macrotide.functions.numbers import relative_change
from macrotide.operators.rows import stack_columns

GRAIN_MONTHS = {"month": 1, "quarter": 3, "year": 12}
GRAINS = tuple(GRAIN_MONTHS)

# Maps report labels to the output columns of compare_years.
TIME_CALCULATIONS = {
    "Current Value": "current_value",
    "Prior Year": "prior_year",
    "YoY %": "yoy",
}


def with_periods(
    df: DataFrame, date_col: str, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Expand each row into one row per ``grain``, with ``period`` set to the period's start date."""
    if unknown := set(grains) - set(GRAINS):
        raise ValueError(f"unknown grains {sorted(unknown)}; choose from {GRAINS}")
    return df.select(
        "*",
        stack_columns(
            "grain", "period", {grain: trunc(date_col, grain) for grain in grains}
        ),
    )


def sum_by_date(
    df: DataFrame, measures: Sequence[str], keys: Sequence[str], date_col: str
) -> DataFrame:
    """Sum the measures by key and date, returning one ``(measure, value)`` row per non-null sum."""
    sums = df.groupBy(*keys, date_col).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return _unpivot_measures(sums, [*keys, date_col], measures)


def period_end(
    df: DataFrame, keys: Sequence[str], date_col: str, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Return the last non-null ``value`` of each period and its ``last_date``, for semi-additive measures.

    A value is the last in its period if no later value in the same year falls within that period. Checking the next
    row needs only one sort for all grains and avoids holding aggregation state for every period in a task.
    """
    next_row = lead(struct(date_col)).over(
        Window.partitionBy(*keys, year(date_col)).orderBy(date_col)
    )
    ordered = df.filter(col("value").isNotNull()).withColumn("_next", next_row)
    is_last = col("_next").isNull() | (
        col("_next")[date_col] >= add_months("period", _months_in_grain("grain"))
    )
    last_rows = with_periods(ordered, date_col, grains).filter(is_last)
    dated_value = when(col(date_col).isNotNull(), col("value"))
    return last_rows.select(
        *keys,
        "grain",
        "period",
        col(date_col).alias("last_date"),
        dated_value.alias("value"),
    )


def aggregate_by_period(
    df: DataFrame,
    measures: Mapping[str, Column],
    keys: Sequence[str],
    date_col: str,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Evaluate named aggregate expressions per period, returning one ``(measure, value)`` row for each."""
    group_cols = [*keys, "grain", "period"]
    aggs = [measure.alias(name) for name, measure in measures.items()]
    return _unpivot_measures(
        with_periods(df, date_col, grains).groupBy(*group_cols).agg(*aggs),
        group_cols,
        list(measures),
    )


def compare_years(df: DataFrame, keys: Sequence[str], end_date: Column) -> DataFrame:
    """Return each period's ``current_value``, its ``prior_year`` value and the relative change ``yoy``.

    Each value is assigned to its own period and to the same period a year later, if that starts by ``end_date``.
    This scans the input once, and a period with no current value still shows the decline from the prior year.
    """
    periods_by_role = {"current": col("period"), "prior": add_months("period", 12)}
    stacked = df.select(
        *keys, "grain", "value", stack_columns("role", "period", periods_by_role)
    )
    role = col("role")
    pivoted = (
        stacked.filter(col("period") <= end_date)
        .groupBy(*keys, "grain", "period")
        .agg(
            F.max(when(role == "current", col("value"))).alias("current_value"),
            F.max(when(role == "prior", col("value"))).alias("prior_year"),
        )
    )
    return pivoted.withColumn("yoy", relative_change("current_value", "prior_year"))


def compare_range(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    grain: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Compare the latest monthly ``value`` in each ``cell`` of a date range with the same dates a year earlier.

    There is one cell per ``period`` of the grain, clipped to the range, plus a ``total`` for the whole range. Prior
    values are included even if they predate the range. The total is rolled up from the periods to avoid a second scan.
    """
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {GRAINS}")
    start_date, end_date, report_date, role = (
        date_literal(start_date),
        date_literal(end_date),
        col("filed_on"),
        col("role"),
    )
    dates_by_role = {"current": col(date_col), "prior": add_months(date_col, 12)}
    observation = struct(col(date_col).alias("day"), "value")
    periods = (
        df.filter(col("value").isNotNull())
        .select("*", stack_columns("role", "filed_on", dates_by_role))
        .filter(report_date.between(start_date, end_date))
        .groupBy(*keys, trunc(report_date, grain).alias("start"))
        .agg(
            *(
                F.max(when(role == name, observation)).alias(name)
                for name in dates_by_role
            )
        )
    )

    def clip_span(start: Column, end: Column) -> Column:
        return struct(
            greatest(start, start_date).alias("date_from"),
            least(end, end_date).alias("date_to"),
        )

    period = clip_span(
        col("start"), date_sub(add_months("start", GRAIN_MONTHS[grain]), 1)
    )
    cells = periods.select(
        "*",
        stack_columns(
            "cell", "span", {"period": period, "total": clip_span(start_date, end_date)}
        ),
    )
    return (
        cells.groupBy(*keys, "cell", "span.date_from", "span.date_to")
        .agg(
            F.max("current.day").alias("last_date"),
            max_by("current.value", "current.day").alias("current_value"),
            max_by("prior.value", "prior.day").alias("prior_value"),
        )
        .withColumn("yoy", relative_change("current_value", "prior_value"))
    )


def time_calculations(
    df: DataFrame, keys: Sequence[str], end_date: Column
) -> DataFrame:
    """Unpivot ``compare_years`` into one labelled ``(time_calculation, value)`` row per non-null result."""
    results = {label: col(name) for label, name in TIME_CALCULATIONS.items()}
    compared = compare_years(df, keys, end_date)
    unpivoted = compared.select(
        *keys, "grain", "period", stack_columns("time_calculation", "value", results)
    )
    return unpivoted.filter(col("value").isNotNull())


def _months_in_grain(grain_col: str) -> Column:
    return coalesce(
        *(when(col(grain_col) == name, months) for name, months in GRAIN_MONTHS.items())
    )


def _unpivot_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    values = {name: col(name).cast("double") for name in measures}
    return df.select(*keys, stack_columns("measure", "value", values)).filter(
        col("value").isNotNull()
    )

"""Time series models: inflation forecasting and trend-cycle decomposition."""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    dayofmonth,
    exp,
    explode,
    expr,
    inline,
    lit,
    log,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from macrotide.functions.numbers import clip, log_return
from macrotide.indicators import CPI, DEBT, SERIES, MARKET_INDICATORS
from macrotide.operators.rows import create_small_df
from macrotide.operators.sequences import hodrick_prescott
from macrotide.operators.spine import monthly_window, lag_months, with_month_no
from macrotide.plans.models.registry import report_score
from macrotide.plans.series.levels import get_level_readings, load_monthly_levels
from macrotide.sources.tables import SourceTables
from macrotide.storage.scratch import materialize
from macrotide.storage.warehouse import Warehouse

# Lookback periods, in months, for the forecast's annualised inflation features.
LOOKBACKS = (1, 3, 12)

# Annual log rates beyond this magnitude are treated as data errors: excluded from training and clipped as inputs.
MAX_INFLATION = 0.5

# Shrinks the fit towards the naive forecast (last year's inflation) when training data is scarce.
RIDGE_PENALTY = 1e-3

# The standard Hodrick-Prescott smoothing parameter for monthly data.
MONTHLY_SMOOTHING = 14_400.0


def backtest_inflation(
    warehouse: Warehouse, readings: DataFrame, first_origin: str = "2010-01-01"
) -> DataFrame:
    """Backtest 12-month CPI forecasts for each area and origin month, without look-ahead bias.

    The model is a linear correction to last year's inflation, pooled over all areas and refitted for every
    origin month. An example enters the training set in the month its outcome is observed.
    """
    history = materialize(_build_price_history(readings))
    price = col("value")
    naive_rate = clip("inflation_12", -MAX_INFLATION, MAX_INFLATION)
    rates = [col(f"inflation_{months}") for months in LOOKBACKS]
    features = [
        lit(1.0),
        *(
            when(F.abs(rate) < MAX_INFLATION, rate).otherwise(naive_rate)
            for rate in rates
        ),
    ]
    actual_rate = log_return("actual_cpi", price)
    train = history.filter(
        (F.abs(actual_rate) < MAX_INFLATION) & (F.abs(naive_rate) < MAX_INFLATION)
    )
    last_month = history.agg(F.max("month_no")).first()[0] or 0
    weights = _fit_expanding_ridge(
        train, col("month_no") + 12, features, actual_rate - naive_rate, last_month
    )

    origins = history.filter(col("origin_month") >= first_origin)
    correction = zeroifnull(
        sum(col("weights")[index] * feature for index, feature in enumerate(features))
    )
    forecasts = origins.join(broadcast(weights), "month_no", "left").select(
        "area_code",
        "origin_month",
        (price * price / col("ago_12")).alias("naive_cpi"),
        "actual_cpi",
        (
            price * exp(clip(naive_rate + correction, -MAX_INFLATION, MAX_INFLATION))
        ).alias("forecast_cpi"),
    )
    median_errors = [
        percentile_approx(F.abs(col(name) / col("actual_cpi") - 1), 0.5)
        for name in ("forecast_cpi", "naive_cpi")
    ]
    metrics = forecasts.agg(count("actual_cpi"), *median_errors).first()
    report_score(warehouse, "inflation_forecast", "median_error", *metrics)
    return forecasts


def decompose_trend_cycle(
    levels: DataFrame, smoothing: float = MONTHLY_SMOOTHING
) -> DataFrame:
    """Compute the Hodrick-Prescott ``trend`` and level-to-trend ratio for each series' positive levels.

    A series has at most one level per spine month, so it is small enough to pass to the solver as a single array.
    """
    points = sort_array(
        collect_list(
            struct("observation_date", "level", log("level").alias("log_level"))
        )
    )
    series = levels.filter(col("level") > 0).groupBy(*SERIES).agg(points.alias("point"))
    smoothed = series.withColumn(
        "log_trend", hodrick_prescott("point.log_level", smoothing)
    )
    level = col("point.level")
    trend = exp("log_trend")
    return smoothed.select(*SERIES, inline(arrays_zip("point", "log_trend"))).select(
        *SERIES,
        "point.observation_date",
        level,
        trend.alias("trend"),
        (level / trend).alias("cycle_ratio"),
    )


def inflation_forecast_backtest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return 12-month CPI forecasts for every origin month since 2010, with the naive forecast and actual value."""
    readings = get_level_readings(
        SourceTables(spark, data_dir)["series_observations"], [CPI]
    )
    return backtest_inflation(Warehouse(spark, location), readings)


def series_trend_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the CPI, equity, gold, currency and debt series into trend and cycle."""
    return decompose_trend_cycle(
        load_monthly_levels(
            SourceTables(spark, data_dir), [CPI, *MARKET_INDICATORS, DEBT]
        )
    )


def _build_price_history(readings: DataFrame) -> DataFrame:
    """Return monthly prices with trailing inflation rates and a 12-month lead, dropping rows with no 12-month lag."""
    area_window = monthly_window("area_code")
    price = col("value")
    monthly = with_month_no(
        readings.filter((price > 0) & (dayofmonth("observation_date") == 1))
    )
    history = monthly.select(
        "area_code",
        "month_no",
        col("observation_date").alias("origin_month"),
        price,
        lag_months(price, -12, area_window).alias("actual_cpi"),
        *(
            lag_months(price, months, area_window).alias(f"ago_{months}")
            for months in LOOKBACKS
        ),
    )
    rates = {
        f"inflation_{months}": log_return(price, f"ago_{months}") * (12 / months)
        for months in LOOKBACKS
    }
    return history.filter(col("ago_12").isNotNull()).withColumns(rates)


def _fit_expanding_ridge(
    train: DataFrame,
    available_month: Column,
    features: list[Column],
    target: Column,
    last_month: int,
) -> DataFrame:
    """Fit ridge ``weights`` for each ``month_no`` up to ``last_month``, using only the rows available by that month.

    Spark sums the normal equations per month. Only those sums are collected, one small row per calendar month.
    """
    num_features = len(features)
    terms = train.select(
        available_month.alias("month"),
        *(term.alias(f"x{i}") for i, term in enumerate([*features, target])),
    )
    cross_products = [
        expr(f"sum(x{i} * x{j})")
        for i, j in itertools.product(range(num_features), range(num_features + 1))
    ]
    monthly_sums = {
        month: np.reshape(sums, (num_features, -1))
        for month, *sums in terms.groupBy("month").agg(*cross_products).collect()
    }
    normal_eqs = RIDGE_PENALTY * np.eye(num_features, num_features + 1)
    fits = []
    for month, next_month in itertools.pairwise(
        [*sorted(monthly_sums), last_month + 1]
    ):
        normal_eqs += monthly_sums[month]
        fits.append(
            (
                month,
                next_month - 1,
                np.linalg.solve(
                    normal_eqs[:, :num_features], normal_eqs[:, num_features]
                ).tolist(),
            )
        )
    intervals = create_small_df(
        train.sparkSession, fits, "first int, last int, weights array<double>"
    )
    return intervals.select(
        explode(sequence("first", "last")).alias("month_no"), "weights"
    )

"""Interest rate cycles, asset sensitivity to rates and government interest costs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    first,
    last,
    lit,
    max_by,
    min_by,
    months_between,
    row_number,
    struct,
    try_divide,
    var_pop,
    when,
    year,
)

from macrotide.functions.numbers import correlation, log_return, positive_ratio, varies
from macrotide.indicators import (
    ASSETS,
    CPI,
    DEBT,
    DOLLAR,
    INTEREST_PAYMENTS,
    POLICY_RATE,
    SP500,
    YIELD,
)
from macrotide.operators.ordering import before, cumulative_frame
from macrotide.operators.rows import stack_columns
from macrotide.operators.spine import monthly_window, lag_months, with_month_no
from macrotide.plans.events import with_event_count
from macrotide.plans.series.levels import load_monthly_levels, load_monthly_panel
from macrotide.plans.series.readings import get_year_end_values
from macrotide.sources.tables import SourceTables

# Minimum number of monthly observations required to report a correlation or regression.
MIN_MONTHS = 24

# Two predictors are treated as collinear above this squared correlation.
MAX_COLLINEARITY = 0.999


def detect_rate_phases(panel: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Split each area's months into alternating phases of rising and falling 10-year yields.

    Direction is based on the year-over-year yield change. Where that change is zero or null, the previous
    direction is forward-filled.
    """
    area_window = monthly_window("area_code")
    month = col("observation_date")
    rate = col(YIELD)
    yoy_direction = when(rate > col("year_ago"), "rising").when(
        rate < col("year_ago"), "falling"
    )
    is_phase_start = ~col("direction").eqNullSafe(F.lag("direction").over(area_window))
    phase_months = (
        with_month_no(panel)
        .withColumn("year_ago", lag_months(rate, 12, area_window))
        .withColumn(
            "direction",
            last(yoy_direction, ignorenulls=True).over(cumulative_frame(area_window)),
        )
        .filter(col("direction").isNotNull())
        .withColumn("turns", is_phase_start)
        .withColumn(
            "start_month",
            F.max(when(col("turns"), month)).over(cumulative_frame(area_window)),
        )
    )
    phases = phase_months.groupBy("area_code", "start_month", "direction").agg(
        F.max(month).alias("end_month"),
        count("*").cast("int").alias("months"),
        min_by(rate, month).alias("start_rate"),
        max_by(rate, month).alias("end_rate"),
        F.min(rate).alias("low_rate"),
        F.max(rate).alias("high_rate"),
        *extra_aggs,
    )
    return phases.select(
        "area_code", "start_month", "end_month", "direction", *phases.columns[4:]
    )


def compute_phase_returns(
    panel: DataFrame, assets: Sequence[str] = ASSETS
) -> DataFrame:
    """Compute each asset's total and annualized return per rate phase, ranked within the phase."""
    growth_aggs = [
        positive_ratio(
            max_by(asset, "observation_date"), min_by(asset, "observation_date")
        ).alias(asset)
        for asset in assets
    ]
    phases = detect_rate_phases(panel, *growth_aggs).filter(
        col("end_month") > col("start_month")
    )
    growth_factor = col("growth")
    unpivoted = phases.select("*", stack_columns("asset", "growth", assets))
    phase_window = Window.partitionBy("area_code", "start_month").orderBy(
        growth_factor.desc(), "asset"
    )
    return unpivoted.filter(growth_factor.isNotNull()).select(
        "area_code",
        "start_month",
        "asset",
        "end_month",
        "direction",
        (growth_factor - 1).alias("total_return"),
        (
            F.pow(growth_factor, 12 / months_between("end_month", "start_month")) - 1
        ).alias("annual_return"),
        row_number().over(phase_window).alias("asset_rank"),
    )


def compute_monthly_changes(panel: DataFrame, price_cols: Sequence[str]) -> DataFrame:
    """Compute month-over-month changes: first differences for the yield and log returns for ``price_cols``."""
    area_window = monthly_window("area_code")
    previous = lag_months(struct(YIELD, *price_cols), 1, area_window)
    lagged = with_month_no(panel).withColumn("previous", previous)
    return lagged.select(
        "area_code",
        "month_no",
        (col(YIELD) - col(f"previous.{YIELD}")).alias(YIELD),
        *(log_return(name, f"previous.{name}").alias(name) for name in price_cols),
    )


def compute_lagged_correlations(
    panel: DataFrame, assets: Sequence[str] = ASSETS, max_lag: int = 12
) -> DataFrame:
    """Correlate yield changes with returns 0 to ``max_lag`` months later, per area and asset."""
    area_window = monthly_window("area_code")
    lags = range(max_lag + 1)
    lagged = compute_monthly_changes(panel, assets).withColumns(
        {f"lag_{lag}": lag_months(YIELD, lag, area_window) for lag in lags}
    )
    pairs = (
        lagged.select("*", stack_columns("asset", "gain", assets))
        .select(
            "*",
            stack_columns(
                "lag_months", "move", {lag: col(f"lag_{lag}") for lag in lags}
            ),
        )
        .filter(col("gain").isNotNull() & col("move").isNotNull())
    )
    results = pairs.groupBy("area_code", "asset", "lag_months").agg(
        count("*").alias("pairs"), correlation("move", "gain").alias("correlation")
    )
    return results.filter(col("pairs") >= MIN_MONTHS)


def fit_rate_sensitivities(
    panel: DataFrame, assets: Sequence[str] = ASSETS
) -> DataFrame:
    """Fit an OLS regression of monthly returns on yield and currency changes, per area and asset.

    With two predictors the normal equations have a closed-form solution, so one aggregation of moments fits all models.
    """
    monthly_changes = compute_monthly_changes(panel, [*assets, DOLLAR]).select(
        "area_code",
        col(YIELD).alias("rate"),
        col(DOLLAR).alias("dollar"),
        stack_columns("asset", "gain", assets),
    )
    rate_variance = var_pop("rate")
    dollar_variance = var_pop("dollar")
    rate_dollar_cov = covar_pop("rate", "dollar")
    rate_return_cov = covar_pop("rate", "gain")
    dollar_return_cov = covar_pop("dollar", "gain")
    determinant = rate_variance * dollar_variance - rate_dollar_cov * rate_dollar_cov
    rate_beta = try_divide(
        rate_return_cov * dollar_variance - dollar_return_cov * rate_dollar_cov,
        determinant,
    )
    dollar_beta = try_divide(
        dollar_return_cov * rate_variance - rate_return_cov * rate_dollar_cov,
        determinant,
    )
    is_identifiable = (
        varies("rate")
        & varies("dollar")
        & varies("gain")
        & (
            rate_dollar_cov * rate_dollar_cov
            < MAX_COLLINEARITY * rate_variance * dollar_variance
        )
    )
    fits = (
        monthly_changes.dropna()
        .groupBy("area_code", "asset")
        .agg(
            count("*").alias("months"),
            (avg("gain") - rate_beta * avg("rate") - dollar_beta * avg("dollar")).alias(
                "intercept"
            ),
            rate_beta.alias("rate_beta"),
            dollar_beta.alias("dollar_beta"),
            try_divide(
                rate_beta * rate_return_cov + dollar_beta * dollar_return_cov,
                var_pop("gain"),
            ).alias("r_squared"),
            is_identifiable.alias("identifiable"),
        )
    )
    return fits.filter(col("identifiable") & (col("months") >= MIN_MONTHS)).drop(
        "identifiable"
    )


def compute_interest_burden(observations: DataFrame) -> DataFrame:
    """Return each area's annual interest payments and their nominal and real growth, along with debt and yield."""
    payments = col(INTEREST_PAYMENTS)
    annual_values = get_year_end_values(
        observations, [INTEREST_PAYMENTS, DEBT, YIELD, CPI]
    ).filter(payments.isNotNull())
    area_window = Window.partitionBy("area_code").orderBy("year")

    def yoy_growth(amount: Column) -> Column:
        return (
            positive_ratio(amount, first(amount).over(area_window.rangeBetween(-1, -1)))
            - 1
        )

    return annual_values.select(
        "area_code",
        "year",
        payments.alias("interest_payments"),
        DEBT,
        YIELD,
        yoy_growth(payments).alias("growth"),
        yoy_growth(positive_ratio(payments, CPI)).alias("real_growth"),
        coalesce(payments > F.max(payments).over(before(area_window)), lit(True)).alias(
            "is_record"
        ),
    )


def detect_curve_inversions(
    levels: DataFrame, events: DataFrame, max_age_months: int = 6
) -> DataFrame:
    """Find runs of consecutive date spine months in which an area's policy rate exceeded its 10-year yield.

    ``share_return`` is the 12-month equity return from the start of the inversion, and ``event_next_year`` flags a
    crisis in the following year. Levels are forward-filled indefinitely, so values older than ``max_age_months`` are
    treated as null. This stops a stale series from starting or extending an inversion, or producing a return.
    """
    fresh_level = when(col("age_months") <= max_age_months, col("level"))
    pivot_cols = (
        F.max(when(col("indicator") == name, fresh_level)).alias(name)
        for name in (YIELD, POLICY_RATE, SP500)
    )
    panel = (
        levels.repartition("area_code")
        .groupBy("area_code", "observation_date")
        .agg(*pivot_cols)
    )
    area_window = monthly_window("area_code")
    month = col("observation_date")
    spread = col(YIELD) - col(POLICY_RATE)
    is_inverted = (spread < 0).eqNullSafe(True)
    with_run_ids = with_month_no(panel).withColumns(
        {
            "run": count_if(~is_inverted).over(cumulative_frame(area_window)),
            "shares_later": lag_months(SP500, -12, area_window),
        }
    )
    inversions = (
        with_run_ids.filter(is_inverted)
        .groupBy("area_code", "run")
        .agg(
            F.min(month).alias("start_month"),
            F.max(month).alias("end_month"),
            count("*").cast("int").alias("months"),
            F.min(spread).alias("deepest_spread"),
            min_by(positive_ratio("shares_later", SP500) - 1, month).alias(
                "share_return"
            ),
        )
    )
    flagged = with_event_count(inversions, events, year("start_month") + 1)
    return flagged.drop("run", "event_count").withColumnRenamed(
        "is_event_year", "event_next_year"
    )


def rate_cycle_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's phases of rising and falling 10-year yields."""
    return detect_rate_phases(
        load_monthly_panel(SourceTables(spark, data_dir), [YIELD])
    )


def rate_cycle_asset_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and rank equity and gold returns within each rate phase."""
    return compute_phase_returns(
        load_monthly_panel(SourceTables(spark, data_dir), [YIELD, *ASSETS])
    )


def rate_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged correlations of 10-year yield changes with equity and gold returns."""
    return compute_lagged_correlations(
        load_monthly_panel(SourceTables(spark, data_dir), [YIELD, *ASSETS])
    )


def rate_sensitivity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of monthly returns to yield and currency changes, per area and asset."""
    return fit_rate_sensitivities(
        load_monthly_panel(SourceTables(spark, data_dir), [YIELD, DOLLAR, *ASSETS])
    )


def interest_burden_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual government interest costs with debt, yields and inflation-adjusted growth."""
    return compute_interest_burden(SourceTables(spark, data_dir)["series_observations"])


def yield_curve_inversions(
    spark: SparkSession, data_dir: str, max_age_months: int = 6
) -> DataFrame:
    """Return yield curve inversions, a leading recession indicator, with subsequent equity returns and crisis flags."""
    tables = SourceTables(spark, data_dir)
    return detect_curve_inversions(
        load_monthly_levels(tables, [YIELD, POLICY_RATE, SP500]),
        tables["economic_events"],
        max_age_months,
    )

"""Drawdowns, volatility and tail risk of market series at their native frequency. Non-positive prices are ignored."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    floor,
    lag,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    regr_sxx,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from macrotide.functions.numbers import log_return
from macrotide.indicators import ASSETS, SERIES, EQUITY_INDICES, MARKET_INDICATORS
from macrotide.operators.ordering import before, cumulative_frame
from macrotide.operators.partitions import HEAVY_TASK_WEIGHT, repartition_by_keys
from macrotide.operators.sequences import turning_points
from macrotide.plans.events import climate, with_event_count
from macrotide.plans.series.readings import series_date_window, get_readings
from macrotide.sources.tables import SourceTables

TAIL_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def compute_drawdowns(readings: DataFrame) -> DataFrame:
    """Return the peak, trough, depth and recovery date of each drawdown from a record high."""
    value = col("value")
    date = col("observation_date")
    preceding_window = before(series_date_window())
    # Assign each row to the latest peak strictly before it, so a recovery is grouped with the drawdown it ends.
    with_peaks = (
        repartition_by_keys(_filter_positive_prices(readings), SERIES)
        .withColumn("peak_value", F.max(value).over(preceding_window))
        .withColumn("under_water", coalesce(value < col("peak_value"), lit(False)))
        .withColumn(
            "peak_date", F.max(when(~col("under_water"), date)).over(preceding_window)
        )
    )
    drawdowns = with_peaks.groupBy(*SERIES, "peak_date", "peak_value").agg(
        F.min(struct(value, date)).alias("trough"),
        F.max(when(~col("under_water"), date)).alias("recovery_date"),
    )
    trough = col("trough.value")
    peak = col("peak_value")
    return drawdowns.filter(trough < peak).select(
        *SERIES,
        "peak_date",
        peak,
        col("trough.observation_date").alias("trough_date"),
        trough.alias("trough_value"),
        (1 - trough / peak).alias("depth"),
        "recovery_date",
    )


def compute_trailing_volatility(readings: DataFrame, days: int = 365) -> DataFrame:
    """Compute log returns, plus the mean price and standard deviation of returns over the trailing ``days``.

    Spark recomputes a sliding frame for every row. To avoid that, dates are bucketed into blocks of ``days``, so each
    frame is a suffix of the previous block plus a prefix of the current one. Both are running aggregates. Merging their
    moments (Chan et al., 1979) takes linear time and stays numerically stable despite outliers from misplaced decimals.
    """
    epoch_day = unix_date("observation_date")
    is_carryover = col("lent")
    returns = (
        repartition_by_keys(
            _filter_positive_prices(readings), SERIES, HEAVY_TASK_WEIGHT
        )
        .withColumn("previous", lag("value").over(series_date_window()))
        .select(
            *SERIES,
            "observation_date",
            "value",
            log_return("value", "previous").alias("log_return"),
        )
        .withColumn("lent", explode(array(lit(False), lit(True))))
        .withColumns(
            {
                "block": floor(epoch_day / days) + is_carryover.cast("int"),
                "place": pmod(epoch_day, lit(days)),
            }
        )
    )
    block_window = Window.partitionBy(*SERIES, "block")
    partial_moments = (
        returns.withColumn(
            "old",
            _window_moments(
                is_carryover,
                cumulative_frame(block_window.orderBy(desc("place"), is_carryover)),
            ),
        )
        .filter(~is_carryover)
        .withColumn(
            "new",
            _window_moments(
                ~is_carryover, cumulative_frame(block_window.orderBy("place"))
            ),
        )
    )
    suffix, prefix = col("old"), col("new")
    price_count = suffix["prices"] + prefix["prices"]
    return_count = suffix["count"] + prefix["count"]
    correction = try_divide(
        (suffix["mean"] - prefix["mean"]) ** 2 * suffix["count"] * prefix["count"],
        return_count,
    )
    sum_of_squares = (
        zeroifnull(suffix["squares"])
        + zeroifnull(prefix["squares"])
        + zeroifnull(correction)
    )
    return partial_moments.select(
        *SERIES,
        "observation_date",
        "log_return",
        price_count.alias("window_readings"),
        ((zeroifnull(suffix["sum"]) + prefix["sum"]) / price_count).alias(
            "moving_average"
        ),
        when(return_count > 1, sqrt(sum_of_squares / (return_count - 1))).alias(
            "volatility"
        ),
    )


def detect_turning_points(
    readings: DataFrame, bear_ratio: float = 0.8, bull_ratio: float = 1.2
) -> DataFrame:
    """Find the peaks and troughs that separate bull and bear markets.

    A peak is confirmed by a price at or below ``bear_ratio`` times the peak, and a trough by a price at or above
    ``bull_ratio`` times the trough. Each turning point depends on the previous one, so each series (at most one
    price per day) is collected into an array and scanned sequentially.
    """
    history = sort_array(collect_list(struct("observation_date", "value")))
    series = (
        repartition_by_keys(_filter_positive_prices(readings), SERIES)
        .groupBy(*SERIES)
        .agg(history.alias("history"))
    )
    exploded_points = posexplode(
        turning_points("history", bear_ratio, bull_ratio)
    ).alias("index", "turn")
    index = col("index")
    return series.select(*SERIES, exploded_points).select(
        *SERIES,
        (index + 1).alias("turn_no"),
        when(index % 2 == 0, "peak").otherwise("trough").alias("kind"),
        "turn.*",
    )


def estimate_return_quantiles(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Estimate daily and monthly return quantiles across all areas, for crisis and non-crisis years."""
    series_window = series_date_window()
    date = col("observation_date")
    gap_days = datediff(date, lag(date).over(series_window))
    returns = repartition_by_keys(_filter_positive_prices(readings), SERIES).select(
        "indicator",
        date,
        when(gap_days <= 7, "daily")
        .when(gap_days.between(28, 31), "monthly")
        .alias("horizon"),
        (col("value") / lag("value").over(series_window) - 1).alias("gain"),
    )
    flagged = with_event_count(
        returns.filter(col("horizon").isNotNull()), events, year(date)
    )
    quantiles = flagged.groupBy("indicator", "horizon", climate()).agg(
        count("*").alias("return_count"),
        percentile_approx(
            "gain", list(TAIL_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("tails"),
    )
    return quantiles.withColumns(
        {name: col("tails")[index] for index, name in enumerate(TAIL_QUANTILES)}
    ).drop("tails")


def asset_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all equity and gold drawdowns from record highs."""
    return compute_drawdowns(
        get_readings(SourceTables(spark, data_dir)["series_observations"], ASSETS)
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing one-year moving average and volatility of each market series."""
    return compute_trailing_volatility(
        get_readings(
            SourceTables(spark, data_dir)["series_observations"], MARKET_INDICATORS
        )
    )


def bull_bear_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bull and bear market turning points for each equity index, using the 20% rule."""
    return detect_turning_points(
        get_readings(
            SourceTables(spark, data_dir)["series_observations"], EQUITY_INDICES
        )
    )


def approx_return_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tail quantiles of asset returns between crisis and non-crisis years."""
    tables = SourceTables(spark, data_dir)
    return estimate_return_quantiles(
        get_readings(tables["series_observations"], MARKET_INDICATORS),
        tables["economic_events"],
    )


def _filter_positive_prices(readings: DataFrame) -> DataFrame:
    return readings.filter(col("value") > 0)


def _window_moments(condition: Column, frame: WindowSpec) -> Column:
    """Return a struct of statistics for the rows in ``frame`` that match ``condition``.

    It holds the count and sum of prices, and the count, mean and sum of squared deviations of log returns.
    """
    price = when(condition, col("value"))
    price_return = when(condition, col("log_return"))
    return struct(
        count(price).over(frame).alias("prices"),
        F.sum(price).over(frame).alias("sum"),
        count(price_return).over(frame).alias("count"),
        avg(price_return).over(frame).alias("mean"),
        regr_sxx(price_return, price_return).over(frame).alias("squares"),
    )

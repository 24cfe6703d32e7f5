"""Asset performance in crises, inflation-adjusted indexes and gold/currency divergence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    max_by,
    min_by,
    row_number,
    when,
    year,
)

from macrotide.functions.numbers import positive_ratio
from macrotide.indicators import ASSETS, CPI, DOLLAR, GOLD, MARKET_INDICATORS
from macrotide.operators.ordering import cumulative_frame
from macrotide.operators.rows import stack_columns
from macrotide.operators.spine import monthly_window, lag_months, with_month_no
from macrotide.plans.events import get_episode_years, join_by_year
from macrotide.plans.series.levels import load_monthly_panel
from macrotide.sources.tables import SourceTables


def compute_episode_performance(
    panel: DataFrame, events: DataFrame, assets: Sequence[str] = MARKET_INDICATORS
) -> DataFrame:
    """Compute each asset's total return and maximum drawdown per area and crisis episode, ranked by return."""
    level = col("level")
    month = col("observation_date")
    keys = ["area_code", "crisis_event", "first_year", "asset", "last_year"]
    running_max = F.max(level).over(
        cumulative_frame(Window.partitionBy(*keys).orderBy(month))
    )
    results = (
        join_by_year(panel, get_episode_years(events), year(month))
        .select("*", stack_columns("asset", "level", assets))
        .filter(level > 0)
        .withColumn("drawdown", 1 - level / running_max)
        .groupBy(*keys)
        .agg(
            (max_by(level, month) / min_by(level, month) - 1).alias("total_return"),
            F.max("drawdown").alias("max_drawdown"),
            count("*").alias("months"),
        )
    )
    episode_window = Window.partitionBy("area_code", "crisis_event", "first_year")
    rank = row_number().over(episode_window.orderBy(desc("total_return"), "asset"))
    return (
        results.filter(col("months") >= 2).drop("months").withColumn("asset_rank", rank)
    )


def compute_rebased_indexes(
    panel: DataFrame, assets: Sequence[str] = ASSETS
) -> DataFrame:
    """Compute nominal and real indexes, rebased to 100 at each asset's first month with a positive price and CPI."""
    level, cpi = col("level"), col(CPI)
    unpivoted = panel.select("*", stack_columns("asset", "level", assets))
    asset_window = cumulative_frame(
        Window.partitionBy("area_code", "asset").orderBy("observation_date")
    )
    nominal_index = 100 * level / first(level).over(asset_window)
    return unpivoted.filter((level > 0) & (cpi > 0)).select(
        "area_code",
        "asset",
        "observation_date",
        first("observation_date").over(asset_window).alias("base_month"),
        nominal_index.alias("nominal_index"),
        (nominal_index * first(cpi).over(asset_window) / cpi).alias("real_index"),
    )


def compare_gold_to_currency(panel: DataFrame) -> DataFrame:
    """Compute year-over-year gold and currency changes, counting consecutive months of gold up and currency down."""
    area_window = monthly_window("area_code")
    month_no = col("month_no")
    yoy_changes = (
        with_month_no(panel)
        .withColumns(
            {
                "gold_ago": lag_months(GOLD, 12, area_window),
                "dollar_ago": lag_months(DOLLAR, 12, area_window),
            }
        )
        .select(
            "area_code",
            month_no,
            "observation_date",
            (positive_ratio(GOLD, "gold_ago") - 1).alias("gold_yoy"),
            (positive_ratio(DOLLAR, "dollar_ago") - 1).alias("dollar_yoy"),
            ((col(GOLD) > col("gold_ago")) & (col(DOLLAR) < col("dollar_ago"))).alias(
                "diverging"
            ),
        )
        .dropna()
    )
    is_diverging = col("diverging")
    is_streak_start = is_diverging & ~lag_months(
        is_diverging, 1, area_window
    ).eqNullSafe(True)
    streak_months = (
        month_no
        - F.max(when(col("starts"), month_no)).over(cumulative_frame(area_window))
        + 1
    )
    return (
        yoy_changes.withColumn("starts", is_streak_start)
        .withColumn("streak_months", when(is_diverging, streak_months).otherwise(0))
        .drop("starts", "month_no")
    )


def crisis_asset_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return and maximum drawdown of equities, gold and the currency in each crisis."""
    tables = SourceTables(spark, data_dir)
    return compute_episode_performance(
        load_monthly_panel(tables, MARKET_INDICATORS), tables["economic_events"]
    )


def real_asset_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nominal and inflation-adjusted indexes for equities and gold, rebased to 100."""
    return compute_rebased_indexes(
        load_monthly_panel(SourceTables(spark, data_dir), [CPI, *ASSETS])
    )


def dollar_gold_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months when gold is up and the currency is down year over year, a signal of asset rotation."""
    return compare_gold_to_currency(
        load_monthly_panel(SourceTables(spark, data_dir), [GOLD, DOLLAR])
    )

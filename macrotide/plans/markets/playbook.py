"""Long/short sector stances per area and year, with a backtest.

Four signals are computed for each area at year end. A sector's expected return for the next year is the mean of its
returns in earlier event years, weighted by signal similarity. The top-ranked sectors are held long and the
bottom-ranked short. To avoid look-ahead bias, a stance uses no data from its own year. The curated returns cover only
the best and worst sectors of event years, so the backtest measures accuracy in crises, not achievable fund returns.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    first,
    floor,
    inline,
    least,
    lit,
    max_by,
    row_number,
    signum,
    struct,
    when,
    year,
)

from macrotide.indicators import DOLLAR, GOLD, INTEREST_PAYMENTS, YIELD
from macrotide.operators.joins import join_lookup
from macrotide.operators.ordering import before, whole
from macrotide.plans.events import with_event_count
from macrotide.plans.funding.companies import load_funded_companies
from macrotide.plans.funding.rotation import curated_returns, get_top_funded_sectors
from macrotide.plans.series.levels import load_monthly_panel
from macrotide.sources.tables import SourceTables

# Each signal is an indicator's year-over-year direction: 1 up, -1 down, 0 flat or unknown.
SIGNALS = {
    "rate_signal": YIELD,
    "burden_signal": INTEREST_PAYMENTS,
    "dollar_signal": DOLLAR,
    "gold_signal": GOLD,
}


def compute_year_start_signals(panel: DataFrame) -> DataFrame:
    """Compute each area's signals at the start of each ``year`` from the previous two year-end levels."""
    year_end_levels = panel.groupBy(
        "area_code", year("observation_date").alias("ended")
    ).agg(
        *(
            max_by(indicator, "observation_date").alias(indicator)
            for indicator in SIGNALS.values()
        )
    )
    prior_year_window = (
        Window.partitionBy("area_code").orderBy("ended").rangeBetween(-1, -1)
    )
    directions = [
        signum(col(indicator) - first(indicator).over(prior_year_window))
        .cast("int")
        .alias(signal)
        for signal, indicator in SIGNALS.items()
    ]
    signals = year_end_levels.select(
        "area_code", (col("ended") + 1).alias("year"), *directions
    )
    return signals.dropna(how="all", subset=list(SIGNALS)).fillna(0)


def compute_expected_returns(signals: DataFrame, performance: DataFrame) -> DataFrame:
    """Compute expected and realised returns for each area, year and sector with prior returns (``precedents``).

    Each prior return has a weight from 1 to 9: 5 plus its matching signals minus its opposing signals. The weight is
    linear in the signals, so running sums give the weighted mean without a self-join across years.
    """
    realised_return = col("realised_return_pct")
    history = _expand_by_sector(signals, performance)
    preceding_window = before(Window.partitionBy("area_code", "sector").orderBy("year"))

    def weighted_sum(value: Column) -> Column:
        agreement = sum(
            col(signal) * F.sum(value * col(signal)).over(preceding_window)
            for signal in SIGNALS
        )
        return (len(SIGNALS) + 1) * F.sum(value).over(preceding_window) + agreement

    expected_returns = history.select(
        "area_code",
        "year",
        "sector",
        *SIGNALS,
        count(realised_return).over(preceding_window).alias("precedents"),
        (
            weighted_sum(realised_return)
            / weighted_sum(when(realised_return.isNotNull(), 1))
        ).alias("expected_return_pct"),
        realised_return,
    )
    return expected_returns.filter(col("precedents") > 0)


def assign_sector_stances(
    signals: DataFrame, performance: DataFrame, max_per_side: int = 2
) -> DataFrame:
    """Assign each sector a ``stance`` per area and year, with up to ``max_per_side`` long and as many short.

    ``position_return_pct`` is the position's return in years with a curated return.
    ``cumulative_return_pct`` is the running total of the area's position returns through that year.
    """
    realised_return = col("realised_return_pct")
    stance = col("stance")
    rank_window = Window.partitionBy("area_code", "year").orderBy(
        desc("expected_return_pct"), "sector"
    )
    rank = row_number().over(rank_window)
    sector_count = count("*").over(whole(rank_window))
    cutoff = least(lit(max_per_side), floor(sector_count / 2))
    cumulative_window = Window.partitionBy("area_code").orderBy("year")
    return (
        compute_expected_returns(signals, performance)
        .withColumn(
            "stance",
            when(rank <= cutoff, "long")
            .when(rank > sector_count - cutoff, "short")
            .otherwise("neutral"),
        )
        .withColumn(
            "position_return_pct",
            when(stance == "long", realised_return).when(
                stance == "short", -realised_return
            ),
        )
        .withColumn(
            "cumulative_return_pct",
            F.sum("position_return_pct").over(cumulative_window),
        )
    )


def compute_track_record(stances: DataFrame) -> DataFrame:
    """Aggregate position counts, wins and mean returns by side across all areas, per year with curated returns."""
    position_return = col("position_return_pct")
    stance = col("stance")
    return (
        stances.filter(position_return.isNotNull())
        .groupBy("year")
        .agg(
            count("*").alias("positions"),
            count_if(position_return > 0).alias("winning_positions"),
            avg(when(stance == "long", position_return)).alias("long_return_pct"),
            avg(when(stance == "short", position_return)).alias("short_return_pct"),
            avg(position_return).alias("mean_return_pct"),
        )
    )


def build_playbook(
    panel: DataFrame, performance: DataFrame, events: DataFrame, companies: DataFrame
) -> DataFrame:
    """Enrich ``assign_sector_stances`` output with an event-year flag and the prior year's top-funded sector."""
    stances = assign_sector_stances(compute_year_start_signals(panel), performance)
    top_sectors = get_top_funded_sectors(companies).select(
        (col("year") + 1).alias("year"),
        col("top_funded_sector").alias("prior_top_funded_sector"),
    )
    flagged = with_event_count(stances, events, "year").drop("event_count")
    # Safe to broadcast: there is one top-funded sector per calendar year.
    return flagged.join(broadcast(top_sectors), "year", "left").select(
        *flagged.columns, "prior_top_funded_sector"
    )


def sector_long_short_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backtested long/short sector stances based on rates, interest burden, the currency and gold."""
    tables = SourceTables(spark, data_dir)
    panel = load_monthly_panel(tables, list(SIGNALS.values()))
    return build_playbook(
        panel,
        tables["sector_performance"],
        tables["economic_events"],
        load_funded_companies(tables),
    )


def playbook_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the playbook's backtest results by year across all areas."""
    tables = SourceTables(spark, data_dir)
    signals = compute_year_start_signals(
        load_monthly_panel(tables, list(SIGNALS.values()))
    )
    return compute_track_record(
        assign_sector_stances(signals, tables["sector_performance"])
    )


def _expand_by_sector(signals: DataFrame, performance: DataFrame) -> DataFrame:
    """Expand each area-year to one row per sector with a curated return to date, joining that year's return, if any.

    The curated table has few sectors, so they are collected into one array. Exploding it adds no years beyond the data.
    """
    valid_returns = curated_returns(performance).filter(col("year") >= 1)
    returns = valid_returns.groupBy("year", "sector").agg(
        avg("return_pct").alias("realised_return_pct")
    )
    first_years = valid_returns.groupBy("sector").agg(F.min("year").alias("since"))
    sectors = first_years.agg(collect_list(struct("sector", "since"))).scalar()
    exploded = signals.withColumn("sectors", sectors).select(
        *signals.columns, inline("sectors")
    )
    return join_lookup(
        exploded.filter("since <= year").drop("since"),
        returns,
        ["year", "sector"],
        "left",
    )

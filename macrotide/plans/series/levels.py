"""Align mixed-frequency series to the monthly date spine.

A series' *level* at a spine month is its latest reading dated exactly on that or an earlier spine month.
Indicators in ``QUARTERLY_JOIN_INDICATORS`` are joined by quarter instead, so a September 30 reading applies
from July. Levels are forward-filled indefinitely.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    col,
    explode,
    greatest,
    lag,
    least,
    trunc,
    when,
)

from macrotide.functions.dates import ceil_month_number, month_number
from macrotide.indicators import QUARTERLY_JOIN_INDICATORS, SERIES
from macrotide.operators.ordering import before, cumulative_frame
from macrotide.operators.partitions import (
    HEAVY_TASK_WEIGHT,
    repartition_by_keys,
    task_count,
    tasks_for_bytes,
)
from macrotide.operators.spine import Spine, forward_fill
from macrotide.operators.versions import latest_per_key
from macrotide.plans.series.readings import (
    FETCH_ORDER,
    READING_KEY,
    get_readings,
    parse_observations,
    pivot_readings,
)
from macrotide.sources.tables import SourceTables

# Approximate task memory used per forward-filled level in downstream metrics, in equivalent input file bytes.
BYTES_PER_LEVEL = 32


def get_level_readings(
    observations: DataFrame, indicators: Sequence[str] | None = None
) -> DataFrame:
    """Return the readings that are eligible to be monthly levels."""
    return get_readings(_filter_level_candidates(observations), indicators)


def monthly_levels(
    readings: DataFrame, months: DataFrame, partitioned_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per series and spine month that has a ``level``, with its source date and age in months.

    If ``readings`` is already partitioned with each series in a single partition, pass the partition columns as
    ``partitioned_by`` to avoid a shuffle. Those columns are kept in the output.
    """
    spine = Spine(months)
    aligned = _match_to_spine(readings, spine, _is_matched_by_quarter())
    by_series = aligned if partitioned_by else repartition_by_keys(aligned, SERIES)
    return spine.carry_forward(
        by_series, [*partitioned_by, *SERIES], ties=["observation_date"]
    ).select(
        *partitioned_by,
        *SERIES,
        col("month_date").alias("observation_date"),
        col("value").alias("level"),
        col("observation_date").alias("source_date"),
        (month_number("month_date") - month_number("observation_date")).alias(
            "age_months"
        ),
    )


def build_monthly_panel(
    observations: DataFrame,
    months: DataFrame,
    indicators: Sequence[str],
    areas: DataFrame | None = None,
) -> DataFrame:
    """Build a panel with one row per area and spine month, and one level column per indicator.

    An area's rows start at its first observation on the spine; those in ``areas`` get every spine month. The
    result is partitioned by area, so downstream windows by area need no shuffle. Areas and months are counted
    eagerly to choose the number of partitions.
    """
    spine = Spine(months)
    readings = pivot_readings(
        _filter_level_candidates(observations),
        indicators,
        _is_matched_by_quarter().alias("by_quarter"),
    )
    aligned = _match_to_spine(readings, spine, col("by_quarter"))
    if areas is not None:
        aligned = aligned.unionByName(
            spine.place_first(areas), allowMissingColumns=True
        )
    num_partitions = max(
        task_count(aligned, HEAVY_TASK_WEIGHT),
        _estimate_fill_partitions(
            observations if areas is None else areas, months, indicators
        ),
    )
    by_area = aligned.repartition(num_partitions, "area_code")
    filled = forward_fill(
        by_area, indicators, ["area_code"], ["slot", "observation_date"]
    )
    monthly = spine.carry_forward(filled, ["area_code"], ties=["observation_date"])
    return monthly.select(
        "area_code", col("month_date").alias("observation_date"), *indicators
    )


def get_distinct_areas(observations: DataFrame) -> DataFrame:
    """Return the distinct areas in the raw observations, including those with only invalid records."""
    return observations.select("area_code").distinct()


def get_asof_levels(readings: DataFrame, months: DataFrame) -> DataFrame:
    """Return each series' latest reading as of every spine month, along with its level for that month.

    The two differ when a daily series has no reading on the 1st, leaving its level at least a month stale.
    """
    spine = Spine(months)
    obs_date = col("observation_date")
    value = col("value")
    join_key = _spine_join_key(obs_date, _is_matched_by_quarter())
    # A reading joined by quarter applies as a level before its observation date, so emit a row for each date.
    exploded = readings.withColumn(
        "counts_from", explode(array_distinct(array(obs_date, join_key)))
    )
    is_asof = col("counts_from") == obs_date
    is_level = (col("counts_from") == join_key) & (
        join_key == _spine_join_key(col("month_date"), _is_matched_by_quarter())
    )
    fill_cols = {
        "asof_date": when(is_asof, obs_date),
        "asof_value": when(is_asof, value),
        "panel_level": when(is_level, value),
    }
    aligned = spine.place(exploded, ceil_month_number("counts_from")).withColumns(
        fill_cols
    )
    filled = forward_fill(
        repartition_by_keys(aligned, SERIES),
        list(fill_cols),
        SERIES,
        ["slot", "observation_date"],
    )
    filled = spine.carry_forward(filled, SERIES, ties=["observation_date"])
    return filled.filter(col("asof_date").isNotNull()).select(
        *SERIES,
        col("month_date").alias("observation_date"),
        *fill_cols,
        (~col("panel_level").eqNullSafe(col("asof_value"))).alias("differs"),
    )


def get_point_in_time_readings(observations: DataFrame, months: DataFrame) -> DataFrame:
    """Return each series' latest reading as known at every spine month, ignoring later revisions.

    Each version of a reading is valid from the month it became known until the next version. It is also superseded
    once a later observation date has a value that is never withdrawn, which prunes nearly all versions before they
    are expanded to monthly rows.
    """
    spine = Spine(months)
    obs_date = col("observation_date")
    slot = col("slot")
    valid_from = greatest(month_number("fetched_at") + 1, ceil_month_number(obs_date))
    aligned = spine.place(parse_observations(observations), valid_from)
    versions = repartition_by_keys(
        latest_per_key(
            repartition_by_keys(aligned, READING_KEY),
            [*READING_KEY, "slot"],
            FETCH_ORDER,
        ),
        SERIES,
    )

    desc_window = Window.partitionBy(*SERIES).orderBy(obs_date.desc(), slot.desc())
    has_value = col("value").isNotNull()
    revised = versions.withColumns(
        {
            "revised_in": when(
                lag(obs_date).over(desc_window) == obs_date, lag(slot).over(desc_window)
            ),
            "withdrawn": F.min(when(~has_value, obs_date))
            .over(cumulative_frame(desc_window))
            .eqNullSafe(obs_date),
        }
    )
    superseded_slot = F.min(when(~col("withdrawn"), slot)).over(before(desc_window))
    intervals = revised.withColumn(
        "end_slot", least("revised_in", superseded_slot)
    ).filter(has_value)

    expanded = spine.repeat_until(intervals, "end_slot")
    candidates = expanded.select(
        *SERIES, col("month_date").alias("known_on"), obs_date, "value", "fetched_at"
    )
    return latest_per_key(candidates, [*SERIES, "known_on"], ["observation_date"])


def load_monthly_levels(
    tables: SourceTables, indicators: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``monthly_levels`` from the source tables."""
    return monthly_levels(
        get_level_readings(tables["series_observations"], indicators), tables.months()
    )


def load_monthly_panel(
    tables: SourceTables, indicators: Sequence[str], areas: Sequence[str] | None = None
) -> DataFrame:
    """Run ``build_monthly_panel`` on the source tables.

    Each area is forward-filled independently, so the ``areas`` filter can be pushed down to the scan.
    """
    observations = tables["series_observations"]
    if areas is not None:
        observations = observations.filter(col("area_code").isin(list(areas)))
    return build_monthly_panel(observations, tables.months(), indicators)


def series_monthly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill every series on the spine, with the source date and age of each value."""
    return load_monthly_levels(SourceTables(spark, data_dir))


def series_asof_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every series' value as of each month start, flagging where its monthly level differs."""
    tables = SourceTables(spark, data_dir)
    return get_asof_levels(get_readings(tables["series_observations"]), tables.months())


def series_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time readings at each month start, for backtests without look-ahead bias."""
    tables = SourceTables(spark, data_dir)
    return get_point_in_time_readings(tables["series_observations"], tables.months())


def _estimate_fill_partitions(
    areas: DataFrame, months: DataFrame, indicators: Sequence[str]
) -> int:
    """Estimate the number of partitions needed for the forward-filled panel.

    One reading can fill every month of its series, so input file size alone does not predict the panel's size.
    """
    estimated_rows = (
        areas.agg(approx_count_distinct("area_code")).first()[0] * months.count()
    )
    return tasks_for_bytes(
        areas.sparkSession, estimated_rows * len(indicators) * BYTES_PER_LEVEL
    )


def _filter_level_candidates(observations: DataFrame) -> DataFrame:
    """Keep only first-of-month rows and indicators joined by quarter, filtering before any parsing or shuffle."""
    return observations.filter(
        col("obs_date").endswith("-01") | _is_matched_by_quarter()
    )


def _match_to_spine(readings: DataFrame, spine: Spine, by_quarter: Column) -> DataFrame:
    """Align each reading to its first matching spine month, dropping unmatched readings."""
    join_key = _spine_join_key(col("observation_date"), by_quarter)
    return spine.place(readings, month_number(join_key)).filter(
        join_key == _spine_join_key(col("month_date"), by_quarter)
    )


def _spine_join_key(date_col: Column, by_quarter: Column) -> Column:
    """Return the key that joins readings to spine months: the quarter start if ``by_quarter``, otherwise the date."""
    return when(by_quarter, trunc(date_col, "quarter")).otherwise(date_col)


def _is_matched_by_quarter() -> Column:
    return col("indicator").isin(*QUARTERLY_JOIN_INDICATORS)

"""Data quality checks on ingested series, for issues that forward filling would mask or propagate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    mode,
    signum,
    try_divide,
    when,
)

from macrotide.functions.dates import month_number
from macrotide.functions.numbers import median_of_columns, varies, integer_divide
from macrotide.functions.text import parse_date
from macrotide.indicators import DEBT, INTEREST_PAYMENTS, SERIES
from macrotide.operators.joins import join_lookup
from macrotide.operators.ordering import (
    before,
    with_bounded_window_columns,
    with_position,
)
from macrotide.operators.partitions import (
    HEAVY_TASK_WEIGHT,
    repartition_by_keys,
    task_count,
)
from macrotide.operators.rows import with_computed
from macrotide.plans.series.readings import (
    FETCH_ORDER,
    READING_KEY,
    series_date_window,
    get_latest_observations,
    filter_numeric_values,
    get_readings,
    parse_observations,
)
from macrotide.sources.static_series import parse_static_files, static_values
from macrotide.sources.tables import SourceTables
from macrotide.storage.scratch import materialize

# Months per reporting period. All other indicators are expected to report at least monthly.
PERIOD_MONTHS = {DEBT: 3, INTEREST_PAYMENTS: 12}


def profile_series_quality(observations: DataFrame) -> DataFrame:
    """Profile each series: duplicate rows, invalid dates, missing values, date range and most common interval."""
    row_count = col("count")
    fetch_stats = (
        repartition_by_keys(observations, [*SERIES, "fetch_id"], HEAVY_TASK_WEIGHT)
        .groupBy(*observations.columns)
        .count()
        .groupBy(*SERIES, "fetch_id")
        .agg(
            F.sum(row_count).alias("raw_rows"),
            F.sum(row_count - 1).alias("repeated_rows"),
            F.sum(when(parse_date("obs_date").isNull(), row_count).otherwise(0)).alias(
                "bad_date_rows"
            ),
        )
    )
    raw_stats = fetch_stats.groupBy(*SERIES).agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("repeated_rows").alias("repeated_rows"),
        count("*").alias("fetches"),
        F.sum("bad_date_rows").alias("bad_date_rows"),
    )

    reading_date = when(col("value").isNotNull(), col("observation_date"))
    gap_days = datediff(
        reading_date, F.max(reading_date).over(before(series_date_window()))
    )
    reading_stats = (
        repartition_by_keys(get_latest_observations(observations), SERIES)
        .withColumn("gap_days", gap_days)
        .groupBy(*SERIES)
        .agg(
            count("value").alias("readings"),
            count_if(col("value").isNull()).alias("missing_values"),
            F.min(reading_date).alias("first_date"),
            F.max(reading_date).alias("last_date"),
            mode("gap_days", deterministic=True).alias("usual_gap_days"),
        )
    )
    return raw_stats.join(reading_stats, list(SERIES), "left").fillna(
        0, ["readings", "missing_values"]
    )


def detect_gaps(readings: DataFrame) -> DataFrame:
    """Find consecutive readings in a series that are separated by at least one full reporting period."""
    window = series_date_window()
    pairs = repartition_by_keys(readings, SERIES).select(
        *SERIES,
        lag("observation_date").over(window).alias("date_before"),
        col("observation_date").alias("date_after"),
        lag("value").over(window).alias("value_before"),
        col("value").alias("value_after"),
    )
    missing_periods = (
        _period_number("date_after") - _period_number("date_before") - 1
    ).cast("int")
    return pairs.withColumn("missing_periods", missing_periods).filter(
        col("missing_periods") > 0
    )


def summarize_revisions(observations: DataFrame) -> DataFrame:
    """Summarize values revised between fetches: change count, initial and final value, and last change time.

    Revisions are rare, so an aggregation over a lenient cast finds candidate keys first. Only the rows for those
    keys are strictly parsed and sorted.
    """
    keys = [*SERIES, "obs_date"]
    grouped = repartition_by_keys(observations, keys, HEAVY_TASK_WEIGHT).groupBy(*keys)
    variation_flags = grouped.agg(
        varies(col("obs_value").try_cast("double")).alias("varies")
    )
    candidate_keys = materialize(variation_flags.filter("varies").select(*keys))
    candidate_rows = join_lookup(
        observations, candidate_keys, keys, "left_semi", task_count(observations)
    )
    deduplicated = materialize(
        repartition_by_keys(candidate_rows, [*keys, "fetch_id"]).distinct()
    )
    num_tasks = task_count(deduplicated)
    history = parse_observations(deduplicated).filter(col("value").isNotNull())
    flagged = with_bounded_window_columns(
        with_position(history, [*READING_KEY, *FETCH_ORDER], num_tasks),
        READING_KEY,
        reach=1,
        columns=lambda window: {"changed": col("value") != lag("value").over(window)},
        tasks=num_tasks,
    )
    initial_value = min_by("value", "position")
    final_value = max_by("value", "position")
    revision_stats = flagged.groupBy(*READING_KEY).agg(
        count("*").alias("versions"),
        count_if("changed").alias("changes"),
        initial_value.alias("initial_value"),
        final_value.alias("final_value"),
        (final_value - initial_value).alias("revision"),
        F.max(when(col("changed"), col("fetched_at"))).alias("last_changed_at"),
    )
    return revision_stats.filter(col("changes") > 0)


def detect_spikes(
    readings: DataFrame, window_radius: int = 5, mad_threshold: float = 10.0
) -> DataFrame:
    """Find readings more than ``mad_threshold`` median absolute deviations (MAD) from the rolling median.

    The window covers the reading and ``window_radius`` readings on each side. Readings too close to either end of
    the series to have a full window are skipped.
    """
    window = series_date_window()
    value = col("value")
    neighbours = {
        f"neighbour_{window_radius + offset}": lead(value, offset).over(window)
        for offset in range(-window_radius, window_radius + 1)
        if offset
    }
    value_cols = ["value", *neighbours]
    windowed = (
        repartition_by_keys(readings, SERIES)
        .withColumns(neighbours)
        .dropna(subset=value_cols)
    )
    median = col("local_median")
    mad = col("local_mad")
    windowed = with_computed(windowed, local_median=median_of_columns(value_cols))
    windowed = with_computed(
        windowed,
        local_mad=median_of_columns([F.abs(col(name) - median) for name in value_cols]),
    )
    return windowed.filter(
        (mad > 0) & (F.abs(value - median) > mad_threshold * mad)
    ).drop(*neighbours)


def compute_static_copy_drift(static: DataFrame, live: DataFrame) -> DataFrame:
    """Measure the value drift and staleness of each series' static copy against its live readings.

    Values are compared by date, and differences are relative to the live value. If the live value is zero, any
    nonzero static value has a relative difference of 1.
    """
    date_col = col("observation_date")
    abs_diff = F.abs(col("value") - col("live"))
    relative_diff = coalesce(try_divide(abs_diff, F.abs("live")), signum(abs_diff))
    last_static_date, last_live_date = (
        F.max(when(col(name).isNotNull(), date_col)) for name in ("value", "live")
    )
    return (
        static.join(live.withColumnRenamed("value", "live"), list(READING_KEY), "full")
        .groupBy(*SERIES)
        .agg(
            count("value").alias("static_readings"),
            count(relative_diff).alias("compared_readings"),
            avg(relative_diff).alias("mean_difference"),
            F.max(relative_diff).alias("max_difference"),
            F.max(abs_diff).alias("max_absolute_difference"),
            last_static_date.alias("last_static_date"),
            datediff(last_live_date, last_static_date).alias("days_behind"),
        )
        .filter(col("static_readings") > 0)
    )


def series_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data quality profile of every ingested series."""
    return profile_series_quality(SourceTables(spark, data_dir)["series_observations"])


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting gaps in each series."""
    return detect_gaps(
        get_readings(SourceTables(spark, data_dir)["series_observations"])
    )


def series_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published values that were revised between fetches."""
    return summarize_revisions(SourceTables(spark, data_dir)["series_observations"])


def series_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return local outliers, such as readings with a misplaced decimal point."""
    return detect_spikes(
        get_readings(SourceTables(spark, data_dir)["series_observations"])
    )


def static_copy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drift metrics showing whether each static copy is still a suitable fallback for its live feed."""
    tables = SourceTables(spark, data_dir)
    static = materialize(
        filter_numeric_values(
            static_values(parse_static_files(tables["static_series_files"]))
        )
    )
    static_keys = materialize(static.select(*SERIES).distinct())
    return compute_static_copy_drift(
        static,
        get_readings(
            join_lookup(tables["series_observations"], static_keys, SERIES, "left_semi")
        ),
    )


def _period_number(date_col: str) -> Column:
    period_lengths = [
        when(col("indicator") == name, months) for name, months in PERIOD_MONTHS.items()
    ]
    return integer_divide(month_number(date_col), coalesce(*period_lengths, lit(1)))

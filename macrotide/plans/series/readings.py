"""Deduplicate observations to the latest value per series and date.

Any number of fetches can overlap, so raw observations are partitioned by date as well as by series. After
deduplication, a series has at most one row per calendar day, which bounds the size of every per-series window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when, year

from macrotide.functions.text import ISO_DATE, parse_number
from macrotide.indicators import SERIES
from macrotide.operators.partitions import repartition_by_keys
from macrotide.operators.versions import latest_per_key
from macrotide.sources.static_series import parse_static_files, static_values
from macrotide.sources.tables import SourceTables

READING_KEY = (*SERIES, "observation_date")

# Sort columns that order observations of the same series and date from oldest to newest.
FETCH_ORDER = ("fetched_at", "fetch_id")


def parse_observations(observations: DataFrame) -> DataFrame:
    """Parse raw observations, dropping rows with invalid dates and setting ``value`` to null if it is not numeric."""
    # Apply parse_date's regex check and cast separately, so the regex runs only once per row of the largest table.
    well_formed = observations.filter(col("obs_date").rlike(ISO_DATE))
    parsed = well_formed.select(
        *SERIES,
        col("obs_date").try_cast("date").alias("observation_date"),
        parse_number("obs_value").alias("value"),
        "fetch_id",
        "fetched_at",
    )
    return parsed.filter(col("observation_date").isNotNull())


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest observation per series and date. A newer invalid value replaces an older number with null."""
    return latest_per_key(
        repartition_by_keys(parse_observations(observations), READING_KEY),
        READING_KEY,
        FETCH_ORDER,
    )


def get_readings(
    observations: DataFrame, indicators: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest observations, excluding non-numeric values and optionally filtering to ``indicators``."""
    if indicators is not None:
        observations = observations.filter(col("indicator").isin(*indicators))
    return filter_numeric_values(get_latest_observations(observations))


def pivot_readings(
    observations: DataFrame, indicators: Sequence[str], *extra_keys: Column
) -> DataFrame:
    """Pivot the latest readings to one row per area and date, with one column per indicator.

    A single aggregation both deduplicates and pivots the observations, so indicators with the same date occupy
    one row in downstream shuffles.
    """
    parsed = parse_observations(observations.filter(col("indicator").isin(*indicators)))
    version = struct(*FETCH_ORDER, "value")
    latest_values = [
        F.max(when(col("indicator") == name, version))["value"].alias(name)
        for name in indicators
    ]
    keys = ["area_code", "observation_date"]
    return (
        repartition_by_keys(parsed, keys)
        .groupBy(*keys, *extra_keys)
        .agg(*latest_values)
    )


def filter_numeric_values(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``value`` and select the reading key and value columns."""
    return df.filter(col("value").isNotNull()).select(*READING_KEY, "value")


def series_date_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by observation date."""
    return Window.partitionBy(*SERIES).orderBy("observation_date")


def get_year_end_values(
    observations: DataFrame, indicators: Sequence[str]
) -> DataFrame:
    """Return one row per area and ``year``, with each indicator's last reading of that year as a column."""
    date_col = col("observation_date")
    last_values = [
        max_by(name, when(col(name).isNotNull(), date_col)).alias(name)
        for name in indicators
    ]
    by_area = repartition_by_keys(
        pivot_readings(observations, indicators), ["area_code"]
    )
    return by_area.groupBy("area_code", year(date_col).alias("year")).agg(*last_values)


def get_readings_with_fallback(
    observations: DataFrame, static_files: DataFrame
) -> DataFrame:
    """Return each series' live readings, falling back to its static copy if it has no ingested observations.

    The fallback applies to a whole series, and ``source`` records which was used. Only the required files are parsed.
    """
    fallback_files = static_files.join(
        observations.select(*SERIES).distinct(), list(SERIES), "left_anti"
    )
    live = filter_numeric_values(get_latest_observations(observations)).withColumn(
        "source", lit("live")
    )
    static = filter_numeric_values(
        static_values(parse_static_files(fallback_files))
    ).withColumn("source", lit("static"))
    return live.unionByName(static)


def series_current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping fetches to one typed value per series and date."""
    return get_latest_observations(SourceTables(spark, data_dir)["series_observations"])


def series_source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every series from its live feed, falling back to its static copy."""
    tables = SourceTables(spark, data_dir)
    return get_readings_with_fallback(
        tables["series_observations"], tables["static_series_files"]
    )

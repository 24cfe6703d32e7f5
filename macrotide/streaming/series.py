"""Streaming jobs that incrementally update series from API responses and observations.

A late revision can affect any date of any series, so these jobs need the full history as state. It is stored in
keyed tables rather than executor memory, and each micro-batch recomputes only the affected series.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    size,
    struct,
    trunc,
    when,
)

from macrotide.functions.dates import month_number
from macrotide.functions.numbers import relative_change
from macrotide.indicators import SERIES
from macrotide.operators.joins import join_lookup, join_since
from macrotide.plans.series.readings import READING_KEY
from macrotide.plans.warehouse.landing import (
    land_fetches,
    load_static_series,
    quarantine_responses,
)
from macrotide.plans.warehouse.publishing import SERIES_STORE, publish_store, published
from macrotide.plans.warehouse.store import (
    LIVE_SERIES,
    RESPONSE,
    dated,
    fetched_versions,
    response_versions,
)
from macrotide.sources.responses import parse_responses
from macrotide.sources.tables import SourceTables
from macrotide.storage.keyed import UpsertTable
from macrotide.storage.scratch import cached, materialize
from macrotide.storage.warehouse import INTERMEDIATE, MART, TableSpec, Warehouse
from macrotide.streaming.runtime import StreamJob

# Initial lookback from a series' latest date: one year for the prior value, plus a two-year buffer.
RECENT_MONTHS = 36

LATEST_CHANGES = TableSpec(
    MART,
    "latest_changes",
    "area_code string, indicator string, latest_date date, latest_value double, prior_value double, yoy double",
    keys=SERIES,
    bucket_by=SERIES,
)
RESPONSE_VERDICTS = TableSpec(
    INTERMEDIATE,
    "response_verdicts",
    "response_id bigint, area_code string, indicator string, fetched_at timestamp_ntz, good boolean",
    keys=(*SERIES, "response_id"),
    order=("fetched_at",),
    bucket_by=SERIES,
)
FEED_STATUS = TableSpec(
    MART,
    "feed_status",
    """area_code string, indicator string, responses bigint, bad_responses bigint, last_good_at timestamp_ntz,
    bad_streak bigint, source string""",
    keys=SERIES,
    bucket_by=SERIES,
)


def latest_changes(readings: DataFrame) -> DataFrame:
    """Compare each series' latest reading with its last reading in the same month of the previous year.

    A series with only null (withdrawn) values produces a row of nulls.
    """
    reading_date = when(col("value").isNotNull(), col("observation_date"))
    is_prior_year_month = month_number("latest_date") - month_number(reading_date) == 12
    return (
        readings.withColumn(
            "latest_date", F.max(reading_date).over(Window.partitionBy(*SERIES))
        )
        .groupBy(*SERIES, "latest_date")
        .agg(
            max_by("value", reading_date).alias("latest_value"),
            max_by("value", when(is_prior_year_month, reading_date)).alias(
                "prior_value"
            ),
        )
        .withColumn("yoy", relative_change("latest_value", "prior_value"))
    )


def response_verdicts(responses: DataFrame) -> DataFrame:
    """Flag each response as ``good`` if it passes validation and has at least one observation."""
    is_valid = col("problem").isNull() & (size("content.observations") > 0)
    return parse_responses(responses).select(
        "response_id", *SERIES, "fetched_at", is_valid.alias("good")
    )


def feed_status(validation_results: DataFrame, static_files: DataFrame) -> DataFrame:
    """Count each series' invalid responses since its last valid one, and select the ``source`` to serve it from."""
    sort_key = struct("fetched_at", "response_id")
    is_valid = col("good")
    last_valid = (
        validation_results.filter(is_valid)
        .groupBy(*SERIES)
        .agg(F.max(sort_key).alias("last_good"))
    )
    counts = (
        join_lookup(validation_results, last_valid, SERIES, "left")
        .groupBy(*SERIES)
        .agg(
            count("*").alias("responses"),
            count_if(~is_valid).alias("bad_responses"),
            F.max("last_good.fetched_at").alias("last_good_at"),
            count_if(col("last_good").isNull() | (sort_key > col("last_good"))).alias(
                "bad_streak"
            ),
        )
    )
    static_series = static_files.select(*SERIES, lit(True).alias("has_copy")).distinct()
    source = (
        when(col("bad_streak") == 0, "live")
        .when(col("has_copy"), "static")
        .otherwise("none")
    )
    return counts.join(static_series, list(SERIES), "left").select(
        *counts.columns, source.alias("source")
    )


def readings_job() -> StreamJob:
    """Build the job that upserts responses into the series store. Older responses only insert missing dates."""

    def apply(warehouse: Warehouse, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as parsed_df:
            quarantine_responses(warehouse, parsed_df)
            warehouse.table(LIVE_SERIES).upsert(response_versions(parsed_df), label)

    return StreamJob("api_responses", LIVE_SERIES, parse_responses, apply)


def latest_changes_job() -> StreamJob:
    """Build the job that upserts fetched observations into the series store and updates ``LATEST_CHANGES``.

    The ``RECENT_MONTHS`` lookback is almost always enough to compute an affected series' result. Its full history
    is shuffled only if invalid revisions have nulled so many readings that the prior value could predate the cutoff.
    """

    def apply(warehouse: Warehouse, batch_df: DataFrame, label: str) -> None:
        series_table = warehouse.table(LIVE_SERIES)
        changes_table = warehouse.table(LATEST_CHANGES)
        series_table.upsert(batch_df, label)
        cutoffs = materialize(
            _compute_lookback_cutoffs(
                dated(series_table.read_label(label)), changes_table
            )
        )
        recent_readings = series_table.read_near(
            cutoffs,
            lambda df: join_since(df, cutoffs, SERIES, "observation_date", "horizon"),
        )
        candidates = materialize(
            cutoffs.join(latest_changes(recent_readings), list(SERIES), "left")
        )

        is_resolved = (add_months("horizon", 12) <= col("latest_date")).eqNullSafe(True)
        changes = candidates.filter(is_resolved).drop("horizon")
        unresolved_df = candidates.filter(~is_resolved)
        if not unresolved_df.isEmpty():
            changes = changes.unionByName(
                latest_changes(
                    dated(_read_affected_series(series_table, unresolved_df))
                )
            )
        changes_table.upsert(changes, label, removed=col("latest_date").isNull())

    return StreamJob("series_observations", LATEST_CHANGES, fetched_versions, apply)


def feed_status_job(static_files: DataFrame) -> StreamJob:
    """Build the job that maintains each series' ``feed_status`` in ``FEED_STATUS``."""

    def apply(warehouse: Warehouse, batch_df: DataFrame, label: str) -> None:
        validation_table = warehouse.table(RESPONSE_VERDICTS)
        validation_table.upsert(batch_df, label)
        history = _read_affected_series(
            validation_table, validation_table.read_label(label)
        )
        warehouse.table(FEED_STATUS).upsert(feed_status(history, static_files), label)

    return StreamJob("api_responses", FEED_STATUS, response_verdicts, apply)


def stream_series_readings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream API responses and return the current value for each series and date."""
    stored_df = dated(
        readings_job().backfill(
            Warehouse(spark, location), SourceTables(spark, data_dir)
        )
    )
    response_readings = stored_df.filter(col("feed") == RESPONSE)
    return response_readings.select(
        *READING_KEY, "value", col("source_id").alias("response_id"), "fetched_at"
    )


def series_store_sync(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load fetches, static files and streamed responses, then return the published values with their sources."""
    warehouse = Warehouse(spark, location)
    sources = SourceTables(spark, data_dir)
    land_fetches(warehouse, sources["series_observations"]).require_success()
    load_static_series(warehouse, sources["static_series_files"]).require_success()
    publish_store(warehouse)
    readings_job().backfill(warehouse, sources)
    return published(spark, SERIES_STORE)


def stream_indicator_yoy(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream observations and return each series' latest value and year-over-year change."""
    return latest_changes_job().backfill(
        Warehouse(spark, location), SourceTables(spark, data_dir)
    )


def stream_fallback_switch(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream API responses and report whether each series can use its live feed or needs the static fallback."""
    tables = SourceTables(spark, data_dir)
    return feed_status_job(tables["static_series_files"]).backfill(
        Warehouse(spark, location), tables
    )


def _compute_lookback_cutoffs(
    incoming_df: DataFrame, changes_table: UpsertTable
) -> DataFrame:
    """For each series in ``incoming_df``, return the month start ``RECENT_MONTHS`` before its latest known date."""
    affected_series = materialize(
        incoming_df.groupBy(*SERIES).agg(
            F.max("observation_date").alias("arrived_date")
        )
    )
    stored_df = changes_table.read_near(
        affected_series,
        lambda df: join_lookup(df, affected_series, SERIES, "left_semi"),
    )
    cutoff = trunc(
        add_months(greatest("arrived_date", "latest_date"), -RECENT_MONTHS), "month"
    )
    return affected_series.join(stored_df, list(SERIES), "left").select(
        *SERIES, cutoff.alias("horizon")
    )


def _read_affected_series(table: UpsertTable, affected_df: DataFrame) -> DataFrame:
    series_keys = materialize(affected_df.select(*SERIES).distinct())
    return table.read_near(
        series_keys, lambda df: join_lookup(df, series_keys, SERIES, "left_semi")
    )

"""Incremental merges that apply a batch to warehouse tables without a full reload."""

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, max_by, struct, trim, trunc, when

from macrotide.indicators import SERIES
from macrotide.operators.joins import join_lookup, join_since
from macrotide.operators.ordering import (
    with_bounded_window_columns,
    with_position,
    with_running_total,
)
from macrotide.operators.versions import latest_per_key
from macrotide.plans.funding.companies import apply_sectors, load_companies_with_sectors
from macrotide.plans.series.levels import monthly_levels
from macrotide.plans.series.readings import READING_KEY, filter_numeric_values
from macrotide.plans.warehouse.landing import (
    quarantine_export_lines,
    quarantine_responses,
)
from macrotide.plans.warehouse.staging import COMPANIES
from macrotide.plans.warehouse.store import (
    LIVE_SERIES,
    VERSION_ORDER,
    dated,
    load_first_fetches,
    response_versions,
)
from macrotide.sources.company_exports import (
    EXPORT_ORDER,
    get_accepted_records,
    parse_company_updates,
)
from macrotide.sources.responses import parse_responses
from macrotide.sources.tables import SourceTables
from macrotide.storage.scratch import cached, materialize
from macrotide.storage.warehouse import INTERMEDIATE, TableSpec, Warehouse

MONTHLY_LEVELS = TableSpec(
    INTERMEDIATE,
    "monthly_levels",
    "area_code string, indicator string, observation_date date, level double, source_date date, age_months int",
    keys=READING_KEY,
    bucket_by=SERIES,
)
COMPANY_HISTORY = TableSpec(
    INTERMEDIATE,
    "company_history",
    """permalink string, version_no int, status string, market string, funding_total_usd bigint,
    funding_rounds int, valid_from timestamp_ntz, valid_to timestamp_ntz""",
)

# A change in any of these columns creates a new version in the company history.
TRACKED_COLUMNS = ("status", "market", "funding_total_usd", "funding_rounds")


def merge_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Upsert a batch of API responses into the series table, ignoring updates older than the stored version.

    Returns the applied rows with their ``change`` type: ``inserted``, ``updated`` or ``unchanged``.
    """
    target = warehouse.table(LIVE_SERIES)
    with cached(parse_responses(responses)) as parsed:
        quarantine_responses(warehouse, parsed)
        updates = materialize(response_versions(parsed))
    change_type = (
        when(col("stored").isNull(), "inserted")
        .when(col("value").eqNullSafe(col("stored.value")), "unchanged")
        .otherwise("updated")
    )
    start_dates = materialize(
        updates.groupBy(*SERIES).agg(F.min("observation_date").alias("since"))
    )
    accepted_updates = target.superseding(
        updates,
        VERSION_ORDER,
        lambda df: join_since(df, start_dates, SERIES, "observation_date", "since"),
    )
    upserts = materialize(
        accepted_updates.select(*target.schema.names, change_type.alias("change"))
    )
    warehouse.audited(
        "merge_series", LIVE_SERIES.name, lambda: target.upsert(upserts)
    ).require_success()
    return dated(upserts)


def refresh_levels(
    warehouse: Warehouse, responses: DataFrame, months: DataFrame
) -> DataFrame:
    """Merge a batch of responses, incrementally refresh the monthly levels, and return the restated levels.

    Only affected series are recomputed, each from the quarter of its earliest affected date. The last stored level
    before that quarter seeds the forward fill in place of all older readings. A date counts as affected even if the
    merge left its value unchanged, so a rerun recovers from a failure between the two table writes. ``months`` must be
    the spine used to build the stored levels; a new spine requires a full rebuild with ``monthly_levels``.
    """
    date_col = col("observation_date")
    target = warehouse.table(MONTHLY_LEVELS)
    upserts = merge_responses(warehouse, responses)
    affected_series = materialize(
        upserts.groupBy(*SERIES).agg(trunc(F.min(date_col), "quarter").alias("since"))
    )
    in_refresh_range = date_col >= col("since")

    def filter_to_refresh_range(df: DataFrame) -> DataFrame:
        return join_since(df, affected_series, SERIES, "observation_date", "since")

    stored_levels = target.read_near(
        affected_series, lambda df: join_lookup(df, affected_series, SERIES)
    )
    seed_readings = (
        stored_levels.filter(~in_refresh_range)
        .groupBy(*SERIES)
        .agg(F.max("source_date"), max_by("level", date_col))
    )
    readings = filter_numeric_values(
        warehouse.table(LIVE_SERIES).read_near(affected_series, filter_to_refresh_range)
    )
    new_levels = filter_to_refresh_range(
        monthly_levels(readings.union(seed_readings), months)
    )
    old_levels = stored_levels.filter(in_refresh_range).select(
        *READING_KEY,
        col("level").alias("old_level"),
        col("source_date").alias("old_source_date"),
    )
    level_changed = ~col("level").eqNullSafe(col("old_level"))
    source_date_changed = ~col("source_date").eqNullSafe(col("old_source_date"))
    changes = materialize(
        old_levels.join(new_levels, list(READING_KEY), "full").filter(
            level_changed | source_date_changed
        )
    )
    target.upsert(changes, removed=col("level").isNull())
    return changes.filter(level_changed).select(
        *READING_KEY, "old_level", col("level").alias("new_level")
    )


def merge_companies(
    warehouse: Warehouse, lines: DataFrame, market_gics: DataFrame
) -> DataFrame:
    """Upsert each permalink's latest export record, enriched with its sector, replacing all its staged rows.

    Returns the merged permalinks with their ``change`` type: ``replaced`` or ``inserted``.
    """
    target = warehouse.table(COMPANIES)
    parsed = parse_company_updates(lines)
    quarantine_export_lines(warehouse, parsed)
    latest_records = latest_per_key(
        get_accepted_records(parsed), ["permalink"], EXPORT_ORDER
    )
    updates = materialize(
        apply_sectors(latest_records.withColumn("gics_sector", lit(None)), market_gics)
    )
    candidate_rows = target.read_near(
        updates, lambda df: df.filter(col("permalink").isNotNull())
    )
    existing_keys = candidate_rows.select(
        "permalink", lit("replaced").alias("change")
    ).distinct()
    upserts = materialize(
        updates.join(existing_keys, "permalink", "left").fillna("inserted", ["change"])
    )
    warehouse.audited(
        "merge_companies", COMPANIES.name, lambda: target.upsert(upserts)
    ).require_success()
    return upserts.select("permalink", "change")


def build_company_versions(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of ``TRACKED_COLUMNS`` per permalink, with validity ranges based on export time."""
    states = records.withColumn("market", trim("market")).select(
        "permalink", *EXPORT_ORDER, struct(*TRACKED_COLUMNS).alias("state")
    )
    snapshots = latest_per_key(
        states, ["permalink", "exported_at"], ["export_id", "line_no"]
    )

    def build_boundary_columns(window: WindowSpec) -> dict:
        is_new_version = ~col("state").eqNullSafe(lag("state").over(window))
        return {"starts": is_new_version, "until": lead("exported_at").over(window)}

    flagged = with_bounded_window_columns(
        with_position(snapshots, ["permalink", "exported_at"]),
        ["permalink"],
        1,
        build_boundary_columns,
    )
    return (
        with_running_total(flagged, ["permalink"], col("starts").cast("int"))
        .select("*", col("running_total").cast("int").alias("version_no"), "state.*")
        .groupBy("permalink", "version_no", *TRACKED_COLUMNS)
        .agg(
            F.min("exported_at").alias("valid_from"),
            max_by("until", "exported_at").alias("valid_to"),
        )
    )


def series_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert pending responses into the live series table and return the table with each row's change type."""
    warehouse = Warehouse(spark, location)
    sources = SourceTables(spark, data_dir)
    load_first_fetches(warehouse, sources["series_observations"])
    changes = merge_responses(warehouse, sources["api_responses"]).select(
        *READING_KEY, "change"
    )
    merged = dated(warehouse.table(LIVE_SERIES).read_with(changes)).drop(
        "feed", "source_id"
    )
    return merged.fillna("unchanged", ["change"])


def panel_incremental_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Refresh the stored monthly levels from pending responses and return the restated levels."""
    warehouse = Warehouse(spark, location)
    sources = SourceTables(spark, data_dir)
    months = sources.months()
    load_first_fetches(warehouse, sources["series_observations"])
    readings = filter_numeric_values(dated(warehouse.read(LIVE_SERIES)))
    if not (levels_table := warehouse.table(MONTHLY_LEVELS)).exists():
        levels_table.replace_by_key(
            readings,
            SERIES,
            lambda df, partition_by: monthly_levels(df, months, partition_by),
        )
    return refresh_levels(warehouse, sources["api_responses"], months)


def company_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the exports into the company staging table and return the table with each row's change type."""
    warehouse = Warehouse(spark, location)
    sources = SourceTables(spark, data_dir)
    warehouse.create_missing({COMPANIES: load_companies_with_sectors(sources)})
    changes = merge_companies(
        warehouse, sources["company_export_lines"], sources["market_gics"]
    )
    return join_lookup(
        warehouse.read(COMPANIES), changes, ["permalink"], "left"
    ).fillna("kept", ["change"])


def company_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the company history from all exports, so that late-arriving files are ordered correctly."""
    parsed = parse_company_updates(
        SourceTables(spark, data_dir)["company_export_lines"]
    )
    history_table = Warehouse(spark, location).table(COMPANY_HISTORY)
    history_table.replace(build_company_versions(get_accepted_records(parsed)))
    return history_table.read()

"""Yearly equity returns by area and sector, and sector performance rankings during crises."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lit,
    row_number,
    struct,
    trim,
    when,
)

from macrotide.functions.text import parse_number
from macrotide.operators.joins import join_lookup
from macrotide.operators.ordering import whole
from macrotide.operators.versions import latest_per_key
from macrotide.plans.events import get_crisis_years, join_by_year
from macrotide.plans.funding.companies import HOME_COUNTRY
from macrotide.sources.tables import SourceTables
from macrotide.storage.warehouse import (
    EXTERNAL_STAGING,
    LoadResult,
    TableSpec,
    Warehouse,
)

FEED, CURATED = "feed", "curated"
RETURN_KEY = ("area_code", "year", "gics_sector")

# Minimum number of sectors per area-year, so that the top two and bottom two do not overlap.
MIN_SECTORS = 4

SECTOR_RETURNS = TableSpec(
    EXTERNAL_STAGING,
    "sector_returns",
    "area_code string, year int, gics_sector string, return_pct double, source string",
)
REJECTED_RETURNS = TableSpec(
    EXTERNAL_STAGING,
    "rejected_returns",
    "source string, return_id bigint, area_code string, year int, sector string, return_pct string, problem string",
)


def build_return_candidates(
    feed: DataFrame, performance: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Union feed and curated returns, adding ``gics_sector``, the parsed ``number`` and any validation ``problem``."""
    curated = performance.select(
        "year", "sector", "return_pct", lit(HOME_COUNTRY).alias("area_code")
    )
    combined = feed.withColumn("source", lit(FEED)).unionByName(
        curated.withColumn("source", lit(CURATED)), allowMissingColumns=True
    )
    sector_lookup = aliases.groupBy(trim("sector").alias("name")).agg(
        F.min("gics_sector").alias("gics_sector")
    )
    mapped = join_lookup(
        combined.withColumn("name", trim("sector")), sector_lookup, ["name"], "left"
    )
    rejection_reason = (
        when(col("year").isNull(), "no year")
        .when(col("gics_sector").isNull(), "unknown sector")
        .when(col("number").isNull(), "return is not a number")
    )
    return mapped.withColumn("number", parse_number("return_pct")).withColumn(
        "problem", rejection_reason
    )


def resolve_current_returns(candidates: DataFrame) -> DataFrame:
    """Deduplicate valid returns by area, year and sector, keeping the lowest curated one, else the latest published."""
    is_curated = col("source") == CURATED
    priority = struct(
        is_curated.alias("curated"),
        "published_at",
        "return_id",
        (-col("number")).alias("lowness"),
    )
    valid = candidates.filter(col("problem").isNull())
    ranked = valid.select(
        *RETURN_KEY, col("number").alias("return_pct"), "source", priority.alias("rank")
    )
    return latest_per_key(ranked, RETURN_KEY, ["rank"]).drop("rank")


def load_sector_returns(warehouse: Warehouse, candidates: DataFrame) -> LoadResult:
    """Overwrite the sector returns and rejected returns tables in one audited load."""

    def overwrite_tables() -> int:
        warehouse.table(REJECTED_RETURNS).replace(
            candidates.filter(col("problem").isNotNull())
        )
        return warehouse.table(SECTOR_RETURNS).replace(
            resolve_current_returns(candidates)
        )

    return warehouse.audited(
        "load_sector_returns", SECTOR_RETURNS.name, overwrite_tables
    )


def rank_sectors_by_crisis(returns: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each sector's mean return, mean excess over the area-year average, and rank for each crisis.

    Non-crisis years are grouped under a null ``crisis_event``. ``top_share`` and ``bottom_share`` are the fractions
    of area-years in which the sector ranked in the top two or bottom two. Each window partition has at most one row
    per sector.
    """
    return_pct = col("return_pct")
    position = col("place")
    num_below = col("behind")

    def with_ranking(
        df: DataFrame, partition_cols: list[str], score_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc(score_col), "gics_sector"
        )
        numbered = df.withColumns(
            {
                "place": row_number().over(window),
                "mean": avg(score_col).over(whole(window)),
            }
        )
        return numbered.withColumn("behind", count("*").over(whole(window)) - position)

    ranked = with_ranking(returns, ["area_code", "year"], "return_pct").filter(
        position + num_below >= MIN_SECTORS
    )
    stats = (
        join_by_year(ranked, get_crisis_years(events), "year", "left")
        .groupBy("crisis_event", "gics_sector")
        .agg(
            count("*").alias("area_years"),
            F.round(avg(return_pct), 8).alias("mean_return_pct"),
            F.round(avg(return_pct - col("mean")), 8).alias("mean_excess_pct"),
            avg((position <= 2).cast("double")).alias("top_share"),
            avg((num_below < 2).cast("double")).alias("bottom_share"),
        )
    )
    top_label = when(position == 1, "Top").when(position == 2, "Second Top")
    label = top_label.when(num_below == 1, "Second Bottom").when(
        num_below == 0, "Bottom"
    )
    return with_ranking(stats, ["crisis_event"], "mean_excess_pct").select(
        *stats.columns, label.alias("performance_rank")
    )


def sector_returns_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load feed and curated sector returns with normalised sector names, and return the loaded table."""
    warehouse = Warehouse(spark, location)
    load_sector_returns(
        warehouse, _load_return_candidates(SourceTables(spark, data_dir))
    ).require_success()
    return warehouse.read(SECTOR_RETURNS)


def sector_crisis_leadership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sector performance across all areas, for each crisis and for non-crisis years."""
    tables = SourceTables(spark, data_dir)
    return rank_sectors_by_crisis(
        resolve_current_returns(_load_return_candidates(tables)),
        tables["economic_events"],
    )


def _load_return_candidates(tables: SourceTables) -> DataFrame:
    return build_return_candidates(
        tables["sector_returns"], tables["sector_performance"], tables["sector_aliases"]
    )

"""Reports on companies first funded in a crisis: funding totals, rankings and comparisons with non-crisis years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    row_number,
    try_divide,
    when,
)

from macrotide.functions.numbers import (
    count_labels,
    integer_average,
    positive_or_null,
    total,
)
from macrotide.functions.text import split_tags, trimmed_or_null
from macrotide.operators.distributions import exact_medians
from macrotide.operators.joins import join_null_safe
from macrotide.operators.ordering import whole
from macrotide.plans.events import (
    climate,
    join_crisis_events,
    join_events,
    with_event_count,
)
from macrotide.plans.funding.companies import (
    HOME_COUNTRY,
    OUTCOME_COUNTS,
    OUTCOMES,
    get_companies_with_funding_date,
    load_funded_companies,
    sector_year_row_type,
    load_companies_with_sectors,
    filter_positive_funding,
)
from macrotide.sources.tables import SourceTables


def crisis_funding(
    companies: DataFrame, events: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return a country's companies first funded in an event year, with one row per company and event."""
    return join_events(
        get_companies_with_funding_date(companies, country), events, "funding_year"
    ).select(
        "name",
        "gics_sector",
        "market",
        "category_list",
        "funding_total_usd",
        "funding_rounds",
        "founded_year",
        "first_funding_at",
        "last_funding_at",
        "country_code",
        "status",
        col("funding_year").alias("first_funding_year"),
        "crisis_event",
        "crisis_description",
        col("funding_year").alias("event_year"),
    )


def funding_summary(crisis_rows: DataFrame) -> DataFrame:
    """Roll up ``crisis_funding`` rows with positive funding by sector and year, with subtotals and a grand total.

    A null sector gets the same label as the grand total; the two subtotal flags distinguish them.
    """
    funding = col("funding_total_usd")
    rollup = (
        filter_positive_funding(crisis_rows)
        .withColumnRenamed("first_funding_year", "funding_year")
        .rollup("gics_sector", "funding_year")
        .agg(
            count("*").alias("company_count"),
            F.sum(funding).alias("total_funding_usd"),
            integer_average(funding).alias("avg_funding_usd"),
            F.max(funding).alias("max_funding_usd"),
            F.min(funding).alias("min_funding_usd"),
            avg("funding_rounds").alias("avg_funding_rounds"),
            *count_labels("status", OUTCOME_COUNTS),
            grouping("gics_sector").cast("int").alias("is_sector_subtotal"),
            grouping("funding_year").cast("int").alias("is_year_subtotal"),
            sector_year_row_type(),
        )
    )
    summary = rollup.withColumn("funding_year", col("funding_year").cast("string"))
    return summary.fillna({"gics_sector": "ALL SECTORS", "funding_year": "ALL YEARS"})


def build_drillthrough(
    crisis_rows: DataFrame,
    event: str | None = None,
    sectors: Sequence[str | None] | None = None,
) -> DataFrame:
    """Aggregate ``crisis_funding`` rows by event, sector and status, optionally filtering by event and sectors.

    Include ``None`` in ``sectors`` to select companies with a null sector.
    """
    if event is not None:
        crisis_rows = crisis_rows.filter(col("crisis_event") == event)
    if sectors is not None:
        sector = col("gics_sector")
        crisis_rows = crisis_rows.filter(
            sector.isin(list(sectors)) | (sector.isNull() & lit(None in sectors))
        )
    return crisis_rows.groupBy("crisis_event", "gics_sector", "status").agg(
        count("*").alias("company_count"),
        F.sum("funding_total_usd").alias("total_funding_usd"),
    )


def compare_crisis_outcomes(companies: DataFrame, events: DataFrame) -> DataFrame:
    """Compare outcome rates and exact median funding by sector for crisis and non-crisis first funding years."""
    keys = ["gics_sector", "climate"]
    status = col("status")
    labelled = with_event_count(companies, events, "funding_year").withColumn(
        "climate", climate()
    )
    known_count = count_if(status.isin(*OUTCOMES))
    outcomes = labelled.groupBy(*keys).agg(
        count("*").alias("company_count"),
        known_count.alias("known_outcomes"),
        try_divide(count_if(status == "acquired"), known_count).alias("acquired_rate"),
        try_divide(count_if(status == "closed"), known_count).alias("closed_rate"),
    )
    medians = exact_medians(
        filter_positive_funding(labelled), keys, "funding_total_usd"
    )
    return join_null_safe(
        outcomes,
        medians.withColumnRenamed("median", "median_funding_usd"),
        keys,
        "left",
    )


def get_top_funded_companies(
    companies: DataFrame, events: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` permalinks by funding per crisis and sector, with their share of the group total.

    Spark applies the rank limit in each task before the shuffle, so no single task has to sort an entire group.
    """
    keys = ["crisis_event", "gics_sector"]
    funding = col("funding_total_usd")
    crisis_companies = join_crisis_events(
        companies.filter(col("permalink").isNotNull()), events, "funding_year"
    )
    deduplicated = crisis_companies.groupBy(*keys, "permalink").agg(
        F.max(funding).alias("funding_total_usd")
    )
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(funding.desc(), "permalink")
    )
    top_companies = deduplicated.withColumn("funding_rank", rank).filter(
        col("funding_rank") <= top_n
    )
    totals = deduplicated.groupBy(*keys).agg(
        F.sum(funding.cast("decimal(38,0)")).cast("double").alias("group_usd")
    )
    return join_null_safe(top_companies, totals, keys).select(
        *keys,
        "funding_rank",
        "permalink",
        funding,
        (funding / col("group_usd")).alias("funding_share"),
    )


def compare_first_movers(companies: DataFrame, events: DataFrame) -> DataFrame:
    """Compare the companies funded first in their market with those funded later, for each crisis.

    Rows are pre-aggregated by day before the window, so even the largest market has only one row per day.
    """
    with_market = companies.withColumn("market", trimmed_or_null("market")).filter(
        col("market").isNotNull()
    )
    daily_totals = (
        join_crisis_events(with_market, events, "funding_year")
        .groupBy("crisis_event", "market", "first_funded_on")
        .agg(
            count("*").alias("companies"),
            F.sum(col("funding_total_usd").cast("double")).alias("funding"),
            *count_labels("status", {"acquired": "acquired", "closed": "closed"}),
        )
    )
    window = Window.partitionBy("crisis_event", "market").orderBy("first_funded_on")
    day_no = col("day_no")
    return (
        daily_totals.withColumns(
            {
                "day_no": row_number().over(window),
                "days": count("*").over(whole(window)),
            }
        )
        .filter(col("days") > 1)
        .groupBy(
            "crisis_event",
            when(day_no == 1, "first").otherwise("follower").alias("cohort"),
        )
        .agg(
            count_if(day_no <= 2).alias("markets"),
            F.sum("companies").alias("company_count"),
            (F.sum("funding") / F.sum("companies")).alias("avg_funding_usd"),
            F.sum("acquired").alias("acquired"),
            F.sum("closed").alias("closed"),
        )
    )


def compute_tag_lift(companies: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the crisis lift (``tilt``) of each category tag.

    Lift is the share of the tag's companies first funded in a crisis year, divided by that share for all companies.
    """
    flagged = with_event_count(companies, events, "funding_year")
    baseline_share = flagged.agg(avg(col("is_event_year").cast("double"))).scalar()
    tag_stats = (
        flagged.withColumn("category", explode(split_tags("category_list")))
        .groupBy("category")
        .agg(
            count("*").alias("company_count"),
            count_if("is_event_year").alias("crisis_count"),
            total(positive_or_null("funding_total_usd")).alias("total_funding_usd"),
        )
    )
    return tag_stats.withColumn(
        "tilt", try_divide(col("crisis_count") / col("company_count"), baseline_share)
    )


def crisis_drillthrough(
    spark: SparkSession,
    data_dir: str,
    event: str | None = None,
    sectors: Sequence[str | None] | None = None,
) -> DataFrame:
    """Report funding by sector and outcome for companies first funded in each crisis."""
    tables = SourceTables(spark, data_dir)
    return build_drillthrough(
        crisis_funding(load_companies_with_sectors(tables), tables["economic_events"]),
        event,
        sectors,
    )


def crisis_vs_calm_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outcomes by sector for companies first funded in crisis versus non-crisis years."""
    tables = SourceTables(spark, data_dir)
    return compare_crisis_outcomes(
        get_companies_with_funding_date(load_companies_with_sectors(tables)),
        tables["economic_events"],
    )


def top_funded_per_crisis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten companies by funding for each crisis and sector."""
    tables = SourceTables(spark, data_dir)
    return get_top_funded_companies(
        load_funded_companies(tables), tables["economic_events"]
    )


def first_mover_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funding and outcomes for first movers versus followers in each crisis."""
    tables = SourceTables(spark, data_dir)
    return compare_first_movers(
        filter_positive_funding(get_companies_with_funding_date(tables["companies"])),
        tables["economic_events"],
    )


def category_crisis_tilt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how over- or under-represented each category tag is in crisis years."""
    tables = SourceTables(spark, data_dir)
    return compute_tag_lift(
        get_companies_with_funding_date(tables["companies"]), tables["economic_events"]
    )

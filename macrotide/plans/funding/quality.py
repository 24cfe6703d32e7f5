"""Data quality checks for staged companies and the sector lookup."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    greatest,
    lower,
    size,
    translate,
    when,
)

from macrotide import schemas
from macrotide.functions.numbers import positive_or_null, total
from macrotide.functions.text import parse_date, trimmed_or_null
from macrotide.operators.distributions import with_rank
from macrotide.operators.joins import join_lookup
from macrotide.operators.rows import stack_columns, with_computed
from macrotide.plans.events import with_event_count
from macrotide.plans.funding.companies import HOME_COUNTRY, OUTCOMES, with_lookup_sector
from macrotide.sources.tables import SourceTables
from macrotide.storage.scratch import materialize
from macrotide.storage.warehouse import EXTERNAL_STAGING, TableSpec, Warehouse

FAILING_COMPANIES = TableSpec(
    EXTERNAL_STAGING,
    "failing_companies",
    f"{schemas.COMPANIES}, broken_rules array<string>",
)

# Maps each parsed date column used by the rules to its source string column.
DATE_COLUMNS = {
    "founded_on": "founded_at",
    "first_funded_on": "first_funding_at",
    "last_funded_on": "last_funding_at",
}


def get_rule_failure_conditions() -> dict[str, Column]:
    """Return the failure condition for each data quality rule, keyed by rule name."""
    parse_failures = [
        col(raw_col).isNotNull() & col(date_col).isNull()
        for date_col, raw_col in DATE_COLUMNS.items()
    ]
    return {
        "missing_permalink": col("permalink").isNull(),
        "repeated_permalink": col("listings") > 1,
        "missing_first_funding": col("first_funding_at").isNull(),
        "invalid_date": greatest(*parse_failures),
        "last_before_first": col("last_funded_on") < col("first_funded_on"),
        "funded_before_founded": col("first_funded_on") < col("founded_on"),
        "negative_funding": col("funding_total_usd") < 0,
        "unknown_status": ~col("status").isin(*OUTCOMES),
    }


def failing_companies(companies: DataFrame) -> DataFrame:
    """Return rows that fail at least one rule, with the failed rule names in ``broken_rules``."""
    duplicates = (
        companies.groupBy("permalink")
        .agg(count("*").alias("listings"))
        .filter(col("listings") > 1)
    )
    with_counts = join_lookup(companies, materialize(duplicates), ["permalink"], "left")
    parsed = with_computed(
        with_counts,
        **{date_col: parse_date(raw_col) for date_col, raw_col in DATE_COLUMNS.items()},
    )
    failed_rules = array_compact(
        array(
            *(
                when(condition, name)
                for name, condition in get_rule_failure_conditions().items()
            )
        )
    )
    validated = with_computed(parsed, broken_rules=failed_rules)
    return validated.filter(size("broken_rules") > 0).select(
        *companies.columns, "broken_rules"
    )


def validate_companies(warehouse: Warehouse, companies: DataFrame) -> DataFrame:
    """Overwrite ``FAILING_COMPANIES`` with the failing rows and return the failure count for each rule."""
    failures_table = warehouse.table(FAILING_COMPANIES)
    failures_table.replace(failing_companies(companies))
    rules = list(get_rule_failure_conditions())
    counts = failures_table.read().agg(
        *(count_if(array_contains("broken_rules", name)).alias(name) for name in rules)
    )
    report = counts.select(stack_columns("rule_name", "failed_rows", rules))
    return report.withColumn("total_rows", companies.groupBy().count().scalar())


def find_unmapped_markets(companies: DataFrame, market_gics: DataFrame) -> DataFrame:
    """Return markets missing from the sector lookup, ranked by total funding.

    ``near_match`` is a lookup entry that differs only in case, spaces or tabs, if one exists.
    """
    markets = (
        companies.groupBy(trimmed_or_null("market").alias("market"))
        .agg(
            count("*").alias("company_count"),
            total(positive_or_null("funding_total_usd")).alias("total_funding_usd"),
        )
        .filter(col("market").isNotNull())
    )
    unmapped = (
        with_lookup_sector(markets, market_gics)
        .filter(~col("matched"))
        .select(*markets.columns)
    )
    ranked = with_rank(unmapped, "total_funding_usd", "funding_rank")
    normalized_market = lower(translate("market", " \t", ""))
    lookup = market_gics.groupBy(normalized_market.alias("spelling")).agg(
        F.min("market").alias("near_match")
    )
    return join_lookup(
        ranked.withColumn("spelling", normalized_market), lookup, ["spelling"], "left"
    ).drop("spelling")


def reconcile_funding(companies: DataFrame, events: DataFrame) -> DataFrame:
    """Break down staged row counts and funding by whether the funding summary includes them, and if not, why.

    The ``summary_*`` columns count each row once per event in its year, matching the summary's join fan-out.
    """
    funding = col("funding_total_usd")
    year = col("funding_year")
    disposition = (
        when(~col("country_code").eqNullSafe(HOME_COUNTRY), "not_usa")
        .when(year.isNull(), "no_valid_date")
        .when(~col("is_event_year"), "no_event")
        .when(funding > 0, "counted")
        .otherwise("no_positive_funding")
    )
    with_year = with_computed(
        companies, funding_year=F.year(parse_date("first_funding_at"))
    )
    fanout = when(col("disposition") == "counted", col("event_count"))
    return (
        with_event_count(with_year, events, year)
        .withColumn("disposition", disposition)
        .groupBy("disposition")
        .agg(
            count("*").alias("company_rows"),
            total(funding).alias("funding_usd"),
            total(fanout).alias("summary_rows"),
            total(fanout * funding).alias("summary_funding_usd"),
        )
    )


def company_quality_checks(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Report how many staged companies fail each data quality rule."""
    return validate_companies(
        Warehouse(spark, location), SourceTables(spark, data_dir)["companies"]
    )


def unmapped_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the markets that need to be added to the sector lookup."""
    tables = SourceTables(spark, data_dir)
    return find_unmapped_markets(tables["companies"], tables["market_gics"])


def funding_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged company counts and funding totals with the funding summary."""
    tables = SourceTables(spark, data_dir)
    return reconcile_funding(tables["companies"], tables["economic_events"])

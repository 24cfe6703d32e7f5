"""Sector, funding year and outcome definitions shared by all funding reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit, rtrim, trim, when, year

from macrotide.functions.text import parse_date
from macrotide.operators.joins import join_lookup
from macrotide.operators.rows import with_computed
from macrotide.sources.tables import SourceTables

HOME_COUNTRY = "USA"

OUTCOMES = ("operating", "acquired", "closed")

# Maps each summary count column to the status it counts.
OUTCOME_COUNTS = {
    "still_operating": "operating",
    "acquired": "acquired",
    "closed": "closed",
}


def build_sector_lookup(market_gics: DataFrame) -> DataFrame:
    """Return one ``lookup_sector`` per ``market_key``.

    The source table is manually maintained; conflicting entries resolve to the minimum sector value.
    """
    by_market = market_gics.groupBy(rtrim("market").alias("market_key"))
    return by_market.agg(F.min("gics_sector").alias("lookup_sector"))


def with_lookup_sector(df: DataFrame, market_gics: DataFrame) -> DataFrame:
    """Left join the sector lookup on the trimmed market, adding ``lookup_sector`` and a ``matched`` flag."""
    lookup = build_sector_lookup(market_gics).withColumn("matched", lit(True))
    joined = join_lookup(
        df.withColumn("market_key", trim("market")), lookup, ["market_key"], "left"
    )
    return joined.drop("market_key").withColumn("matched", col("matched").isNotNull())


def match_sectors(companies: DataFrame, market_gics: DataFrame) -> DataFrame:
    """Add a ``matched`` flag and overwrite ``gics_sector`` on matched rows, even if the lookup sector is null."""
    sector = when(col("matched"), col("lookup_sector")).otherwise(col("gics_sector"))
    return (
        with_lookup_sector(companies, market_gics)
        .withColumn("gics_sector", sector)
        .drop("lookup_sector")
    )


def apply_sectors(companies: DataFrame, market_gics: DataFrame) -> DataFrame:
    """Apply ``match_sectors`` and drop the ``matched`` flag."""
    return match_sectors(companies, market_gics).drop("matched")


def get_companies_with_funding_date(
    companies: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return a country's companies with a valid first funding date, adding ``first_funded_on`` and ``funding_year``."""
    in_country = companies.filter(col("country_code") == country)
    parsed = with_computed(in_country, first_funded_on=parse_date("first_funding_at"))
    return parsed.filter(col("first_funded_on").isNotNull()).withColumn(
        "funding_year", year("first_funded_on")
    )


def filter_positive_funding(companies: DataFrame) -> DataFrame:
    """Keep rows with non-null, positive funding."""
    return companies.filter(col("funding_total_usd") > 0)


def sector_year_row_type() -> Column:
    """Label each row's aggregation level in a rollup by ``gics_sector`` and ``funding_year``."""
    return (
        when(grouping("gics_sector") == 1, "Grand Total")
        .when(grouping("funding_year") == 1, "Sector Subtotal")
        .otherwise("Detail")
        .alias("row_type")
    )


def load_companies_with_sectors(tables: SourceTables) -> DataFrame:
    """Load the companies table and apply the sector lookup."""
    return apply_sectors(tables["companies"], tables["market_gics"])


def load_funded_companies(tables: SourceTables) -> DataFrame:
    """Load ``HOME_COUNTRY`` companies with positive funding, including their sector and funding year."""
    return filter_positive_funding(
        get_companies_with_funding_date(load_companies_with_sectors(tables))
    )

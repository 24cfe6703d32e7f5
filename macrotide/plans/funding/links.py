"""Entity resolution by shared homepage, and sector label propagation across co-occurring markets and tags."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    rtrim,
    sort_array,
    trim,
    when,
)

from macrotide.functions.numbers import varies
from macrotide.functions.text import split_tags, trimmed_or_null
from macrotide.operators.components import connected_components
from macrotide.operators.joins import join_lookup
from macrotide.operators.labels import propagate_labels
from macrotide.plans.funding.companies import (
    get_companies_with_funding_date,
    build_sector_lookup,
    filter_positive_funding,
)
from macrotide.sources.tables import SourceTables
from macrotide.storage.scratch import materialize

SCHEME_AND_WWW = r"^(?:https?://)?+(?:www\.)?+"


def normalize_homepage_url(homepage_url: Column | str) -> Column:
    """Trim and lowercase a URL, and strip its scheme, ``www.`` prefix and trailing slashes."""
    return rtrim(
        regexp_replace(lower(trim(homepage_url)), SCHEME_AND_WWW, ""), lit("/")
    )


def resolve_entities(companies: DataFrame) -> DataFrame:
    """Group permalinks into connected components by shared homepage. ``entity`` is each one's minimum permalink.

    A site's permalinks are linked to its minimum permalink rather than pairwise, so the edge count is linear in
    the number of listings. Most sites have a single permalink and are excluded from the graph.
    """
    listings = companies.filter(col("permalink").isNotNull())
    sites = listings.select(
        "permalink", normalize_homepage_url("homepage_url").alias("site")
    ).filter(col("site") != "")
    site_stats = sites.groupBy("site").agg(
        F.min("permalink").alias("anchor"), varies("permalink").alias("shared")
    )
    anchors = materialize(site_stats.filter("shared").drop("shared"))
    edges = join_lookup(sites, anchors, ["site"]).filter(
        col("permalink") != col("anchor")
    )
    components = connected_components(edges.select("permalink", "anchor")).toDF(
        "permalink", "entity"
    )

    sizes = components.groupBy("entity").agg((count("*") + 1).alias("entity_size"))
    entity_map = join_lookup(components, sizes, ["entity"]).unionByName(
        sizes.withColumn("permalink", col("entity"))
    )
    return (
        listings.select("permalink")
        .distinct()
        .join(entity_map, "permalink", "left")
        .select(
            "permalink",
            coalesce("entity", "permalink").alias("entity"),
            coalesce("entity_size", lit(1)).alias("entity_size"),
        )
    )


def compare_deduplicated_funding(
    companies: DataFrame, entities: DataFrame
) -> DataFrame:
    """Compare yearly funding before and after deduplicating by entity, keeping each entity's maximum amount.

    All of an entity's rows are attributed to its earliest funding year. Each row with a null permalink counts as
    a separate company.
    """
    funding = col("funding_total_usd")
    permalink = col("permalink")
    per_permalink = companies.groupBy(
        permalink, when(permalink.isNull(), col("funding_year")).alias("lone_year")
    ).agg(
        F.min("funding_year").alias("funding_year"),
        count("*").alias("listings"),
        F.sum(funding).alias("listed"),
        F.max(funding).alias("greatest"),
    )
    is_unmatched = col("entity").isNull()
    per_entity = (
        per_permalink.join(entities, "permalink", "left")
        .groupBy("entity", "lone_year")
        .agg(
            F.min("funding_year").alias("funding_year"),
            F.sum("listings").alias("listings"),
            when(is_unmatched, F.sum("listings")).otherwise(1).alias("companies"),
            F.sum("listed").alias("listed_funding_usd"),
            when(is_unmatched, F.sum("listed"))
            .otherwise(F.max("greatest"))
            .alias("distinct_funding_usd"),
        )
    )
    totals = [F.sum(name).alias(name) for name in per_entity.columns[3:]]
    overstatement = col("listed_funding_usd") / col("distinct_funding_usd") - 1
    return (
        per_entity.groupBy("funding_year")
        .agg(*totals)
        .withColumn("overstatement", overstatement)
    )


def propagate_sectors(companies: DataFrame, market_gics: DataFrame) -> DataFrame:
    """Assign sectors to unmapped markets and tags by label propagation, seeded from the sector lookup.

    Each term gets the most frequent sector among the labelled terms it co-occurs with, counted over company rows.
    ``round_no`` is the iteration in which the term was labelled, or 0 for seed labels.
    """
    terms = array_union(
        split_tags("category_list"), array_compact(array(trimmed_or_null("market")))
    )
    distinct_sets = companies.groupBy(sort_array(terms).alias("terms")).agg(
        count("*").alias("weight")
    )
    term_sets = materialize(
        distinct_sets.withColumn("set_id", monotonically_increasing_id())
    )
    labelled = propagate_labels(
        term_sets, build_sector_lookup(market_gics).toDF("term", "label").dropna()
    )
    all_terms = term_sets.select(explode("terms").alias("term")).distinct()
    return all_terms.join(
        labelled.toDF("term", "gics_sector", "round_no"), "term", "left"
    )


def company_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each permalink to an entity to identify companies listed under multiple permalinks."""
    return resolve_entities(SourceTables(spark, data_dir)["companies"])


def deduplicated_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate and renamed listings overstate each year's funding."""
    companies = SourceTables(spark, data_dir)["companies"]
    return compare_deduplicated_funding(
        filter_positive_funding(get_companies_with_funding_date(companies)),
        resolve_entities(companies),
    )


def market_sector_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the sector lookup to unmapped markets and tags."""
    tables = SourceTables(spark, data_dir)
    return propagate_sectors(tables["companies"], tables["market_gics"])

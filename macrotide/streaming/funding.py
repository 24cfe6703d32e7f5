"""Incrementally update the crisis funding summary from the stream of company exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when, year

from macrotide.functions.numbers import total
from macrotide.functions.text import parse_date
from macrotide.operators.rows import stack_columns
from macrotide.operators.versions import latest_per_key
from macrotide.plans.events import with_event_count
from macrotide.plans.funding.companies import (
    HOME_COUNTRY,
    OUTCOME_COUNTS,
    with_lookup_sector,
)
from macrotide.plans.warehouse.landing import quarantine_export_lines
from macrotide.sources.company_exports import (
    EXPORT_ORDER,
    get_accepted_records,
    parse_company_updates,
)
from macrotide.sources.tables import SourceTables
from macrotide.storage.scratch import materialize
from macrotide.storage.warehouse import INTERMEDIATE, MART, TableSpec, Warehouse
from macrotide.streaming.runtime import StreamJob

GROUP = ("gics_sector", "funding_year")
CONTRIBUTION_TYPE = "struct<gics_sector: string, funding_year: int, funding_total_usd: bigint, status: string, event_count: bigint>"

# Each company's latest contribution to the summary (`share`) and the contribution it replaced (`former`).
COMPANY_SHARES = TableSpec(
    INTERMEDIATE,
    "company_shares",
    f"permalink string, exported_at timestamp_ntz, export_id bigint, line_no int, share {CONTRIBUTION_TYPE}, former {CONTRIBUTION_TYPE}",
    keys=("permalink",),
    bucket_by=("permalink",),
)
LIVE_CRISIS_FUNDING = TableSpec(
    MART,
    "live_crisis_funding",
    """gics_sector string, funding_year int, company_count bigint, total_funding_usd bigint,
    still_operating bigint, acquired bigint, closed bigint""",
)


def compute_summary_contributions(
    records: DataFrame, market_gics: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute each exported record's contribution to the summary as ``share``, which is null if it is ineligible."""
    with_year = records.withColumn("funding_year", year(parse_date("first_funding_at")))
    enriched = with_event_count(
        with_lookup_sector(with_year, market_gics), events, "funding_year"
    )
    is_eligible = (
        (col("country_code") == HOME_COUNTRY)
        & (col("funding_total_usd") > 0)
        & col("is_event_year")
    )
    contribution = struct(
        col("lookup_sector").alias("gics_sector"),
        "funding_year",
        "funding_total_usd",
        "status",
        "event_count",
    )
    return enriched.select(
        "permalink", *EXPORT_ORDER, when(is_eligible, contribution).alias("share")
    )


def apply_summary_deltas(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """Subtract each change's ``former`` contribution from the summary, add its ``share``, and drop empty groups."""
    signed = changes.select(
        stack_columns("sign", "entry", {1: col("share"), -1: col("former")})
    )
    contributions = signed.filter(col("entry").isNotNull()).select("sign", "entry.*")
    weight = col("sign") * col("event_count")
    metrics: dict[str, Column] = {
        "company_count": weight,
        "total_funding_usd": weight * col("funding_total_usd"),
        **{
            name: when(col("status") == status, weight)
            for name, status in OUTCOME_COUNTS.items()
        },
    }
    deltas = contributions.select(
        *GROUP, *(metric.alias(name) for name, metric in metrics.items())
    )
    updated = (
        summary.unionByName(deltas)
        .groupBy(*GROUP)
        .agg(*(total(name).alias(name) for name in metrics))
    )
    return updated.filter(col("company_count") > 0)


def crisis_funding_job(market_gics: DataFrame, events: DataFrame) -> StreamJob:
    """Build a job that applies deltas to ``LIVE_CRISIS_FUNDING`` instead of re-aggregating all companies per batch.

    The changes are read back from the batch's own labelled write, so a replayed batch produces the same deltas.
    """

    def process_batch(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
        contributions = warehouse.table(COMPANY_SHARES)
        summary = warehouse.table(LIVE_CRISIS_FUNDING)
        quarantine_export_lines(warehouse, batch)
        incoming = compute_summary_contributions(
            get_accepted_records(batch), market_gics, events
        )
        latest = latest_per_key(incoming, ["permalink"], EXPORT_ORDER)
        updates = contributions.superseding(materialize(latest), EXPORT_ORDER)
        contributions.upsert(updates.withColumn("former", col("stored.share")), label)
        summary.replace(
            apply_summary_deltas(summary.read(), contributions.read_label(label)), label
        )

    return StreamJob(
        "company_export_lines",
        LIVE_CRISIS_FUNDING,
        parse_company_updates,
        process_batch,
    )


def stream_crisis_funding(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute crisis funding per sector and year from the stream of company exports."""
    tables = SourceTables(spark, data_dir)
    job = crisis_funding_job(tables["market_gics"], tables["economic_events"])
    return job.backfill(Warehouse(spark, location), tables)

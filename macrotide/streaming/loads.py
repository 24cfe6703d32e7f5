"""Streaming jobs that compute load health metrics and retry sessions from the load log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    make_dt_interval,
    size,
    struct,
    when,
)

from macrotide.functions.dates import floor_timestamp
from macrotide.functions.numbers import total
from macrotide.operators.joins import join_lookup
from macrotide.operators.ordering import before, cumulative_frame
from macrotide.sources.tables import SourceTables
from macrotide.storage.scratch import cached, materialize
from macrotide.storage.warehouse import FAILED, MART, SUCCESS, TableSpec, Warehouse
from macrotide.streaming.runtime import StreamJob

HOUR_SECONDS = 3600

# A gap longer than this between consecutive attempts starts a new session.
SESSION_GAP_SECONDS = 30 * 60

LOAD_HEALTH = TableSpec(
    MART,
    "load_health",
    """procedure_name string, window_start timestamp_ntz, attempts bigint, failures bigint, failure_rate double,
    rows_loaded bigint""",
    keys=("procedure_name", "window_start"),
)
RETRY_SESSIONS = TableSpec(
    MART,
    "retry_sessions",
    """table_name string, session_start timestamp_ntz, session_end timestamp_ntz, attempts bigint, failures bigint,
    final_status string, final_log_id bigint""",
    keys=("table_name", "session_start"),
    bucket_by=("table_name",),
)


def hourly_health(log: DataFrame) -> DataFrame:
    """Aggregate attempts, failures and loaded rows by procedure and hour. Accepts batch or streaming input."""
    failures = count_if(col("status") == FAILED)
    return (
        log.filter(col("executed_at").isNotNull())
        .groupBy(
            "procedure_name",
            floor_timestamp("executed_at", HOUR_SECONDS).alias("window_start"),
        )
        .agg(
            count("*").alias("attempts"),
            failures.alias("failures"),
            (failures / count("*")).alias("failure_rate"),
            total(when(col("status") == SUCCESS, col("rows_loaded"))).alias(
                "rows_loaded"
            ),
        )
    )


def single_attempt_sessions(log: DataFrame) -> DataFrame:
    """Convert each load attempt into a single-attempt session."""
    return log.dropna(subset=["table_name", "executed_at"]).select(
        "table_name",
        col("executed_at").alias("session_start"),
        col("executed_at").alias("session_end"),
        lit(1).alias("attempts"),
        col("status").eqNullSafe(FAILED).cast("int").alias("failures"),
        col("status").alias("final_status"),
        col("log_id").alias("final_log_id"),
    )


def compute_session_changes(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the sessions that ``incoming_df`` creates, extends or merges, and flag superseded ones as ``absorbed``.

    Attempts in the same ``SESSION_GAP_SECONDS`` time bucket always share a session, so they are pre-aggregated.
    Each table's window partition then holds at most two rows per bucket, regardless of the number of attempts,
    and covers only the incoming time range plus the session gap on either side.
    """
    time_bucket = floor_timestamp("session_start", SESSION_GAP_SECONDS).alias("slot")
    partial_sessions = (
        incoming_df.groupBy("table_name", time_bucket)
        .agg(*_session_aggregates())
        .drop("slot")
    )
    gap = make_dt_interval(secs=lit(SESSION_GAP_SECONDS))
    bounds = partial_sessions.groupBy("table_name").agg(
        (F.min("session_start") - gap).alias("reach_start"),
        (F.max("session_end") + gap).alias("reach_end"),
    )
    overlapping = stored_df.join(bounds, "table_name").filter(
        "session_end >= reach_start AND session_start <= reach_end"
    )
    existing_sessions = overlapping.select(
        *stored_df.columns, col("session_start").alias("stored_start")
    )
    candidates = existing_sessions.unionByName(
        partial_sessions, allowMissingColumns=True
    )

    table_window = Window.partitionBy("table_name").orderBy(
        "session_start", "stored_start"
    )
    is_new_session = (
        col("session_start") > F.max("session_end").over(before(table_window)) + gap
    )
    merged = (
        candidates.withColumn("opens", is_new_session)
        .withColumn(
            "session_no", count_if("opens").over(cumulative_frame(table_window))
        )
        .groupBy("table_name", "session_no")
        .agg(
            *_session_aggregates(),
            collect_list("stored_start").alias("stored_starts"),
            count("*").alias("pieces")
        )
        .filter(col("pieces") > size("stored_starts"))
    )
    keys = explode(array_union(array("session_start"), "stored_starts"))
    return merged.withColumn("key", keys).withColumns(
        {"absorbed": col("key") != col("session_start"), "session_start": col("key")}
    )


def load_health_job(state_partitions: int = 4) -> StreamJob:
    """Build the job that upserts ``hourly_health`` into ``LOAD_HEALTH``.

    The state store holds one small row per procedure and hour. The first run fixes ``state_partitions`` for the
    lifetime of the checkpoint.
    """

    def apply(warehouse: Warehouse, batch_df: DataFrame, label: str) -> None:
        # Omit the label: a replayed batch must still be computed for Spark to commit its state. Its rows are
        # complete aggregates, so the upsert is idempotent.
        warehouse.table(LOAD_HEALTH).upsert(batch_df)

    return StreamJob("load_log", LOAD_HEALTH, hourly_health, apply, state_partitions)


def retry_sessions_job() -> StreamJob:
    """Build the job that maintains each table's retry sessions in ``RETRY_SESSIONS``.

    Spark's ``session_window`` is not used because it either requires a watermark, which drops late rows, or
    rewrites all sessions in every micro-batch.
    """

    def apply(warehouse: Warehouse, batch_df: DataFrame, label: str) -> None:
        sessions_table = warehouse.table(RETRY_SESSIONS)
        with cached(batch_df) as incoming_df:
            cutoff = F.min("session_start") - make_dt_interval(
                secs=lit(SESSION_GAP_SECONDS)
            )
            cutoffs = materialize(
                incoming_df.groupBy("table_name").agg(cutoff.alias("since"))
            )
            candidates = sessions_table.read_near(
                cutoffs, lambda df: join_lookup(df, cutoffs, ["table_name"])
            )
            stored_df = candidates.filter("session_end >= since").drop("since")
            sessions_table.upsert(
                compute_session_changes(stored_df, incoming_df),
                label,
                removed=col("absorbed"),
            )

    return StreamJob("load_log", RETRY_SESSIONS, single_attempt_sessions, apply)


def stream_load_health(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the load log and return attempts, failures and loaded rows per procedure and hour."""
    return load_health_job().backfill(
        Warehouse(spark, location), SourceTables(spark, data_dir)
    )


def stream_retry_sessions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the load log and return each table's retry sessions with their final status."""
    sessions = retry_sessions_job().backfill(
        Warehouse(spark, location), SourceTables(spark, data_dir)
    )
    return sessions.drop("final_log_id")


def _session_aggregates() -> list[Column]:
    last_attempt = F.max(struct("session_end", "final_log_id", "final_status"))
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        last_attempt["final_status"].alias("final_status"),
        last_attempt["final_log_id"].alias("final_log_id"),
    ]

"""Load log compaction and file expiry, to keep writes and reads cheap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    lit,
    pmod,
    xxhash64,
)

from macrotide.sources.tables import SourceTables
from macrotide.storage.warehouse import FAILED, LOAD_LOG, Warehouse


def maintain_log(warehouse: Warehouse) -> list[str]:
    """Compact the log's appended files by day, then expire the superseded files written by this run.

    Days without new entries are not rewritten, and the full log stays readable if interrupted at any point. Returns
    the superseded directories from earlier runs, which readers no longer need.
    """
    log_table = warehouse.table(LOAD_LOG)
    log_table.compact()
    return log_table.expire()


def summarize_log_by_day(log: DataFrame) -> DataFrame:
    """Return the entry count, failure count, ID range and file count for each day of a persisted log."""
    log_with_file = log.withColumn("file", input_file_name())
    return log_with_file.groupBy(col("executed_at").cast("date").alias("log_date")).agg(
        count("*").alias("entries"),
        count_if(col("status") == FAILED).alias("failures"),
        F.min("log_id").alias("first_log_id"),
        F.max("log_id").alias("last_log_id"),
        count_distinct("file").alias("data_files"),
    )


def load_log_compaction(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Idempotently import an archived load log into the warehouse log, compact it, and return a daily summary."""
    warehouse = Warehouse(spark, location)
    archive = SourceTables(spark, data_dir)["load_log"]
    log_table = warehouse.table(LOAD_LOG)
    new_entries = archive.join(log_table.read(), "log_id", "left_anti")
    for batch in range(num_batches):
        log_table.append(
            new_entries.filter(pmod(xxhash64("log_id"), lit(num_batches)) == batch)
        )
    maintain_log(warehouse)
    return summarize_log_by_day(log_table.read())

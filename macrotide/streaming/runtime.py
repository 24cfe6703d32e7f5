"""Structured Streaming runtime for jobs that read file sources and write warehouse tables."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from macrotide import schemas
from macrotide.session import session_settings
from macrotide.sources.tables import SourceTables
from macrotide.storage.scratch import expiring_scratch
from macrotide.storage.table import PART, Table
from macrotide.storage.warehouse import TableSpec, Warehouse

BACKFILL_BATCHES = 3
MAX_ROWS_PER_FILE = 250_000

# A row can hold an entire document, so row count alone does not bound file size.
TEXT_BYTES_PER_FILE = 8 * 2**20


class Inbox(Table):
    """Staging table holding copies of a source table's files, split into micro-batch-sized files.

    Each write records its source file paths, so a file counts as ingested exactly when its copy is complete.
    """

    def take_new_files(self, source_df: DataFrame, num_batches: int) -> int:
        """Stage new source files, split for ``num_batches`` micro-batches, and return the latest write's file count.

        There is no shuffle and row order is preserved, so the copies compress as well as the originals.
        """
        ingested_files = [
            path
            for write in self._current_writes()
            for path in self._at(write.name).read_note()
        ]
        file_path = col("_metadata.file_path")
        new_df = source_df.filter(~file_path.isin(ingested_files))
        byte_lengths = (
            zeroifnull(octet_length(name))
            for name, dtype in source_df.dtypes
            if dtype == "string"
        )
        text_bytes = F.sum(sum(byte_lengths, lit(0).cast("bigint"))).alias("text_bytes")
        file_stats = (
            new_df.groupBy(file_path.alias("file"))
            .agg(count("*").alias("rows"), text_bytes)
            .collect()
        )
        new_files = sorted(stats.file for stats in file_stats)
        num_rows = sum(stats.rows for stats in file_stats)
        num_bytes = sum(stats.text_bytes for stats in file_stats)
        num_files = max(
            num_batches,
            math.ceil(num_rows / MAX_ROWS_PER_FILE),
            math.ceil(num_bytes / TEXT_BYTES_PER_FILE),
        )
        if new_files or not self.exists():
            self._write(
                self._conform(new_df),
                PART,
                None,
                new_files,
                0,
                {"maxRecordsPerFile": math.ceil(num_rows / num_files)},
            )
        return len(self._scan([self._current_writes()[-1].name]).inputFiles())


@dataclass(frozen=True)
class StreamJob:
    """Streaming job that incrementally updates the ``result`` table from the ``source`` table.

    ``prepare`` is the streaming transformation. ``apply`` receives the warehouse, each transformed micro-batch and
    a label identifying that batch's writes. Set ``state_partitions`` for jobs with little state, since every state
    store partition writes files in every micro-batch.
    """

    source: str
    result: TableSpec
    prepare: Callable[[DataFrame], DataFrame]
    apply: Callable[[Warehouse, DataFrame, str], None]
    state_partitions: int | None = None

    def start(
        self,
        warehouse: Warehouse,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval`` (e.g. ``"1 minute"``), process available data and stop."""

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is tied to the checkpoint, so batches from a new checkpoint are not mistaken for replays.
            query_id = warehouse.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with expiring_scratch(warehouse.spark):
                self.apply(warehouse, batch_df, f"{query_id}.batch{batch_id}")

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                f"{warehouse.location}/checkpoints/{self.result.name}",
            )
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(apply_batch)
        )
        # A query copies the session's settings when it starts.
        settings = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with session_settings(stream_df.sparkSession, settings):
            return writer.start()

    def watch(
        self, spark: SparkSession, folder: str, files_per_batch: int
    ) -> DataFrame:
        """Return a streaming DataFrame over the source's Parquet files in ``folder``."""
        reader = spark.readStream.schema(schemas.SOURCE_SCHEMAS[self.source])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)

    def backfill(
        self,
        warehouse: Warehouse,
        tables: SourceTables,
        num_batches: int = BACKFILL_BATCHES,
    ) -> DataFrame:
        """Process the source table in about ``num_batches`` micro-batches and return the result table.

        Each call resumes any interrupted run, then processes all files added since the previous call. As with any
        file source, files are tracked by path and read once. They are staged in an ``Inbox``; to stream a folder
        in place, pass the output of ``watch`` to ``start`` instead.
        """
        inbox = Inbox(
            warehouse.spark,
            f"{warehouse.location}/inbox/{self.result.name}",
            schemas.SOURCE_SCHEMAS[self.source],
        )
        files_per_batch = _files_per_batch(
            inbox.take_new_files(tables[self.source], num_batches), num_batches
        )
        stream_df = self.watch(warehouse.spark, inbox.current_glob(), files_per_batch)
        # By default, Spark bin-packs a batch's files by compressed size into one task per core, undoing the split.
        min_partitions = max(
            files_per_batch, warehouse.spark.sparkContext.defaultParallelism
        )
        with session_settings(
            warehouse.spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}
        ):
            self.start(warehouse, stream_df).awaitTermination()
        return warehouse.read(self.result)


def _files_per_batch(num_files: int, num_batches: int) -> int:
    """Return the number of files per batch, rounded up unless that would leave a batch empty."""
    batch_size = math.ceil(num_files / num_batches)
    return (
        batch_size
        if batch_size * (num_batches - 1) < num_files
        else max(1, batch_size - 1)
    )

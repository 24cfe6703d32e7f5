"""An append-only log table partitioned by day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from macrotide.operators.rows import create_small_df
from macrotide.storage.table import PART, Partitioner, Table

LOG_ROWS_PER_FILE = 2_000_000
NULL_DATE_PARTITION = -(2**31)


def partition_by_day(column: str) -> Partitioner:
    """Partition by the date of a timestamp column, with a separate partition for nulls."""
    return lambda _: coalesce(
        unix_date(col(column).cast("date")), lit(NULL_DATE_PARTITION)
    )


class LogTable(Table):
    """An append-only table whose first column is an id, partitioned by the date of ``time_column``.

    A write's sequence number is at least its largest id, so the next id is known without scanning rows. Appends are
    compacted periodically, so the cost of adding an entry or reading a day does not grow with the log's history.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, time_column: str):
        super().__init__(spark, path, schema, partition_by_day(time_column))

    def record(self, values: Sequence, label: str | None = None) -> int:
        """Append one entry with a new id and return that id."""
        self._compact_if_due()
        entry_id = self.next_number()
        self._write(
            create_small_df(self.spark, [(entry_id, *values)], self.schema), PART, label
        )
        return entry_id

    def recorded(self, label: str) -> DataFrame:
        """Return the entry recorded under ``label``, even if its original file has expired."""
        ids = [write.number for write in self._writes_in("labels", label)]
        entries = (
            self.read_label(label) if self._labelled_writes(label) else self.read()
        )
        return entries.filter(entries[0].isin(ids))

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Append entries that already have ids and return the row count."""
        self._compact_if_due()
        (max_id,) = df.agg(F.max(self.schema.names[0])).first()
        return self._write(self._conform(df), PART, label, None, max_id or 0)

    def days(self, start: date, end: date = date.max) -> DataFrame:
        """Return the entries from ``start`` to ``end`` inclusive, pruning the partitions of other days."""
        day_ids = range(
            *(
                (day - date(1970, 1, 1)).days + offset
                for day, offset in ((start, 0), (end, 1))
            )
        )
        return self._rows(self._snapshot(), day_ids).filter(
            self._sectioning(0).between(day_ids.start, day_ids.stop - 1)
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Repartition to one task and file per day, salting days with more than ``LOG_ROWS_PER_FILE`` entries."""
        file_counts = df.groupBy("section").agg(
            ceil(count("*") / LOG_ROWS_PER_FILE).alias("_files")
        )
        salt = pmod(xxhash64(self.schema.names[0]), "_files")
        # There is one row per calendar day, which bounds the broadcast size.
        return (
            df.join(broadcast(file_counts), "section")
            .repartition("section", salt)
            .select(df.columns)
        )

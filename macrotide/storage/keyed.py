"""Keyed tables that support upserts."""

from collections.abc import Callable, Container, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, rank, struct, when, xxhash64
from pyspark.sql.types import StructType

from macrotide.operators.joins import join_lookup
from macrotide.operators.partitions import task_count
from macrotide.operators.versions import latest_per_key
from macrotide.storage.table import (
    REPARTITION_COLUMNS,
    PART,
    Partitioner,
    Snapshot,
    Table,
)

# Filters a DataFrame to a subset of keys, and may add columns.
RowFilter = Callable[[DataFrame], DataFrame]


def partition_by_hash(*columns: str) -> Partitioner:
    """Partition by a hash of key columns. The bucket count depends on the writing session's parallelism."""
    return lambda buckets: pmod(xxhash64(*columns), lit(buckets)).cast("int")


class UpsertTable(Table):
    """A table with ``keys`` whose upserts write only the changed rows.

    The table is compacted after ``MAX_UPSERTS`` upserts, so reads stay cheap for long-running streams. Null keys
    compare equal. The partition must be derived from the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sectioning: Partitioner | None = None,
    ):
        super().__init__(spark, path, schema, sectioning)
        self.keys = list(keys)

    def read_near(self, keys_df: DataFrame, row_filter: RowFilter) -> DataFrame:
        """Return the rows selected by ``row_filter``, which must all be in the partitions of the keys in ``keys_df``.

        Other partitions are pruned, and only the selected rows are deduplicated.
        """
        snapshot = self._snapshot()
        return self._rows(snapshot, self._sections_of(keys_df, snapshot), row_filter)

    def superseding(
        self,
        updates: DataFrame,
        order: Sequence[str],
        row_filter: RowFilter | None = None,
    ) -> DataFrame:
        """Return updates that are new or at least as recent as the stored row, attached as the ``stored`` struct.

        Keys must be unique on both sides, so the joins cannot be skewed. The semi join lets a small batch filter
        the table without shuffling it. For a large batch, ``row_filter`` can first drop stored rows whose keys
        have no matching update.
        """

        def filter_to_updated_keys(df: DataFrame) -> DataFrame:
            if row_filter is None:
                return df.join(updates, self.keys, "left_semi")
            # Spark would push a semi join below the row filter, but leaves an inner join in place.
            return row_filter(df).join(updates.select(self.keys), self.keys)

        affected = self.read_near(updates, filter_to_updated_keys)
        stored = struct(
            *(name for name in self.schema.names if name not in self.keys)
        ).alias("stored")
        joined = updates.join(affected.select(*self.keys, stored), self.keys, "left")
        is_same_or_newer = struct(*order) >= struct(
            *(f"stored.{name}" for name in order)
        )
        return joined.filter(col("stored").isNull() | is_same_or_newer)


class LastWriteWinsTable(UpsertTable):
    """A table that keeps the last upsert of each key. Upserts are merged with the last full write on read."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sectioning: Partitioner | None = None,
    ):
        super().__init__(spark, path, schema, keys, sectioning)
        self.file_schema = (
            StructType(self.schema.fields[:])
            .add("_removed", "boolean")
            .add("_write", "long")
        )

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Alias for ``upsert``."""
        return self.upsert(df, label)

    def upsert(
        self, df: DataFrame, label: str | None = None, removed: Column | bool = False
    ) -> int:
        """Upsert ``df``, replacing all stored rows with matching keys, and return the number of rows written.

        Rows matching the ``removed`` condition are tombstones that delete their key instead.
        """
        if not self.exists():
            return self.replace(df.filter(~lit(removed)), label)
        self._compact_if_due()
        metadata_cols = [
            lit(removed).alias("_removed"),
            lit(self.next_number()).alias("_write"),
        ]
        return self._write(
            df.select(*self.schema.names, *metadata_cols).to(self.file_schema),
            PART,
            label,
        )

    def resolving_sql(self, files_table: str) -> str:
        """Build SQL that selects each key's last upsert, or its base rows if it has none, excluding tombstones."""
        keys = ", ".join(self.keys)
        condition = " AND ".join(f"stored.{key} <=> latest.{key}" for key in self.keys)
        return f"""
            SELECT {", ".join(f"stored.{name}" for name in self.schema.names)}
            FROM {files_table} stored LEFT JOIN (
                SELECT {keys}, max(_write) AS _write FROM {files_table} WHERE _write IS NOT NULL GROUP BY {keys}
            ) latest ON {condition}
            WHERE stored._write <=> latest._write AND _removed IS NOT TRUE"""

    def _rows(
        self,
        snapshot: Snapshot,
        partitions: Container[int] | None,
        row_filter: RowFilter = lambda df: df,
    ) -> DataFrame:
        base = row_filter(
            self._scan(snapshot.folders(partitions)).select(self.schema.names)
        )
        if not snapshot.parts:
            return base
        changes = self._scan(snapshot.parts)
        join_key = struct(*self.keys).alias("_key")
        # Spark would push an anti join below the row filter, but leaves an outer join in place.
        joined = join_lookup(
            base.select("*", join_key),
            changes.select(join_key, "_write"),
            ["_key"],
            "left",
        )
        unchanged = joined.filter(col("_write").isNull()).select(base.columns)
        changes = row_filter(changes)
        if len(snapshot.parts) > 1:
            version_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc("_write"))
            )
            changes = changes.withColumn("_age", version_rank).filter(col("_age") == 1)
        return unchanged.union(changes.filter(~col("_removed")).select(base.columns))


class OrderedUpsertTable(UpsertTable):
    """A table that keeps the row with the greatest ``order`` for each key, regardless of when it was written.

    Upserts read no existing rows, so their cost depends only on the batch size. Superseded versions are dropped on
    read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
        sectioning: Partitioner | None = None,
    ):
        super().__init__(spark, path, schema, keys, sectioning)
        self.order = list(order)

    def replace(self, df: DataFrame, label: str | None = None) -> int:
        """Overwrite the table with the latest row per key in ``df``, in one shuffle, and return the row count."""
        buckets = self._default_buckets()
        return self._write_gathered(
            self._winners(self._conform(df), buckets), label, buckets, {}
        )

    def upsert(self, df: DataFrame, label: str | None = None) -> int:
        """Write the rows of ``df`` as candidate versions of their keys and return the number of rows written."""
        if not self.exists():
            return self.replace(df, label)
        self._compact_if_due()
        return self.append(df, label)

    def read_with(self, lookup: DataFrame) -> DataFrame:
        """Left join the table to ``lookup`` on the key columns. Keys must be unique in ``lookup``.

        The join shares the deduplication shuffle, so the table is shuffled only once.
        """
        snapshot = self._snapshot()
        extra_cols = [name for name in lookup.columns if name not in self.keys]
        fields = dict.fromkeys(
            name for name in self.order + self.schema.names if name not in self.keys
        )
        versions = super()._rows(snapshot, None).withColumn("_stored", lit(True))
        combined = versions.unionByName(
            lookup.dropna(subset=self.keys), allowMissingColumns=True
        )
        latest = F.max(when(col("_stored"), struct(*fields))).alias("_winner")
        return (
            self._dealt(combined, self.keys, snapshot.buckets)
            .groupBy(*REPARTITION_COLUMNS, *self.keys)
            .agg(latest, *(F.max(name).alias(name) for name in extra_cols))
            .filter(col("_winner").isNotNull())
            .select(
                *(
                    name if name in self.keys else f"_winner.{name}"
                    for name in self.schema.names
                ),
                *extra_cols,
            )
        )

    def resolving_sql(self, files_table: str) -> str:
        """Build SQL that selects the version with the greatest ``order`` for each key."""
        fields = ", ".join(
            dict.fromkeys(
                name for name in self.order + self.schema.names if name not in self.keys
            )
        )
        latest = f"max(struct({fields}))"
        columns = (
            name if name in self.keys else f"{latest}.{name} AS {name}"
            for name in self.schema.names
        )
        snapshot = self._snapshot()
        keys = ", ".join(self.keys)
        num_tasks = task_count(self._scan([*snapshot.folders(), *snapshot.parts]))
        versions_sql = (
            f"SELECT /*+ REPARTITION({num_tasks}, {keys}) */ * FROM {files_table}"
        )
        return f"SELECT {', '.join(columns)} FROM ({versions_sql}) GROUP BY {keys}"

    def _rows(
        self,
        snapshot: Snapshot,
        partitions: Container[int] | None,
        row_filter: RowFilter = lambda df: df,
    ) -> DataFrame:
        versions = row_filter(super()._rows(snapshot, partitions))
        return (
            self._winners(versions, snapshot.buckets).drop(*REPARTITION_COLUMNS)
            if snapshot.parts
            else versions
        )

    def _winners(self, versions: DataFrame, buckets: int) -> DataFrame:
        return latest_per_key(
            self._dealt(versions, self.keys, buckets),
            [*REPARTITION_COLUMNS, *self.keys],
            self.order,
        )

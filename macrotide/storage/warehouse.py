"""The warehouse: four layers of tables under one location, with an audit log of every load attempt."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from macrotide import schemas
from macrotide.storage import catalog
from macrotide.storage.folders import Folder
from macrotide.storage.keyed import (
    LastWriteWinsTable,
    OrderedUpsertTable,
    partition_by_hash,
)
from macrotide.storage.log import LogTable
from macrotide.storage.parallel import queues
from macrotide.storage.scratch import scratch_path
from macrotide.storage.table import Table

logger = logging.getLogger(__name__)

SERIES_STAGING, EXTERNAL_STAGING, INTERMEDIATE, MART = LAYERS = (
    "stg_series",
    "stg_external",
    "int",
    "mart",
)
SUCCESS, FAILED = "SUCCESS", "FAILED"


@dataclass(frozen=True)
class TableSpec:
    """A table's layer, name, schema and storage layout.

    Tables with ``keys`` support upserts and keep the last write per key, or the row with the greatest ``order`` if set.
    With ``bucket_by``, a subset of the keys, a batch reads and compacts only the affected buckets. Setting
    ``logged_at`` to a timestamp column makes the table a log partitioned by day.
    """

    layer: str
    name: str
    schema: str
    keys: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    logged_at: str | None = None


LOAD_LOG = TableSpec(
    SERIES_STAGING, "load_log", schemas.LOAD_LOG, logged_at="executed_at"
)


@dataclass(frozen=True)
class LoadResult:
    """The logged outcome of one load attempt."""

    log_id: int
    status: str
    rows_loaded: int
    error_message: str | None

    def require_success(self) -> None:
        """Raise the logged error if the load failed, for callers that cannot continue without it."""
        if self.status != SUCCESS:
            raise RuntimeError(self.error_message)


class Warehouse:
    """The tables under ``location``. ``clock`` provides log timestamps and the current date.

    If no location is given, a new, empty warehouse in the shared scratch directory is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        clock: Callable[[], datetime] = datetime.now,
    ):
        self.spark = spark
        self.location = str(location or scratch_path(spark, "warehouse")).rstrip("/")
        self.clock = clock
        self._tables: dict[TableSpec, Table] = {}

    def create_layers(self) -> None:
        """Create a directory for each layer."""
        for layer in LAYERS:
            Folder(self.spark, f"{self.location}/{layer}").create()

    def list_in_catalog(self, specs: Iterable[TableSpec]) -> None:
        """Register a schema per layer and the given tables in the Spark catalog. Later writes refresh the entries."""
        for layer in LAYERS:
            catalog.register_schema(self.spark, layer, self.location)
        for spec in specs:
            catalog.register_table(spec.layer, spec.name, self.table(spec))

    def table(
        self, spec: TableSpec
    ) -> Table | LogTable | LastWriteWinsTable | OrderedUpsertTable:
        """Return the table defined by ``spec``, whether or not it exists yet."""
        if spec not in self._tables:
            table = self._open(spec)
            table.after_write = lambda: self._update_catalog(spec)
            self._tables.setdefault(spec, table)
        return self._tables[spec]

    def expire(self) -> list[str]:
        """Run ``Table.expire`` on each table this instance opened and return superseded paths from earlier runs."""
        return [path for table in self._tables.values() for path in table.expire()]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of the table defined by ``spec``."""
        return self.table(spec).read()

    def create_missing(self, initial_data: Mapping[TableSpec, DataFrame]) -> None:
        """Create missing tables from their initial data, leaving existing tables unchanged."""
        tables = [(self.table(spec), df) for spec, df in initial_data.items()]
        with queues(self.spark) as submit:
            futures = [
                submit(table.path, table.replace, df)
                for table, df in tables
                if not table.exists()
            ]
        for future in futures:
            future.result()

    def audited(
        self,
        procedure_name: str,
        table_name: str,
        load: Callable[[], int],
        label: str | None = None,
    ) -> LoadResult:
        """Run ``load``, which returns its row count, and append the outcome to the load log.

        A failure is logged with its message and zero rows instead of being raised, so that later loads still
        run. If ``label`` is already in the log, the load is skipped and its logged outcome is returned.
        """
        log = self.table(LOAD_LOG)
        if label and log.has_label(label):
            logged = log.recorded(label).first()
            return LoadResult(
                logged.log_id, logged.status, logged.rows_loaded, logged.error_message
            )
        try:
            status, rows_loaded, message = SUCCESS, load(), None
        except Exception as error:
            status, rows_loaded, message = FAILED, 0, _format_error(error)
            logger.warning("%s failed on %s: %s", procedure_name, table_name, message)
        entry = (
            procedure_name,
            table_name,
            status,
            message,
            rows_loaded,
            self.clock().replace(microsecond=0),
        )
        return LoadResult(log.record(entry, label), status, rows_loaded, message)

    def _open(self, spec: TableSpec) -> Table:
        table_args = (
            self.spark,
            f"{self.location}/{spec.layer}/{spec.name}",
            spec.schema,
        )
        partitioner = partition_by_hash(*spec.bucket_by) if spec.bucket_by else None
        if spec.logged_at:
            return LogTable(*table_args, spec.logged_at)
        if spec.order:
            return OrderedUpsertTable(*table_args, spec.keys, spec.order, partitioner)
        return (
            LastWriteWinsTable(*table_args, spec.keys, partitioner)
            if spec.keys
            else Table(*table_args)
        )

    def _update_catalog(self, spec: TableSpec) -> None:
        if catalog.is_table_registered(
            self.spark, spec.layer, spec.name, self.location
        ):
            catalog.register_table(
                spec.layer, spec.name, self.table(spec), is_served=True
            )


def _format_error(error: Exception) -> str:
    """Return the error message without the JVM stack frames that Spark appends to it."""
    lines = [
        line for line in str(error).splitlines() if line and not line.startswith("\t")
    ]
    return "\n".join(lines) or type(error).__name__

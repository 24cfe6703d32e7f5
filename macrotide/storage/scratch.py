"""Materialize intermediate results so that they survive executor loss."""

import contextlib
import contextvars
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from macrotide.session import session_settings
from macrotide.storage.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_expiring_paths: contextvars.ContextVar[list[str]] = contextvars.ContextVar("expiring")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path in the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave that unset. It gets a temporary folder that lasts as long as the
    Python process.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        root = Path(_get_process_temp_dir().name).as_uri()
    return f"{root.rstrip('/')}/macrotide/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and read them back.

    This truncates the lineage, gives all downstream readers the same result, and gives the planner accurate size
    statistics.
    """
    path = scratch_path(rows.sparkSession, "step")
    _expiring_paths.get([]).append(path)
    return _write_and_reload(rows, path)


@contextlib.contextmanager
def expiring_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread materialized in the block. Use when results are written to tables."""
    created_paths = []
    token = _expiring_paths.set(created_paths)
    try:
        yield
    finally:
        _expiring_paths.reset(token)
        for path in created_paths:
            Folder(spark, path).remove()


@contextlib.contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a ``materialize`` variant for a job's intermediate steps that also accepts Parquet options.

    A step's shuffle files are released once its table is written, and the tables are deleted on exit.
    """
    scratch_dir = scratch_path(spark, "steps")

    def materialize_step(rows: DataFrame, **options: str) -> DataFrame:
        with session_settings(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            return _write_and_reload(
                rows, f"{scratch_dir}/{uuid.uuid4().hex}", **options
            )

    try:
        yield materialize_step
    finally:
        Folder(spark, scratch_dir).remove()


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across writes and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="macrotide-", ignore_cleanup_errors=True)

"""Parquet tables with atomic writes, so a failed or interrupted write cannot corrupt them.

Overwriting a Parquet directory deletes its contents first, and cannot read from the directory it replaces. Each write
therefore goes to a new numbered subdirectory and is committed only once Spark writes its ``_SUCCESS`` marker. A table
consists of its last committed ``full`` write plus the incremental ``part`` writes committed after it. Nothing is
modified in place, so readers see a consistent snapshot. A single writer is assumed.

Writes are grouped 100 per directory and labels are looked up by name, so no read or write lists a table's full
history. A full write can be partitioned on the ``section`` column, derived from the date or a hash of the key. Readers
then prune the partitions they do not need, and compaction rewrites only changed partitions and references the rest.
"""

import itertools
import re
from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from macrotide.operators.partitions import task_count
from macrotide.operators.rows import create_small_df
from macrotide.storage.folders import Folder

FULL, PART = "full", "part"
WRITE_NAME_PATTERN = re.compile(rf"(\d{{19}})-({FULL}|{PART})")
LABEL_PATTERN = re.compile(r"\w[\w.-]*")
WRITES_PER_DIRECTORY = 100

MAX_UPSERTS = 16
MAX_BUCKETS = 4096

# Columns that distribute rows across tasks. Grouping by these along with the keys avoids another shuffle.
REPARTITION_COLUMNS = ("section", "_task")

# Takes the table's hash bucket count and returns an expression for each row's integer partition id.
Partitioner = Callable[[int], Column]


class Write(NamedTuple):
    """A single write, stored in its own subdirectory of the table."""

    number: int
    kind: str

    @property
    def name(self) -> str:
        """The path relative to the table root."""
        return (
            f"{self.number // WRITES_PER_DIRECTORY:017d}/{self.number:019d}-{self.kind}"
        )


class Snapshot(NamedTuple):
    """A table's state: each partition's directory (``sections``) and the incremental writes since (``parts``)."""

    buckets: int
    sections: dict[int, str]
    parts: list[str]

    def folders(self, partitions: Container[int] | None = None) -> list[str]:
        """Return the directories of the given ``partitions``, or of all partitions by default."""
        return [
            folder
            for partition, folder in self.sections.items()
            if partitions is None or partition in partitions
        ]


class Table:
    """A table that supports full overwrites and appends.

    A write's optional ``label`` is an idempotency key. A second write with the same label is skipped and reports zero
    rows, so job restarts and micro-batch replays are safe. Labels are retained after compaction and expiration.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sectioning: Partitioner | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = self.file_schema = StructType.fromDDL(schema)
        self.after_write: Callable[[], None] = lambda: None
        self._root = Folder(spark, path)
        self._sectioning = sectioning
        self._labels_of_own_writes: dict[str, str | None] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return any(map(self._finished, self._newest_first()))

    def read(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if the table does not exist yet."""
        return self._rows(self._snapshot(), None)

    def replace(self, df: DataFrame, label: str | None = None) -> int:
        """Overwrite the table with ``df`` and return the row count. ``df`` may be derived from the table itself."""
        return self._write_full(df, label, self._default_buckets(), {})

    def replace_by_key(
        self,
        df: DataFrame,
        keys: Sequence[str],
        transform: Callable[[DataFrame, Sequence[str]], DataFrame],
    ) -> int:
        """Overwrite the table with a per-key ``transform`` of ``df``. The partition must be derived from ``keys``.

        ``transform`` receives the DataFrame and its repartition columns, which it must group by and preserve. Its
        result is then written without another shuffle.
        """
        buckets = self._default_buckets()
        return self._write_gathered(
            transform(self._dealt(df, keys, buckets), REPARTITION_COLUMNS),
            None,
            buckets,
            {},
        )

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Append ``df`` and return the row count."""
        return self._write(self._conform(df), PART, label)

    def compact(self) -> None:
        """Merge incremental writes into the affected partitions. Other partitions are not rewritten."""
        snapshot = self._snapshot()
        if snapshot.parts:
            changed = self._sections_of(self._scan(snapshot.parts), snapshot)
            kept = (
                {}
                if changed is None
                else {
                    p: snapshot.sections[p] for p in snapshot.sections.keys() - changed
                }
            )
            self._write_full(
                self._rows(snapshot, changed), None, snapshot.buckets, kept
            )

    def has_label(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(self._labelled_writes(label)) or self._at("labels", label).holds(
            "expired"
        )

    def read_label(self, label: str) -> DataFrame:
        """Read the rows written under ``label``, unless they have expired."""
        return self._scan(
            [write.name for write in self._labelled_writes(label)]
        ).select(self.schema.names)

    def next_number(self) -> int:
        """Return the next write's sequence number. Numbers increase monotonically and may have gaps."""
        return next((write.number for write in self._newest_first()), 0) + 1

    def current_paths(self) -> list[str]:
        """Return the paths of the last full write and the writes after it."""
        return [f"{self.path}/{write.name}" for write in self._current_writes()]

    def current_glob(self) -> str:
        """Return one glob covering all current files, which use ``file_schema``. The table must exist."""
        snapshot = self._snapshot()
        folders = [*snapshot.folders(), *snapshot.parts] or [
            self._current_writes()[0].name
        ]
        return (
            f"{self.path}/{folders[0]}"
            if len(folders) == 1
            else f"{self.path}/{{{','.join(folders)}}}"
        )

    def resolving_sql(self, files_table: str) -> str | None:
        """Return SQL that derives the current rows from the catalog's ``files_table``, or ``None`` if not needed."""
        return None

    def is_compact(self) -> bool:
        """Return whether there are no writes since the last full write, so the files contain only current rows."""
        return not self._snapshot().parts

    def superseded_paths(self) -> list[str]:
        """Return the directories that new readers no longer use. Only this method lists the full table history."""
        current = self._current_writes()
        active = set(self._snapshot().folders())
        referenced, unused = {folder.rpartition("/")[0] for folder in active}, []
        for write in self._newest_first():
            if current and write.number < current[0].number:
                unused += (
                    set(self._own_sections(write).values()) - active
                    if write.name in referenced
                    else [write.name]
                )
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    def expire(self) -> list[str]:
        """Delete the superseded directories written by this instance, invalidating older snapshots.

        Returns the remaining superseded paths, which come from earlier runs and are left to storage retention policies.
        """
        remaining_paths = []
        for path in self.superseded_paths():
            write_name = path.removeprefix(f"{self.path}/").partition("/section=")[0]
            if write_name not in self._labels_of_own_writes:
                remaining_paths.append(path)
                continue
            if label := self._labels_of_own_writes[write_name]:
                self._at("labels", label, "expired").create()
            Folder(self.spark, path).remove()
        return remaining_paths

    def _rows(self, snapshot: Snapshot, partitions: Container[int] | None) -> DataFrame:
        return self._scan([*snapshot.folders(partitions), *snapshot.parts])

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _default_buckets(self) -> int:
        """Return the shuffle partition count, capped at twice the default parallelism and at ``MAX_BUCKETS``."""
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return min(
            shuffle_partitions,
            2 * self.spark.sparkContext.defaultParallelism,
            MAX_BUCKETS,
        )

    def _sections_of(self, df: DataFrame | None, snapshot: Snapshot) -> set[int] | None:
        if df is None or not self._sectioning or not snapshot.sections:
            return None
        return {
            partition
            for (partition,) in df.select(self._sectioning(snapshot.buckets))
            .distinct()
            .collect()
        }

    def _dealt(self, df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
        """Repartition by key, giving each hash bucket a number of dedicated tasks based on the size of ``df``."""
        bucket, num_buckets = (
            (self._sectioning(buckets), buckets) if self._sectioning else (lit(0), 1)
        )
        tasks_per_bucket = max(1, task_count(df) // num_buckets)
        # The constant salt keeps this hash independent of a bucket hash over the same columns.
        task_offset = pmod(xxhash64(lit("lane"), *keys), lit(tasks_per_bucket))
        assigned = df.withColumns(
            {
                "section": bucket,
                "_task": (bucket * tasks_per_bucket + task_offset).cast("int"),
            }
        )
        return assigned.repartitionById(num_buckets * tasks_per_bucket, "_task")

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by table partition, splitting large partitions across tasks."""
        return df.hint("rebalance", "section")

    def _write_full(
        self, df: DataFrame, label: str | None, buckets: int, kept: Mapping[int, str]
    ) -> int:
        if not self._sectioning:
            return self._write(self._conform(df), FULL, label)
        repartitioned = self._gathered(
            self._conform(df).withColumn("section", self._sectioning(buckets))
        )
        return self._write_gathered(repartitioned, label, buckets, kept)

    def _write_gathered(
        self, df: DataFrame, label: str | None, buckets: int, kept: Mapping[int, str]
    ) -> int:
        if not self._sectioning:
            return self._write(self._conform(df), FULL, label)
        conformed = df.to(
            StructType(self.schema.fields[:]).add(
                "section", df.schema["section"].dataType
            )
        )
        return self._write(
            conformed, FULL, label, {"buckets": buckets, "kept": list(kept.items())}
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        metadata: object = None,
        min_number: int = 0,
        options: Mapping[str, int] | None = None,
    ) -> int:
        if label and not LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        if label and self.has_label(label):
            return 0
        write = Write(max(self.next_number(), min_number), kind)
        # Create the directory first to reserve the sequence number that the label points to.
        self._at(write.name).create()
        if metadata is not None:
            self._at(write.name).write_note(metadata)
        if label:
            self._at("labels", label, write.name.rpartition("/")[2]).create()
        metrics = Observation()
        df.observe(metrics, count("*").alias("rows")).write.options(
            **(options or {})
        ).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            f"{self.path}/{write.name}",
            "append",
            "section" if kind == FULL and self._sectioning else None,
        )
        self._labels_of_own_writes[write.name] = label
        self.after_write()
        return metrics.get["rows"]

    def _compact_if_due(self) -> None:
        if len(self._current_writes()) > MAX_UPSERTS:
            self.compact()

    def _at(self, *segments: str) -> Folder:
        return self._root.below("/".join(segments)) if segments else self._root

    def _writes_in(self, *segments: str) -> list[Write]:
        matches = filter(
            None, map(WRITE_NAME_PATTERN.fullmatch, self._at(*segments).names())
        )
        return [Write(int(match[1]), match[2]) for match in matches]

    def _newest_first(self) -> Iterator[Write]:
        group_dirs = filter(str.isdigit, reversed(self._at().names()))
        return itertools.chain.from_iterable(
            reversed(self._writes_in(group_dir)) for group_dir in group_dirs
        )

    def _finished(self, write: Write) -> bool:
        return self._root.holds(f"{write.name}/_SUCCESS")

    def _labelled_writes(self, label: str) -> list[Write]:
        return list(filter(self._finished, self._writes_in("labels", label)))

    def _current_writes(self) -> list[Write]:
        current = []
        for write in filter(self._finished, self._newest_first()):
            current.insert(0, write)
            if write.kind == FULL:
                break
        return current

    def _own_sections(self, write: Write) -> dict[int, str]:
        names = [
            name for name in self._at(write.name).names() if name.startswith("section=")
        ]
        return {
            int(name.removeprefix("section=")): f"{write.name}/{name}" for name in names
        }

    def _snapshot(self) -> Snapshot:
        writes = self._current_writes()
        parts = [write.name for write in writes if write.kind == PART]
        if len(parts) == len(writes):
            return Snapshot(self._default_buckets(), {}, parts)
        if not self._sectioning:
            return Snapshot(1, {0: writes[0].name}, parts)
        metadata = self._at(writes[0].name).read_note()
        return Snapshot(
            metadata["buckets"],
            dict(metadata["kept"]) | self._own_sections(writes[0]),
            parts,
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], self.file_schema)
        return self.spark.read.schema(self.file_schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

"""Range partitioning and a file commit protocol for output formats that Spark has no sink for.

A task writes each file under a unique temporary name and renames it once it is complete. The final name includes
a content digest, so retried and speculative tasks never overwrite each other. A folder is committed once its
manifest, the table listing its files, is complete; readers open only the files in the manifest.
"""

import hashlib
import math
import uuid

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    get,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from macrotide.llm.batches import ROW_BYTES
from macrotide.llm.corpus import constant_array
from macrotide.storage.folders import Folder

# The target range size is the total size divided by ``PREFERRED_RANGES``, clamped to these limits.
PREFERRED_RANGES = 48
MIN_RANGE_BYTES = 2 * 2**20
MAX_RANGE_BYTES = 2**30

# Sample size for computing range bounds. It affects only how balanced the ranges are.
KEYS_PER_RANGE = 64
MAX_KEYS = 1_000_000

MANIFEST_PREFIX = "manifest-"


def compute_range_bounds(index: DataFrame) -> list[dict]:
    """Return the boundary keys that split rows ``(key struct<id, tie>, size)`` into sorted ranges of similar size.

    Keys are sampled by hash, with probability proportional to their size. Unlike the sampling in
    ``repartitionByRange``, this gives the same bounds on every run, regardless of input partitioning.
    """
    row_size = col("size") + ROW_BYTES
    total_bytes = index.agg(F.sum(row_size)).first()[0] or 1
    num_ranges = math.ceil(
        total_bytes
        / min(max(total_bytes / PREFERRED_RANGES, MIN_RANGE_BYTES), MAX_RANGE_BYTES)
    )
    interval = math.ceil(total_bytes / min(num_ranges * KEYS_PER_RANGE, MAX_KEYS))
    sample = (
        index.filter(pmod(xxhash64("key"), lit(interval)) < row_size)
        .select("key.*")
        .distinct()
        .toArrow()
    )
    sorted_keys = sample.sort_by(
        [("id", "ascending"), ("tie", "ascending")], null_placement="at_start"
    )
    bound_indices = sorted(
        {len(sorted_keys) * i // num_ranges for i in range(1, num_ranges)} - {0}
    )
    return sorted_keys.take(pa.array(bound_indices, pa.int64())).to_pylist()


def range_partition_and_sort(
    df: DataFrame, bounds: list[dict], *then_by: Column
) -> DataFrame:
    """Add a ``range`` id column, repartition to one partition per range, and sort each partition by ``key``."""
    bounds_array = constant_array(bounds, "struct<id: bigint, tie: bigint>")
    steps = constant_array(
        [2**power for power in reversed(range(len(bounds).bit_length()))], "int"
    )

    def binary_search_step(acc: Column, step: Column) -> Column:
        return when(
            get(bounds_array, acc + step - 1) <= col("key"), acc + step
        ).otherwise(acc)

    range_id = aggregate(steps, lit(0), binary_search_step)
    partitioned_df = df.withColumn("range", range_id).repartitionById(
        len(bounds) + 1, col("range")
    )
    return partitioned_df.sortWithinPartitions("key.id", "key.tie", *then_by)


class ShardFile:
    """An output file that is written under a temporary name until it is committed."""

    def __init__(self, folder_uri: str):
        self._file_system, self._folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
        self._temporary = f"{self._folder}/.{uuid.uuid4().hex}.open"
        self._stream = self._file_system.open_output_stream(
            self._temporary, compression=None, buffer_size=2**20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def write(self, data: bytes) -> None:
        """Append bytes."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def commit(self, stem: str, suffix: str) -> tuple[str, str]:
        """Close the file and move it to its final name. Return that name and the SHA-256 of the content."""
        self._stream.close()
        digest = self._digest.hexdigest()
        name = f"{stem}-{digest[:16]}{suffix}"
        if self._file_system.get_file_info(f"{self._folder}/{name}").is_file:
            self._file_system.delete_file(self._temporary)
        else:
            self._file_system.move(self._temporary, f"{self._folder}/{name}")
        return name, digest


def open_shard(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a committed file for random-access reads."""
    file_system, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    return file_system.open_input_file(f"{folder}/{name}")


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the output folder and return its URI. Allow leftovers from an aborted job, but not a committed folder."""
    if _find_manifest_name(spark, folder):
        raise FileExistsError(f"{folder} has been written already")
    output_folder = Folder(spark, folder)
    output_folder.create()
    return output_folder.uri()


def commit_manifest(files_df: DataFrame, folder: str) -> DataFrame:
    """Run the write job behind ``files_df`` and save its rows as the folder's manifest."""
    files_df.write.parquet(f"{folder}/{MANIFEST_PREFIX}{uuid.uuid4().hex}")
    return read_manifest(files_df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed folder."""
    name = _find_manifest_name(spark, folder)
    if not name:
        raise FileNotFoundError(f"{folder} has no complete manifest")
    return spark.read.parquet(f"{folder}/{name}")


def repartition_by_bytes(manifest_df: DataFrame) -> DataFrame:
    """Repartition manifest rows based on the total ``bytes`` they reference, a size that Spark cannot infer."""
    num_rows, total_bytes = manifest_df.agg(
        count("*"), zeroifnull(F.sum("bytes"))
    ).first()
    num_tasks = max(
        2 * manifest_df.sparkSession.sparkContext.defaultParallelism,
        4 * total_bytes // MAX_RANGE_BYTES,
    )
    return manifest_df.repartition(max(1, min(num_rows, num_tasks)))


def _find_manifest_name(spark: SparkSession, folder: str) -> str | None:
    output_folder = Folder(spark, folder)
    return next(iter(output_folder.parents_of(f"{MANIFEST_PREFIX}*/_SUCCESS")), None)

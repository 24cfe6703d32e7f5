"""Shuffle partitioning that scales with the input size.

A session has a fixed number of shuffle partitions and coalesces them by compressed size, regardless of how much the
data expands downstream. An aggregation directly over a scan also holds a whole file split, which can be tens of
millions of rows. Calling ``repartition_by_keys`` first bounds the task size for sorting, grouping and filling.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Input file bytes per task. Four megabytes of Parquet hold up to a million observations.
USUAL_TASK_BYTES = 4 * 2**20
MAX_TASK_BYTES = 32 * 2**20

# Spark skips shuffle write buffering up to this many partitions, so increase task size before exceeding it.
UNBUFFERED_TASKS = 200

# Size multiplier for operations that expand their rows or hold several copies of them.
HEAVY_TASK_WEIGHT = 4


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], weight: int = 1
) -> DataFrame:
    """Repartition ``df`` by ``keys`` so that windows and aggregations on those keys need no further shuffle."""
    return df.repartition(task_count(df, weight), *keys)


def task_count(df: DataFrame, weight: int = 1) -> int:
    """Return the task count for the input size of ``df`` scaled by ``weight``. Does not trigger a Spark job."""
    return tasks_for_bytes(df.sparkSession, weight * input_bytes(df))


def tasks_for_bytes(spark: SparkSession, size: int) -> int:
    """Return the task count for ``size`` bytes of input files. Small inputs still use the session's cores."""
    min_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    target_tasks = min(math.ceil(size / USUAL_TASK_BYTES), UNBUFFERED_TASKS)
    return max(min_tasks, target_tasks, math.ceil(size / MAX_TASK_BYTES))


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the source tables of ``df``. Tables of unknown size count as zero."""
    relations = df._jdf.queryExecution().analyzed().collectLeaves()
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sizes = (
        int(relations.apply(index).stats().sizeInBytes())
        for index in range(relations.size())
    )
    return sum(size for size in sizes if size < default_size)

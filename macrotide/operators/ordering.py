"""Skew-resistant ordered calculations over groups of any size.

A window function processes each group in a single task. These operators instead number the rows with a distributed
sort and run windows over fixed-size blocks of positions, so even a heavily skewed group is processed in parallel.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from macrotide.functions.numbers import integer_divide
from macrotide.storage.scratch import materialize

BLOCK_ROWS = 100_000


def with_position(
    df: DataFrame, order: Sequence[Column | str], tasks: int | None = None
) -> DataFrame:
    """Add ``position``, a 1-based global row number in ``order``, using ``tasks`` partitions or the session default.

    Rows are numbered within each range partition, then offset by the sizes of the preceding partitions. Range
    boundaries are sampled, so the partitions are materialized to keep them stable across reads.
    """
    partitioned = (
        df.repartitionByRange(tasks, *order) if tasks else df.repartitionByRange(*order)
    )
    ordered = partitioned.sortWithinPartitions(*order)
    numbered = materialize(
        ordered.withColumns(
            {"_range": spark_partition_id(), "position": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        numbered.groupBy("_range").agg(F.min("position"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    start = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = start - first_id
        start += row_count
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_range")
    return numbered.withColumn("position", col("position") + offset).drop("_range")


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    reach: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    tasks: int | None = None,
) -> DataFrame:
    """Add window ``columns`` that look at most ``reach`` rows back or ahead within a key.

    ``df`` must have a ``position`` ordered by ``keys`` first. Rows near a block boundary are replicated into the
    neighbouring blocks. Blocks are distributed over ``tasks`` partitions, or the session default.
    """
    position = col("position")
    blocks = sequence(_block(position - reach), _block(position + reach))
    window = Window.partitionBy("_block", *keys).orderBy(position)
    replicated = df.withColumn("_block", explode(blocks))
    windowed = (
        replicated.repartition(tasks, "_block", *keys) if tasks else replicated
    ).withColumns(columns(window))
    return windowed.filter(col("_block") == _block(position)).drop("_block")


def with_running_total(df: DataFrame, keys: Sequence[str], amount: Column) -> DataFrame:
    """Add the ``running_total`` of ``amount`` per key, including the current row, and the key's ``group_total``.

    ``df`` must have a ``position`` ordered by ``keys`` first, and ``amount`` must not be null. Null keys compare equal.
    """
    blocked = df.withColumns({"_key": struct(*keys), "_block": _block(col("position"))})
    subtotal = col("_subtotal")
    key_window = Window.partitionBy("_key").orderBy("_block")
    block_offsets = (
        blocked.groupBy("_key", "_block")
        .agg(F.sum(amount).alias("_subtotal"))
        .select(
            "_key",
            "_block",
            (F.sum(subtotal).over(cumulative_frame(key_window)) - subtotal).alias(
                "_before"
            ),
            (F.sum(subtotal).over(whole(key_window)) - subtotal).alias("_elsewhere"),
        )
        .filter((col("_before") != 0) | (col("_elsewhere") != 0))
    )
    block_window = Window.partitionBy("_key", "_block").orderBy("position")
    return blocked.join(block_offsets, ["_key", "_block"], "left").select(
        *df.columns,
        (
            F.sum(amount).over(cumulative_frame(block_window)) + zeroifnull("_before")
        ).alias("running_total"),
        (F.sum(amount).over(whole(block_window)) + zeroifnull("_elsewhere")).alias(
            "group_total"
        ),
    )


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def whole(window: WindowSpec) -> WindowSpec:
    """Return the unbounded window frame, which shares its sort with the window's other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _block(position: Column) -> Column:
    return integer_divide(position, BLOCK_ROWS)

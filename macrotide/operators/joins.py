"""Equi-joins that handle key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

# A lookup is broadcast only within both limits. Keys compress very well, so file size alone is unreliable.
BROADCAST_LIMIT_BYTES = 16 * 2**20
BROADCAST_LIMIT_ROWS = 1_000_000

# Skip the row count job for files up to this size, such as the manually maintained tables.
UNCOUNTED_BYTES = 128 * 2**10

ROWS_PER_LANE = 250_000

# Caps the broadcast list of salted keys. Any further key has under 1 / MAX_SKEWED_KEYS of the rows and is not salted.
MAX_SKEWED_KEYS = 10_000

# Caps the broadcast list of start times in ``join_since``. Keys in the same hash bucket share the earliest start.
START_SLOTS = 2**20


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, and otherwise fall back to ``join_salted``.

    The size estimate is based on the source files, so a lookup that is expensive to compute, or much smaller or
    larger than its input, should be materialized first.
    """
    if _fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return join_salted(facts, lookup, keys, how, tasks=tasks)


def join_since(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], time_col: str, start: str
) -> DataFrame:
    """Inner join ``facts`` to ``lookup``, keeping rows whose ``time_col`` is at or after their key's ``start``.

    If the lookup is too large to broadcast, the earliest start per hash bucket of keys is broadcast instead. This
    filters out most old facts before the shuffle, so only the rest are shuffled for the exact comparison.
    """
    if _fits_broadcast(lookup):
        joined = facts.join(broadcast(lookup), list(keys))
    else:
        key_hash = xxhash64(
            *(col(key).cast(facts.schema[key].dataType) for key in keys)
        )
        bucket = pmod(key_hash, lit(START_SLOTS)).alias("_slot")
        starts = lookup.groupBy(bucket).agg(F.min(start).alias("_start"))
        recent = (
            facts.select("*", bucket)
            .join(broadcast(starts), "_slot")
            .filter(col(time_col) >= col("_start"))
        )
        joined = join_salted(recent.select(facts.columns), lookup, keys)
    return joined.filter(col(time_col) >= col(start))


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run a shuffle join (inner, left, semi or anti), salting the skewed keys of ``facts``.

    Each skewed key, including null, is split into salt buckets of about ``ROWS_PER_LANE`` rows, and only its lookup
    rows are replicated, once per bucket. The salt is a hash of the row's input partition id and atomic columns, so
    it is stable across task retries and distributes a key whether its rows are identical or all in one partition.
    The result matches an unsalted join. Pass ``counts``, a precomputed ``count`` of facts per key, to save a scan.
    Set ``tasks``, the partition count for counting and joining, when ``facts`` has about as many keys as rows.
    """

    def maybe_repartition(df: DataFrame, *columns: str) -> DataFrame:
        return df.repartition(tasks, *columns) if tasks else df

    key_hash = xxhash64(*(col(key).cast(facts.schema[key].dataType) for key in keys))
    if counts is None:
        counts = (
            maybe_repartition(facts.select(key_hash.alias("_key_hash")), "_key_hash")
            .groupBy("_key_hash")
            .count()
        )
    else:
        counts = (
            counts.withColumn("_key_hash", key_hash)
            .groupBy("_key_hash")
            .agg(F.sum("count").alias("count"))
        )
    skewed_keys = (
        counts.select(
            "_key_hash", ceil(col("count") / ROWS_PER_LANE).cast("int").alias("_lanes")
        )
        .filter(col("_lanes") > 1)
        .orderBy(desc("_lanes"), "_key_hash")
        .limit(MAX_SKEWED_KEYS)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.withColumn("_key_hash", key_hash).join(
            broadcast(skewed_keys), "_key_hash", "left"
        )
        return with_bucket_counts.withColumn("_lane", salt).drop("_key_hash", "_lanes")

    atomic_cols = [
        f"`{field.name}`"
        for field in facts.schema
        if isinstance(field.dataType, AtomicType)
    ]
    salt = pmod(xxhash64(spark_partition_id(), *atomic_cols), "_lanes").cast("int")
    left = add_salt(facts, when(col("_lanes").isNull(), 0).otherwise(salt))
    right = add_salt(lookup, explode(sequence(lit(0), coalesce("_lanes", lit(1)) - 1)))
    join_keys = [*keys, "_lane"]
    return (
        maybe_repartition(left, *join_keys)
        .join(maybe_repartition(right, *join_keys), join_keys, how)
        .drop("_lane")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join using null-safe equality on ``keys``."""
    right = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    conditions = [col(key).eqNullSafe(col(f"_{key}")) for key in keys]
    return left.join(right, conditions, how).drop(*(f"_{key}" for key in keys))


def _fits_broadcast(df: DataFrame) -> bool:
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size <= BROADCAST_LIMIT_BYTES and (
        size <= UNCOUNTED_BYTES or df.count() <= BROADCAST_LIMIT_ROWS
    )

"""Deduplication of versioned records by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values.

    Uses an aggregation rather than a window, so each task shuffles at most one row per key regardless of how
    many versions or duplicates the key has.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_winner")
    )
    return latest.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )

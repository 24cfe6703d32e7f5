"""Exact order statistics of groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc, lit

from macrotide.operators.ordering import with_position, with_running_total


def ranked_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per key and distinct value of ``value_col``, which must not be null.

    Within each key, ``copies`` counts rows with that value, ``below`` rows with a smaller value, and ``size`` all rows.
    """
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    cumulative = with_running_total(
        with_position(value_counts, [*keys, value_col]), keys, col("copies")
    )
    below = col("running_total") - col("copies")
    return cumulative.select(
        *keys,
        value_col,
        "copies",
        below.alias("below"),
        col("group_total").alias("size")
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` per key, averaging the two middle values when the row count is even."""
    below, size = col("below"), col("size")
    middle = ranked_values(df, keys, value_col).filter(
        (2 * below <= size) & (2 * (below + col("copies")) >= size)
    )
    return middle.groupBy(*keys).agg(avg(value_col).alias("median"))


def with_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the global descending rank of ``value_col``. Ties share a rank and leave gaps, as in SQL ``RANK``."""
    tie_counts = with_running_total(
        with_position(df, [desc(value_col)]), [value_col], lit(1)
    )
    return tie_counts.select(
        *df.columns, (col("position") - col("running_total") + 1).alias(output_col)
    )

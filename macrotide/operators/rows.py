"""Row-level DataFrame helpers."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    With ``withColumn``, predicate pushdown copies the whole expression into downstream filters, once per
    reference. Filters on generator output are not pushed down, so this uses a single-element ``inline``.
    """
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(record)))


def stack_columns(
    label_col: str, value_col: str, columns: Sequence[str] | Mapping[str | int, Column]
) -> Column:
    """Return a generator expression that unpivots ``columns`` into ``(label_col, value_col)`` rows.

    ``columns`` is a sequence of column names or a mapping from label to expression. Unlike ``unpivot``, this
    preserves partitioning, so a downstream window or aggregation needs no extra shuffle.
    """
    if not isinstance(columns, Mapping):
        columns = {name: col(name) for name in columns}
    pairs = [
        struct(lit(name).alias(label_col), column.alias(value_col))
        for name, column in columns.items()
    ]
    return inline(array(*pairs))


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

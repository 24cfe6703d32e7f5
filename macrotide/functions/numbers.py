"""Ratio and aggregate expressions shared by the reports."""

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    count,
    count_if,
    covar_pop,
    lit,
    log,
    sort_array,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from macrotide.functions.text import as_column


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is positive, otherwise null."""
    value = as_column(value)
    return when(value > 0, value)


def clip(value: Column | str, lower: float, upper: float) -> Column:
    """Clamp the value to ``[lower, upper]``, preserving nulls."""
    value = as_column(value)
    return (
        when(value < lower, float(lower))
        .when(value > upper, float(upper))
        .otherwise(value)
    )


def positive_ratio(current: Column | str, prior: Column | str) -> Column:
    """Return ``current / prior`` if both are positive, otherwise null."""
    current = as_column(current)
    prior = as_column(prior)
    return when((current > 0) & (prior > 0), current / prior)


def log_return(current: Column | str, prior: Column | str) -> Column:
    """Return the natural log of ``positive_ratio``. The result is finite even if extreme values overflow the ratio."""
    ratio = positive_ratio(current, prior)
    return when(
        ratio.between(sys.float_info.min, sys.float_info.max), log(ratio)
    ).otherwise(log(current) - log(prior))


def relative_change(current: Column | str, prior: Column | str) -> Column:
    """Return ``(current - prior) / prior``. A null current is treated as zero; a zero or null prior yields null."""
    prior = as_column(prior)
    return try_divide(coalesce(current, lit(0.0)) - prior, prior)


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform truncating integer division without converting to floating point."""
    return call_function("div", as_column(dividend), lit(divisor))


def median_of_columns(columns: Sequence[Column | str]) -> Column:
    """Return the row-wise median of an odd number of columns."""
    return sort_array(array(*columns))[len(columns) // 2]


def integer_average(value: Column | str) -> Column:
    """Return the mean of an integer column, truncated to an integer."""
    return integer_divide(F.sum(value), count(value))


def total(value: Column | str) -> Column:
    """Return the sum of an integer column, or zero if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def count_labels(value: Column | str, labels: Mapping[str, str]) -> list[Column]:
    """Return one aggregate per ``{alias: label}`` entry, counting the rows whose value equals that label."""
    return [
        count_if(as_column(value) == label).alias(name)
        for name, label in labels.items()
    ]


def varies(value: Column | str) -> Column:
    """Check whether a group has multiple distinct values, without the rounding error of testing variance > 0."""
    return F.min(value) < F.max(value)


def correlation(left: Column | str, right: Column | str) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if a column is constant (where ``corr`` would fail)."""
    stddev_product = sqrt(var_pop(left) * var_pop(right))
    return when(
        varies(left) & varies(right), try_divide(covar_pop(left, right), stddev_product)
    )

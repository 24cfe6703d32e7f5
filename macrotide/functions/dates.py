"""Calendar arithmetic on date and TIMESTAMP_NTZ columns.

Spark's ``date_trunc`` and ``timestampdiff`` convert TIMESTAMP_NTZ values through the session time zone, which
shifts them around DST transitions. The timestamp helpers here use interval arithmetic instead.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, floor, lit, month, year

from macrotide.functions.text import as_column

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def date_literal(value: date) -> Column:
    """Return a date literal, cast from an ISO string to avoid time zone and legacy calendar shifts."""
    return lit(value.isoformat()).cast("date")


def month_number(date_col: Column | str) -> Column:
    """Return the months since January of year 0, so that subtracting two values gives a month difference."""
    return year(date_col) * 12 + month(date_col) - 1


def ceil_month_number(date_col: Column | str) -> Column:
    """Return the ``month_number`` of the first month that starts on or after ``date_col``."""
    return month_number(date_col) + (dayofmonth(date_col) > 1).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole wall-clock seconds from ``start`` to ``end``, both TIMESTAMP_NTZ."""
    return (as_column(end) - as_column(start)).cast("bigint")


def floor_timestamp(timestamp: Column | str, interval_seconds: int) -> Column:
    """Round a TIMESTAMP_NTZ down to the start of its ``interval_seconds`` bucket."""
    epoch = expr(EPOCH)
    bucket_index = floor(seconds_between(epoch, timestamp) / interval_seconds)
    return epoch + expr(f"INTERVAL {interval_seconds} SECOND") * bucket_index

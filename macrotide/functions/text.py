"""Parsers that convert raw source strings to typed values.

Spark's casts are lenient: they accept ``2020-1`` as a date and ``1d`` or ``NaN`` as numbers. Each parser here
validates the format first, so that malformed input becomes null instead of a plausible value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    raise_error,
    regexp_extract_all,
    trim,
    when,
)
from pyspark.sql.types import DataType

ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"
MONTH_FIRST_DATE = r"^\d\d/\d\d/(?!0000)\d{4}\z"
NUMBER = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
INTEGER = r"^[+-]?+\d++\z"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def parse_date(text: Column | str, strict: bool = False) -> Column:
    """Parse a date in exact ``yyyy-MM-dd`` format, returning null if invalid.

    With ``strict``, invalid non-empty input fails the job.
    """
    text = as_column(text)
    parsed_date = when(text.rlike(ISO_DATE), text.try_cast("date"))
    if not strict:
        return parsed_date
    parse_error = raise_error(concat(lit("not a yyyy-MM-dd date: "), text))
    return coalesce(parsed_date, when(text != "", parse_error))


def parse_mixed_date(text: Column | str) -> Column:
    """Parse a date in exact ``yyyy-MM-dd`` or ``MM/dd/yyyy`` format, returning null if invalid."""
    text = as_column(text)
    iso_text = concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return when(text.rlike(MONTH_FIRST_DATE), iso_text.try_cast("date")).otherwise(
        parse_date(text)
    )


def parse_number(text: Column | str) -> Column:
    """Parse a finite number in decimal or scientific notation, optionally space-padded, returning null if invalid."""
    text = as_column(text)
    number = when(text.rlike(NUMBER), text).try_cast("double")
    is_finite = number - number == 0
    return when(is_finite, number)


def parse_integer(text: Column | str, data_type: DataType | str) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``, returning null if invalid or out of range."""
    text = as_column(text)
    return when(text.rlike(INTEGER), text.try_cast(data_type))


def trimmed_or_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def split_tags(text: Column | str) -> Column:
    """Split a ``|``-delimited string into distinct, trimmed, non-empty tags. Null yields an empty array."""
    tags = regexp_extract_all(coalesce(text, lit("")), lit(r"[^| ](?:[^|]*[^| ])?"), 0)
    return array_distinct(tags)

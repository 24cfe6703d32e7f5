"""Monthly date spine and forward-fill operators.

Years have four digits, so a spine has at most 119,988 months. This bounds the size of every broadcast in this
module and of every per-key monthly window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    get,
    last,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    trunc,
    when,
    zeroifnull,
)

from macrotide.functions.dates import month_number
from macrotide.functions.text import parse_date
from macrotide.operators.ordering import cumulative_frame


def month_spine(
    calendar: DataFrame, date_col: str = "observation_date", strict: bool = False
) -> DataFrame:
    """Return the distinct month starts (``month_date``) of a date string column. Gaps are not filled."""
    months = calendar.select(
        trunc(parse_date(date_col, strict), "month").alias("month_date")
    )
    return months.dropna().distinct()


class Spine:
    """Aligns dated rows to a monthly spine and forward-fills them.

    Aligned rows get ``slot``, their month's index in the spine, and ``slots``, the spine's length. Filling uses
    these indices rather than calendar months, so gaps in the spine add no overhead.
    """

    def __init__(self, months: DataFrame):
        self._ordered = months.agg(
            sort_array(collect_set("month_date")).alias("months")
        )
        self._slots = self._ordered.select(
            "months", posexplode("months").alias("slot", "month_date")
        )

    def place(self, df: DataFrame, first_month_number: Column) -> DataFrame:
        """Align each row to the first spine month (``month_date``) at or after ``first_month_number``.

        Rows past the end of the spine are dropped.
        """
        range_start = zeroifnull(month_number(get("months", col("slot") - 1)) + 1)
        covered_months = explode(
            sequence(range_start, month_number("month_date"))
        ).alias("_month_number")
        slot_lookup = self._slots.select(
            "month_date", "slot", size("months").alias("slots"), covered_months
        )
        return df.join(
            broadcast(slot_lookup), first_month_number == col("_month_number")
        ).drop("_month_number")

    def place_first(self, df: DataFrame) -> DataFrame:
        """Align every row to the first month of the spine."""
        return df.withColumns(
            {"slot": lit(0), "slots": self._ordered.select(size("months")).scalar()}
        )

    def carry_forward(
        self, aligned: DataFrame, keys: Sequence[str], ties: Sequence[str] = ()
    ) -> DataFrame:
        """Forward-fill each aligned row over ``month_date`` until its key's next row or the end of the spine.

        If several rows share a key and slot, the last one ordered by the tiebreaker columns ``ties`` is kept.
        """
        next_slot = lead("slot").over(Window.partitionBy(*keys).orderBy("slot", *ties))
        return self.repeat_until(aligned.withColumn("_next", next_slot), "_next")

    def repeat_until(self, aligned: DataFrame, end_slot_col: str) -> DataFrame:
        """Explode each aligned row into one row per ``month_date``, up to but excluding ``end_slot_col``.

        A null end slot extends the row to the end of the spine.
        """
        end_slot = coalesce(end_slot_col, "slots")
        slot_range = when(col("slot") < end_slot, sequence("slot", end_slot - 1))
        exploded = aligned.withColumn("slot", explode(slot_range)).drop(
            "slots", "month_date", end_slot_col
        )
        return exploded.join(
            broadcast(self._slots.select("slot", "month_date")), "slot"
        ).drop("slot")


def forward_fill(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Fill nulls in each column with the last non-null value for the same key. Leading nulls are preserved."""
    window = cumulative_frame(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in columns}
    )


def with_month_no(df: DataFrame) -> DataFrame:
    """Add ``month_no``, derived from ``observation_date``.

    Ordering by a named column rather than an expression lets multiple windows share a single sort.
    """
    return df.withColumn("month_no", month_number("observation_date"))


def monthly_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``month_no``."""
    return Window.partitionBy(*keys).orderBy("month_no")


def lag_months(value: Column | str, months: int, window: WindowSpec) -> Column:
    """Return the value exactly ``months`` calendar months earlier in a ``monthly_window``, or null if missing.

    ``lag`` uses row offsets, so it would return the wrong month after a gap in the spine.
    """
    return first(value).over(window.rangeBetween(-months, -months))

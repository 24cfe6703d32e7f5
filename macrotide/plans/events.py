"""Helpers for the crisis calendar, which joins to other tables on year.

The calendar is manually maintained and has no primary key: a year may have multiple events or duplicate rows,
and the same event name may refer to separate episodes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when, zeroifnull

from macrotide.functions.text import as_column
from macrotide.operators.joins import join_lookup


def join_events(
    df: DataFrame, events: DataFrame, year: Column | str, how: str = "inner"
) -> DataFrame:
    """Join each row to every calendar row for its year, adding ``crisis_event`` and ``crisis_description``.

    An inner join drops rows in years without events; a left join keeps them once.
    """
    calendar = events.select(
        "year",
        col("event").alias("crisis_event"),
        col("description").alias("crisis_description"),
    )
    return join_by_year(df, calendar, year, how)


def join_crisis_events(
    df: DataFrame, events: DataFrame, year: Column | str
) -> DataFrame:
    """Join each row to every distinct non-null ``crisis_event`` in its year."""
    return join_by_year(df, get_crisis_years(events), year)


def with_event_count(df: DataFrame, events: DataFrame, year: Column | str) -> DataFrame:
    """Add ``event_count`` and ``is_event_year`` for each row's year, without join fan-out."""
    event_counts = events.groupBy("year").agg(count("*").alias("event_count"))
    return join_by_year(df, event_counts, year, "left").withColumns(
        {
            "event_count": zeroifnull("event_count"),
            "is_event_year": col("event_count").isNotNull(),
        }
    )


def climate() -> Column:
    """Label rows ``crisis`` or ``calm`` using the ``is_event_year`` flag from ``with_event_count``."""
    return when(col("is_event_year"), "crisis").otherwise("calm").alias("climate")


def get_crisis_years(events: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(year, crisis_event)`` pairs."""
    return events.select("year", col("event").alias("crisis_event")).dropna().distinct()


def get_episode_years(events: DataFrame) -> DataFrame:
    """Return the ``get_crisis_years`` rows with the ``first_year`` and ``last_year`` of their episode.

    An episode is a run of consecutive years with the same event name (gaps and islands).
    """
    run_id = col("year").cast("bigint") - row_number().over(
        Window.partitionBy("crisis_event").orderBy("year")
    )
    episode_window = Window.partitionBy("crisis_event", "run")
    return (
        get_crisis_years(events)
        .withColumn("run", run_id)
        .withColumns(
            {
                "first_year": F.min("year").over(episode_window),
                "last_year": F.max("year").over(episode_window),
            }
        )
        .drop("run")
    )


def join_by_year(
    df: DataFrame, lookup: DataFrame, year: Column | str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a small lookup table on the lookup's ``year`` column."""
    keyed = df.withColumn("_year", as_column(year))
    return join_lookup(
        keyed, lookup.withColumnRenamed("year", "_year"), ["_year"], how
    ).drop("_year")

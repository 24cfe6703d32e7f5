"""Reader for the source tables in a data folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from macrotide import schemas
from macrotide.operators.spine import month_spine

# Arrival timestamp column for each feed.
ARRIVAL_TIME_COLUMNS = {
    "series_observations": "fetched_at",
    "api_responses": "fetched_at",
    "curated_files": "delivered_at",
}


class SourceTables:
    """Reads ``<data_dir>/<table>.parquet`` (a file or directory) with the table's declared schema.

    For point-in-time replay, ``known_before`` limits feeds in ``ARRIVAL_TIME_COLUMNS`` to rows that arrived earlier.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, known_before: datetime | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.known_before = known_before

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.data_dir}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        df = self.spark.read.schema(schemas.SOURCE_SCHEMAS[name]).parquet(
            self.path(name)
        )
        if self.known_before and name in ARRIVAL_TIME_COLUMNS:
            return df.filter(
                col(ARRIVAL_TIME_COLUMNS[name])
                < lit(self.known_before.isoformat()).cast("timestamp_ntz")
            )
        return df

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for loads that validate the column count themselves."""
        return self.spark.read.parquet(self.path(name))

    def months(self) -> DataFrame:
        """Build the month spine from the ``calendar_days`` table."""
        return month_spine(self["calendar_days"])

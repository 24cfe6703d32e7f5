"""Register warehouse layers as Spark catalog schemas, and tables as entries that point to their current files.

Uses the session's catalog: the built-in one by default, or a metastore shared with reporting tools. Each schema's
comment stores the location of the warehouse it belongs to.
"""

from pyspark.sql import SparkSession

from macrotide.storage.table import Table

FILES_SUFFIX = "_files"


def register_schema(spark: SparkSession, layer: str, location: str) -> None:
    """Create the layer's schema if needed and assign it to the warehouse at ``location``."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS `{layer}` LOCATION {{path}}",
        path=f"{location}/{layer}/_catalog",
    )
    spark.sql(f"COMMENT ON SCHEMA `{layer}` IS {{location}}", location=location)


def is_table_registered(
    spark: SparkSession, layer: str, name: str, location: str
) -> bool:
    """Return whether the table is registered in the catalog for the warehouse at ``location``."""
    catalog, schema = spark.catalog, f"`{layer}`"
    location_matches = (
        catalog.databaseExists(schema)
        and catalog.getDatabase(schema).description == location
    )
    return location_matches and catalog.tableExists(f"{schema}.{name}")


def register_table(
    layer: str, name: str, table: Table, is_served: bool = False
) -> None:
    """Point ``<layer>.<name>`` to the table's current snapshot. Upsert tables are views over ``<name>_files``.

    The view deduplicates only while there are uncompacted writes. If the table is already registered (``is_served``),
    deduplication is enabled before the new files are exposed, so readers never see duplicate keys.
    """
    spark = table.spark
    qualified_name = f"`{layer}`.{name}"
    dedup_sql = table.resolving_sql(qualified_name + FILES_SUFFIX)
    files_table = qualified_name + FILES_SUFFIX if dedup_sql else qualified_name
    if spark.catalog.tableExists(files_table):
        if dedup_sql and is_served and not table.is_compact():
            spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {dedup_sql}")
        spark.sql(
            f"ALTER TABLE {files_table} SET LOCATION {{path}}",
            path=table.current_glob(),
        )
    else:
        ddl = table.file_schema.toDDL()
        spark.sql(
            f"CREATE TABLE {files_table} ({ddl}) USING parquet LOCATION {{path}}",
            path=table.current_glob(),
        )
    if dedup_sql:
        select_sql = f"SELECT {', '.join(table.schema.names)} FROM {files_table}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name} AS {select_sql if table.is_compact() else dedup_sql}"
        )

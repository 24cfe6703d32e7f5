"""Parsing and validation of company CSV exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from macrotide import schemas
from macrotide.functions import csv
from macrotide.operators.rows import with_computed

HEADER_LINE = 1

# Sort columns that order a company's records from oldest to newest.
EXPORT_ORDER = ("exported_at", "export_id", "line_no")


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into company columns, recording any validation error in ``problem``."""
    schema = StructType.fromDDL(schemas.COMPANY_RECORD)
    tokenized = with_computed(
        lines.filter(col("line_no") != HEADER_LINE),
        fields=csv.split_fields("line_text"),
    )
    validation_error = csv.record_problem("fields", schema).alias("problem")
    return tokenized.select(
        *lines.columns, *csv.bind_fields("fields", schema), validation_error
    )


def parse_company_updates(lines: DataFrame) -> DataFrame:
    """Apply ``parse_export_lines`` and flag records without a permalink, which is required for change tracking."""
    parsed = parse_export_lines(lines.filter(col("line_no") > HEADER_LINE))
    return parsed.withColumn(
        "problem", coalesce("problem", when(col("permalink").isNull(), "no permalink"))
    )


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return valid company records with their export metadata. Duplicate lines are not removed."""
    return parsed.filter(col("problem").isNull()).drop("line_text", "problem")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the distinct invalid lines to quarantine, with their raw text and ``problem``."""
    rejected = parsed.filter(col("problem").isNotNull())
    return rejected.select(
        "export_id", "line_no", "exported_at", "line_text", "problem"
    ).distinct()

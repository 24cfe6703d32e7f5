"""Test helpers for building inputs, injecting failures, checking query plans, and comparing results with DuckDB."""

import itertools
import re
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macrotide import schemas
from macrotide.operators.rows import create_small_df
from macrotide.sql_equivalents import get_equivalent_sql
from macrotide.storage.table import Table

day = date.fromisoformat
parse_datetime = datetime.fromisoformat

# Partition keys come first in a window spec, so a spec that starts with a sort order is unpartitioned.
UNSCALABLE_PLAN_PATTERNS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a row-at-a-time Python function": r"BatchEvalPython",
    "a window over the whole table": r"windowspecdefinition\((?:specifiedwindowframe|[^ ,]+ (?:ASC|DESC))",
}


def table(spark, name, rows):
    """Create a source table DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return create_small_df(spark, _as_tuples(name, rows), schemas.SOURCE_SCHEMAS[name])


def write_folder(folder, **tables):
    """Write every source table to ``folder`` as Parquet and return the path. Omitted tables are empty."""
    Path(folder).mkdir(exist_ok=True)
    for name, ddl in schemas.SOURCE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row))
            for row in _as_tuples(name, tables.get(name, []))
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def observations(spark, *rows):
    """Create observations for area ``A`` from ``(indicator, date, value)`` string tuples, with increasing IDs."""
    fetched_at = parse_datetime("2025-01-01")
    return table(
        spark,
        "series_observations",
        [(index, "A", *row, fetched_at) for index, row in enumerate(rows)],
    )


def months(spark, start, end, without=()):
    """Create a month spine from ``start`` to ``end`` (``yyyy-MM``, inclusive), excluding months in ``without``."""
    month_range = np.arange(np.datetime64(start), np.datetime64(end) + 1)
    return create_small_df(
        spark,
        [(month.item(),) for month in month_range if str(month) not in without],
        "month_date date",
    )


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def approx_rows(rows):
    """Wrap expected rows in ``pytest.approx`` to tolerate floating-point error."""
    return [pytest.approx(row) for row in rows]


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends ``BaseException`` so that jobs do not catch and log it."""


@contextmanager
def stop_at_write(spec, after, write_first=False, error=SimulatedCrash):
    """Allow ``after`` writes to a table, then raise ``error`` before the next write (after it if ``write_first``)."""
    original_write = Table._write
    write_counter = itertools.count()

    def failing_write(self, *args):
        if (
            not self.path.endswith(f"{spec.layer}/{spec.name}")
            or next(write_counter) < after
        ):
            return original_write(self, *args)
        if write_first:
            original_write(self, *args)
        raise error

    with mock.patch.object(Table, "_write", failing_write):
        yield


@contextmanager
def only_scalable_plans(spark, without_python=False):
    """Fail if any plan executed in the block, including intermediate writes, matches ``UNSCALABLE_PLAN_PATTERNS``."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    first_id = get_last_execution_id() + 1
    yield
    executions = [
        status_store.execution(execution_id)
        for execution_id in range(first_id, get_last_execution_id() + 1)
    ]
    plans = "\n".join(
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )
    forbidden = UNSCALABLE_PLAN_PATTERNS | (
        {"Python in a task": r"EvalPython|InArrow|InPandas"} if without_python else {}
    )
    violations = [
        description
        for description, pattern in forbidden.items()
        if re.search(pattern, plans)
    ]
    assert plans and not violations, violations


def run_sql(data_dir, query_name, select="*", rest=""):
    """Run a query's equivalent SQL in DuckDB against ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for source in schemas.SOURCE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {source} AS FROM '{data_dir}/{source}.parquet'"
            )
        return pa.table(
            connection.sql(
                f"SELECT {select} FROM ({get_equivalent_sql(query_name)}) {rest}"
            )
        )


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert that column names, types and rows match, ignoring row order and allowing floating-point error."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), f"column {name} differs"
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name} differ"
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-11, err_msg=name
        )


def _as_tuples(table_name, rows):
    columns = StructType.fromDDL(schemas.SOURCE_SCHEMAS[table_name]).names
    return [
        tuple(map(row.get, columns)) if isinstance(row, dict) else row for row in rows
    ]

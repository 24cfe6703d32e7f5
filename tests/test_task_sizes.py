"""Check that partition counts scale with input size and that large tables avoid unnecessary shuffles."""

import re
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from macrotide import schemas
from macrotide.catalog import all_queries
from macrotide.operators import joins, partitions
from macrotide.operators.measures import period_end
from macrotide.operators.rows import create_small_df
from macrotide.plans.series.quality import summarize_revisions
from macrotide.sources.tables import SourceTables
from macrotide.storage.keyed import OrderedUpsertTable, partition_by_hash
from macrotide.storage.table import Table
from macrotide.streaming import runtime
from macrotide.streaming.series import readings_job
from tests.support import (
    SimulatedCrash,
    parse_datetime,
    months,
    observations,
    collect_sorted_rows,
    write_folder,
)

TASKS = 12


@pytest.fixture
def large_files(monkeypatch):
    """Patch the sizing thresholds so any input gets ``TASKS`` partitions, three times the session default."""
    monkeypatch.setattr(partitions, "USUAL_TASK_BYTES", 1)
    monkeypatch.setattr(partitions, "UNBUFFERED_TASKS", TASKS)


def get_shuffle_partition_counts(df, key_pattern=""):
    """Return the partition count of each shuffle whose keys match ``key_pattern``, last shuffle first."""
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
    return [
        int(count)
        for count in re.findall(
            rf"\bExchange \w+\({key_pattern or '.*'}, (\d+)\), [A-Z]", plan
        )
    ]


@pytest.fixture
def area_shuffles(spark, awkward_dir, large_files):
    """Return a function that gets a query's partition counts for shuffles whose first key is ``area_code``."""
    return lambda query_name: get_shuffle_partition_counts(
        all_queries()[query_name](spark, awkward_dir), "area_code.*"
    )


def test_task_count_scales_to_respect_task_size_limit(spark):
    sizes = [0, 2**26, 2**31, 2**40]
    assert [partitions.tasks_for_bytes(spark, size) for size in sizes] == [
        4,
        16,
        200,
        2**15,
    ]


def test_time_calculation_partitions_scale_with_input(area_shuffles):
    assert area_shuffles("indicator_time_intelligence") == [TASKS, TASKS]


def test_yoy_partitions_scale_with_input(area_shuffles):
    fill_partitions, reduce_partitions, _distinct_area_partitions = area_shuffles(
        "time_yoy_pct"
    )
    assert fill_partitions == reduce_partitions == TASKS


def test_volatility_partitions_scale_with_input(area_shuffles):
    assert area_shuffles("rolling_volatility") == [TASKS, TASKS]


def test_period_bar_partitions_scale_with_input(area_shuffles):
    assert area_shuffles("series_period_bars") == [TASKS, TASKS]


def test_period_end_partitions_scale_with_input(area_shuffles):
    assert area_shuffles("period_end_levels") == [TASKS, TASKS]


def read_inbox_files(spark, base_dir, table_name, rows):
    """Stage ``rows`` in an inbox and return the first column of each resulting file."""
    inbox = runtime.Inbox(
        spark, str(base_dir / "inbox"), schemas.SOURCE_SCHEMAS[table_name]
    )
    file_count = inbox.take_new_files(
        SourceTables(spark, write_folder(base_dir / "given", **{table_name: rows}))[
            table_name
        ],
        3,
    )
    values_per_file = sorted(
        pq.read_table(file)[0].to_pylist()
        for file in (base_dir / "inbox").rglob("*.parquet")
    )
    assert file_count == len(values_per_file)
    return values_per_file


def test_inbox_splits_input_without_shuffle(spark, tmp_path):
    rows = [{"fetch_id": i} for i in range(9)]
    assert read_inbox_files(spark, tmp_path, "series_observations", rows) == [
        [0, 1, 2],
        [3, 4, 5],
        [6, 7, 8],
    ]


@pytest.mark.parametrize("limit", [-1, 2**20])
def test_join_since_keeps_per_key_lower_bound_on_hash_collision(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    monkeypatch.setattr(joins, "START_SLOTS", 1)
    facts_df = create_small_df(
        spark,
        [
            (key, event_time)
            for key in ("a", "b", "c", None)
            for event_time in (1, 2, 3)
        ],
        "key string, at int",
    )
    lower_bounds_df = create_small_df(
        spark, [("a", 2), ("b", 3), (None, 2)], "key string, since int"
    )
    assert collect_sorted_rows(
        joins.join_since(facts_df, lower_bounds_df, ["key"], "at", "since")
    ) == [("a", 2, 2), ("a", 3, 2), ("b", 3, 3)]


def test_inbox_writes_more_files_for_large_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "TEXT_BYTES_PER_FILE", 2000)
    rows = [{"response_id": i, "body": "x" * 1000} for i in range(12)]
    assert (
        list(map(len, read_inbox_files(spark, tmp_path, "api_responses", rows)))
        == [2] * 6
    )


def test_batch_of_large_responses_has_multiple_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "TEXT_BYTES_PER_FILE", 2000)
    rows = [{"response_id": i, "body": "x" * 1000} for i in range(12)]
    partition_counts = []
    job = replace(
        readings_job(),
        apply=lambda _, batch_df, label: partition_counts.append(
            batch_df.rdd.getNumPartitions()
        ),
    )
    job.backfill(
        warehouse,
        SourceTables(spark, write_folder(tmp_path / "given", api_responses=rows)),
    )
    assert partition_counts == [2, 2, 2]


def test_read_with_joins_and_deduplicates_in_single_shuffle(
    spark, tmp_path, large_files
):
    schema = "key string, amount int"
    ordered_table = OrderedUpsertTable(
        spark, str(tmp_path), schema, ["key"], ["amount"], partition_by_hash("key")
    )
    ordered_table.upsert(
        create_small_df(spark, [("a", 1), ("b", None), (None, 1)], schema)
    )
    ordered_table.upsert(create_small_df(spark, [("a", 2)], schema))
    notes_df = create_small_df(
        spark,
        [("a", "new"), ("absent", "lost"), (None, "lost")],
        "key string, note string",
    )
    joined_df = ordered_table.read_with(notes_df)
    assert get_shuffle_partition_counts(joined_df) == [TASKS]
    assert collect_sorted_rows(joined_df) == [
        (None, 1, None),
        ("a", 2, "new"),
        ("b", None, None),
    ]


@pytest.fixture
def first_write(spark, awkward_dir, monkeypatch, large_files):
    """Return a function that aborts a query at its first write to a given table and captures the unwritten DataFrame."""

    def capture_first_write(query_name, table_name):
        original_write = Table._write

        def intercept_write(self, df, *args):
            if self.path.endswith(table_name):
                raise SimulatedCrash(df)
            return original_write(self, df, *args)

        monkeypatch.setattr(Table, "_write", intercept_write)
        with pytest.raises(SimulatedCrash) as exc_info:
            all_queries()[query_name](spark, awkward_dir)
        return exc_info.value.args[0]

    return capture_first_write


def test_monthly_levels_fill_and_write_share_one_shuffle(first_write):
    levels_df = first_write("panel_incremental_refresh", "monthly_levels")
    assert get_shuffle_partition_counts(
        levels_df, ".*(?:area_code|section|_task).*"
    ) == [TASKS]


def test_quality_profile_uses_default_partition_count_only_for_series_totals(
    spark, awkward_dir, large_files
):
    profile_df = all_queries()["series_quality_profile"](spark, awkward_dir)
    assert (
        get_shuffle_partition_counts(profile_df, ".*fetch_id.*")
        == get_shuffle_partition_counts(profile_df, ".*observation_date")
        == [TASKS]
    )
    assert TASKS in get_shuffle_partition_counts(profile_df, "area_code, indicator")


def test_revision_summary_partitions_scale_with_input(spark, large_files, tiny_limits):
    revisions_df = summarize_revisions(
        observations(spark, *(("cpi", "2020-01-01", value) for value in "1123344"))
    )
    assert get_shuffle_partition_counts(revisions_df, "_block.*") == [TASKS]
    assert collect_sorted_rows(revisions_df, "versions", "changes", "revision") == [
        (7, 3, 3)
    ]


def test_drawdown_and_turning_point_partitions_scale_with_input(area_shuffles):
    assert area_shuffles("asset_drawdowns") == [TASKS, TASKS]
    assert area_shuffles("bull_bear_turns") == [TASKS, TASKS]


def test_point_in_time_and_asof_partitions_scale_with_input(area_shuffles):
    assert area_shuffles("series_point_in_time") == [TASKS, TASKS]
    assert area_shuffles("series_asof_levels") == [TASKS, TASKS]


def test_current_reading_partitions_scale_with_input(area_shuffles):
    assert area_shuffles("series_current_readings") == [TASKS]


@pytest.mark.parametrize(
    ("name", "measures"), [("time_yoy_pct", 5), ("period_end_levels", 4)]
)
def test_sparse_series_partitions_scale_with_forward_filled_row_count(
    spark, tmp_path, name, measures
):
    readings = [
        (1, f"area {i}", "cpi", "1801-01-01", "1", parse_datetime("2025-01-01"))
        for i in range(100)
    ]
    days = [
        (f"{year}-{month:02d}-01",)
        for year in range(1801, 2001)
        for month in range(1, 13)
    ]
    data_dir = write_folder(tmp_path, series_observations=readings, calendar_days=days)
    fill_partitions = get_shuffle_partition_counts(
        all_queries()[name](spark, data_dir), "area_code"
    )[0]
    assert len(readings) * len(days) * measures / fill_partitions < 150_000


def test_period_end_is_computed_without_aggregation(spark):
    days = [
        date(2020, 1, 1),
        date(2020, 1, 31),
        date(2020, 3, 1),
        date(2020, 4, 1),
        date(2021, 4, 1),
        None,
        None,
    ]
    rows = [(day, float(i)) for i, day in enumerate(days)] + [
        (days[3], 3.0),
        (date(2020, 5, 1), None),
    ]
    period_end_df = period_end(
        create_small_df(spark, rows, "day date, value double"), [], "day"
    )
    assert (
        "Aggregate" not in period_end_df._jdf.queryExecution().executedPlan().toString()
    )
    for grain, expected_indices in {
        "month": [1, 2, 3, 4],
        "quarter": [2, 3, 4],
        "year": [3, 4],
    }.items():
        actual = collect_sorted_rows(
            period_end_df.filter(period_end_df.grain == grain), "last_date", "value"
        )
        assert actual == [(None, None), *((days[i], i) for i in expected_indices)]


def test_batch_has_one_partition_per_file_when_files_exceed_cores(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "TEXT_BYTES_PER_FILE", 2000)
    rows = [{"response_id": i, "body": "x" * 1000} for i in range(6 * TASKS)]
    partition_counts = []
    job = replace(
        readings_job(),
        apply=lambda _, batch_df, label: partition_counts.append(
            batch_df.rdd.getNumPartitions()
        ),
    )
    job.backfill(
        warehouse,
        SourceTables(spark, write_folder(tmp_path / "given", api_responses=rows)),
    )
    assert partition_counts == [TASKS] * 3
    assert spark.conf.get("spark.sql.files.minPartitionNum") is None

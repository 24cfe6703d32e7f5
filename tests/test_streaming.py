"""Tests for streaming jobs: micro-batch results, late-arriving data and checkpoint recovery."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from macrotide.catalog import all_queries
from macrotide.streaming import funding, loads, series
from tests.support import (
    assert_same_rows,
    day,
    parse_datetime,
    collect_sorted_rows,
    run_sql,
    stop_at_write,
    table,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that appends an input file, runs a job from its checkpoint and reads its result table."""

    def append_and_run(job, *rows):
        input_dir = str(tmp_path / "arrivals")
        table(spark, job.source, rows).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        job.start(
            warehouse, job.watch(spark, input_dir, files_per_batch=1)
        ).awaitTermination()
        return warehouse.read(job.result)

    return append_and_run


def response(response_id, fetch_day, status=200, **values_by_month):
    observations_json = ",".join(
        f'{{"date": "2020-{month[1:]}-01", "value": "{value}"}}'
        for month, value in values_by_month.items()
    )
    return (
        response_id,
        "A",
        "cpi",
        parse_datetime(f"2025-01-{fetch_day:02}"),
        status,
        f'{{"observations": [{observations_json}]}}',
    )


def make_log_entry(log_id, time, status="FAILED"):
    return (
        log_id,
        "load",
        "prices",
        status,
        None,
        5,
        parse_datetime(f"2025-03-09 {time}"),
    )


@pytest.mark.parametrize(
    ("name", "result"),
    [
        ("stream_series_readings", series.LIVE_SERIES),
        ("series_store_sync", series.LIVE_SERIES),
        ("stream_indicator_yoy", series.LATEST_CHANGES),
        ("stream_fallback_switch", series.FEED_STATUS),
        ("stream_crisis_funding", funding.LIVE_CRISIS_FUNDING),
        ("stream_load_health", loads.LOAD_HEALTH),
        ("stream_retry_sessions", loads.RETRY_SESSIONS),
    ],
)
@pytest.mark.parametrize("write_first", [False, True])
def test_restart_after_mid_batch_failure_applies_rows_exactly_once(
    spark, awkward_dir, warehouse, name, result, write_first
):
    query = all_queries()[name]
    with stop_at_write(
        result, after=1, write_first=write_first, error=OSError
    ), pytest.raises(StreamingQueryException):
        query(spark, awkward_dir, warehouse.location)
    assert_same_rows(
        query(spark, awkward_dir, warehouse.location).toArrow(),
        run_sql(awkward_dir, name),
    )


def test_late_response_inserts_new_dates_without_overwriting_newer_values(deliver):
    job = series.readings_job()
    assert collect_sorted_rows(deliver(job, response(1, 9, m02="2")), "value") == [(2,)]
    assert collect_sorted_rows(
        deliver(job, response(2, 1, m01="1", m02="7")), "value", "source_id"
    ) == [(1, 2), (2, 1)]


def test_invalid_revisions_roll_back_latest_date_or_delete_series(deliver):
    job = series.latest_changes_job()

    def ingest_fetch(fetch_id, values_by_date):
        rows = [
            (fetch_id, "A", "cpi", date, value, parse_datetime("2025-01-01"))
            for date, value in values_by_date.items()
        ]
        return collect_sorted_rows(
            deliver(job, *rows), "latest_date", "prior_value", "yoy"
        )

    assert ingest_fetch(
        1, {"2019-01-31": "4", "2020-01-01": "5", "2020-02-01": "6"}
    ) == [(day("2020-02-01"), None, None)]
    assert ingest_fetch(2, {"2020-02-01": "."}) == [(day("2020-01-01"), 4, 0.25)]
    assert ingest_fetch(3, {"2019-01-31": ".", "2020-01-01": "."}) == []


def test_late_valid_response_shortens_failure_streak(spark, deliver):
    job = series.feed_status_job(
        table(spark, "static_series_files", [("cpi.csv", "A", "cpi", "")])
    )
    columns = "responses", "bad_streak", "source"
    assert collect_sorted_rows(
        deliver(job, response(1, 1, 500), response(3, 3)), *columns
    ) == [(2, 2, "static")]
    assert collect_sorted_rows(
        deliver(job, response(2, 2, m01="1"), response(3, 3)), *columns
    ) == [(3, 1, "static")]
    assert collect_sorted_rows(deliver(job, response(4, 3, m01="1")), *columns) == [
        (4, 0, "live")
    ]


def test_company_update_reassigns_group_and_deletes_empty_group(spark, deliver):
    sector_lookup_df = table(spark, "market_gics", [("Apps", "Tech")])
    job = funding.crisis_funding_job(
        sector_lookup_df,
        table(spark, "economic_events", [(2008, "a", None), (2008, "b", None)]),
    )

    def ingest_export(export_id, market, funding_usd):
        csv_line = f"/a,,,,{market},{funding_usd},closed,USA,,,,,,,,,2008-01-01,"
        return collect_sorted_rows(
            deliver(
                job, (export_id, 2, parse_datetime(f"2025-01-{export_id:02}"), csv_line)
            )
        )

    assert ingest_export(2, "Apps", 10) == [("Tech", 2008, 2, 20, 0, 0, 2)]
    assert (
        ingest_export(3, "Bio", 7)
        == ingest_export(1, "Apps", 99)
        == [(None, 2008, 2, 14, 0, 0, 2)]
    )
    assert ingest_export(4, "Bio", 0) == []


def test_single_file_table_streams_in_multiple_batches(spark, awkward_dir, warehouse):
    loads.stream_load_health(spark, awkward_dir, warehouse.location)
    assert len(warehouse.table(loads.LOAD_HEALTH).current_paths()) == 3


def test_partitioned_table_streams_new_files_exactly_once(spark, warehouse, tmp_path):
    def append_and_count_attempts(*log_ids):
        for log_id in log_ids:
            writer = table(
                spark, "load_log", [make_log_entry(log_id, "02:00:00")]
            ).write.partitionBy("procedure_name")
            writer.mode("append").parquet(f"{tmp_path}/load_log.parquet")
        return collect_sorted_rows(
            loads.stream_load_health(spark, tmp_path, warehouse.location),
            "procedure_name",
            "attempts",
        )

    assert append_and_count_attempts(1, 2) == [("load", 2)]
    assert (
        append_and_count_attempts(3, 4, 5)
        == append_and_count_attempts()
        == [("load", 5)]
    )
    assert append_and_count_attempts(6) == [("load", 6)]


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("stream_series_readings", "api_responses"),
        ("stream_indicator_yoy", "series_observations"),
        ("stream_fallback_switch", "api_responses"),
        ("stream_crisis_funding", "company_export_lines"),
        ("stream_load_health", "load_log"),
        ("stream_retry_sessions", "load_log"),
    ],
)
def test_stream_started_with_single_file_ingests_new_files(
    spark, awkward_dir, warehouse, tmp_path, name, source
):
    source_table = pq.read_table(f"{awkward_dir}/{source}.parquet")
    input_dir = tmp_path / "growing"
    shutil.copytree(
        awkward_dir, input_dir, ignore=shutil.ignore_patterns(f"{source}.parquet")
    )
    (input_dir / f"{source}.parquet").mkdir()
    for i, chunk in enumerate(
        [source_table[: len(source_table) // 2], source_table[len(source_table) // 2 :]]
    ):
        pq.write_table(chunk, input_dir / f"{source}.parquet" / f"{i}.parquet")
        result_df = all_queries()[name](spark, str(input_dir), warehouse.location)
    assert_same_rows(result_df.toArrow(), run_sql(awkward_dir, name))


def test_late_attempt_is_counted_in_its_event_time_window(deliver):
    job = loads.load_health_job()
    deliver(job, make_log_entry(1, "02:59:59"), make_log_entry(2, "23:00:00"))
    first_hour = collect_sorted_rows(
        deliver(job, make_log_entry(3, "02:00:00", "SUCCESS"))
    )[0]
    assert first_hour == ("load", parse_datetime("2025-03-09 02:00"), 2, 1, 0.5, 5)


def test_late_attempt_merges_adjacent_sessions(deliver):
    job = loads.retry_sessions_job()
    initial_sessions_df = deliver(
        job,
        make_log_entry(1, "01:45:00"),
        make_log_entry(2, "02:45:00", "SUCCESS"),
        make_log_entry(3, "03:15:00.5", None),
    )
    assert initial_sessions_df.count() == 3
    merged_sessions_df = deliver(job, make_log_entry(4, "02:15:00"))
    assert collect_sorted_rows(
        merged_sessions_df, "attempts", "failures", "final_status"
    ) == [(1, 0, None), (3, 2, "SUCCESS")]

"""Tests for table storage, the load log and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from macrotide.operators.rows import create_small_df
from macrotide.plans.monitoring.upkeep import maintain_log
from macrotide.storage.folders import Folder
from macrotide.storage.keyed import (
    LastWriteWinsTable,
    OrderedUpsertTable,
    partition_by_hash,
)
from macrotide.storage.scratch import (
    expiring_scratch,
    materialize,
    scratch_path,
    scratch_tables,
)
from macrotide.storage.table import Table, Write
from macrotide.storage.warehouse import LOAD_LOG, Warehouse
from tests.support import (
    SimulatedCrash,
    day,
    parse_datetime,
    collect_sorted_rows,
    stop_at_write,
    table,
)

SCHEMA = "key string, amount int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, SCHEMA)


@pytest.fixture
def plain(spark, tmp_path):
    return Table(spark, str(tmp_path / "plain"), SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return LastWriteWinsTable(spark, str(tmp_path / "keyed"), SCHEMA, ["key"])


def test_new_table_is_empty_with_declared_schema(plain):
    assert not plain.exists()
    assert plain.read().dtypes == [("key", "string"), ("amount", "int")]
    assert plain.read().count() == 0


def test_self_overwrite_preserves_reader_snapshot(plain, rows):
    assert plain.replace(rows(("a", 1), ("a", 1))) == 2
    assert plain.append(rows((None, None))) == 1
    snapshot_df = plain.read()
    assert plain.replace(snapshot_df.withColumn("amount", col("amount") + 1)) == 3
    assert collect_sorted_rows(plain.read()) == [(None, None), ("a", 2), ("a", 2)]
    assert collect_sorted_rows(snapshot_df) == [(None, None), ("a", 1), ("a", 1)]
    assert len(plain.superseded_paths()) == 2


def test_failed_write_leaves_table_unchanged(spark, plain, rows):
    plain.replace(rows(("a", 1)))
    amount = when(col("id") == 99, raise_error("lost")).otherwise(1)
    failing_df = spark.range(100, numPartitions=4).select(
        lit("b").alias("key"), amount.alias("amount")
    )
    with pytest.raises(Exception, match="lost"):
        plain.replace(failing_df, "second")
    assert collect_sorted_rows(plain.read()) == [("a", 1)]
    assert plain.replace(rows(("c", 3)), "second") == 1
    assert collect_sorted_rows(plain.read()) == [("c", 3)]


def test_labelled_write_is_idempotent(plain, rows):
    assert [plain.append(rows(("a", 1)), "batch0") for _ in range(2)] == [1, 0]
    assert (
        collect_sorted_rows(plain.read())
        == collect_sorted_rows(plain.read_label("batch0"))
        == [("a", 1)]
    )
    with pytest.raises(ValueError, match="label"):
        plain.append(rows(), "../elsewhere")


@pytest.mark.parametrize("max_upserts", [1, 16])
def test_upsert_replaces_or_deletes_all_rows_for_key(
    keyed, rows, monkeypatch, max_upserts
):
    monkeypatch.setattr("macrotide.storage.table.MAX_UPSERTS", max_upserts)
    keyed.upsert(rows(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1), ("kept", 1)))
    keyed.upsert(rows(("a", 3), (None, 2), ("d", 1), ("d", 2)))
    keyed.upsert(rows(("b", 0), ("c", 0), ("a", 4)), removed=col("amount") == 0)
    keyed.upsert(rows(("c", 5)))
    assert collect_sorted_rows(keyed.read()) == [
        (None, 2),
        ("a", 4),
        ("c", 5),
        ("d", 1),
        ("d", 2),
        ("kept", 1),
    ]
    assert len(keyed.current_paths()) <= 1 + max_upserts


@pytest.mark.parametrize("max_upserts", [1, 16])
def test_ordered_upsert_keeps_max_ordering_value_regardless_of_write_order(
    spark, tmp_path, rows, monkeypatch, max_upserts
):
    monkeypatch.setattr("macrotide.storage.table.MAX_UPSERTS", max_upserts)
    ordered_table = OrderedUpsertTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["amount"]
    )
    for batch in ([("a", 2), ("a", 2)], [("a", 3), ("b", 1)], [("a", 1)], [("c", 1)]):
        ordered_table.upsert(rows(*batch))
    assert collect_sorted_rows(ordered_table.read()) == [("a", 3), ("b", 1), ("c", 1)]
    assert len(ordered_table.current_paths()) <= 1 + max_upserts


def test_batch_reads_and_compacts_only_affected_buckets(spark, tmp_path, rows):
    bucketed_table = LastWriteWinsTable(
        spark, str(tmp_path), SCHEMA, ["key"], partition_by_hash("key")
    )
    bucketed_table.upsert(rows(*((f"k{i}", i) for i in range(40))))
    files_before = set(bucketed_table.read().inputFiles())
    pruned_df = bucketed_table.read_near(
        rows(("k7", 0)), lambda df: df.filter("key = 'k7'")
    )
    assert (
        len(files_before),
        len(pruned_df.inputFiles()),
        collect_sorted_rows(pruned_df),
    ) == (4, 1, [("k7", 7)])
    bucketed_table.upsert(rows(("k7", -7)))
    bucketed_table.compact()
    assert bucketed_table.expire() == [] and len(list(tmp_path.rglob("*.parquet"))) == 4
    assert len(files_before & set(bucketed_table.read().inputFiles())) == 3
    assert collect_sorted_rows(bucketed_table.read(), "amount") == [
        (-7,),
        *((i,) for i in range(40) if i != 7),
    ]


def test_expire_preserves_labels_and_files_from_other_runs(spark, plain, rows):
    Table(spark, plain.path, SCHEMA).append(rows(("a", 1)))
    (other_run_path,) = plain.current_paths()
    plain.append(rows(("b", 2)), "batch0")
    plain.compact()
    assert (
        plain.expire() == plain.superseded_paths() == [other_run_path]
        and Path(other_run_path).exists()
    )
    assert plain.append(rows(("b", 2)), "batch0") == 0 and collect_sorted_rows(
        plain.read()
    ) == [("a", 1), ("b", 2)]


def test_log_compaction_by_day_preserves_all_entries(spark, tmp_path):
    def create_log_df(*entries):
        return table(
            spark,
            "load_log",
            [
                (log_id, None, None, None, "two\nlines", None, logged_at)
                for log_id, logged_at in entries
            ],
        )

    warehouse = Warehouse(
        spark, tmp_path, clock=lambda: parse_datetime("2025-01-02 08:00")
    )
    log = warehouse.table(LOAD_LOG)
    archive_df = create_log_df(
        (2**50, parse_datetime("2025-01-01 23:59:59")),
        (-4, None),
        (7, parse_datetime("2025-01-02")),
    )
    log.append(archive_df, "archive")
    with stop_at_write(LOAD_LOG, after=0), pytest.raises(SimulatedCrash):
        maintain_log(warehouse)
    assert collect_sorted_rows(log.read()) == collect_sorted_rows(archive_df)
    assert maintain_log(warehouse) == [] and collect_sorted_rows(
        log.read()
    ) == collect_sorted_rows(archive_df)

    first_day_files = log.days(day("2025-01-01"), day("2025-01-01")).inputFiles()
    result = warehouse.audited("load", "prices", lambda: 3, "step")
    maintain_log(warehouse)
    assert (
        result.log_id > 2**50
        and warehouse.audited("load", "prices", lambda: 9, "step") == result
    )
    assert (
        log.append(archive_df, "archive") == 0
        and len(list(tmp_path.rglob("*.parquet"))) == 3
    )
    assert (
        log.days(day("2025-01-01"), day("2025-01-01")).inputFiles() == first_day_files
        and len(first_day_files) == 1
    )
    assert collect_sorted_rows(log.days(day("2025-01-02")), "log_id") == [
        (7,),
        (result.log_id,),
    ]


def test_log_reads_and_writes_avoid_listing_full_history(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, tmp_path)
    log = warehouse.table(LOAD_LOG)
    for write_number in range(1, 5001):
        Path(log.path, Write(write_number, "part").name).mkdir(parents=True)
    log.replace(
        table(spark, "load_log", [(1, *[None] * 5, parse_datetime("2020-01-01"))])
    )
    original_names, listed_entries = Folder.names, []
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_entries.extend(entries := original_names(folder))
        or entries,
    )
    assert warehouse.audited("load", "prices", lambda: 1, "step").log_id == 5002
    assert (
        len(log.days(day("2021-01-01")).inputFiles()) == 1 and len(listed_entries) < 500
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with expiring_scratch(spark), scratch_tables(spark) as write_scratch_table:
        files = [
            file
            for write_fn in (materialize, write_scratch_table)
            for file in write_fn(spark.range(3)).inputFiles()
        ]
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )


def test_every_attempt_is_logged_with_unique_id_and_timestamp(spark, tmp_path):
    warehouse = Warehouse(
        spark, tmp_path, clock=lambda: parse_datetime("2025-03-09 02:30:15.900")
    )
    warehouse.audited("load", "first", lambda: 1 // 0)
    warehouse.audited("load", "second", lambda: 12)
    logged_at = parse_datetime("2025-03-09 02:30:15")
    assert collect_sorted_rows(warehouse.read(LOAD_LOG)) == [
        (
            1,
            "load",
            "first",
            "FAILED",
            "integer division or modulo by zero",
            0,
            logged_at,
        ),
        (2, "load", "second", "SUCCESS", None, 12, logged_at),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert scratch_path(make_stub_session("local[2]"), "step").startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_stub_session("yarn"), "step")

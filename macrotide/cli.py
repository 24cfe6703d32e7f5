"""Run the warehouse's jobs and reports from a shell or a scheduler."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from macrotide.catalog import all_queries
from macrotide.plans.monitoring.upkeep import maintain_log
from macrotide.plans.warehouse.ingest import ingest_daily, refresh_from_files
from macrotide.plans.warehouse.publishing import publish_views
from macrotide.plans.warehouse.refresh import reload_table
from macrotide.plans.warehouse.staging import CURATED
from macrotide.session import create_cluster_session, create_local_session
from macrotide.sources.tables import SourceTables
from macrotide.storage.scratch import expiring_scratch
from macrotide.storage.warehouse import FAILED, LOAD_LOG, SUCCESS, Warehouse

MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a load failed, so that a scheduler can raise an alert."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("macrotide").setLevel(logging.INFO)
    return options.command(options)


def _list_queries(options: argparse.Namespace) -> int:
    for name, query in all_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _run_query(options: argparse.Namespace) -> int:
    query = all_queries()[options.query]
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    kwargs = {"location": options.warehouse} if "location" in parameters else {}
    for name, _, raw_value in (setting.partition("=") for setting in options.set):
        if name not in parameters:
            raise SystemExit(
                f"{options.query} has no parameter {name!r}; it has: {', '.join(parameters) or 'none'}"
            )
        kwargs[name] = _parse_parameter(raw_value, parameters[name].annotation)
    spark = _get_spark_session(options)
    with expiring_scratch(spark):
        _write_or_show(query(spark, options.data_dir, **kwargs), options.output)
    return 0


def _parse_parameter(raw_value: str, annotation: object) -> object:
    """Parse a string into the annotated type. Lists are comma-separated and dates use ISO format."""
    origin = typing.get_origin(annotation)
    if origin in (types.UnionType, typing.Union):
        return _parse_parameter(raw_value, typing.get_args(annotation)[0])
    if origin is Sequence:
        return [
            _parse_parameter(item, typing.get_args(annotation)[0])
            for item in raw_value.split(",")
        ]
    if annotation is bool:
        return {"true": True, "false": False}[raw_value.lower()]
    return (
        annotation.fromisoformat(raw_value)
        if annotation in (date, datetime)
        else annotation(raw_value)
    )


def _run_daily_ingest(options: argparse.Namespace) -> int:
    warehouse = Warehouse(_get_spark_session(options), options.warehouse)
    with expiring_scratch(warehouse.spark):
        feed_results, run = ingest_daily(
            warehouse, SourceTables(warehouse.spark, options.data_dir)
        )
        run.todays_loads.show(MAX_DISPLAY_ROWS, truncate=False)
        return (
            0
            if all(
                step.status == SUCCESS for step in [*feed_results, *run.steps.collect()]
            )
            else 1
        )


def _files(options: argparse.Namespace) -> int:
    warehouse = Warehouse(_get_spark_session(options), options.warehouse)
    load_log = warehouse.table(LOAD_LOG)
    today = warehouse.clock().date()
    first_log_id = load_log.next_number()
    refresh_from_files(warehouse, options.folder).show(MAX_DISPLAY_ROWS, truncate=False)
    return (
        0
        if load_log.days(today)
        .filter(f"log_id >= {first_log_id} AND status = '{FAILED}'")
        .isEmpty()
        else 1
    )


def _run_compaction(options: argparse.Namespace) -> int:
    for path in maintain_log(Warehouse(_get_spark_session(options), options.warehouse)):
        print(path)
    return 0


def _run_reload(options: argparse.Namespace) -> int:
    result = reload_table(
        Warehouse(_get_spark_session(options), options.warehouse),
        options.table,
        options.file,
    )
    print(f"{result.status}: {result.error_message or f'{result.rows_loaded} rows'}")
    return 0 if result.status == SUCCESS else 1


def _run_sql(options: argparse.Namespace) -> int:
    warehouse = Warehouse(_get_spark_session(options), options.warehouse)
    publish_views(warehouse)
    _write_or_show(warehouse.spark.sql(options.statement), options.output)
    return 0


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or (
        create_local_session(options.cores)
        if options.cores
        else create_cluster_session()
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="macrotide", description=__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this machine with so many cores, not under spark-submit",
    )
    commands = parser.add_subparsers(required=True)
    data_help = "the folder of delivered tables"
    output_help = "a new folder for the whole result, as Parquet"

    commands.add_parser("list", help="name every query").set_defaults(
        command=_list_queries
    )

    run = commands.add_parser("run", help="run one query")
    run.add_argument("query", choices=all_queries(), metavar="query")
    run.add_argument("data_dir", help=data_help)
    run.add_argument(
        "--warehouse",
        help="where a query that stores tables keeps them (default: a scratch folder)",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    run.add_argument("--output", help=output_help)
    run.set_defaults(command=_run_query)

    daily = commands.add_parser(
        "daily", help="land all feeds, refresh a warehouse and show the day's log"
    )
    daily.add_argument("warehouse")
    daily.add_argument("data_dir", help=data_help)
    daily.set_defaults(command=_run_daily_ingest)

    files = commands.add_parser(
        "files", help="create or refresh a warehouse from plain CSV and JSON files"
    )
    files.add_argument("warehouse")
    files.add_argument("folder", help="the deliveries and their manifest")
    files.set_defaults(command=_files)

    compact = commands.add_parser(
        "compact",
        help="compact the load log and list the folders that it no longer needs",
    )
    compact.add_argument("warehouse")
    compact.set_defaults(command=_run_compaction)

    reload = commands.add_parser(
        "reload", help="replace a curated table from a CSV file"
    )
    reload.add_argument("warehouse")
    reload.add_argument("table", choices=CURATED)
    reload.add_argument("file")
    reload.set_defaults(command=_run_reload)

    sql = commands.add_parser(
        "sql",
        help="run Spark SQL over a warehouse's tables and views, named <layer>.<name>",
    )
    sql.add_argument("warehouse")
    sql.add_argument("statement")
    sql.add_argument("--output", help=output_help)
    sql.set_defaults(command=_run_sql)
    return parser

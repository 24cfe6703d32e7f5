"""End-to-end CLI tests, from building a new warehouse to querying its reports."""

import pytest

from macrotide.catalog import all_queries
from macrotide.cli import main
from tests.support import parse_datetime, collect_sorted_rows, write_folder


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(all_queries())


def test_run_parameters_filter_query_result(spark, data_dir, tmp_path):
    settings = [
        "measures=gold,cpi",
        "areas=USA",
        "grains=quarter",
        "date_from=2001-02-01",
        "date_to=2003-01-01",
    ]
    command = [
        "run",
        "indicator_time_intelligence",
        data_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    assert main([*command, *(f"--set={setting}" for setting in settings)]) == 0
    measures_df = all_queries()["indicator_time_intelligence"](spark, data_dir).filter(
        "measure IN ('gold', 'cpi')"
    )
    expected_df = measures_df.filter(
        "area_code = 'USA' AND grain = 'quarter' AND period BETWEEN '2001-04-01' AND '2003-01-01'"
    )
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")))
        == collect_sorted_rows(expected_df)
        != []
    )
    with pytest.raises(SystemExit, match="no parameter 'colour'"):
        main([*command, "--set", "colour=red"])


def test_builds_reloads_queries_and_publishes_warehouse(spark, tmp_path, capsys):
    location = str(tmp_path / "warehouse")
    tables = ("economic_events", "sector_performance", "data_sources", "market_gics")

    def run_daily(year, source_tables=tables):
        csv_by_table = {"sector_performance": f"header\n{year},a,b,c,d"}
        files = [
            (
                index,
                name,
                parse_datetime("2025-01-01"),
                csv_by_table.get(name, "header"),
            )
            for index, name in enumerate(source_tables)
        ]
        input_dir = write_folder(tmp_path / str(year), curated_files=files)
        return main(["--cores", "1", "daily", location, input_dir])

    def get_published_years():
        return collect_sorted_rows(
            spark.sql("SELECT year FROM mart.mart_sector_rotation")
        )

    assert run_daily(2001) == 0 and get_published_years() == [(2001,)]
    assert run_daily(2002, source_tables=tables[1:]) == 1 and get_published_years() == [
        (2002,)
    ]
    assert spark.sql("SELECT * FROM int.indicator_panel").isEmpty()

    csv_path = tmp_path / "returns.csv"
    csv_path.write_text("header\n2003,a,b,c,d")
    assert main(["--cores", "1", "reload", location, "market_gics", str(csv_path)]) == 1
    assert (
        main(["--cores", "1", "reload", location, "sector_performance", str(csv_path)])
        == 0
    )
    assert (
        main(
            [
                "--cores",
                "1",
                "sql",
                location,
                "SELECT year FROM mart.mart_sector_rotation",
            ]
        )
        == 0
    )
    assert "|2003|" in capsys.readouterr().out
    assert main(["--cores", "1", "compact", location]) == 0
    assert (
        main(
            [
                "--cores",
                "1",
                "sql",
                location,
                "SELECT count(*) AS n FROM stg_series.load_log",
            ]
        )
        == 0
    )
    assert "|22 |" in capsys.readouterr().out

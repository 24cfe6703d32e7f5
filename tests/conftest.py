import os
from pathlib import Path

import pytest

from macrotide.catalog import all_queries
from macrotide.operators import components, joins, neighbours, ordering
from macrotide.session import create_local_session
from macrotide.storage import table
from macrotide.storage.warehouse import Warehouse
from tests.awkward import write_edge_case_folder
from tests.support import collect_sorted_rows, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_local_session(4, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the code paths for large datasets."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 5)
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 3)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 25)
    monkeypatch.setattr(neighbours, "POINTS_PER_CELL", 16)
    monkeypatch.setattr(neighbours, "VISITS_PER_TASK", 60)
    monkeypatch.setattr(table, "MAX_UPSERTS", 1)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a named query with optional parameters on the given tables and returns sorted rows."""

    def run_query(name, parameters=None, **tables):
        folder = write_folder(tmp_path_factory.mktemp("given"), **tables)
        return collect_sorted_rows(
            all_queries()[name](spark, folder, **(parameters or {}))
        )

    return run_query

import os
from pathlib import Path

import pytest

from coldshelf import Archiver, Ledger, ParquetDatabase, build_session
from tests import edge
from tests.shop_data import prepared
from tests.support import as_if_large


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def shop_data(request, spark, data_root, tmp_path_factory):
    with prepared(
        request, spark, data_root / "sf0.001", tmp_path_factory.mktemp("shop")
    ) as data:
        yield data


@pytest.fixture
def large(spark):
    """Force small inputs through the code paths used for large inputs."""
    with as_if_large(spark):
        yield


@pytest.fixture(scope="session")
def edge_database(spark, tmp_path_factory) -> ParquetDatabase:
    return ParquetDatabase(spark, edge.write_tables(tmp_path_factory.mktemp("edge")))


@pytest.fixture
def live(spark, edge_database, tmp_path) -> ParquetDatabase:
    """A working copy of the tables in `tests.edge`."""
    database = ParquetDatabase(spark, tmp_path / "live")
    database.share(edge_database, edge_database.table_names())
    return database


@pytest.fixture
def archive(spark, tmp_path) -> ParquetDatabase:
    return ParquetDatabase(spark, tmp_path / "archive")


@pytest.fixture
def archiver(spark, live, archive, tmp_path) -> Archiver:
    return Archiver(live, archive, edge.POLICIES, Ledger(spark, tmp_path / "ledger"))

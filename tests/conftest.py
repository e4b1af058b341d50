import pytest

from shelfrank.session import build_session
from tests.awkward_tables import build_edge_case_tables
from tests.support import TINY_LIMITS, make_raw_review, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shelfrank tests",
        "local[4, 2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset and the Turkish locale (dotless i) expose time zone and locale bugs.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.extraJavaOptions": "-Duser.language=tr -Duser.country=TR",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["usual limits", "tiny limits"])
def any_limits(request, spark):
    """Run a test on the small-data code paths, then on those for hot keys and large tables."""
    with settings(spark, TINY_LIMITS if request.param == "tiny limits" else {}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def barren_dir(spark, tmp_path_factory):
    """Write the edge-case tables with no valid reviews and return their directory."""
    tables = {
        **build_edge_case_tables(),
        "reviews": [make_raw_review(1, "u1", "p1", "five")],
    }
    return write_tables(tmp_path_factory.mktemp("barren"), tables)

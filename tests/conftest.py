import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from eralens.session import get_or_create_session
from tests.handmade import write_empty_tables, write_handmade_tables
from tests.support import collect_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "eralens tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The test tables are too small to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            # A zone with its own DST transitions exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def handmade_tables(tmp_path_factory):
    return write_handmade_tables(tmp_path_factory.mktemp("handmade"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["handmade", "sample"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(scope="module")
def _query_runs(request, spark):
    """Run the module's selected queries concurrently; a single query leaves most cores idle."""

    def run_query(query, data_dir):
        return collect_rows(query(spark, data_dir))

    pool = ThreadPoolExecutor(4)
    yield {
        item: pool.submit(
            run_query,
            item.callspec.params["query"],
            request.getfixturevalue(item.callspec.params["source"]),
        )
        for item in request.session.items
        if item.module is request.module and "query_rows" in item.fixturenames
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def query_rows(request, _query_runs):
    """Return a callable that gets the rows of the test's ``query`` run on its ``source`` fixture."""
    return _query_runs.pop(request.node).result


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf

"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from loanloom.operators.skew import HOT_KEY_SETTING
from loanloom.session import apply_defaults
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    CAPTURED_PLANS,
    create_local_session,
    get_physical_plan,
    run_query,
    setting,
)

SMALL_ROW_COUNT = 25
MAX_CONCURRENT_QUERIES = 4


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    """Sample tables with 400 clients."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    """Sample tables with 4,000 clients, enough to evaluate a model."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Small tables covering the edge cases their schemas allow."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def hot_keys(spark):
    """Lower the hot key threshold so that small tables exercise skew handling."""
    with setting(spark, HOT_KEY_SETTING, SMALL_ROW_COUNT):
        yield


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and AQE, which would hide skew that shows up on large tables."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        yield


@pytest.fixture
def folder(tmp_path):
    """Return a function that maps a name to an unused temporary path."""
    return lambda name: str(tmp_path / name)


@pytest.fixture(scope="module")
def recorded_plans():
    """Capture the physical plans of intermediate writes and checkpoints for ``run_query``."""

    def with_plan_capture(action, get_df):
        def wrapper(instance, *args, **kwargs):
            CAPTURED_PLANS.get([]).append(get_physical_plan(get_df(instance)))
            return action(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        patch.setattr(
            DataFrame,
            "checkpoint",
            with_plan_capture(DataFrame.checkpoint, lambda df: df),
        )
        yield


@pytest.fixture(scope="module")
def started_queries(request, spark, recorded_plans):
    """Run the module's marked queries concurrently, since a single query leaves most cores idle."""
    skew_session = spark.newSession()
    apply_defaults(skew_session)
    skew_session.conf.set(HOT_KEY_SETTING, SMALL_ROW_COUNT)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    futures = {}
    for test in request.session.items:
        if test.module is request.module:
            query, data_fixture = test.get_closest_marker("query").args
            session = skew_session if data_fixture == "odd_dir" else spark
            futures[test] = pool.submit(
                run_query, query, session, request.getfixturevalue(data_fixture)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_queries):
    """Return the result for the test's ``query`` marker. Queries on ``odd_dir`` use a low hot key threshold."""
    return started_queries[request.node].result()

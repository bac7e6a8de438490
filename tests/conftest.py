import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from functools import partial

import pytest
from pyspark.sql import SparkSession

from flagfall.concurrency import JobPool
from flagfall.queries.inputs import create_warehouse
from flagfall.session import create_session
from flagfall.sources.scratch import CHECKPOINT_SETTING
from flagfall.sources.warehouse import Warehouse
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session in a time zone with daylight saving. Results must not depend on the zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.driver.memory": "6g",
            # Enlarge the code caches: the tests run thousands of small queries, many repeatedly.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get(CHECKPOINT_SETTING, None):
        # The setting itself cannot be changed in a running session.
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return create_warehouse(spark)


@pytest.fixture(scope="module")
def side_by_side(spark: SparkSession) -> Iterator[Callable]:
    """Provide a runner that executes a check concurrently for each case of a parametrized test.

    The first case submits all selected cases of its test, since a single case leaves most cores idle.
    """
    futures: dict[pytest.Item, Future] = {}

    def run(request: pytest.FixtureRequest, check: Callable[..., None]) -> None:
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(partial(check, **case.callspec.params))
        futures[request.node].result()

    with JobPool(spark, 5) as pool:
        yield run
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map dataset names to folders: two sample datasets, and two derived from the smaller one."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    small_dir = f"{root}/sf0.001"
    return {
        "small": small_dir,
        "medium": f"{root}/sf0.01",
        "awkward": awkward_data.write_edge_case_dataset(
            small_dir, tmp_path_factory.mktemp("awkward")
        ),
        "empty": awkward_data.write_empty_dataset(
            small_dir, tmp_path_factory.mktemp("empty")
        ),
    }

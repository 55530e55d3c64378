"""Shared fixtures."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyard.primitives.slicing import MIN_SLICE_ROWS_SETTING
from tallyard.session import build_session, settings
from tallyard.sources.schemas import SCHEMAS
from tests import odd_tables
from tests.support import make_arrow_table, write_tables

MAX_CONCURRENT_CASES = 6
_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session with task retries, in a time zone chosen to expose DST bugs."""
    session = build_session(
        "tallyard tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "2g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def at_once(request: pytest.FixtureRequest) -> Callable[[Callable], object]:
    """Return a runner that calls a function with the current test case's parameters.

    The runner returns the function's result or re-raises its exception. The first case of a test
    runs the function for all cases concurrently, since small jobs spend most of their time waiting.
    """

    def get_result(func: Callable) -> object:
        if _OUTCOME_KEY not in request.node.stash:
            with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        case.stash[_OUTCOME_KEY] = pool.submit(
                            func, **case.callspec.params
                        )
        return request.node.stash[_OUTCOME_KEY].result()

    return get_result


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Force even small groups to be split into slices, simulating a hot key at scale."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 5}):
        yield


@pytest.fixture
def table(spark: SparkSession) -> Callable[[str, Iterable[Mapping]], DataFrame]:
    """Return a factory that builds a DataFrame with the named table's schema."""
    return lambda name, rows: spark.createDataFrame(
        make_arrow_table(name, rows), SCHEMAS[name]
    )


@pytest.fixture
def inputs(tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes rows, keyed by table name, to an input directory."""
    return partial(write_tables, tmp_path / "in")


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return an input directory of small tables with edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables(seed=7)
    )

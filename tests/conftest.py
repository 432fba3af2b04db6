import os
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from feedops.cli import JOBS
from feedops.defaults import SPARK_CONF
from feedops.sources.folders import list_active_loads
from feedops.sources.schemas import TABLE_SCHEMAS
from tests.awkward import make_arrow_table, generate_edge_case_tables, write_tables

# The tests run thousands of tiny jobs, for which the JVM's optimizing compiler only costs time.
# Without its native library, Hadoop also starts a process for every file that it writes.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=256m"
    + (" -Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else "")
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    local = {
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # No result may depend on the session's zone, so the tests use one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_CONF | local)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def recorded() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(params=["awkward", "recorded"])
def tables_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def job_results(request, spark) -> dict[tuple[str, str], Future]:
    """Run the jobs of all selected tests that use `job_result` side by side; one alone leaves most cores idle."""
    jobs = {job.__name__: job for job in JOBS}

    def run(name: str, folder: str) -> tuple[list[str], list[tuple]]:
        result = jobs[name](spark, folder)
        return result.columns, result.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "job_result" in item.fixturenames
    ]
    wanted = [
        (case["name"], request.getfixturevalue(case["tables_dir"])) for case in cases
    ]
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run, *case) for case in wanted}


@pytest.fixture
def job_result(job_results, name, tables_dir) -> tuple[list[str], list[tuple]]:
    """Column names and rows of the job that the test's parameter `name` names."""
    return job_results[name, tables_dir].result()


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def stored(spark, store) -> Callable[[str], DataFrame]:
    """Read the live loads of a table in `store`, with the schema that their files have."""
    return lambda name: spark.read.parquet(*list_active_loads(spark, f"{store}/{name}"))


@pytest.fixture
def tables(tmp_path_factory) -> Callable[..., str]:
    """Write a new folder of input tables from their rows."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def frame(spark) -> Callable[[str, list[tuple]], DataFrame]:
    """Build rows of one of the input tables."""
    return lambda name, rows: spark.createDataFrame(
        make_arrow_table(name, rows), TABLE_SCHEMAS[name]
    )


@pytest.fixture
def settings(spark) -> Iterator[Callable[[str, object], None]]:
    """Change session settings for one test."""
    before = {}

    def change(name: str, value: object) -> None:
        before.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield change
    for name, value in reversed(before.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings) -> None:
    """Make small tables take the routes of large ones: sliced keys, shuffled joins and many Arrow batches."""
    settings("spark.feedops.hotKeyRows", 12)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 5)

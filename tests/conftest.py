import os
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from isotach.queries import catalog
from isotach.session import build_local_session
from tests import odd_tables

# Cartesian and nested loop joins, and row-at-a-time Python UDFs (eval type 101 with Arrow).
FORBIDDEN_PLAN_OPERATORS = (
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|ArrowEvalPython .*, 101\n"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry failed tasks once, to mimic a cluster.
        "spark.master": "local[8,2]",
        # The JVM's optimising compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Stop tasks importing from the checkout, so all their code must be shipped with the job.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A time zone with daylight saving exposes any step that shifts wall-clock times.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_local_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory, awkward_tables) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_tables).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)
    return str(folder)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def tables(request) -> str:
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


class Result(NamedTuple):
    frame: DataFrame
    rows: pa.Table


def get_query_name(test: pytest.Function) -> str:
    return test.callspec.params.get("name", test.originalname.removeprefix("test_"))


def sound(df: DataFrame) -> DataFrame:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search(FORBIDDEN_PLAN_OPERATORS, plan), plan
    return df


@pytest.fixture(scope="module")
def checked_plans(spark):
    """Check the physical plan of every DataFrame that a query checkpoints or writes."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", lambda df: original_checkpoint(sound(df)))
        patch.setattr(df_class, "write", property(lambda df: original_write(sound(df))))
        yield


@pytest.fixture(scope="module")
def started_queries(request, spark, tables, checked_plans):
    """Run the queries for a module's selected tests concurrently, as each leaves cores idle."""

    def run_query(name: str) -> Result:
        df = sound(catalog()[name](spark, tables))
        return Result(df, df.toArrow())

    tests = [test for test in request.session.items if test.module is request.module]
    query_names = dict.fromkeys(
        get_query_name(test) for test in tests if "result" in test.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("spool-*"))


@pytest.fixture
def result(request, started_queries) -> Result:
    """Return the query result on ``tables``, selected by the ``name`` parameter or test name."""
    return started_queries[get_query_name(request.node)].result()

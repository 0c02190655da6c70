"""Shared fixtures for the Spark session and test inputs."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession
from demandprep.session import build_session
from demandprep.sources.inputs import ParquetInputs
from demandprep.sources.storage import Location
from tests import odd_retailer


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "1000",
    }
    session = build_session("demandprep-tests", "local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case retail tables and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd_retailer")
    odd_retailer.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def many_files_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write the edge-case tables with one file per core, so they get the same query plans as large tables."""
    data_dir = tmp_path_factory.mktemp("many_files")
    odd_retailer.write_tables(
        data_dir, files=max(2, spark.sparkContext.defaultParallelism)
    )
    assert ParquetInputs(spark, str(data_dir)).sales.spread_over is None
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, odd_dir: str) -> ParquetInputs:
    return ParquetInputs(spark, odd_dir)


@pytest.fixture
def folder(spark: SparkSession, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def executed_plans(spark: SparkSession) -> Callable[[], list[str]]:
    """Return a function that lists the physical plan trees executed since the test began, including writes."""

    def list_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    def get_plan_trees() -> list[str]:
        plans = (
            run.physicalPlanDescription()
            for run in list_executions()
            if run.executionId() > baseline_id
        )
        return [plan.partition("\n\n")[0] for plan in plans if plan]

    baseline_id = max((run.executionId() for run in list_executions()), default=-1)
    return get_plan_trees

import os

import pytest

from tenantry.session import build_session, temporary_settings
from tests.warehouses import generate_edge_case_tables, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The suite runs thousands of short jobs, which don't benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A non-UTC zone with DST transitions at midnight exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """A session that simulates large data by disabling auto-broadcast and lowering AQE partition thresholds."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with temporary_settings(spark, conf):
        yield spark


@pytest.fixture(scope="session")
def samples():
    """The directory containing the sample warehouses."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """A small warehouse of edge cases: nulls, duplicates, gaps and near matches."""
    return write_warehouse(
        tmp_path_factory.mktemp("messy"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A warehouse whose tables have no rows."""
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy", "empty"])
def source(request):
    """A warehouse path, parametrized over the sample, messy and empty warehouses."""
    if request.param == "sample":
        return f"{request.getfixturevalue('samples')}/sf0.01"
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    """A temporary path for a job's output tables."""
    return str(tmp_path / "output")

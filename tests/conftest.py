import os

import pytest

from riskframe.session import build_session
from tests.support import connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run many short jobs, where the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("riskframe-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def tiny_dir():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def executed_plans(spark):
    """Return a function that lists the physical plans the test has executed, including checkpoints and writes."""

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    def get_plans(in_full=False):
        newest_first, plans = iter_executions(), []
        while (
            newest_first.hasNext()
            and (execution := newest_first.next()).executionId() > baseline_id
        ):
            plans.append(execution.physicalPlanDescription())
        return plans if in_full else [plan.partition("\n\n")[0] for plan in plans]

    prior_executions = iter_executions()
    baseline_id = (
        prior_executions.next().executionId() if prior_executions.hasNext() else -1
    )
    return get_plans


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small datasets span multiple partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def as_if_huge(spark, monkeypatch, many_partitions):
    """Lower every size threshold so that small tables exercise the code paths for large and skewed data."""
    monkeypatch.setattr("riskframe.operators.skew.HOT_KEY_ROWS", 20)
    monkeypatch.setattr("riskframe.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("riskframe.operators.quantiles.SORTED_VALUES", 100)
    monkeypatch.setattr("riskframe.training.frontier.SMALL_NODE_ROWS", 0)
    monkeypatch.setattr("riskframe.training.blocks.FAN_IN", 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

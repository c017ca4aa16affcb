"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import pytest

from shelfwise.session import build_session, session_settings
from tests import made_up

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check whole queries on these tables: made_up, empty, or a folder under TEST_DATA_DIR",
    )
    parser.addoption(
        "--no-broadcast",
        action="store_true",
        help="take the shuffled, salted path in every join",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("--tables") or ["made_up"],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "tables"),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    if request.config.getoption("--no-broadcast"):
        settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def event_log(spark):
    with next(Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")).open(
        errors="replace"
    ) as log:
        yield log


@pytest.fixture
def plans_run(spark, event_log):
    """Yield a function that returns the physical plans of all queries the test has executed so far."""

    def read_new_events():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return log.read().splitlines()

    def get_executed_plans():
        start_events = (
            json.loads(line)
            for line in read_new_events()
            if "SQLExecutionStart" in line[:90]
        )
        plans.extend(event["physicalPlanDescription"] for event in start_events)
        return plans

    with open(event_log.name, errors="replace") as log:
        plans = []
        log.seek(0, os.SEEK_END)
        read_new_events()
        yield get_executed_plans


@pytest.fixture(autouse=True)
def no_plan_that_cannot_scale(event_log):
    """Fail if any executed plan, including those for intermediate tables, uses an operator that scales poorly."""
    yield
    assert not set(
        re.findall(
            r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
            event_log.read(),
        )
    )


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("made_up"), **made_up.generate_tables()
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample dataset large enough for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def data_dir(request, tmp_path_factory):
    if request.param == "made_up":
        return request.getfixturevalue("made_up_dir")
    if request.param == "empty":
        return made_up.write_tables(tmp_path_factory.mktemp("empty"))
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def as_if_large(spark):
    """Simulate large-input query plans by disabling automatic broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    """Run a test with both broadcast joins (small inputs) and salted joins (large inputs)."""
    if request.param == "salted":
        request.getfixturevalue("as_if_large")

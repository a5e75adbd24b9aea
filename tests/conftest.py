from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chainlake.plans.lake import Lake
from chainlake.session import build_session, overridden
from chainlake.sources.tables import ChainSource
from tests.awkward import write_edge_case_tables
from tests.parallel import run_in_processes
from tests.small_chain import write_small_chain
from tests.support import MULTI_PARTITION_CONF


def pytest_runtestloop(session: pytest.Session) -> bool | None:
    """Run tests in ``TEST_WORKERS`` processes (default: one per two cores, up to four)."""
    if (
        session.testsfailed
        or session.config.option.collectonly
        or session.config.option.usepdb
    ):
        return None
    num_workers = int(os.environ.get("TEST_WORKERS", min(4, os.cpu_count() // 2)))
    return run_in_processes(session, num_workers) or None


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs run faster without the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "4",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            # Lets all sessions share generated code and Python workers.
            "spark.sql.artifact.isolation.enabled": "false",
            # The recovery tests force far more retries of one stage than a real cluster would.
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
            # Far from UTC, so any dependence on the session time zone shows up as a wrong date.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, MULTI_PARTITION_CONF):
        yield


@pytest.fixture(scope="session")
def chain_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_small_chain(tmp_path_factory.mktemp("chain"))


@pytest.fixture
def chain(spark: SparkSession, chain_dir: str) -> ChainSource:
    return ChainSource.read(spark, chain_dir)

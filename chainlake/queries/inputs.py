"""Input helpers shared by the query modules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chainlake.operators.flatten import get_valid_events, aggregate_payload_shapes
from chainlake.plans.lake import Lake
from chainlake.plans.logs import import_logs
from chainlake.sources.tables import read_table


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw events."""
    return read_table(spark, data_dir, "raw_events")


def read_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the archived events whose payload has at least one entry."""
    return get_valid_events(read_events(spark, data_dir))


def read_payload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct payload shapes of the archived events."""
    return aggregate_payload_shapes(read_events(spark, data_dir))


def create_lake_with_logs(
    spark: SparkSession, data_dir: str
) -> tuple[Lake, list[date]]:
    """Import the log lines into a temporary lake as raw logs, and return the lake and log dates."""
    lake = Lake.temporary(spark)
    return lake, import_logs(lake, read_table(spark, data_dir, "log_lines"))

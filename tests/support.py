"""Helpers for locating test data, comparing results and injecting failures."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from threading import Event, Thread
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from chainlake.sources.tables import SCHEMAS

# Spread even tiny shuffles over multiple partitions, as they would be on real data.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


def data_dir(scale_factor: str) -> str:
    """Return the test data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@contextmanager
def stopped_at(owner: object, name: str, after_calls: int = 0) -> Iterator[None]:
    """Patch ``owner.name`` to raise after ``after_calls`` calls, and assert that the block fails."""
    original = getattr(owner, name)
    allowed_calls = iter(range(after_calls))

    def call_or_fail(*args: Any, **kwargs: Any) -> Any:
        if next(allowed_calls, None) is None:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, name, call_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def losing_the_executor(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly dropping all shuffle output and cached blocks."""
    spark_env = spark._jsc.sc().env()
    stop_event = Event()

    def drop_executor_data() -> None:
        # Back off linearly so that even the slowest stage eventually completes.
        delays = count(0.3, 0.1)
        while not stop_event.wait(next(delays)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    fault_thread = Thread(target=drop_executor_data)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()


def data_files(directory: Path | str) -> list[Path]:
    """Recursively list the ``part-*`` files under ``directory`` in sorted order."""
    return sorted(Path(directory).rglob("part-*"))


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each input table in ``input_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(input_dir) / f"{name}.parquet"
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
    return connection


def _sort_key(row: tuple[Any, ...]) -> tuple[str, list[float]]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _sorted_rows(table: pa.Table) -> list[tuple[Any, ...]]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple[Any, ...]]:
    """Collect ``columns`` (all by default) as tuples, sorted ascending with nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list of {format_type(dtype.value_type)}"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, including duplicates but ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert left == right or all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"

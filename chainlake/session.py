"""Spark session setup and helpers for sharing a session between concurrent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import cache
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

# Static settings that cannot be changed after the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A daily run generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These settings only affect performance, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Adaptive execution coalesces small partitions but cannot split uniformly large ones, so clusters
# start with enough partitions for multi-terabyte shuffles.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16384"
}

# The JVM and Python worker each hold off-heap copies of a batch. Its size does not affect results.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "10m"}

# One stack per session and setting: the original value, followed by the active overrides.
_override_stacks: WeakKeyDictionary[SparkSession, dict[str, list[str | None]]] = (
    WeakKeyDictionary()
)
_override_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying recommended defaults for any unset settings."""
    builder = SparkSession.builder.appName("chainlake")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    defaults = RECOMMENDED_SETTINGS | (
        {} if runs_on_one_machine(spark) else CLUSTER_SETTINGS
    )
    for name, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(name, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not already set on the session."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def prefer_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the rest of the session, unless one is already set."""
    for name, value in get_unset_defaults(spark, _SMALL_BATCH_SETTINGS).items():
        spark.conf.set(name, value)


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where executors share the driver's file system."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _override_lock:
        stack = _override_stacks.setdefault(spark, {}).setdefault(name, [])
        if len(stack) <= 1:
            stack[:] = [spark.conf.get(name, None)]
        spark.conf.set(name, value)
        stack.append(value)
    try:
        yield
    finally:
        with _override_lock:
            del stack[-1 - stack[::-1].index(value)]
            if stack[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, stack[-1])


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings within a ``with`` block.

    Blocks in different threads may overlap; original values are restored when the last one exits.
    """
    with ExitStack() as overrides:
        for name, value in settings.items():
            overrides.enter_context(_override_setting(spark, name, value))
        yield


def memoize[T](compute: Callable[[], T]) -> Callable[[], T]:
    """Cache a result across threads. The first caller computes it while the others block."""
    lock, cached = Lock(), cache(compute)

    def wrapper() -> T:
        with lock:
            return cached()

    return wrapper


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle.

    Actions inherit the caller's job group. The first failure is raised after all have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

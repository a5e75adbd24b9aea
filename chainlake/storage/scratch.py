"""Scratch storage that is shared by all executors and survives executor loss.

Data is stored in a per-application directory under ``spark.checkpoint.dir``. A temporary directory
is used as a fallback only when that setting is missing and the session runs on a single machine.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from dataclasses import dataclass, field
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chainlake.session import runs_on_one_machine
from chainlake.storage import files

_app_scratch_dirs: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a new temp directory on a single machine."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not runs_on_one_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    root = tempfile.mkdtemp(prefix="chainlake-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


def _get_app_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc not in _app_scratch_dirs:
        _app_scratch_dirs[sc] = (
            f"{get_scratch_root(spark)}/chainlake-{uuid.uuid4().hex}"
        )
    return _app_scratch_dirs[sc]


def _delete_scratch_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


@dataclass
class ScratchDir:
    """A scratch directory with a generated unique name, so cleanup only deletes its own files.

    Defaults to the application's scratch space. Set ``parent`` if the data must survive a failure.
    """

    spark: SparkSession
    parent: str | None = None
    path: str = field(init=False)

    def __post_init__(self) -> None:
        self.path = (
            f"{self.parent or _get_app_scratch_dir(self.spark)}/{uuid.uuid4().hex}"
        )

    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet in this directory and read them back."""
        table_path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.options(**files.NO_SUCCESS_FILE_OPTIONS).parquet(table_path)
        return self.spark.read.schema(rows.schema).parquet(table_path)

    def hold_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`hold`, but also return the row count, observed without an extra scan."""
        metrics = Observation()
        return (
            self.hold(rows.observe(metrics, F.count("*").alias("rows"))),
            metrics.get["rows"],
        )

    def release(self) -> None:
        """Delete the directory, invalidating any DataFrames that read from it."""
        _delete_scratch_dir(self.spark, self.path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()


class RollingScratch:
    """Scratch storage for iterative jobs that retains only the latest result."""

    def __init__(self) -> None:
        self._folder: ScratchDir | None = None

    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous result, which ``rows`` may depend on."""
        previous_dir, self._folder = self._folder, ScratchDir(rows.sparkSession)
        materialized_df = self._folder.hold(rows)
        if previous_dir:
            previous_dir.release()
        return materialized_df


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table that is retained until :func:`cleanup_scratch`.

    This truncates the lineage, survives executor loss, and gives the planner accurate size
    statistics, so the table is broadcast only if it is actually small.
    """
    return ScratchDir(rows.sparkSession).hold(rows)


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete all scratch data for this application. Call after the results have been consumed."""
    scratch_dir = _app_scratch_dirs.pop(spark.sparkContext, None)
    if scratch_dir:
        _delete_scratch_dir(spark, scratch_dir)

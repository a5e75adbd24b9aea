"""Helpers for running NumPy and tokenizer code in Spark tasks on size-limited Arrow batches."""

from __future__ import annotations

import io
import math
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainlake.session import prefer_small_batches
from chainlake.storage import files
from chainlake.storage.scratch import get_scratch_root

# Target size of each batch slice passed to Python code. A larger single row is passed whole.
SLICE_BYTES = 256 * 1024

_PACKAGE = Path(__file__).parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so they need not install it."""
    if spark.sparkContext in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = files.qualify_path(
        spark, f"{get_scratch_root(spark)}/chainlake-{uuid.uuid4().hex}.zip"
    )
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    stream.write(buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def null_to_empty(col_name: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return the columns of ``df`` not in ``excluded``, ignoring case. Pass lowercase names."""
    col_names = [name for name in df.columns if name.lower() not in excluded]
    return [F.col("`" + name.replace("`", "``") + "`") for name in col_names]


def _split_batch(batch: pa.RecordBatch, target_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows == 1 or batch.nbytes <= 2 * target_bytes:
        yield batch
        return
    rows_per_slice = math.ceil(batch.num_rows * target_bytes / batch.nbytes)
    for start in range(0, batch.num_rows, rows_per_slice):
        yield from _split_batch(batch.slice(start, rows_per_slice), target_bytes)


def map_arrow_batches(
    df: DataFrame,
    func: Callable[..., Sequence[Any]],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each Arrow batch slice of ``df`` to any number of rows with the given ``schema``.

    ``func`` takes one Arrow array per input column and returns one array or list per output
    column. Also sets a small Arrow batch size on the session unless one is already configured.
    """
    spark = df.sparkSession
    ship_package_to_executors(spark)
    prefer_small_batches(spark)
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for batch_slice in _split_batch(batch, slice_bytes):
                yield pa.record_batch(
                    list(func(*batch_slice.columns)), schema=arrow_schema
                )
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    renamed_df = df.toDF(*(f"input_{index}" for index in range(len(df.columns))))
    return renamed_df.mapInArrow(process_partition, output_schema)


def derive_columns(
    df: DataFrame,
    keep: Sequence[str],
    input_cols: Sequence[Column],
    func: Callable[..., Sequence[Any]],
    schema: str,
) -> DataFrame:
    """Select ``keep`` plus the ``schema`` columns ``func`` derives per row from ``input_cols``."""
    derived_schema = StructType.fromDDL(schema)
    passthrough_cols = columns_except(df.select(*keep), *derived_schema.names)
    num_passthrough = len(passthrough_cols)
    return map_arrow_batches(
        df.select(*passthrough_cols, *input_cols),
        lambda *arrays: [*arrays[:num_passthrough], *func(*arrays[num_passthrough:])],
        StructType(df.select(*passthrough_cols).schema.fields + derived_schema.fields),
    )


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert NumPy arrays of the same dtype to an Arrow list array, one row per array."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))

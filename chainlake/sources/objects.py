"""Read and decode execution objects, stored in a bucket as one ``<block_id>.cbor`` per block."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.text import hex_identifier, replace_chars
from chainlake.session import prefer_small_batches
from chainlake.sources import cbor, downloads
from chainlake.sources.tables import SCHEMAS
from chainlake.storage.frames import get_input_files

OBJECT_SUFFIX = ".cbor"
UNREADABLE = "unreadable_object"
UNDECODABLE = "undecodable_record"

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(cbor)
cloudpickle.register_pickle_by_value(downloads)


def download_objects(blocks: DataFrame, bucket: str) -> DataFrame:
    """Download the objects for the given blocks, using the ``block_objects`` schema.

    Executors fetch each object by name to avoid listing a bucket that holds years of blocks.
    ``bucket`` is a URI or absolute path that PyArrow can open. Every action repeats the download,
    so materialize the result if it is used more than once.
    """
    names = blocks.select(
        F.concat("block_id", F.lit(OBJECT_SUFFIX)).alias("object_name")
    )
    repartitioned = names.repartition(
        blocks.sparkSession.sparkContext.defaultParallelism, "object_name"
    )
    return repartitioned.mapInArrow(
        partial(downloads.download_batches, bucket), SCHEMAS["block_objects"]
    )


def read_bucket(spark: SparkSession, path: str) -> DataFrame:
    """Read all files in ``path``, including non-block objects, using the ``block_objects`` schema.

    Spark lists empty files but returns no rows for them, which would make them appear missing. They
    are added back from Spark's file listing with a null upload time.
    """
    files = spark.read.format("binaryFile").load(path)
    non_empty_objects = files.select(
        F.substring_index("path", "/", -1).alias("object_name"),
        "content",
        F.col("modificationTime").alias("uploaded_at"),
    )
    escaped_name = replace_chars(F.substring_index("uri", "/", -1), "+", "%2B")
    listed_names = get_input_files(files).select(
        F.url_decode(escaped_name).alias("object_name")
    )
    empty_objects = listed_names.join(
        non_empty_objects, "object_name", "left_anti"
    ).withColumn("content", F.lit(b""))
    return non_empty_objects.unionByName(empty_objects, allowMissingColumns=True)


def is_block_object() -> Column:
    """Check whether ``object_name`` has the execution object suffix."""
    return F.col("object_name").endswith(OBJECT_SUFFIX)


def with_block_ids(objects: DataFrame) -> DataFrame:
    """Filter to execution objects and derive ``block_id`` from each object name."""
    block_id = F.left("object_name", F.length("object_name") - len(OBJECT_SUFFIX))
    return objects.filter(is_block_object()).withColumn("block_id", block_id)


def decode_objects(objects: DataFrame) -> DataFrame:
    """Replace ``content`` with ``block_time``, ``events`` and ``error``, keeping other columns.

    An invalid object never fails the job: it gets an ``error`` and null time and events. Also sets
    a small Arrow batch size on the session unless one is already configured.
    """
    prefer_small_batches(objects.sparkSession)
    objects = objects.withColumn("unread", F.col("content").isNull())
    schema = (
        f"{objects.drop('content').schema.toDDL()}, block_time bigint, "
        "events array<struct<tx_id: binary, event_type: string, payload: string>>"
    )
    events = F.transform(
        "events", lambda e: e.withField("tx_id", hex_identifier(e["tx_id"]))
    )
    error = F.when(F.col("unread"), UNREADABLE).when(
        F.col("block_time").isNull(), UNDECODABLE
    )
    decoded = objects.mapInArrow(cbor.decode_batches, schema)
    return decoded.withColumns({"events": events, "error": error}).drop("unread")

"""File stream sources, and helpers for replaying stored tables through them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainlake.session import overridden, runs_on_one_machine
from chainlake.storage import files
from chainlake.streaming.job import StreamJob

DEFAULT_BATCH_BYTES = 256 * 1024**3

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read files under ``path`` recursively as a stream with an explicit schema.

    Backlogs are processed in micro-batches of about ``batch_bytes`` to limit rework on restart.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    reader = reader.options(
        recursiveFileLookup=True, lineSep="\n", maxBytesPerTrigger=batch_bytes
    )
    return reader.load(path)


@dataclass(frozen=True)
class ReplaySource:
    """A static DataFrame to replay through a streaming job as ``file_format`` files."""

    rows: DataFrame
    file_format: str = "parquet"


class _ReplayFeeder:
    """Split a source into batches in one pass, then move each to the stream's input directory."""

    def __init__(self, source: ReplaySource, folder: str, num_batches: int) -> None:
        df = source.rows
        self._spark = df.sparkSession
        self._outbox = f"{folder}/outbox"
        self._inbox = f"{folder}/inbox"
        batched_df = df.withColumn(
            "delivery", F.pmod(F.xxhash64("*"), F.lit(num_batches))
        )
        writer = batched_df.write.format(source.file_format).option("lineSep", "\n")
        writer.partitionBy("delivery").save(self._outbox)
        files.make_dirs(self._spark, self._inbox)
        self.feed = read_file_stream(
            self._spark, self._inbox, df.schema, source.file_format
        )

    def deliver(self, batch_index: int) -> None:
        partition = f"delivery={batch_index}"
        if partition in files.list_dir(self._spark, self._outbox):
            files.move(
                self._spark,
                f"{self._outbox}/{partition}",
                f"{self._inbox}/{batch_index}",
            )


def replay(job: StreamJob, *sources: ReplaySource, num_batches: int = 3) -> DataFrame:
    """Replay full tables through a streaming job in batches and return the job's output.

    Use this to backfill a new job or validate it against a batch report. Rows are assigned to
    batches by hash rather than event time, so most arrive late. The job is stopped and restarted
    from its checkpoint before the last batch.
    """
    spark = job.spark
    feeders = [
        _ReplayFeeder(source, f"{job.root}/replay/{index}", num_batches)
        for index, source in enumerate(sources)
    ]
    # Each partition commits state files per batch, so cap at one per core on a single machine.
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    if runs_on_one_machine(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)

    def run_batches(batch_indices: Iterable[int]) -> None:
        with overridden(spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}):
            query = job.start(*(feeder.feed for feeder in feeders))
        try:
            for batch_index in batch_indices:
                for feeder in feeders:
                    feeder.deliver(batch_index)
                query.processAllAvailable()
        finally:
            query.stop()

    run_batches(range(num_batches - 1))
    run_batches([num_batches - 1])
    return job.read()

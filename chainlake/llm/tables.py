"""Column definitions and reader for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlake.storage import files
from chainlake.storage.frames import count_input_files

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
}

# A file up to this size is often a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_BYTES_PER_TASK = 2 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the known columns of ``<data_dir>/<table_name>.parquet``, a file or a directory.

    Text is expensive to process, so a single small file is repartitioned for parallelism.
    """
    path = f"{data_dir}/{table_name}.parquet"
    df = spark.read.parquet(path).select(*COLUMNS[table_name])
    if (
        count_input_files(df) > 1
        or (size_bytes := files.get_total_bytes(spark, path)) > _ROW_GROUP_BYTES
    ):
        return df
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return df.repartition(num_partitions) if num_partitions > 1 else df

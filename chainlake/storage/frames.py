"""Helpers for reading DataFrames and conforming them to an explicit schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chainlake.session import overridden


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to the declared types."""
    fields = StructType.fromDDL(schema)
    return df.selectExpr(
        *(f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}" for c in fields)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_exprs = (f"NULL AS {name}" for name in StructType.fromDDL(schema).names)
    return conform_to_schema(spark.range(0).selectExpr(*null_exprs), schema).filter(
        "false"
    )


def read_folders(
    spark: SparkSession,
    root: str,
    names: Sequence[str],
    schema: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the named subdirectories in ``schema`` column order. Empty ``names`` yields no rows."""
    if not names:
        return create_empty_df(spark, schema)
    fields = StructType.fromDDL(schema)
    reader = (
        spark.read.format(file_format)
        .schema(fields)
        .options(basePath=root, lineSep="\n")
    )
    # Partition discovery defaults to one task per subdirectory; one task per core is much faster.
    parallelism = str(spark.sparkContext.defaultParallelism)
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    with overridden(spark, listing_conf):
        return reader.load([f"{root}/{name}" for name in names]).selectExpr(
            *fields.names
        )


def list_files(
    spark: SparkSession, root: str, names: Sequence[str], folder_columns: str
) -> DataFrame:
    """Return each file's ``path``, ``length`` and ``folder_columns`` without opening it."""
    file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    files_df = read_folders(
        spark, root, names, f"{file_schema}, {folder_columns}", "binaryFile"
    )
    return files_df.drop("modificationTime", "content")


def get_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file, including empty files. The list stays in the JVM."""
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def count_input_files(df: DataFrame) -> int:
    """Return the number of input files for a DataFrame."""
    return len(df._jdf.inputFiles())

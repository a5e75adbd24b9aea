"""Compute daily row counts across multiple datasets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_calendar(spark: SparkSession, days: Sequence[date]) -> DataFrame:
    """Build a DataFrame with one ``file_date`` row for each of ``days``."""
    dates = F.explode(F.lit(list(days)).cast("array<date>")).alias("file_date")
    return spark.range(0, 1, numPartitions=1).select(dates)


def count_rows_by_day(days: Sequence[date], **datasets: DataFrame) -> DataFrame:
    """Count rows by ``file_date`` for each of ``days``, with one column per named dataset."""
    spark = next(iter(datasets.values())).sparkSession
    combined = build_calendar(spark, days).withColumn("kind", F.lit(""))
    for name, df in datasets.items():
        combined = combined.union(df.select("file_date", F.lit(name)))
    return (
        combined.filter(F.col("file_date").isin(list(days)))
        .groupBy("file_date")
        .agg(*(F.count_if(F.col("kind") == name).alias(name) for name in datasets))
    )

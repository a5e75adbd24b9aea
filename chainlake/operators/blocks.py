"""Filter blocks by height, sealed status and UTC date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.functions.dates import DAY, epoch_seconds, utc_midnight_seconds, utc_date
from chainlake.sources.objects import with_block_ids
from chainlake.storage.daily import collect_distinct_dates


def block_date() -> Column:
    """Return the UTC date of a header. A block at midnight belongs to the new day."""
    return utc_date(epoch_seconds("block_ts"))


def has_collections() -> Column:
    """Check whether a block contains any collections (batches of transactions)."""
    return F.col("collection_count") > 0


def is_after_first_second() -> Column:
    """Check the legacy lower bound, which excludes blocks in the first second of a day."""
    return F.pmod(epoch_seconds("block_ts"), F.lit(DAY)) > 0


def get_sealed_head(headers: DataFrame) -> DataFrame:
    """Return one row with the highest sealed height as ``sealed_head`` (null if none is sealed)."""
    return headers.filter("sealed").agg(F.max("height").alias("sealed_head"))


def filter_height_range(
    headers: DataFrame, min_height: int | None, max_height: int | None
) -> DataFrame:
    """Filter headers to an inclusive height range. Return no rows if either bound is ``None``."""
    return headers.filter(F.col("height").between(F.lit(min_height), F.lit(max_height)))


def get_sealed_range(headers: DataFrame) -> tuple[int | None, int | None]:
    """Return the lowest known height and the highest sealed height."""
    sealed_height = F.when(F.col("sealed"), F.col("height"))
    return tuple(headers.agg(F.min("height"), F.max(sealed_height)).first())


def get_sealed_blocks(headers: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the headers for ``days`` up to the sealed head, with their date as ``file_date``.

    Heights and timestamps are compared with literals, so both filters are pushed down to the scan.
    """
    sealed_headers = filter_height_range(
        headers, *get_sealed_range(headers)
    ).withColumn("file_date", block_date())
    if not days:
        return sealed_headers.filter(F.lit(False))
    start = F.timestamp_seconds(F.lit(utc_midnight_seconds(min(days))))
    end = F.timestamp_seconds(F.lit(utc_midnight_seconds(max(days)) + DAY))
    in_time_range = (F.col("block_ts") >= start) & (F.col("block_ts") < end)
    return sealed_headers.filter(in_time_range & F.col("file_date").isin(list(days)))


def get_days_with_objects(headers: DataFrame, objects: DataFrame) -> list[date]:
    """Return the dates on which any block has an execution object, without reading content."""
    matched_headers = headers.join(with_block_ids(objects), "block_id", "left_semi")
    return collect_distinct_dates(matched_headers.withColumn("file_date", block_date()))


def find_headers_without_object(headers: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the headers with no execution object in the bucket, without reading content."""
    return headers.join(with_block_ids(objects), "block_id", "left_anti")


def get_day_height_ranges(headers: DataFrame) -> DataFrame:
    """Return each UTC day's height range and whether the sealed head is past it.

    ``strict_first_height`` is the legacy lower bound, which excludes the first second of the day.
    """
    return (
        headers.groupBy(block_date().alias("block_date"))
        .agg(
            F.min("height").alias("first_height"),
            F.max("height").alias("last_height"),
            F.count("*").alias("block_count"),
            F.min(F.when(is_after_first_second(), F.col("height"))).alias(
                "strict_first_height"
            ),
        )
        .withColumn("sealed_head", get_sealed_head(headers).scalar())
        .withColumn("is_final", F.expr("coalesce(sealed_head > last_height, false)"))
    )

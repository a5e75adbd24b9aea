"""Check chain completeness and reconcile the bucket and the archive against block headers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions.dates import HOUR, epoch_seconds, floor_to, utc_date
from chainlake.operators.blocks import (
    block_date,
    get_days_with_objects,
    has_collections,
    find_headers_without_object,
)
from chainlake.operators.ordered import (
    compute_exact_quantiles,
    next_value,
    with_window_measures,
)
from chainlake.sources.objects import OBJECT_SUFFIX, is_block_object, with_block_ids


def height_gaps(headers: DataFrame) -> DataFrame:
    """Return each range of missing heights with the timestamps of the blocks before and after."""
    block_time = epoch_seconds("block_ts").alias("time")
    blocks = headers.select("height", F.struct("height", block_time).alias("block"))
    return (
        with_window_measures(blocks, [], ["height"], following=next_value("block"))
        .filter("following.height - 1 > height")
        .selectExpr(
            "height + 1 AS gap_start",
            "following.height - 1 AS gap_end",
            "following.height - 1 - height AS missing_count",
            "block.time AS time_before",
            "following.time AS time_after",
        )
    )


def compute_hourly_block_stats(headers: DataFrame) -> DataFrame:
    """Compute hourly total and idle block counts, and interval stats for consecutive heights."""
    micros = F.unix_micros("block_ts")
    parents = headers.select(
        (F.col("height") + 1).alias("height"), micros.alias("parent_micros")
    )
    blocks = headers.join(parents, "height", "left").select(
        floor_to(epoch_seconds("block_ts"), HOUR).alias("hour_start"),
        "collection_count",
        (micros - F.col("parent_micros")).alias("micros"),
    )
    hourly_stats = blocks.groupBy("hour_start").agg(
        F.count("*").alias("block_count"),
        F.count_if(~has_collections()).alias("idle_blocks"),
        F.count("micros").alias("interval_count"),
        F.avg("micros").alias("mean_micros"),
        F.max("micros").alias("max_micros"),
    )
    medians = compute_exact_quantiles(
        blocks, ["hour_start"], "micros", {"median_micros": Fraction(1, 2)}
    )
    joined = hourly_stats.join(medians, "hour_start", "left")
    return joined.select(*hourly_stats.columns[:-1], "median_micros", "max_micros")


def find_missing_objects(headers: DataFrame, objects: DataFrame) -> DataFrame:
    """Return headers with no execution object, limited to the dates that the bucket covers."""
    return find_headers_without_object(
        headers.filter(block_date().isin(get_days_with_objects(headers, objects))),
        objects,
    )


def audit_bucket(headers: DataFrame, objects: DataFrame) -> DataFrame:
    """Find objects that are ``missing``, match no block (``orphan``) or are misnamed (``stray``)."""
    missing = find_missing_objects(headers, objects).select(
        F.concat("block_id", F.lit(OBJECT_SUFFIX)).alias("object_name"),
        F.lit("missing").alias("finding"),
        "height",
    )
    orphans = with_block_ids(objects).join(headers, "block_id", "left_anti")
    unexpected = orphans.select("object_name").union(
        objects.filter(~is_block_object()).select("object_name")
    )
    finding = F.when(is_block_object(), "orphan").otherwise("stray")
    return missing.unionByName(
        unexpected.withColumn("finding", finding), allowMissingColumns=True
    )


def compute_archive_coverage(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Count archived, missing, headerless, late and re-archived blocks per archived block date."""
    archived_blocks = events.groupBy("block_id").agg(
        F.min("block_time").alias("first_time"),
        F.min("file_date").alias("first_filed"),
        F.max("file_date").alias("last_filed"),
    )
    is_archived = F.col("first_filed").isNotNull()
    return (
        headers.join(archived_blocks, "block_id", "full")
        .filter(is_archived | has_collections())
        .withColumn("block_date", F.coalesce(block_date(), utc_date("first_time")))
        .groupBy("block_date")
        .agg(
            F.count_if(is_archived).alias("archived_blocks"),
            F.count_if(~is_archived).alias("absent_blocks"),
            F.count_if(F.col("height").isNull()).alias("headerless_blocks"),
            F.count_if(F.col("first_filed") > F.col("block_date")).alias("late_blocks"),
            F.count_if(F.col("last_filed") > F.col("first_filed")).alias(
                "refiled_blocks"
            ),
        )
        .filter("archived_blocks > 0")
    )

"""Deterministic stratified sampling for previews of the event tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.payload import is_valid_payload
from chainlake.storage.scratch import materialize

_SAMPLE_COLUMNS = ("block_id", "tx_id", "block_time", "payload")


def _draw_smallest_sample_keys(size: int, seed: int) -> Column:
    """Draw the ``size`` smallest random sort keys for a row's ``copies`` without drawing them all.

    Keys are exponential random variables, generated as order statistics: the minimum of n keys is
    exponential with rate n, the gap to the next is exponential with rate n - 1, and so on.
    """
    uniform_sql = f"(shiftrightunsigned(xxhash64({seed:d}L, fingerprint, copy), 11) + 1) / {2**53}D"
    return F.expr(
        f"""
        aggregate(sequence(0L, least(copies, {size:d}) - 1), CAST(array() AS array<double>),
            (drawn, copy) -> array_append(drawn,
                coalesce(try_element_at(drawn, -1), 0) - ln({uniform_sql}) / (copies - copy)))"""
    )


def sample_per_type(events: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample ``size`` valid events of each type without replacement, or all if there are fewer.

    Sampling is uniform and duplicate rows are separate candidates. The result depends only on
    content and ``seed``, not on partitioning. Ranking shuffles only fingerprints, each task emits
    just its top ``size`` per type, and the sampled rows' payloads are joined back afterwards.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    fingerprint = F.struct(
        F.xxhash64(*_SAMPLE_COLUMNS), F.xxhash64(*_SAMPLE_COLUMNS[::-1])
    ).alias("fingerprint")
    join_key = ["event_type", "fingerprint"]
    copy_count = F.count("*").alias("copies")
    candidates = materialize(
        events.filter(is_valid_payload())
        .groupBy("event_type", fingerprint)
        .agg(copy_count)
    )
    type_counts = candidates.groupBy("event_type").agg(
        F.sum("copies").alias("type_rows")
    )
    rank = F.row_number().over(
        Window.partitionBy("event_type").orderBy("ticket", "fingerprint")
    )
    sampled_keys = materialize(
        candidates.select(
            *join_key, F.explode(_draw_smallest_sample_keys(size, seed)).alias("ticket")
        )
        .withColumn("place", rank)
        .filter(F.col("place") <= size)
        .join(type_counts, "event_type")
    )
    matched_events = events.select("event_type", fingerprint, *_SAMPLE_COLUMNS).join(
        sampled_keys, join_key, "left_semi"
    )
    return sampled_keys.join(matched_events.dropDuplicates(join_key), join_key).select(
        "event_type", "type_rows", *_SAMPLE_COLUMNS
    )

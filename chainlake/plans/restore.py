"""Reconcile published events with the raw archive and rebuild mismatched date partitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.operators.flatten import FLAT_COLUMNS, flat_events, get_valid_events
from chainlake.operators.tallies import build_calendar
from chainlake.storage.daily import DailyTable, collect_distinct_dates
from chainlake.storage.scratch import materialize


def publish_flat(
    archive: DailyTable, published: DailyTable, days: Sequence[date] | None = None
) -> None:
    """Rebuild the flattened events from the raw archive for ``days``, or for all archived dates."""
    published.replace(flat_events(get_valid_events(archive.read(days))), days)


def _compute_signed_row_hashes(flat_df: DataFrame, sign: int) -> DataFrame:
    """Hash each row and attach ``sign`` as its ``balance``.

    Serializing to JSON preserves nulls and value boundaries, which Spark's built-in hashes ignore.
    """
    row_hash = F.unhex(F.sha2(F.to_json(F.struct(*FLAT_COLUMNS, "field_values")), 256))
    return flat_df.select(
        "file_date", row_hash.alias("digest"), F.lit(sign).alias("balance")
    )


def diff_published_events(archive: DailyTable, published: DailyTable) -> DataFrame:
    """Count ``missing_rows`` and ``surplus_rows`` in ``published`` for each date in either table.

    Rows are compared as multisets of hashes, so the values themselves are never shuffled and
    identical rows are pre-aggregated within each task.
    """
    expected_hashes = _compute_signed_row_hashes(
        flat_events(get_valid_events(archive.read())), -1
    )
    balance = F.col("balance")
    diff_counts = (
        expected_hashes.union(_compute_signed_row_hashes(published.read(), 1))
        .groupBy("file_date", "digest")
        .agg(F.sum(balance).alias("balance"))
        .groupBy("file_date")
        .agg(
            F.sum(F.when(balance < 0, -balance)).alias("missing_rows"),
            F.sum(F.when(balance > 0, balance)).alias("surplus_rows"),
        )
    )
    calendar = build_calendar(
        archive.spark, sorted({*archive.days(), *published.days()})
    )
    return calendar.join(diff_counts, "file_date", "left").fillna(0)


def restore_published(archive: DailyTable, published: DailyTable) -> DataFrame:
    """Rebuild partitions with missing, duplicated or modified rows, and report on all dates.

    ``archive`` holds raw events and ``published`` their flattened form. The report contains the
    :func:`diff_published_events` counts before the repair, ``is_restored``, and ``published_rows``
    after it. The archive and matching partitions are left untouched. So are dates absent from the
    archive: their rows are reported as surplus, but they may be the only copy.
    """
    has_mismatch = F.col("missing_rows") + F.col("surplus_rows") > 0
    is_restored = has_mismatch & F.col("file_date").isin(archive.days())
    report = materialize(
        diff_published_events(archive, published).withColumn("is_restored", is_restored)
    )
    days_to_restore = collect_distinct_dates(report.filter("is_restored"))
    if days_to_restore:
        publish_flat(archive, published, days_to_restore)
    row_counts = (
        published.read().groupBy("file_date").agg(F.count("*").alias("published_rows"))
    )
    return report.join(row_counts, "file_date", "left").fillna(0)

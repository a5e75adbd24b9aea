"""Reprocess the archive over a date range in resumable batches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.operators import flatten
from chainlake.plans.lake import Lake
from chainlake.session import run_concurrently
from chainlake.storage.daily import collect_distinct_dates
from chainlake.storage.progress import FIRST_RUN
from chainlake.storage.scratch import ScratchDir


def backfill(
    lake: Lake,
    events: DataFrame,
    start_date: date,
    end_date: date,
    days_per_step: int = 7,
    run_id: str = FIRST_RUN,
) -> list[date]:
    """Flatten the raw events in an inclusive ``file_date`` range and return the processed dates.

    A date is checkpointed under ``run_id`` only after all its output is written. A restart skips
    checkpointed dates and overwrites any partial output for the others. Larger batches improve
    cluster utilization; smaller ones lose less work when interrupted.
    """
    if days_per_step < 1:
        raise ValueError("days_per_step must be at least 1")
    input_days = collect_distinct_dates(
        events.filter(F.col("file_date").between(start_date, end_date))
    )
    checkpoint_key = f"{run_id}/backfill"
    pending_days = lake.progress.unfinished(checkpoint_key, input_days)
    for offset in range(0, len(pending_days), days_per_step):
        batch_days = pending_days[offset : offset + days_per_step]
        _publish(lake, events.filter(F.col("file_date").isin(batch_days)), batch_days)
        lake.progress.record(checkpoint_key, batch_days)
    return pending_days


def _publish(lake: Lake, events: DataFrame, days: Sequence[date]) -> None:
    """Write flattened events with no shuffle or staging; the few dropped rows take a cheap second pass."""
    flattened = flatten.flat_events(flatten.get_valid_events(events))
    run_concurrently(
        lake.spark,
        lambda: lake.backfill_events.replace(flattened, days),
        lambda: _record_dropped_events(lake, events, days),
    )


def _record_dropped_events(lake: Lake, events: DataFrame, days: Sequence[date]) -> None:
    with ScratchDir(lake.spark) as scratch:
        dropped = scratch.hold(flatten.get_dropped_events(events))
        reason = F.lit(flatten.UNREADABLE_PAYLOAD)
        rejects = dropped.filter("entries IS NULL").withColumn("reason", reason)
        lake.backfill_rejects.replace(rejects, days)
        fieldless_counts = dropped.groupBy("file_date").agg(
            F.count("entries").alias("fieldless_rows")
        )
        raw_counts = events.groupBy("file_date").agg(F.count("*").alias("raw_rows"))
        lake.backfill_tallies.replace(
            raw_counts.join(fieldless_counts, "file_date", "left").fillna(0), days
        )


def build_backfill_report(lake: Lake) -> DataFrame:
    """Count each date's input rows by outcome: published, rejected or dropped for having no fields."""
    published_counts = (
        lake.backfill_events.read()
        .groupBy("file_date")
        .agg(
            F.count("*").alias("published_rows"),
            F.countDistinct("event_type").alias("type_count"),
        )
    )
    rejected_counts = (
        lake.backfill_rejects.read()
        .groupBy("file_date")
        .agg(F.count("*").alias("rejected_rows"))
    )
    count_cols = (
        "raw_rows",
        "published_rows",
        "rejected_rows",
        "fieldless_rows",
        "type_count",
    )
    return (
        lake.backfill_tallies.read()
        .join(published_counts, "file_date", "left")
        .join(rejected_counts, "file_date", "left")
        .select("file_date", *count_cols)
        .fillna(0)
    )

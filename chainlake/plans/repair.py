"""Deduplicate blocks that were archived in more than one date partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.dates import utc_date
from chainlake.plans.lake import Lake
from chainlake.storage.scratch import ScratchDir

_BLOCK_DATE_KEYS = ["block_id", "file_date"]


def find_duplicate_block_dates(events: DataFrame) -> DataFrame:
    """Return each block's file dates except the one with the most rows (the latest, if tied)."""
    rank_window = Window.partitionBy("block_id").orderBy(
        F.desc("count"), F.desc("file_date")
    )
    row_counts = events.groupBy(*_BLOCK_DATE_KEYS).count()
    return row_counts.withColumn("place", F.row_number().over(rank_window)).filter(
        "place > 1"
    )


def repair_archive(lake: Lake, events: DataFrame) -> None:
    """Keep one copy of each block, partitioned by event date; write the rest to ``refiled_rows``.

    Deduplication drops whole (block, file date) groups rather than individual rows, because
    identical rows can be distinct events. Duplicates are rare, so the payloads are normally
    rewritten without a shuffle.
    """
    with ScratchDir(lake.spark) as scratch:
        duplicate_keys = scratch.hold(
            find_duplicate_block_dates(events).select(*_BLOCK_DATE_KEYS)
        )
        deduplicated_events = events.join(duplicate_keys, _BLOCK_DATE_KEYS, "left_anti")
        lake.repaired_archive.replace(
            deduplicated_events.withColumn("event_date", utc_date())
        )
        lake.refiled_rows.replace(
            events.join(duplicate_keys, _BLOCK_DATE_KEYS, "left_semi")
        )

"""Incremental extraction from a stored block height checkpoint up to the sealed head."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.operators.blocks import block_date, filter_height_range, get_sealed_range
from chainlake.operators.extraction import (
    extract_events,
    prune_transactions,
    join_to_blocks,
)
from chainlake.operators.records import is_active
from chainlake.plans.extract import write_logs
from chainlake.plans.lake import Lake
from chainlake.storage.daily import collect_distinct_dates
from chainlake.storage.scratch import ScratchDir

_EXTRACTED_HEIGHT_KEY = "extracted_height"
_LOGGED_HEIGHT_KEY = "logged_height"


def list_checkpoints(lake: Lake) -> list[int]:
    """Return the end height of each completed run, in ascending order."""
    return sorted(map(int, lake.progress.finished(_EXTRACTED_HEIGHT_KEY)))


def extract_new_heights(
    lake: Lake,
    records: DataFrame,
    headers: DataFrame,
    transactions: DataFrame,
    max_heights: int | None = None,
) -> bool:
    """Append the events above the last checkpoint, up to the sealed head.

    ``max_heights`` limits the batch size, leaving the remainder for the next run. The checkpoint
    advances only after the write completes. If a run fails between those two steps, the retry
    reuses its batch number and overwrites its rows instead of duplicating them. Returns whether
    there were new heights to process.
    """
    if max_heights is not None and max_heights < 1:
        raise ValueError("max_heights must be at least 1")
    checkpoints = list_checkpoints(lake)
    min_height, sealed_head = get_sealed_range(headers)
    start_height = checkpoints[-1] + 1 if checkpoints else min_height
    if sealed_head is None or start_height > sealed_head:
        return False
    end_height = (
        sealed_head
        if max_heights is None
        else min(sealed_head, start_height + max_heights - 1)
    )
    blocks = filter_height_range(headers, start_height, end_height).withColumn(
        "file_date", block_date()
    )
    batch_records = join_to_blocks(records, blocks)
    with ScratchDir(lake.spark) as scratch:
        active_records = scratch.hold(
            batch_records.filter(is_active()).dropDuplicates(["height"])
        )
        events = extract_events(
            active_records, prune_transactions(active_records, transactions)
        )
        lake.height_events.append(events, len(checkpoints))
    lake.progress.record(_EXTRACTED_HEIGHT_KEY, [end_height])
    return True


def read_checkpointed_events(lake: Lake) -> DataFrame:
    """Read the raw events, including block height, from all checkpointed runs."""
    return lake.height_events.read(before=len(list_checkpoints(lake)))


def refresh_logs(lake: Lake) -> list[date]:
    """Rewrite the raw logs for dates with new events since the last call and return those dates."""
    events = read_checkpointed_events(lake)
    logged_height = max(
        map(int, lake.progress.finished(_LOGGED_HEIGHT_KEY)), default=None
    )
    days = collect_distinct_dates(
        events
        if logged_height is None
        else events.filter(F.col("height") > logged_height)
    )
    write_logs(lake, events, days)
    lake.progress.record(_LOGGED_HEIGHT_KEY, list_checkpoints(lake)[-1:])
    return days

"""Extract each day as soon as it ends, then merge in blocks with late-arriving objects.

Each run appends a batch of events and then commits a new version of the pending table. If a run
fails before that commit, the retry reuses its batch number and overwrites its output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions.dates import epoch_seconds, utc_date
from chainlake.operators.blocks import get_sealed_blocks, has_collections
from chainlake.operators.extraction import extract_events
from chainlake.operators.tallies import count_rows_by_day
from chainlake.plans.extract import fetched, load_block_objects, write_logs
from chainlake.plans.lake import Lake
from chainlake.sources.objects import with_block_ids
from chainlake.sources.tables import ChainSource
from chainlake.storage.daily import collect_distinct_dates
from chainlake.storage.scratch import ScratchDir

_LOGGED_RUN_KEY = "logged_run"


def _get_next_run_number(lake: Lake) -> int:
    return lake.pending_blocks.version() + 1


def read_merged_events(lake: Lake) -> DataFrame:
    """Read the events from all completed runs, with ``repaired`` set on late-arriving events."""
    return lake.block_events.read(before=_get_next_run_number(lake))


def _read_repaired_blocks(lake: Lake) -> DataFrame:
    return lake.repaired_blocks.read(before=_get_next_run_number(lake))


def _merge_blocks(
    lake: Lake, chain: ChainSource, blocks: DataFrame, repaired: bool
) -> None:
    with fetched(blocks, chain) as (records, transactions):
        events = extract_events(records, transactions)
        lake.block_events.append(
            events.withColumn("repaired", F.lit(repaired)), _get_next_run_number(lake)
        )


def extract_on_time(lake: Lake, chain: ChainSource, days: Sequence[date]) -> None:
    """Extract blocks whose object was uploaded by the end of their day; mark the rest as pending.

    The cutoff is the end of the day rather than the current time, so the split is reproducible.
    """
    pending_blocks = lake.pending_blocks.read()
    blocks = (
        get_sealed_blocks(chain.headers, days)
        .filter(has_collections())
        .select(*pending_blocks.columns)
    )
    stored_events = read_merged_events(lake).filter(F.col("file_date").isin(list(days)))
    for seen_df in (stored_events, pending_blocks, _read_repaired_blocks(lake)):
        blocks = blocks.join(
            seen_df.select("block_id").distinct(), "block_id", "left_anti"
        )
    upload_date = utc_date(epoch_seconds("uploaded_at")).alias("upload_date")
    is_on_time = F.expr("coalesce(upload_date <= file_date, false)")
    with ScratchDir(lake.spark) as scratch:
        objects = load_block_objects(blocks, chain, scratch)
        uploads = with_block_ids(objects).select("block_id", upload_date)
        block_uploads = scratch.hold(blocks.join(uploads, "block_id", "left"))
        _merge_blocks(
            lake,
            replace(chain, objects=objects),
            block_uploads.filter(is_on_time),
            repaired=False,
        )
        late_blocks = block_uploads.filter(~is_on_time).drop("upload_date")
        lake.pending_blocks.replace(pending_blocks.unionByName(late_blocks))


def repair_pending(lake: Lake, chain: ChainSource) -> None:
    """Merge in the pending blocks whose objects have arrived, decoding only those objects.

    A block ID is either pending or stored, never both, so the merge is insert-only.
    """
    pending_blocks = lake.pending_blocks.read()
    with ScratchDir(lake.spark) as scratch:
        objects = load_block_objects(pending_blocks, chain, scratch)
        ready_blocks = scratch.hold(
            pending_blocks.join(with_block_ids(objects).select("block_id"), "block_id")
        )
        _merge_blocks(
            lake, replace(chain, objects=objects), ready_blocks, repaired=True
        )
        lake.repaired_blocks.append(ready_blocks, _get_next_run_number(lake))
        lake.pending_blocks.replace(
            pending_blocks.join(ready_blocks, "block_id", "left_anti")
        )


def refresh_logs(lake: Lake) -> list[date]:
    """Rewrite the raw logs for dates with new events since the last call and return those dates."""
    start_run = max(map(int, lake.progress.finished(_LOGGED_RUN_KEY)), default=0)
    days = collect_distinct_dates(
        lake.block_events.read(since=start_run, before=_get_next_run_number(lake))
    )
    write_logs(lake, read_merged_events(lake), days)
    lake.progress.record(_LOGGED_RUN_KEY, [_get_next_run_number(lake)])
    return days


def build_repair_report(lake: Lake, days: Sequence[date]) -> DataFrame:
    """Count on-time events, repaired blocks and events, and pending blocks for each of ``days``."""
    events = read_merged_events(lake)
    return count_rows_by_day(
        days,
        first_run_events=events.filter("NOT repaired"),
        repaired_blocks=_read_repaired_blocks(lake),
        repaired_events=events.filter("repaired"),
        pending_blocks=lake.pending_blocks.read(),
    )

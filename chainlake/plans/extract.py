"""Daily extraction of raw event logs from blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame

from chainlake.functions.dates import parse_days
from chainlake.operators import extraction
from chainlake.operators.blocks import is_after_first_second, get_sealed_blocks
from chainlake.operators.joins import broadcast_if_small
from chainlake.plans.archive import materialize_manifest
from chainlake.plans.lake import Lake
from chainlake.session import overridden, run_concurrently
from chainlake.sources.logs import format_lines, parse_lines
from chainlake.sources.objects import download_objects
from chainlake.sources.tables import EVENT_COLUMNS, ChainSource
from chainlake.storage.daily import collect_distinct_dates
from chainlake.storage.scratch import ScratchDir

# Each row holds an entire block, so the default batch size of 4,096 rows could use gigabytes.
_LARGE_ROW_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "256"}


def load_block_objects(
    blocks: DataFrame, chain: ChainSource, scratch: ScratchDir
) -> DataFrame:
    """Return the chain's objects table, or download the objects for ``blocks`` from its bucket."""
    if isinstance(chain.objects, str):
        return scratch.hold(download_objects(blocks, chain.objects))
    return chain.objects


@contextmanager
def fetched(
    blocks: DataFrame, chain: ChainSource
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield scratch tables of the decoded block records and the transactions they reference."""
    spark = blocks.sparkSession
    with ScratchDir(spark) as scratch, overridden(spark, _LARGE_ROW_SETTINGS):
        objects = load_block_objects(blocks, chain, scratch)
        records = scratch.hold(extraction.fetch_records(blocks, objects))
        yield records, scratch.hold(
            extraction.prune_transactions(records, chain.transactions)
        )


def extract_days(
    lake: Lake, chain: ChainSource, dates: Iterable[str], legacy: bool = False
) -> DataFrame:
    """Overwrite the raw log and rejects for each date, given as ``YYYY-MM-DD``.

    Only blocks up to the sealed head are extracted. Objects are decoded once for both outputs.
    ``legacy`` reproduces older logs, which omit blocks in the first second of the day and
    everything in a block after its first unknown transaction. Returns the manifest of the
    extracted rows.
    """
    days = parse_days(dates)
    blocks = get_sealed_blocks(chain.headers, days)
    if legacy:
        blocks = blocks.filter(is_after_first_second())
    with fetched(blocks, chain) as (records, transactions), ScratchDir(
        lake.spark
    ) as scratch:
        # Force a sort-merge join: the planner estimates size from the compressed files and could
        # otherwise broadcast all payloads.
        transactions = transactions.hint("merge")
        # Materialize once so the log and its manifest don't each shuffle the payloads for the join.
        events = scratch.hold(extraction.extract_events(records, transactions, legacy))
        rejects = extraction.rejects(records, transactions)
        *_, manifest = run_concurrently(
            lake.spark,
            lambda: write_logs(lake, events, days),
            lambda: lake.extraction_rejects.replace(rejects, days),
            lambda: materialize_manifest(format_lines(events)),
        )
    return manifest


def find_days_with_late_input(
    lake: Lake, chain: ChainSource, days: Sequence[date]
) -> list[date]:
    """Return extracted dates where a rejected object or transaction has since arrived or changed.

    Only the rejects are rechecked, which is much cheaper than re-extracting the dates.
    """
    if not set(days) & set(lake.extraction_rejects.days()):
        return []
    rejects = lake.extraction_rejects.read(days)
    block_rejects = rejects.filter("tx_id IS NULL").select("block_id", "reason")
    blocks = get_sealed_blocks(chain.headers, days).join(
        block_rejects, "block_id", "left_semi"
    )
    tx_rejects = rejects.filter("tx_id IS NOT NULL").select("file_date", "tx_id")
    tx_rejects = broadcast_if_small(tx_rejects, extraction.MAX_BROADCAST_HEADERS)
    late_tx_dates = chain.transactions.join(tx_rejects, "tx_id").select("file_date")
    with ScratchDir(lake.spark) as scratch, overridden(lake.spark, _LARGE_ROW_SETTINGS):
        records = extraction.fetch_records(
            blocks, load_block_objects(blocks, chain, scratch)
        )
        changed_records = records.join(block_rejects, "block_id").filter(
            "error IS DISTINCT FROM reason"
        )
        return collect_distinct_dates(
            late_tx_dates.union(changed_records.select("file_date"))
        )


def write_logs(lake: Lake, events: DataFrame, days: Sequence[date]) -> None:
    """Overwrite the raw log partitions for ``days`` with the matching raw events."""
    lake.raw_logs.replace(format_lines(events), days)


def read_logged_events(lake: Lake, days: Sequence[date] | None = None) -> DataFrame:
    """Parse the stored raw logs into event columns without validating them."""
    return parse_lines(lake.raw_logs.read(days)).select("file_date", *EVENT_COLUMNS)

"""Maintain each collectible's current owner from files that may contain late-arriving events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.analytics.events import extract_item_receipts
from chainlake.plans.lake import Lake


def upsert_owners(lake: Lake, events: DataFrame, days: Sequence[date]) -> None:
    """Upsert owners from receipts with a file date in ``days``, writing only new or changed rows.

    Receipts are ordered by event time, transaction and account rather than arrival time, so a
    late file never overwrites a newer owner and the upsert is idempotent.
    """
    table = lake.item_owners
    receipts = extract_item_receipts(events.filter(F.col("file_date").isin(list(days))))
    sort_key = F.struct("since_time", "tx_id", "owner_account")
    latest_receipts = (
        receipts.withColumnRenamed("block_time", "since_time")
        .groupBy(*table.key)
        .agg(F.max(sort_key).alias("offered"))
    )
    current_owners = table.read().select(*table.key, sort_key.alias("stored"))
    table.upsert(
        latest_receipts.join(current_owners, list(table.key), "left")
        .filter("stored IS NULL OR offered > stored")
        .select(*table.key, "offered.*")
    )

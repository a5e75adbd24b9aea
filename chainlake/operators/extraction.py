"""Extract selected blocks from the bucket and track all rejected blocks and events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.operators.blocks import has_collections
from chainlake.operators.joins import broadcast_if_small, prune_files_by_key
from chainlake.operators.records import (
    truncate_at_missing_transaction,
    explode_events,
    is_active,
    select_raw_envelope,
    with_transactions,
)
from chainlake.sources.objects import decode_objects, with_block_ids

MISSING_OBJECT = "missing_object"
MISSING_TRANSACTION = "missing_transaction"

# A header is about 110 bytes, so this is roughly 55 MB, or six days at one block per second.
MAX_BROADCAST_HEADERS = 500_000
# A hashed transaction id takes about 60 bytes in a broadcast table, so this is roughly 120 MB.
MAX_BROADCAST_TRANSACTIONS = 2_000_000


def join_to_blocks(table: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join a large, full-history table of objects or records to the selected ``blocks``.

    Only the files containing those blocks are read. For a daily run the headers are small enough to
    broadcast, which avoids shuffling the large table.
    """
    blocks = broadcast_if_small(blocks, MAX_BROADCAST_HEADERS)
    return prune_files_by_key(table, blocks, "block_id").join(blocks, "block_id")


def fetch_records(blocks: DataFrame, objects: DataFrame) -> DataFrame:
    """Return one row per block with its decoded record, or the failure reason in ``error``.

    Objects are joined before decoding, so those from other days are never sent to Python workers.
    """
    blocks = blocks.select("file_date", "height", "block_id", "collection_count")
    matched_objects = join_to_blocks(
        with_block_ids(objects).select("block_id", "content"), blocks
    )
    unmatched_blocks = blocks.join(
        matched_objects.select("block_id"), "block_id", "left_anti"
    )
    unmatched_blocks = unmatched_blocks.withColumn("error", F.lit(MISSING_OBJECT))
    return decode_objects(matched_objects).unionByName(
        unmatched_blocks, allowMissingColumns=True
    )


def prune_transactions(records: DataFrame, transactions: DataFrame) -> DataFrame:
    """Filter the full transaction history to the ids referenced by materialized ``records``.

    Transactions have no date to prune by. For a daily run the hashed ids are small enough to
    broadcast, so other days' transactions are scanned once but never shuffled. Hash collisions may
    retain extra rows.
    """
    tx_ids = F.explode(F.array_distinct("events.tx_id")).alias("tx_id")
    hashes = (
        records.filter(is_active())
        .select(tx_ids)
        .select(F.xxhash64("tx_id").alias("wanted"))
    )
    lookup_hashes = broadcast_if_small(hashes, MAX_BROADCAST_TRANSACTIONS)
    return transactions.join(
        lookup_hashes, F.xxhash64("tx_id") == F.col("wanted"), "left_semi"
    )


def extract_events(
    records: DataFrame, transactions: DataFrame, legacy: bool = False
) -> DataFrame:
    """Extract raw events from fetched records.

    Events with a missing transaction are dropped. ``legacy`` also drops the rest of their block.
    """
    events = with_transactions(
        explode_events(records.filter(is_active())), transactions
    )
    return select_raw_envelope(
        truncate_at_missing_transaction(events) if legacy else events,
        "file_date",
        "height",
    )


def _find_unmatched_events(records: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the events with no matching transaction, without reading payloads."""
    tx_ids = F.posexplode("events.tx_id").alias("event_pos", "tx_id")
    events = records.filter(is_active()).select(
        "file_date", "height", "block_id", tx_ids
    )
    return events.join(transactions, "tx_id", "left_anti")


def rejects(records: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one row per failed block, and per missing transaction with its dropped event count."""
    block_keys = ["file_date", "height", "block_id"]
    failed_blocks = records.filter("error IS NOT NULL").select(
        *block_keys, F.col("error").alias("reason")
    )
    missing_transactions = (
        _find_unmatched_events(records, transactions)
        .groupBy(*block_keys, F.lit(MISSING_TRANSACTION).alias("reason"), "tx_id")
        .agg(F.count("*").alias("lost_events"))
    )
    return missing_transactions.unionByName(failed_blocks, allowMissingColumns=True)


def build_reconciliation_report(
    records: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count blocks and events by extraction outcome for each date.

    Each block is counted under the first status it matches. ``legacy_events`` counts the events
    retained by the legacy rule, which truncates a block at its first missing transaction.
    """
    unmatched_stats = (
        _find_unmatched_events(records, transactions)
        .groupBy("height")
        .agg(F.count("*").alias("missed"), F.min("event_pos").alias("first_miss"))
    )
    status = (
        F.when(~has_collections(), "no_collections")
        .when(F.col("error") == MISSING_OBJECT, "missing_objects")
        .when(F.col("error").isNotNull(), "broken_objects")
        .when(is_active(), "active_blocks")
        .otherwise("no_events")
    )
    statuses = (
        "no_collections",
        "missing_objects",
        "broken_objects",
        "no_events",
        "active_blocks",
    )
    decoded_count = F.when(is_active(), F.size("events")).otherwise(0)
    return (
        records.join(unmatched_stats, "height", "left")
        .groupBy(F.col("file_date").alias("block_date"))
        .agg(
            F.count("*").alias("block_count"),
            *(F.count_if(status == name).alias(name) for name in statuses),
            F.sum(decoded_count).alias("decoded_events"),
            F.sum(decoded_count - F.zeroifnull("missed")).alias("matched_events"),
            F.sum(F.coalesce("first_miss", decoded_count)).alias("legacy_events"),
        )
    )

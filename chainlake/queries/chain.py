"""Queries on block headers, the bucket of execution objects and decoded records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions import dates, text
from chainlake.operators import blocks, extraction, records
from chainlake.quality import chain as audits
from chainlake.sources import objects
from chainlake.sources.tables import (
    EVENT_COLUMNS,
    RECORD_TABLES,
    ChainSource,
    read_table,
    read_tables,
)
from chainlake.storage.scratch import materialize


def _read_active_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.get_active_records(
        *read_tables(spark, data_dir, "block_records", "block_headers")
    )


def _read_record_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.build_record_events(*read_tables(spark, data_dir, *RECORD_TABLES))


def _read_decoded_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    block_objects = objects.with_block_ids(read_table(spark, data_dir, "block_objects"))
    return objects.decode_objects(block_objects.select("block_id", "content"))


def latest_sealed_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest sealed height, which is the upper bound for extraction."""
    return blocks.get_sealed_head(read_table(spark, data_dir, "block_headers"))


def scan_block_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers from the first height up to the sealed head."""
    headers = read_table(spark, data_dir, "block_headers")
    headers_in_range = blocks.filter_height_range(
        headers, *blocks.get_sealed_range(headers)
    )
    return headers_in_range.select(
        "height",
        "block_id",
        blocks.block_date().alias("block_date"),
        "collection_count",
    )


def block_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's timestamp in whole epoch seconds, as stored in the raw log."""
    headers = read_table(spark, data_dir, "block_headers")
    return headers.select("height", dates.epoch_seconds("block_ts").alias("block_time"))


def day_height_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each UTC day's block height range and whether the sealed head has passed it."""
    return blocks.get_day_height_ranges(read_table(spark, data_dir, "block_headers"))


def height_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the height ranges missing from the block headers."""
    return audits.height_gaps(read_table(spark, data_dir, "block_headers"))


def block_production_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the block rate and idle block count per hour."""
    return audits.compute_hourly_block_stats(
        read_table(spark, data_dir, "block_headers")
    )


def archive_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived, missing, headerless, late and re-archived blocks per day."""
    return audits.compute_archive_coverage(
        *read_tables(spark, data_dir, "block_headers", "raw_events")
    )


def scan_block_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block ID, content size and MD5 digest of each execution object in the bucket."""
    return objects.with_block_ids(read_table(spark, data_dir, "block_objects")).select(
        "block_id",
        F.length("content").alias("content_bytes"),
        F.md5("content").alias("content_md5"),
    )


def missing_block_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blocks with no execution object, limited to the dates that the bucket covers."""
    chain = ChainSource.read(spark, data_dir)
    return audits.find_missing_objects(chain.headers, chain.objects).select(
        "height", "block_id"
    )


def reconcile_block_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, orphaned and misnamed objects in the bucket."""
    chain = ChainSource.read(spark, data_dir)
    return audits.audit_bucket(chain.headers, chain.objects)


def decode_block_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each execution object's block time and event count, or its decoding error."""
    return _read_decoded_objects(spark, data_dir).select(
        "block_id", "block_time", F.array_size("events").alias("event_count"), "error"
    )


def decode_block_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each execution object into ordered events, flagging invalid and empty objects."""
    return records.explode_object_contents(read_table(spark, data_dir, "block_objects"))


def hex_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each execution object's distinct transaction IDs in the hex form used for lookups."""
    tx_ids = F.explode(F.array_distinct("events.tx_id")).alias("tx_id")
    return _read_decoded_objects(spark, data_dir).select("block_id", tx_ids)


def extraction_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report block and event extraction outcomes for each date in the bucket."""
    chain = ChainSource.read(spark, data_dir)
    sealed_blocks = blocks.get_sealed_blocks(
        chain.headers, blocks.get_days_with_objects(chain.headers, chain.objects)
    )
    fetched_records = records.drop_payloads(
        extraction.fetch_records(sealed_blocks, chain.objects)
    )
    return extraction.build_reconciliation_report(
        materialize(fetched_records), chain.transactions
    )


def join_blocks_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join block records to their headers, deduplicating redelivered records."""
    joined = records.with_headers(
        *read_tables(spark, data_dir, "block_records", "block_headers")
    )
    event_count = F.array_size("events").alias("event_count")
    header_columns = ("height", "block_id", "collection_count")
    return joined.select(*header_columns, "block_time", event_count, "error")


def filter_active_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blocks that have collections, an error-free record and at least one event."""
    active_records = _read_active_records(spark, data_dir)
    return active_records.select(
        "height", "block_id", F.size("events").alias("event_count")
    )


def explode_block_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode active blocks into events, each with its position in the record and text payload."""
    events = records.explode_events(_read_active_records(spark, data_dir))
    return events.select("height", "event_pos", "tx_id", "event_type", "payload")


def join_authorizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's authorizers as a comma-separated string, as in the raw log."""
    transactions = read_table(spark, data_dir, "chain_transactions")
    authorizers = text.join_authorizers("authorizers").alias("authorizers")
    return transactions.select("tx_id", authorizers).distinct()


def join_record_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every recorded event with its height, position and matching transaction, if any."""
    return _read_record_events(spark, data_dir).select(
        "height", "event_pos", *EVENT_COLUMNS, "tx_found"
    )


def project_raw_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight raw log columns for recorded events that have a matching transaction."""
    return records.select_raw_envelope(_read_record_events(spark, data_dir))


def truncate_at_missing_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each block's events at the first failed transaction lookup (legacy behavior)."""
    block_records, headers, transactions = read_tables(spark, data_dir, *RECORD_TABLES)
    events = records.build_record_events(
        records.drop_payloads(block_records), headers, transactions
    )
    retained_events = records.truncate_at_missing_transaction(events)
    return retained_events.select(
        "block_id", "event_pos", "tx_id", "event_type", "proposer", "payer"
    )

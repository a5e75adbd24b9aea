"""Transform decoded execution records into events enriched with transaction details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.text import (
    sanitize_tsv_cell,
    empty_as_null,
    join_authorizers,
    trim_line_feeds,
)
from chainlake.operators.blocks import has_collections
from chainlake.sources.objects import (
    UNDECODABLE,
    UNREADABLE,
    decode_objects,
    with_block_ids,
)


def is_active() -> Column:
    """Check that a joined header and record have collections, no error and at least one event."""
    return has_collections() & F.col("error").isNull() & (F.size("events") > 0)


def with_headers(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Deduplicate records by ``block_id`` and join them to their headers."""
    return records.dropDuplicates(["block_id"]).join(headers, "block_id")


def get_active_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the records that produce events, joined to their headers."""
    return with_headers(records.filter(F.col("error").isNull()), headers).filter(
        is_active()
    )


def drop_payloads(records: DataFrame) -> DataFrame:
    """Prune nested events to ``tx_id`` and ``event_type`` so that payloads are never read."""
    fields = (F.col(f"events.{name}").alias(name) for name in ("tx_id", "event_type"))
    return records.withColumn("events", F.arrays_zip(*fields))


def explode_events(records: DataFrame) -> DataFrame:
    """Return a row per event, with its index in the record as ``event_pos`` and any payload as text."""
    exploded = records.select("*", F.posexplode("events").alias("event_pos", "event"))
    events = exploded.select("*", "event.*").drop("events", "event")
    if "payload" not in events.columns:
        return events
    return events.withColumn("payload", trim_line_feeds("payload"))


def with_transactions(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add proposer, payer, comma-joined authorizers and ``tx_found`` to every event."""
    # Duplicates are identical rows. Deduplicating on all columns rather than on the join key gives
    # the join its own shuffle, where a skewed transaction with many events can be split.
    deduplicated = transactions.select(
        "tx_id",
        "proposer",
        "payer",
        join_authorizers("authorizers").alias("authorizers"),
    ).distinct()
    joined = events.join(
        deduplicated.withColumn("tx_found", F.lit(True)), "tx_id", "left"
    )
    return joined.withColumn("tx_found", F.col("tx_found").isNotNull())


def build_record_events(
    records: DataFrame, headers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each event of the active records with its header and, if found, its transaction."""
    return with_transactions(
        explode_events(get_active_records(records, headers)), transactions
    )


def truncate_at_missing_transaction(events: DataFrame) -> DataFrame:
    """Apply the legacy rule: truncate each block before its first event without a transaction.

    The window size is bounded, since all events of a block were exploded from a single row.
    """
    first_missing = F.min(F.when(~F.col("tx_found"), F.col("event_pos")))
    with_cutoff = events.withColumn(
        "first_miss", first_missing.over(Window.partitionBy("block_id"))
    )
    return with_cutoff.filter("first_miss IS NULL OR event_pos < first_miss").drop(
        "first_miss"
    )


def select_raw_envelope(events: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols`` and the eight log columns for events that have a transaction."""
    return events.filter("tx_found").select(
        *leading_cols,
        "block_id",
        "tx_id",
        "proposer",
        "payer",
        empty_as_null("authorizers").alias("authorizers"),
        "block_time",
        "event_type",
        empty_as_null(sanitize_tsv_cell(F.col("payload"))).alias("payload"),
    )


def explode_object_contents(objects: DataFrame) -> DataFrame:
    """Decode each bucket object into a row per event, or one ``status`` row if it has no events."""
    records = decode_objects(with_block_ids(objects).select("block_id", "content"))
    status = (
        F.when(F.col("error") == UNREADABLE, "unreadable")
        .when(F.col("error") == UNDECODABLE, "undecodable")
        .when(F.col("event_pos").isNull(), "no_events")
        .otherwise("event")
    )
    return records.select(
        "*", F.posexplode_outer("events").alias("event_pos", "event")
    ).select("block_id", status.alias("status"), "block_time", "event_pos", "event.*")

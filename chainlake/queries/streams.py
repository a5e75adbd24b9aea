"""Queries that replay the input through a streaming job, with a restart, and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlake.queries.inputs import read_events
from chainlake.sources.tables import RECORD_TABLES, read_table, read_tables
from chainlake.storage.scratch import ScratchDir
from chainlake.streaming import ingest, monitors, sessions
from chainlake.streaming.feeds import ReplaySource, replay
from chainlake.streaming.job import StreamJob

_CONTENT_COLUMNS = ("event_type", "block_time", "payload")
_PROPOSER_ACTIVITY_COLUMNS = ("proposer", "tx_id", "block_time")


def _replay_events(job: StreamJob, data_dir: str, *columns: str) -> DataFrame:
    return replay(job, ReplaySource(read_events(job.spark, data_dir).select(*columns)))


def stream_flatten_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw log files as they arrive."""
    lines = read_table(spark, data_dir, "log_lines").select("line")
    return replay(
        ingest.FlattenLogs(spark, ScratchDir(spark).path), ReplaySource(lines, "text")
    )


def stream_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the execution record stream to the transaction stream."""
    records, headers, transactions = read_tables(spark, data_dir, *RECORD_TABLES)
    job = ingest.ExtractRecords(spark, ScratchDir(spark).path, headers)
    return replay(job, ReplaySource(records), ReplaySource(transactions))


def stream_schema_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover event types, fields and column types from the event stream."""
    job = ingest.SchemaRegistry(spark, ScratchDir(spark).path)
    return _replay_events(job, data_dir, *_CONTENT_COLUMNS)


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of events and unparseable payloads per event type."""
    job = monitors.HourlyEventCounts(spark, ScratchDir(spark).path)
    return _replay_events(job, data_dir, *_CONTENT_COLUMNS, "file_date")


def stream_token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running token balances for each account."""
    job = monitors.TokenBalances(spark, ScratchDir(spark).path)
    return _replay_events(job, data_dir, *_CONTENT_COLUMNS, "tx_id")


def stream_listing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the purchase and listing streams with a one-day lookback from each purchase."""
    job = monitors.ListingSales(spark, ScratchDir(spark).path)
    return _replay_events(job, data_dir, *_CONTENT_COLUMNS, "tx_id")


def stream_proposer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts that send three or more transactions in a one-hour sliding window."""
    job = monitors.ProposerBursts(spark, ScratchDir(spark).path)
    return _replay_events(job, data_dir, *_PROPOSER_ACTIVITY_COLUMNS)


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's activity into sessions."""
    job = sessions.AccountSessions(spark, ScratchDir(spark).path)
    return _replay_events(job, data_dir, *_PROPOSER_ACTIVITY_COLUMNS)

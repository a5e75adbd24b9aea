"""CLI commands that run streaming jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from chainlake.cli.commands import command
from chainlake.sources.tables import SCHEMAS, read_table
from chainlake.streaming import ingest, monitors, sessions
from chainlake.streaming.feeds import read_file_stream

_WINDOWED_STREAMS = {
    "hourly-counts": monitors.HourlyEventCounts,
    "listing-sales": monitors.ListingSales,
    "proposer-bursts": monitors.ProposerBursts,
}

_EVENT_STREAMS = {
    **_WINDOWED_STREAMS,
    "schema-registry": ingest.SchemaRegistry,
    "token-balances": monitors.TokenBalances,
    "account-sessions": sessions.AccountSessions,
}


def _get_trigger_options(args: Namespace) -> dict[str, str | bool]:
    return {"processingTime": args.every} if args.every else {"availableNow": True}


@command("stream-logs", "folder", "--root", "--every")
def _stream_logs(spark: SparkSession, args: Namespace) -> None:
    """flatten raw log files as they arrive"""
    lines = read_file_stream(spark, args.folder, "line string", "text")
    ingest.FlattenLogs(spark, args.root).start(
        lines, **_get_trigger_options(args)
    ).awaitTermination()


@command(
    "stream-records",
    "records",
    "transactions",
    "--tables",
    "--root",
    "--every",
    "--late-days",
)
def _stream_records(spark: SparkSession, args: Namespace) -> None:
    """join the execution record and transaction streams"""
    headers = read_table(spark, args.tables, "block_headers")
    job = ingest.ExtractRecords(spark, args.root, headers, lateness=args.late_days)
    records = read_file_stream(spark, args.records, SCHEMAS["block_records"])
    transactions = read_file_stream(
        spark, args.transactions, SCHEMAS["chain_transactions"]
    )
    job.start(records, transactions, **_get_trigger_options(args)).awaitTermination()


@command(
    "stream-events", "folder", "--root", "--every", "--late-days", job=_EVENT_STREAMS
)
def _stream_events(spark: SparkSession, args: Namespace) -> None:
    """incrementally update a table from a stream of raw events"""
    if args.late_days is None:
        job = _EVENT_STREAMS[args.job](spark, args.root)
    elif args.job in _WINDOWED_STREAMS:
        job = _WINDOWED_STREAMS[args.job](spark, args.root, lateness=args.late_days)
    else:
        raise SystemExit(f"--late-days applies only to {', '.join(_WINDOWED_STREAMS)}")
    events = read_file_stream(spark, args.folder, SCHEMAS["raw_events"])
    job.start(events, **_get_trigger_options(args)).awaitTermination()

"""CLI commands for auditing, repairing and maintaining a data lake."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from chainlake.cli.commands import command, write_or_show
from chainlake.plans import (
    archive,
    audit,
    backfill,
    compaction,
    register,
    rejects,
    repair,
    restore,
)
from chainlake.plans.lake import Lake
from chainlake.quality.chain import audit_bucket
from chainlake.sources.objects import read_bucket
from chainlake.sources.tables import read_table
from chainlake.storage import scratch


@command("prune-catalog", "--lake", "--schema", "--database-no", "--apply", "--output")
def _prune_catalog(spark: SparkSession, args: Namespace) -> None:
    """list or remove dashboard catalog entries that are duplicates or have no table"""
    lake = Lake(spark, args.lake)
    obsolete_entries = register.find_obsolete_entries(
        lake, args.database_no, args.schema
    )
    write_or_show(obsolete_entries, args)
    if args.apply:
        register.withdraw_entries(lake, obsolete_entries)


@command("audit", "days", "--lake", "--output")
def _audit(spark: SparkSession, args: Namespace) -> None:
    """reconcile row counts across all outputs for the given dates; fail on a mismatch"""
    row_counts = scratch.materialize(
        audit.reconcile_line_counts(Lake(spark, args.lake), args.days)
    )
    write_or_show(row_counts, args)
    if not row_counts.filter("NOT balanced").isEmpty():
        raise SystemExit("some dates are not fully published")


@command("check-bucket", "folder", "--tables", "--output")
def _check_bucket(spark: SparkSession, args: Namespace) -> None:
    """list a bucket's missing, orphaned and unexpected objects"""
    headers = read_table(spark, args.tables, "block_headers")
    write_or_show(audit_bucket(headers, read_bucket(spark, args.folder)), args)


@command("rejects", "days", "--lake", "--output")
def _rejects(spark: SparkSession, args: Namespace) -> None:
    """list rejected records from all stages"""
    write_or_show(rejects.read_all_rejects(Lake(spark, args.lake), args.days), args)


@command("restore", "days", "--lake")
def _restore(spark: SparkSession, args: Namespace) -> None:
    """verify archived logs against their manifests and restore them as raw logs"""
    archive.restore_days(Lake(spark, args.lake), args.days)


@command("restore-events", "--lake", "--output")
def _restore_events(spark: SparkSession, args: Namespace) -> None:
    """reconcile flattened events with raw events and rebuild the dates that differ"""
    lake = Lake(spark, args.lake)
    write_or_show(restore.restore_published(lake.raw_events, lake.flat_events), args)


@command("status", "days", "--lake", "--output")
def _status(spark: SparkSession, args: Namespace) -> None:
    """report published rows, missing objects and missing transactions for the given dates"""
    write_or_show(
        audit.build_completeness_report(Lake(spark, args.lake), args.days), args
    )


@command("backfill", "first", "last", "--tables", "--lake", "--run-id")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """flatten the archived events in a date range"""
    events = read_table(spark, args.tables, "raw_events")
    backfill.backfill(
        Lake(spark, args.lake), events, args.first, args.last, run_id=args.run_id
    )


@command("repair-archive", "--tables", "--lake")
def _repair_archive(spark: SparkSession, args: Namespace) -> None:
    """rewrite the archived events so that each block is in a single date partition"""
    repair.repair_archive(
        Lake(spark, args.lake), read_table(spark, args.tables, "raw_events")
    )


@command("compact", "folder", "--target-bytes")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """compact small files in an event archive"""
    compaction.EventArchive(spark, args.folder).compact(args.target_bytes)

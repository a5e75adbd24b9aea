"""Reconcile each date's raw log with its published outputs to account for every line."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.operators.extraction import MISSING_OBJECT, MISSING_TRANSACTION
from chainlake.operators.flatten import get_dropped_events
from chainlake.operators.tallies import count_rows_by_day
from chainlake.plans.lake import Lake
from chainlake.sources.logs import parse_valid_lines


def reconcile_line_counts(lake: Lake, days: Sequence[date]) -> DataFrame:
    """Compare each date's row counts in the log and in every output, read directly from the files.

    A date is ``balanced`` if its log is non-empty, the archive has every line, and both the exports
    and the typed tables have all lines except those quarantined or without fields. If the raw log
    was deleted, its verified archive copy is used instead.
    """
    archive_only_days = set(days).intersection(lake.manifests.days()) - set(
        lake.raw_logs.days()
    )
    lines = lake.raw_logs.read(days).union(lake.archive.read(sorted(archive_only_days)))
    counts = count_rows_by_day(
        days,
        logged=lines,
        quarantined=lake.quarantine.read(days),
        fieldless=get_dropped_events(parse_valid_lines(lines)).filter(
            "entries IS NOT NULL"
        ),
        exported=lake.exports.read(days),
        loaded=lake.event_store.read(days),
        archived=lake.archive.read(days),
    )
    valid_count = F.col("logged") - F.col("quarantined") - F.col("fieldless")
    all_published = (F.col("exported") == valid_count) & (
        F.col("loaded") == valid_count
    )
    all_archived = (F.col("logged") > 0) & (F.col("archived") == F.col("logged"))
    return counts.withColumn("balanced", all_published & all_archived)


def build_completeness_report(lake: Lake, days: Sequence[date]) -> DataFrame:
    """Count each date's stored rows, missing inputs and log lines not yet cleaned up."""
    rejects = lake.extraction_rejects.read(days)
    logs = (log.read(days) for log in (lake.raw_logs, *lake.working_logs()))
    return count_rows_by_day(
        days,
        archived_lines=lake.archive.read(days),
        exported_lines=lake.exports.read(days),
        table_rows=lake.event_store.read(days),
        missing_objects=rejects.filter(F.col("reason") == MISSING_OBJECT),
        missing_transactions=rejects.filter(F.col("reason") == MISSING_TRANSACTION),
        working_lines=reduce(DataFrame.union, logs),
    )

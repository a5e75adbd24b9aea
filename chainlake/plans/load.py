"""Load raw logs into persistent typed tables with schema evolution."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import functions as F

from chainlake.operators import typed
from chainlake.plans.lake import Lake
from chainlake.plans.logs import ParsedLogs, parse_logs, write_quarantine
from chainlake.plans.registry import update_registry
from chainlake.session import run_concurrently


def store_events(logs: ParsedLogs, date_by_date: bool = False) -> None:
    """Overwrite the stored events and cast rejects for the dates in ``logs``.

    Daily schemas are merged into the registry in one batch or, with ``date_by_date``, one date
    at a time so that the migration log records the date of each change. Event values are stored
    as strings, so they can be written concurrently with the registry update.
    """
    lake = logs.lake
    day_batches = (
        [[day] for day in sorted(logs.days)] if date_by_date else [list(logs.days)]
    )

    def migrate_schemas() -> None:
        for days in day_batches:
            observed_fields = logs.schemas().filter(F.col("file_date").isin(days))
            update_registry(lake, observed_fields, max(days, default=None))
        lake.cast_rejects.replace(
            typed.cast_rejects(logs.kept, lake.registry.read()), logs.days
        )

    def write_events() -> None:
        lake.event_store.replace(typed.stored_events(logs.kept), logs.days)

    run_concurrently(lake.spark, migrate_schemas, write_events)


def load_days(lake: Lake, days: Sequence[date], date_by_date: bool = False) -> None:
    """Load the raw logs for ``days``, quarantining invalid lines.

    Reloading a date overwrites its rows. See :func:`store_events` for ``date_by_date``.
    """
    with parse_logs(lake, days) as logs:
        run_concurrently(
            lake.spark,
            lambda: store_events(logs, date_by_date),
            lambda: write_quarantine(logs),
        )

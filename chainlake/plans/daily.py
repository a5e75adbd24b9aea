"""Daily pipeline that turns blocks into raw logs, exports, definitions, tables, catalog and archive."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions.column_types import ENVELOPE
from chainlake.functions.dates import parse_days
from chainlake.functions.names import dataset_name
from chainlake.operators.blocks import get_sealed_blocks
from chainlake.plans.archive import archive_days
from chainlake.plans.export import write_definitions, write_exports
from chainlake.plans.extract import find_days_with_late_input, extract_days
from chainlake.plans.lake import Lake
from chainlake.plans.load import store_events
from chainlake.plans.logs import ParsedLogs, parse_logs, write_quarantine
from chainlake.plans.register import (
    DEFAULT_DATABASE_NO,
    register_days,
    get_registered_names,
)
from chainlake.plans.views import publish_tables
from chainlake.session import memoize, overridden, run_concurrently, get_unset_defaults
from chainlake.sources.definitions import DEFAULT_SCHEMA
from chainlake.sources.tables import ChainSource
from chainlake.storage.progress import FIRST_RUN

_log = logging.getLogger(__name__)

# Events are mostly hex IDs and repetitive JSON, which Zstandard compresses far better than Snappy.
# Use smaller input partitions to compensate, so that tasks can still sort their rows in memory.
_COMPRESSED_FILE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.files.maxPartitionBytes": "32m",
}

Stage = Callable[[list[date]], object]


@dataclass(frozen=True)
class DailyRun:
    """Pipeline stages that process ``days`` from blocks to published tables.

    Each completed stage is checkpointed under ``run_id`` with the date and its input version
    (*edition*), so an interrupted run resumes at its first incomplete stage. A date is reprocessed
    when it has more sealed blocks, a late-arriving object or transaction, or a new raw log. A new
    ``run_id`` forces all dates to be reprocessed.

    Typed tables are published as views in the catalog ``database`` if set, or otherwise as session
    views if ``session_views`` is enabled. Definitions and dashboard entries reference the
    warehouse's ``schema_name`` and ``database_no``.
    """

    lake: Lake
    days: Sequence[date]
    run_id: str = FIRST_RUN
    database: str | None = None
    schema_name: str = DEFAULT_SCHEMA
    database_no: int = DEFAULT_DATABASE_NO
    session_views: bool = True

    def run(self, chain: ChainSource, release_log: bool = False) -> None:
        """Extract and publish the pending dates.

        With ``release_log``, only the archived copy of the log is retained. The run extracts to a
        private working log and deletes it once the archive is verified against the extracted rows.
        A failed run leaves the working log for inspection, and the next run extracts again.
        """
        block_counts = dict(
            get_sealed_blocks(chain.headers, self.days)
            .groupBy("file_date")
            .count()
            .collect()
        )

        def get_input_versions() -> dict[date, str]:
            rejects = self.lake.extraction_rejects
            return {
                day: f"{block_counts.get(day, 0)}-{rejects.edition(day)}"
                for day in self.days
            }

        def extract(lake: Lake) -> DataFrame:
            with self._dense_files():
                return extract_days(lake, chain, map(str, pending_days))

        pending_days = self._due(get_input_versions(), "extract")
        pending_days += find_days_with_late_input(
            self.lake, chain, sorted(set(self.days) - set(pending_days))
        )
        if not pending_days:
            self.publish()
            return
        self._announce("extract", pending_days)
        if release_log:
            lake, working_log = self.lake.with_working_log()
            replace(self, lake=lake).publish(extract(lake))
            self._record("extract", pending_days, get_input_versions())
            working_log.release()
        else:
            manifest = extract(self.lake)
            self._record("extract", pending_days, get_input_versions())
            self.publish(manifest)

    def publish(self, manifest: DataFrame | None = None) -> None:
        """Run all downstream stages on each date's raw log, regardless of its origin.

        ``manifest`` describes the rows that were just extracted to some of the logs.
        """
        lake = self.lake
        logged_days = set(lake.raw_logs.days())
        versions = {
            day: lake.raw_logs.edition(day) for day in self.days if day in logged_days
        }
        for day in sorted(set(self.days) - logged_days - set(lake.archive.days())):
            _log.warning("%s has no raw log, so nothing is published for it", day)
        days_to_parse = self._due(versions, "quarantine", "export", "define", "load")
        run_stage = partial(self._finish, versions)
        with self._dense_files(), ExitStack() as stack:
            parse_once = memoize(
                lambda: stack.enter_context(parse_logs(lake, days_to_parse))
            )

            def get_logs(days: list[date]) -> ParsedLogs:
                return replace(parse_once(), days=days)

            def define_and_register() -> None:
                name = self.schema_name
                run_stage(
                    "define",
                    lambda days: write_definitions(
                        lake, days, parse_once().schemas(), name
                    ),
                )
                run_stage(
                    "register",
                    lambda days: register_days(lake, days, self.database_no, name),
                )

            def load_and_publish_views() -> None:
                run_stage("load", lambda days: store_events(get_logs(days)))
                # Views may be session-scoped, so this step is never checkpointed.
                if self.database or self.session_views:
                    publish_tables(lake, self.database, self.days)

            run_concurrently(
                lake.spark,
                load_and_publish_views,
                define_and_register,
                lambda: run_stage("export", lambda days: write_exports(get_logs(days))),
                lambda: run_stage(
                    "quarantine", lambda days: write_quarantine(get_logs(days))
                ),
                lambda: run_stage(
                    "archive", lambda days: archive_days(lake, days, expected=manifest)
                ),
            )

    def _dense_files(self) -> AbstractContextManager[None]:
        """Temporarily apply the compression settings. Explicit session settings take precedence."""
        return overridden(
            self.lake.spark,
            get_unset_defaults(self.lake.spark, _COMPRESSED_FILE_SETTINGS),
        )

    def _due(self, versions: Mapping[date, str], *stages: str) -> list[date]:
        """Return the dates whose current input version is pending in any of ``stages``."""
        checkpoints = (
            set(self.lake.progress.finished(f"{self.run_id}/{name}")) for name in stages
        )
        completed = set.intersection(*checkpoints)
        return [
            day
            for day, version in versions.items()
            if f"{day}_{version}" not in completed
        ]

    def _finish(self, versions: Mapping[date, str], name: str, stage: Stage) -> None:
        """Run a stage on its pending dates and checkpoint them."""
        pending_days = self._due(versions, name)
        if pending_days:
            self._announce(name, pending_days)
            stage(pending_days)
            self._record(name, pending_days, versions)

    def _announce(self, stage: str, days: Sequence[date]) -> None:
        description = f"{stage}: {', '.join(map(str, days))}"
        _log.info(description)
        self.lake.spark.sparkContext.setJobDescription(description)

    def _record(
        self, stage: str, days: Sequence[date], versions: Mapping[date, str]
    ) -> None:
        checkpoints = (f"{day}_{versions[day]}" for day in days)
        self.lake.progress.record(f"{self.run_id}/{stage}", checkpoints)


def run_days(
    lake: Lake,
    chain: ChainSource,
    dates: Iterable[str],
    run_id: str = FIRST_RUN,
    release_log: bool = False,
) -> None:
    """Run all :class:`DailyRun` stages for the given ``YYYY-MM-DD`` dates."""
    DailyRun(lake, parse_days(dates), run_id).run(chain, release_log)


def build_publication_report(lake: Lake, previous_catalog: DataFrame) -> DataFrame:
    """Count rows, columns and values in the export files for each published date and table."""
    cells = F.split("line", "\t")
    values = F.array_remove(F.slice(cells, len(ENVELOPE) + 1, F.size(cells)), "")
    registered = get_registered_names(previous_catalog).withColumnRenamed(
        "table_name", "dataset_name"
    )
    return (
        lake.exports.read()
        .groupBy("file_date", "table_name")
        .agg(
            F.count("*").alias("row_count"),
            F.max(F.size(cells)).alias("column_count"),
            F.sum(F.size(values)).alias("value_count"),
        )
        .join(lake.table_names.read(), "table_name")
        .withColumn("dataset_name", dataset_name())
        .join(registered, "dataset_name", "left")
        .select(
            "file_date",
            "event_type",
            "dataset_name",
            "row_count",
            "column_count",
            "value_count",
            F.col("existing_id").isNull().alias("newly_registered"),
        )
    )

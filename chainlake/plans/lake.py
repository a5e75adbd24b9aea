"""Data lake layout: all datasets that the batch jobs store under one root directory."""

from __future__ import annotations

from copy import copy
from dataclasses import replace

from pyspark.sql import SparkSession

from chainlake.sources.tables import SCHEMAS
from chainlake.storage import files
from chainlake.storage.batches import BatchTable
from chainlake.storage.daily import DailyTable
from chainlake.storage.progress import ProgressTracker
from chainlake.storage.scratch import ScratchDir
from chainlake.storage.versioned import VersionedTable

_LINES_SCHEMA = SCHEMAS["log_lines"]
_RAW_EVENTS_SCHEMA = SCHEMAS["raw_events"]
_ENVELOPE_SCHEMA = (
    "file_date date, event_date date, block_time bigint, block_id string, tx_id string, "
    "proposer string, payer string, authorizers string, event_type string"
)
_FLAT_EVENTS_SCHEMA = f"{_ENVELOPE_SCHEMA}, field_values array<string>"
_COLUMNS_SCHEMA = f"{SCHEMAS['registry_fields']}, column_name string, table_name string"
_BLOCKS_SCHEMA = "file_date date, height bigint, block_id string"


class Lake:
    """Handles to the datasets under ``root``. The constructor performs no I/O."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.progress = ProgressTracker(spark, f"{self.root}/progress")
        self._working_root = f"{self.root}/working_logs"

        # Extraction
        self.raw_logs = self._daily(
            "raw_logs", _LINES_SCHEMA, file_format="text", rebalance=False
        )
        self.extraction_rejects = self._daily(
            "extraction_rejects",
            f"{_BLOCKS_SCHEMA}, reason string, tx_id string, lost_events bigint",
        )
        self.height_events = self._batches(
            "height_events", f"height bigint, {_RAW_EVENTS_SCHEMA}"
        )
        self.block_events = self._batches(
            "block_events",
            f"repaired boolean, {_RAW_EVENTS_SCHEMA}",
            split_by="file_date",
        )
        self.pending_blocks = self._versioned(
            "pending_blocks", f"{_BLOCKS_SCHEMA}, collection_count int"
        )
        self.repaired_blocks = self._batches("repaired_blocks", _BLOCKS_SCHEMA)

        # Validated and flattened logs
        self.quarantine = self._daily(
            "quarantine", f"{_LINES_SCHEMA}, cell_count int, reason string"
        )
        self.raw_events = self._daily("raw_events", _RAW_EVENTS_SCHEMA, rebalance=False)
        self.flat_events = self._daily(
            "flat_events", _FLAT_EVENTS_SCHEMA, split_by="event_type"
        )

        # Warehouse exports
        self.exports = self._daily(
            "exports",
            "file_date date, table_name string, line string",
            file_format="text",
            split_by="table_name",
        )
        self.legacy_exports = self._daily(
            "legacy_exports",
            "file_date date, object_name string, line string",
            file_format="text",
            split_by="object_name",
        )
        self.definitions = self._daily("definitions", _LINES_SCHEMA, file_format="text")
        self.load_scripts = self._daily(
            "load_scripts", _LINES_SCHEMA, file_format="text"
        )
        self.scripted_columns = self._daily(
            "scripted_columns",
            "file_date date, event_type string, field_name string, type string",
        )
        self.daily_schemas = self._daily(
            "daily_schemas", f"file_date date, {_COLUMNS_SCHEMA}, position int"
        )
        self.warehouse_rejects = self._daily(
            "warehouse_rejects",
            "file_date date, table_name string, tx_id string, column_name string, text string, "
            "reason string",
        )

        # Typed tables
        self.event_store = self._daily(
            "event_store",
            f"{_ENVELOPE_SCHEMA}, fields map<string, string>",
            split_by="event_type",
        )
        self.table_names = self._versioned(
            "table_names", "event_type string, table_name string"
        )
        self.registry = self._versioned("registry", _COLUMNS_SCHEMA)
        self.migrations = self._batches(
            "migrations",
            "file_date date, event_type string, field_name string, migration string, "
            "old_type string, new_type string",
        )
        self.cast_rejects = self._daily(
            "cast_rejects",
            "file_date date, block_id string, tx_id string, event_type string, field_name string, "
            "sql_type string, field_value string, reason string",
        )

        # Dashboard catalog
        self.datasets = self._versioned("datasets", SCHEMAS["dataset_entries"])
        self.withdrawn_datasets = self._batches(
            "withdrawn_datasets", f"{SCHEMAS['dataset_entries']}, reason string"
        )
        self.stray_definitions = self._daily(
            "stray_definitions", f"{_LINES_SCHEMA}, reason string"
        )

        # Archive
        self.archive = self._daily(
            "archive", _LINES_SCHEMA, file_format="text", rebalance=False
        )
        self.manifests = self._daily(
            "manifests",
            "file_date date, line_count bigint, byte_count bigint, checksum bigint",
        )
        self.repaired_archive = self._daily(
            "repaired_archive",
            f"event_date date, {_RAW_EVENTS_SCHEMA}",
            day_column="event_date",
            rebalance=False,
        )
        self.refiled_rows = self._daily("refiled_rows", _RAW_EVENTS_SCHEMA)

        # Backfill
        self.backfill_events = self._daily(
            "backfill_events", _FLAT_EVENTS_SCHEMA, rebalance=False
        )
        self.backfill_rejects = self._daily(
            "backfill_rejects", f"{_RAW_EVENTS_SCHEMA}, reason string"
        )
        self.backfill_tallies = self._daily(
            "backfill_tallies", "file_date date, raw_rows bigint, fieldless_rows bigint"
        )

        # Derived tables
        self.account_sketches = self._daily(
            "account_sketches",
            "event_date date, contract string, event_count bigint, sketch binary",
            day_column="event_date",
        )
        self.item_owners = self._versioned(
            "item_owners",
            "collection string, item_id string, owner_account string, since_time bigint, "
            "tx_id string",
            key=("collection", "item_id"),
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared scratch space."""
        return cls(spark, ScratchDir(spark).path)

    def with_working_log(self) -> tuple[Lake, ScratchDir]:
        """Return a copy of this lake and the new scratch directory it uses for raw logs.

        The caller must release the directory. Only the current run reads a working log, so it is
        written and archived compressed.
        """
        working_dir = ScratchDir(self.spark, self._working_root)
        lake = copy(self)
        lake.raw_logs = replace(
            self.raw_logs, path=working_dir.path, compression="gzip"
        )
        lake.archive = replace(self.archive, compression=lake.raw_logs.compression)
        return lake, working_dir

    def working_logs(self) -> list[DailyTable]:
        """List the unreleased working logs of failed or in-progress runs."""
        names = files.list_dir(self.spark, self._working_root)
        return [
            replace(self.raw_logs, path=f"{self._working_root}/{name}")
            for name in names
        ]

    def _daily(self, name: str, schema: str, **options: str | bool) -> DailyTable:
        return DailyTable(self.spark, f"{self.root}/{name}", schema, **options)

    def _batches(
        self, name: str, schema: str, split_by: str | None = None
    ) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/{name}", schema, split_by)

    def _versioned(
        self, name: str, schema: str, key: tuple[str, ...] = ()
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}", schema, key)

"""Queries that run a batch job over all input dates and return its output."""

from __future__ import annotations

import math
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.operators import exports, extraction, schemas, typed
from chainlake.operators.blocks import (
    get_days_with_objects,
    get_sealed_blocks,
    get_sealed_range,
)
from chainlake.operators.records import drop_payloads
from chainlake.plans import (
    archive,
    audit,
    daily,
    export,
    extract,
    incremental,
    late_objects,
    load,
    logs,
    owners,
    register,
    registry,
    rejects,
    repair,
    scripts,
    views,
    warehouse,
)
from chainlake.plans.lake import Lake
from chainlake.queries.inputs import (
    create_lake_with_logs,
    read_events,
    read_payload_shapes,
)
from chainlake.sources.tables import RECORD_TABLES, ChainSource, read_table, read_tables
from chainlake.storage.daily import collect_distinct_dates
from chainlake.storage.jdbc import Warehouse
from chainlake.storage.scratch import materialize


def extract_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every date in the bucket, and read the raw logs back."""
    lake = Lake.temporary(spark)
    chain = ChainSource.read(spark, data_dir)
    extract.extract_days(
        lake, chain, map(str, get_days_with_objects(chain.headers, chain.objects))
    )
    return extract.read_logged_events(lake)


def extraction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all object and transaction lookup failures for the dates in the bucket."""
    lake = Lake.temporary(spark)
    chain = ChainSource.read(spark, data_dir)
    days = get_days_with_objects(chain.headers, chain.objects)
    records = extraction.fetch_records(
        get_sealed_blocks(chain.headers, days), chain.objects
    )
    records = materialize(drop_payloads(records))
    lake.extraction_rejects.replace(
        extraction.rejects(records, chain.transactions), days
    )
    return lake.extraction_rejects.read().drop("file_date")


def extract_to_sealed_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract up to the sealed head, half the height range per run, and count events per height."""
    lake = Lake.temporary(spark)
    records, headers, transactions = read_tables(spark, data_dir, *RECORD_TABLES)
    min_height, sealed_height = get_sealed_range(headers)
    batch_size = 1 if sealed_height is None else (sealed_height - min_height) // 2 + 1
    while incremental.extract_new_heights(
        lake, records, headers, transactions, batch_size
    ):
        pass
    return (
        incremental.read_checkpointed_events(lake)
        .groupBy("height", "block_id")
        .agg(
            F.count("*").alias("event_count"),
            F.countDistinct("tx_id").alias("tx_count"),
        )
    )


def merge_late_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each date as of end of day, merge late-arriving objects, and report on both steps."""
    lake = Lake.temporary(spark)
    chain = ChainSource.read(spark, data_dir)
    days = get_days_with_objects(chain.headers, chain.objects)
    late_objects.extract_on_time(lake, chain, days)
    late_objects.repair_pending(lake, chain)
    return late_objects.build_repair_report(lake, days)


def validate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw logs into typed events and invalid lines, and return the quarantined lines."""
    lake, days = create_lake_with_logs(spark, data_dir)
    logs.validate_days(lake, days)
    return lake.quarantine.read()


def flatten_daily_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw logs into partitions by date and event type, and read them back."""
    lake, days = create_lake_with_logs(spark, data_dir)
    logs.flatten_days(lake, days)
    return lake.flat_events.read()


def export_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw logs as load-ready files, and read their lines back."""
    lake, days = create_lake_with_logs(spark, data_dir)
    export.export_days(lake, days)
    return lake.exports.read()


def legacy_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw logs in the legacy format, and read the lines back."""
    lake, days = create_lake_with_logs(spark, data_dir)
    export.export_legacy_days(lake, days)
    return lake.legacy_exports.read()


def generate_table_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and store each date's schemas, and return their table DDL."""
    lake, days = create_lake_with_logs(spark, data_dir)
    export.define_days(lake, days)
    return exports.table_definitions(lake.daily_schemas.read())


def load_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw logs into typed tables, publish SQL views, and report column completeness."""
    lake, days = create_lake_with_logs(spark, data_dir)
    load.load_days(lake, days)
    views.publish_tables(lake)
    return typed.column_fill(lake.event_store.read(), lake.registry.read())


def copy_exports_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw logs, load them into the session's warehouse, and count each table's rows."""
    target = Warehouse.configured(spark) or Warehouse.embedded(spark)
    lake, days = create_lake_with_logs(spark, data_dir)
    export.export_and_define_days(lake, days)
    row_counts = warehouse.copy_days(lake, days, target)
    schema = pa.schema({"dataset_name": pa.string(), "loaded_rows": pa.int64()})
    return spark.createDataFrame(
        pa.table([list(row_counts), list(row_counts.values())], schema=schema)
    )


def generate_load_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw logs, and return the SQL to bulk-load each table into a warehouse."""
    lake, days = create_lake_with_logs(spark, data_dir)
    export.export_and_define_days(lake, days)
    scripts.write_load_scripts(lake, days)
    return lake.load_scripts.read()


def evolve_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw logs one date at a time, and return the schema migration log."""
    lake, days = create_lake_with_logs(spark, data_dir)
    load.load_days(lake, days, date_by_date=True)
    return lake.migrations.read()


def merge_schema_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive's fields into the schema registry, and return each field's outcome."""
    lake = Lake.temporary(spark)
    registry.commit_registry(lake, read_table(spark, data_dir, "registry_fields"))
    observed_fields = schemas.infer_fields(read_payload_shapes(spark, data_dir))
    return registry.update_registry(lake, observed_fields).drop("tag")


def register_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables from the DDL files in the dashboard catalog, and return the outcomes."""
    lake = Lake.temporary(spark)
    lake.datasets.replace(read_table(spark, data_dir, "dataset_entries"))
    lake.definitions.replace(read_table(spark, data_dir, "ddl_lines"))
    return register.register_days(lake, lake.definitions.days())


def prune_dataset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and return catalog entries that are duplicates or match no table in the archive."""
    lake = Lake.temporary(spark)
    lake.datasets.replace(read_table(spark, data_dir, "dataset_entries"))
    registry.register_table_names(
        lake, materialize(read_payload_shapes(spark, data_dir).select("event_type"))
    )
    register.withdraw_entries(lake, register.find_obsolete_entries(lake))
    return lake.withdrawn_datasets.read().select("dataset_id", "table_name", "reason")


def archive_daily_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the raw logs into the archive, and return the manifest."""
    lake = Lake.temporary(spark)
    archive.archive_lines(lake, read_table(spark, data_dir, "log_lines"))
    return lake.manifests.read()


def run_days_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline for every date in the bucket, and report on each published table."""
    lake = Lake.temporary(spark)
    chain = ChainSource.read(spark, data_dir)
    catalog = read_table(spark, data_dir, "dataset_entries")
    lake.datasets.replace(catalog)
    daily.run_days(
        lake, chain, map(str, get_days_with_objects(chain.headers, chain.objects))
    )
    return daily.build_publication_report(lake, catalog)


def publish_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all downstream stages on the input raw logs, and reconcile their line counts."""
    lake, days = create_lake_with_logs(spark, data_dir)
    daily.DailyRun(lake, days).publish()
    return audit.reconcile_line_counts(lake, days)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bucket dates with no input log, validate all logs, and return rejected records."""
    lake, imported_days = create_lake_with_logs(spark, data_dir)
    chain = ChainSource.read(spark, data_dir)
    missing_days = set(get_days_with_objects(chain.headers, chain.objects)) - set(
        imported_days
    )
    extract.extract_days(lake, chain, map(str, missing_days))
    logs.validate_days(lake, lake.raw_logs.days())
    return rejects.read_all_rejects(lake)


def repair_overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive so that each block is in only one date partition, and read it back."""
    lake = Lake.temporary(spark)
    repair.repair_archive(lake, read_events(spark, data_dir))
    return lake.repaired_archive.read()


def upsert_item_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert item owners from the archive in two chronological batches, and return the table."""
    lake = Lake.temporary(spark)
    events = read_events(spark, data_dir)
    days = collect_distinct_dates(events)
    for batch in batched(days, math.ceil(len(days) / 2) or 1):
        owners.upsert_owners(lake, events, batch)
    return lake.item_owners.read()

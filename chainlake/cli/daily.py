"""CLI commands that extract data by date and run the daily pipeline stages."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from chainlake.cli.commands import command
from chainlake.plans import (
    archive,
    daily,
    export,
    extract,
    incremental,
    late_objects,
    load,
    logs,
    register,
    scripts,
    views,
    warehouse,
)
from chainlake.plans.lake import Lake
from chainlake.sources.logs import read_log_files
from chainlake.sources.tables import RECORD_TABLES, ChainSource, read_tables
from chainlake.storage.jdbc import SETTINGS, Warehouse

_RUN_OPTIONS = ("--lake", "--run-id", "--database", "--schema", "--database-no")

_STAGES = {
    "validate": logs.validate_days,
    "flatten": logs.flatten_days,
    "export": export.export_days,
    "export-legacy": export.export_legacy_days,
    "define": export.define_days,
    "load": load.load_days,
    "register": register.register_days,
    "archive": archive.archive_days,
}


def _read_chain(spark: SparkSession, args: Namespace) -> ChainSource:
    return ChainSource.read(spark, args.tables, args.bucket)


def _build_daily_run(spark: SparkSession, args: Namespace) -> daily.DailyRun:
    """Build a daily run with session views disabled, since they would not outlive this process."""
    catalog_args = args.database, args.schema, args.database_no
    lake = Lake(spark, args.lake)
    return daily.DailyRun(
        lake, args.days, args.run_id, *catalog_args, session_views=False
    )


@command("run", "days", "--tables", "--bucket", "--release-log", *_RUN_OPTIONS)
def _run(spark: SparkSession, args: Namespace) -> None:
    """run the full pipeline for the given dates; rerun to resume or process late-arriving data"""
    _build_daily_run(spark, args).run(_read_chain(spark, args), args.release_log)


@command("publish", "days", *_RUN_OPTIONS)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """run all downstream stages for dates that already have a raw log"""
    _build_daily_run(spark, args).publish()


@command("extract", "days", "--tables", "--lake", "--bucket", "--legacy")
def _extract(spark: SparkSession, args: Namespace) -> None:
    """extract raw logs for the given dates"""
    lake = Lake(spark, args.lake)
    extract.extract_days(
        lake, _read_chain(spark, args), map(str, args.days), args.legacy
    )


@command("follow-head", "--tables", "--lake", "--max-heights")
def _follow_head(spark: SparkSession, args: Namespace) -> None:
    """extract from the height checkpoint to the sealed head; print the dates with new logs"""
    lake = Lake(spark, args.lake)
    tables = read_tables(spark, args.tables, *RECORD_TABLES)
    incremental.extract_new_heights(lake, *tables, args.max_heights)
    print(*incremental.refresh_logs(lake))


@command("merge-late", "days", "--tables", "--lake", "--bucket")
def _merge_late(spark: SparkSession, args: Namespace) -> None:
    """extract the given dates and merge all late-arriving objects; print the dates with new logs"""
    lake = Lake(spark, args.lake)
    chain = _read_chain(spark, args)
    late_objects.extract_on_time(lake, chain, args.days)
    late_objects.repair_pending(lake, chain)
    print(*late_objects.refresh_logs(lake))


@command("import-logs", "folder", "--lake")
def _import_logs(spark: SparkSession, args: Namespace) -> None:
    """import existing raw logs named YYYY-MM-DD.tsv"""
    logs.import_logs(Lake(spark, args.lake), read_log_files(spark, args.folder))


@command("stage", "days", "--lake", stage=_STAGES)
def _stage(spark: SparkSession, args: Namespace) -> None:
    """run a single stage on the raw logs for the given dates"""
    lake = Lake(spark, args.lake)
    missing_days = sorted(set(args.days) - set(lake.raw_logs.days()))
    if missing_days:
        raise SystemExit(f"there is no raw log for {', '.join(map(str, missing_days))}")
    _STAGES[args.stage](lake, args.days)


@command("views", "--lake", "--database")
def _views(spark: SparkSession, args: Namespace) -> None:
    """create or refresh the views over the typed tables"""
    print(*views.publish_tables(Lake(spark, args.lake), args.database), sep="\n")


@command("copy", "days", "--lake")
def _copy(spark: SparkSession, args: Namespace) -> None:
    """load exports for the given dates into a SQL warehouse over JDBC"""
    target = Warehouse.configured(spark)
    if target is None:
        raise SystemExit(f"set {SETTINGS}.url to the warehouse's JDBC address")
    warehouse.copy_days(Lake(spark, args.lake), args.days, target)


@command("load-scripts", "days", "--lake", "--location", "--schema")
def _load_scripts(spark: SparkSession, args: Namespace) -> None:
    """write SQL scripts that bulk-load exports for the given dates into a warehouse"""
    scripts.write_load_scripts(
        Lake(spark, args.lake), args.days, args.location, args.schema
    )

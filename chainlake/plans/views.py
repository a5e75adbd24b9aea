"""Publish a lake's typed tables as SQL views, each under its lower-cased table name.

All views read one partitioned catalog table over the event store. A daily run registers only the
partitions for its own dates, and writes only the views that are missing or whose schema changed.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.names import dataset_name
from chainlake.functions.text import quote_name, sql_literal
from chainlake.operators.typed import EventTable, event_tables, select_list
from chainlake.plans.lake import Lake
from chainlake.session import overridden, run_concurrently
from chainlake.storage import files

_log = logging.getLogger(__name__)

# Names come from on-chain data, so Spark must not expand any `${...}` they contain.
_NO_SUBSTITUTION_SETTINGS = {"spark.sql.variable.substitute": "false"}

# Single-row view that records the store table and registry version of the last publish.
_VERSION_MARKER = "chainlake_published_views"

# Maximum partitions per ALTER TABLE statement, and view definitions held in memory at once.
_VIEW_BATCH_SIZE = 1_000


def _qualify_name(database: str | None, name: str) -> str:
    return ".".join(map(quote_name, [database, name] if database else [name]))


def _build_create_view_sql(name: str, database: str | None, query: str) -> str:
    if database and not re.fullmatch(r"\w{1,128}", name, re.ASCII):
        _log.warning("%r is not a valid catalog name; its view is temporary", name)
        database = None
    view_type = "VIEW" if database else "TEMPORARY VIEW"
    return f"CREATE OR REPLACE {view_type} {_qualify_name(database, name)} AS {query}"


def _create_store_table(lake: Lake, database: str | None) -> str:
    spark, store = lake.spark, lake.event_store
    path = files.qualify_path(spark, store.path)
    table = _qualify_name(
        database, f"event_store_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    )
    files.make_dirs(spark, path)
    if database:
        location = sql_literal(files.qualify_path(spark, f"{lake.root}/database"))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} LOCATION {location}"
        )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({store.schema}) USING parquet "
        f"PARTITIONED BY ({store.day_column}, {store.split_by}) LOCATION {sql_literal(path)}"
    )
    return table


def _sync_partitions(lake: Lake, table: str, day: date) -> None:
    """Add and drop catalog partitions for one date so that they match the event store."""
    spark, store = lake.spark, lake.event_store
    day_spec = f"{store.day_column} = '{day}'"
    partitions = spark.sql(f"SHOW PARTITIONS {table} PARTITION ({day_spec})").collect()
    registered = {name.rpartition("=")[2] for (name,) in partitions}
    stored = set(store.folder_keys(day))
    for action, separator, keys in (
        ("ADD", " ", stored - registered),
        ("DROP", ", ", registered - stored),
    ):
        for batch in batched(sorted(keys), _VIEW_BATCH_SIZE):
            specs = (
                f"PARTITION ({day_spec}, {store.split_by} = {sql_literal(key)})"
                for key in batch
            )
            spark.sql(f"ALTER TABLE {table} {action} {separator.join(specs)}")


def _get_published_version(
    spark: SparkSession, store_table: str, database: str | None
) -> int | None:
    marker_view = _qualify_name(database, _VERSION_MARKER)
    if not spark.catalog.tableExists(marker_view):
        return None
    published_store, version = spark.table(marker_view).first()
    return version if published_store == store_table else None


def _get_stale_view_columns(
    lake: Lake, database: str | None, published_version: int
) -> DataFrame:
    """Return registry rows for tables that have no view or were migrated since the last publish."""
    scope = f"IN {quote_name(database)}" if database else ""
    views = lake.spark.sql(f"SHOW VIEWS {scope}").filter(
        F.col("isTemporary") | bool(database)
    )
    migrated_types = lake.migrations.read(since=published_version + 1).select(
        "event_type"
    )
    has_view = dataset_name().isin(views.select("viewName"))
    return lake.registry.read().filter(
        ~has_view | F.col("event_type").isin(migrated_types)
    )


def publish_tables(
    lake: Lake, database: str | None = None, days: Sequence[date] | None = None
) -> list[str]:
    """Create or update each event type's view as needed, and return the view names written.

    With a ``database``, views are persisted in the session's catalog and visible to all its
    readers. Without one, or if a name is invalid in the catalog, the view is temporary. Each view
    reads only its event type's partitions. Pass the dates loaded since the last call as ``days``
    to sync only their partitions. The first publish of a lake to a catalog syncs all dates.
    """
    spark = lake.spark
    with overridden(spark, _NO_SUBSTITUTION_SETTINGS):
        store_table = _create_store_table(lake, database)
        version = lake.registry.version()
        published_version = _get_published_version(spark, store_table, database)
        if days is None or published_version is None:
            days = lake.event_store.days()
        run_concurrently(
            spark, *(partial(_sync_partitions, lake, store_table, day) for day in days)
        )
        spark.catalog.refreshTable(store_table)

        def write_view(table: EventTable) -> str:
            from_clause = (
                f"FROM {store_table} WHERE event_type = {sql_literal(table.folder_key)}"
            )
            query = f"SELECT {', '.join(select_list(table.columns))} {from_clause}"
            spark.sql(_build_create_view_sql(table.dataset_name, database, query))
            return table.dataset_name

        is_new = published_version is None
        stale_columns = (
            lake.registry.read()
            if is_new
            else _get_stale_view_columns(lake, database, published_version)
        )
        written_views = []
        for tables in batched(event_tables(stale_columns), _VIEW_BATCH_SIZE):
            written_views += run_concurrently(
                spark, *(partial(write_view, table) for table in tables)
            )
        spark.sql(
            _build_create_view_sql(
                _VERSION_MARKER,
                database,
                f"VALUES ({sql_literal(store_table)}, {version})",
            )
        )
    return sorted(written_views)


def open_table(
    spark: SparkSession, name: str, database: str | None = None
) -> DataFrame:
    """Read a published table by its unquoted name, which may contain special characters."""
    with overridden(spark, _NO_SUBSTITUTION_SETTINGS):
        return spark.table(_qualify_name(database, name))

"""Sync the dashboard catalog with the lake: register new tables and remove obsolete entries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.functions.names import dataset_name
from chainlake.operators.joins import join_summary
from chainlake.operators.ordered import number_rows
from chainlake.plans.lake import Lake
from chainlake.sources.definitions import DEFAULT_SCHEMA, statements, stray_lines
from chainlake.storage.scratch import materialize

DEFAULT_DATABASE_NO = 1


def _in_schema(database_no: int, schema_name: str) -> Column:
    return (F.col("database_no") == database_no) & (F.col("schema_name") == schema_name)


def get_registered_names(
    entries: DataFrame,
    database_no: int = DEFAULT_DATABASE_NO,
    schema_name: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Return each table name registered in a database and schema, with its lowest dataset ID."""
    schema_entries = entries.filter(_in_schema(database_no, schema_name))
    return schema_entries.groupBy("table_name").agg(
        F.min("dataset_id").alias("existing_id")
    )


def register_days(
    lake: Lake,
    days: Sequence[date],
    database_no: int = DEFAULT_DATABASE_NO,
    schema_name: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Register every table from the definition files for ``days`` in the lake's catalog.

    Existing entries are left unchanged, and IDs are never reused. Returns each table's
    ``outcome`` (``added`` or ``present``) relative to the catalog before this call.
    """
    lines = lake.definitions.read(days)
    lake.stray_definitions.replace(stray_lines(lines, schema_name), days)
    catalog = lake.datasets.read()
    outcome = F.when(F.col("existing_id").isNull(), "added").otherwise("present")
    outcomes = materialize(
        statements(lines, schema_name)
        .groupBy(dataset_name().alias("table_name"))
        .agg(F.min("file_date").alias("first_file_date"))
        .join(
            get_registered_names(catalog, database_no, schema_name),
            "table_name",
            "left",
        )
        .select(
            "table_name", outcome.alias("outcome"), "existing_id", "first_file_date"
        )
    )
    new_tables = outcomes.filter(F.col("outcome") == "added").select("table_name")
    if not new_tables.isEmpty():
        all_entries = catalog.unionByName(lake.withdrawn_datasets.read().drop("reason"))
        next_id = all_entries.agg(F.zeroifnull(F.max("dataset_id")) + 1).scalar()
        new_entries = number_rows(new_tables, [], ["table_name"], "number").select(
            (next_id + F.col("number")).alias("dataset_id"),
            F.lit(database_no).alias("database_no"),
            F.lit(schema_name).alias("schema_name"),
            "table_name",
            F.current_timestamp().alias("changed_at"),
        )
        lake.datasets.replace(catalog.unionByName(new_entries))
    return outcomes


def find_obsolete_entries(
    lake: Lake,
    database_no: int = DEFAULT_DATABASE_NO,
    schema_name: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Return the obsolete catalog entries in a schema, each with a ``reason``.

    The reason is ``retired`` if the lake has no such table, ``miscased`` if the name is not
    lowercase, or ``duplicate`` if an entry with a lower ID has the same name.
    """
    catalog = lake.datasets.read()
    entries = catalog.filter(_in_schema(database_no, schema_name))
    active_tables = lake.table_names.read().select(dataset_name().alias("dataset_name"))
    reason = (
        F.when(F.col("dataset_name").isNull(), "retired")
        .when(F.col("table_name") != F.col("dataset_name"), "miscased")
        .when(F.col("dataset_id") > F.col("existing_id"), "duplicate")
    )
    return (
        join_summary(
            entries,
            get_registered_names(catalog, database_no, schema_name),
            ["table_name"],
        )
        .join(active_tables, dataset_name() == F.col("dataset_name"), "left")
        .select(*catalog.columns, reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def withdraw_entries(lake: Lake, entries: DataFrame) -> None:
    """Move ``entries`` from the catalog to the lake's ``withdrawn_datasets``."""
    lake.withdrawn_datasets.append(entries, lake.datasets.version() + 1)
    withdrawn_entries = lake.withdrawn_datasets.read(since=lake.datasets.version() + 1)
    lake.datasets.replace(
        lake.datasets.read().join(withdrawn_entries, "dataset_id", "left_anti")
    )

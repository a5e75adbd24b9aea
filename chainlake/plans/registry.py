"""Maintain a lake's table name mapping and schema registry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.operators import naming, schemas
from chainlake.plans.lake import Lake
from chainlake.session import run_concurrently
from chainlake.storage.scratch import ScratchDir, materialize


def register_table_names(lake: Lake, df: DataFrame) -> DataFrame:
    """Assign a table name to each new event type in ``df`` and return the full mapping."""
    existing_names = lake.table_names.read()
    new_event_types = df.select("event_type").join(
        existing_names, "event_type", "left_anti"
    )
    if lake.table_names.version() >= 0 and new_event_types.isEmpty():
        return existing_names
    all_event_types = existing_names.unionByName(
        new_event_types, allowMissingColumns=True
    )
    lake.table_names.replace(naming.table_names(all_event_types))
    return lake.table_names.read()


def commit_registry(lake: Lake, fields: DataFrame) -> None:
    """Commit ``fields`` as the next registry version, keeping existing table and column names."""
    join_keys = list(schemas.FIELD_KEY)
    fields_with_names = fields.join(
        lake.registry.read().select(*join_keys, "column_name"), join_keys, "left"
    )
    table_names = register_table_names(lake, fields)
    lake.registry.replace(
        naming.with_column_names(fields_with_names).join(table_names, "event_type")
    )


def update_registry(
    lake: Lake, observed_fields: DataFrame, day: date | None = None
) -> DataFrame:
    """Merge ``observed_fields`` into the registry and log the migrations under ``day``.

    Returns every field with its merge outcome. The migration batch number matches the resulting
    registry version, so retrying a partial update does not duplicate log entries. No version is
    added if nothing changed.
    """
    stored_fields = lake.registry.read()
    merged_fields = materialize(schemas.merge_registry(stored_fields, observed_fields))
    changed_fields = merged_fields.join(
        stored_fields, [*schemas.FIELD_KEY, "tag"], "left_anti"
    )
    if lake.registry.version() >= 0 and changed_fields.isEmpty():
        return merged_fields
    migrations = schemas.migrations(merged_fields).withColumn(
        "file_date", F.lit(day).cast("date")
    )
    lake.migrations.append(migrations, lake.registry.version() + 1)
    commit_registry(lake, merged_fields)
    return merged_fields

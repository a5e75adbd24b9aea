"""Infer one ordered, typed schema per event type, and merge it into a stored registry.

Events are first reduced to their distinct layouts within each task, so shuffle size scales with
the number of schemas rather than events. Each window partition covers only one table's columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.column_types import NO_TAG, merge_tags, sql_type
from chainlake.functions.payload import signature

FIELD_KEY = ("event_type", "field_name")


def get_distinct_layouts(
    events: DataFrame, keys: Sequence[str] = ("event_type",)
) -> DataFrame:
    """Return the distinct entry ``names`` and ``tags`` arrays of valid events or their shapes."""
    return events.selectExpr(
        *keys, "entries.name AS names", "entries.tag AS tags"
    ).distinct()


def count_signatures(shapes: DataFrame) -> DataFrame:
    """Return the row count and the first and last timestamps per event type and signature."""
    signature_col = signature("entries.name", "entries.tag").alias("signature")
    return shapes.groupBy("event_type", signature_col).agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def explode_layout_fields(distinct_layouts: DataFrame) -> DataFrame:
    """Explode layouts into a row per field. Duplicate names use the first position and last tag."""
    fields_sql = """transform(array_distinct(names), name -> named_struct(
        'field_name', name,
        'position', int(array_position(names, name)) - 1,
        'tag', element_at(tags, -int(array_position(reverse(names), name)))))"""
    return distinct_layouts.select("*", F.inline(F.expr(fields_sql)))


def infer_fields(events: DataFrame, keys: Sequence[str] = ("event_type",)) -> DataFrame:
    """Return each field's lowest ``position`` and merged ``tag``, grouped by ``keys``."""
    return (
        explode_layout_fields(get_distinct_layouts(events, keys))
        .groupBy(*keys, "field_name")
        .agg(F.min("position").alias("position"), merge_tags().alias("tag"))
    )


def resolve_schemas(
    events: DataFrame, keys: Sequence[str] = ("event_type",)
) -> DataFrame:
    """Infer the fields and assign each an ``ordinal``, ordered by lowest position and then name."""
    field_window = Window.partitionBy(*keys).orderBy("position", "field_name")
    return infer_fields(events, keys).withColumn(
        "ordinal", F.row_number().over(field_window) - 1
    )


def merge_registry(registry: DataFrame, observed: DataFrame) -> DataFrame:
    """Merge ``observed`` fields into ``registry`` without reordering or dropping columns.

    New fields are appended after their event type's highest stored ordinal. Besides the new
    ``tag``, each row has ``old_type``, ``sql_type`` and an ``outcome``: added, retyped or unchanged.
    """
    existing = registry.select(
        *FIELD_KEY, "ordinal", "tag", F.col("tag").alias("old_tag")
    )
    fields = (
        existing.unionByName(
            observed.select(*FIELD_KEY, "position", "tag"), allowMissingColumns=True
        )
        .groupBy(*FIELD_KEY)
        .agg(
            F.max("ordinal").alias("ordinal"),
            F.max("old_tag").alias("old_tag"),
            F.min("position").alias("position"),
            merge_tags().alias("tag"),
        )
    )
    is_new = F.col("ordinal").isNull()
    window = Window.partitionBy("event_type")
    new_ordinal = F.coalesce(F.max("ordinal").over(window), F.lit(-1)) + F.count_if(
        is_new
    ).over(window.orderBy("position", "field_name"))
    old_type = F.when(~is_new, sql_type("old_tag"))
    is_same_type = old_type == sql_type()
    keep_old_tag = is_same_type & (F.col("old_tag") != NO_TAG)
    return fields.select(
        *FIELD_KEY,
        F.coalesce("ordinal", new_ordinal).cast("int").alias("ordinal"),
        F.when(keep_old_tag, F.col("old_tag")).otherwise(F.col("tag")).alias("tag"),
        old_type.alias("old_type"),
        sql_type().alias("sql_type"),
        F.when(is_new, "added")
        .when(is_same_type, "unchanged")
        .otherwise("retyped")
        .alias("outcome"),
    )


def migrations(merged: DataFrame) -> DataFrame:
    """List schema changes: ``create`` for a new table's columns, otherwise ``add`` or ``retype``."""
    is_added = F.col("outcome") == "added"
    is_new_table = F.bool_and(is_added).over(Window.partitionBy("event_type"))
    migration = F.when(is_new_table, "create").when(is_added, "add").otherwise("retype")
    return (
        merged.withColumn("migration", migration)
        .filter(F.col("outcome") != "unchanged")
        .select(
            *FIELD_KEY, "migration", "old_type", F.col("sql_type").alias("new_type")
        )
    )

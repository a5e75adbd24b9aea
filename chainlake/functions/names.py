"""Names derived from event types and payload fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainlake.functions.column_types import ENVELOPE
from chainlake.functions.text import replace_chars

HASHED_KEY_MARKER = "~"

# Directory names that are valid on any file system, excluding the two forms reserved by Spark.
_SAFE_PARTITION_KEY_PATTERN = (
    r"\A(?!__HIVE_DEFAULT_PARTITION__\z)[\w.-]{1,200}(?<!\._COPYING_)\z"
)


def event_name(event_type: Column | str = "event_type") -> Column:
    """Return the part of an event type after the last dot."""
    return F.substring_index(event_type, ".", -1)


def contract(event_type: Column | str = "event_type") -> Column:
    """Return the part of an event type before the last dot, or an empty string if it has no dot."""
    return F.left(
        event_type, F.length(event_type) - F.length(event_name(event_type)) - 1
    )


def has_event_name(*names: str) -> Column:
    """Match ``event_type`` by event name, in a form that supports Parquet predicate pushdown."""
    event_type = F.col("event_type")
    predicate = event_type.isin(*names)
    for name in names:
        predicate |= event_type.endswith(f".{name}")
    return predicate


def folder_key(column: str = "event_type") -> Column:
    """Return a partition key: the value itself if it is short and path-safe, otherwise its hash."""
    hashed = F.concat(F.lit(HASHED_KEY_MARKER), F.sha2(column, 256))
    return F.when(
        F.col(column).rlike(_SAFE_PARTITION_KEY_PATTERN), F.col(column)
    ).otherwise(hashed)


def base_table_name(event_type: Column | str = "event_type") -> Column:
    """Replace the dots in an event type with underscores. Distinct event types may collide."""
    return replace_chars(event_type, ".", "_")


def object_name(table_name: Column | str) -> Column:
    """Return the object name for a table's published export."""
    return F.concat(table_name, F.lit("_csv"))


def dataset_name(table_name: Column | str = "table_name") -> Column:
    """Return the table name used in queries and in the dashboard catalog."""
    return F.lower(table_name)


def base_column_name(field_name: Column) -> Column:
    """Prefix a field name with ``new`` if it collides with an envelope column, ignoring case."""
    reserved = [column.name.lower() for column in ENVELOPE]
    prefixed = F.concat(F.lit("new"), field_name)
    return F.when(F.lower(field_name).isin(reserved), prefixed).otherwise(field_name)

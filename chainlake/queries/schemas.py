"""Queries on the schemas, names and typed tables of event types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.analytics.events import PURCHASED
from chainlake.functions import column_types, dates, names
from chainlake.operators import flatten, naming, schemas, typed
from chainlake.operators.typed import TableColumn
from chainlake.quality import drift, fields
from chainlake.queries.inputs import read_events, read_valid_events, read_payload_shapes
from chainlake.sources import definitions
from chainlake.sources.tables import read_table
from chainlake.storage.scratch import materialize

PURCHASE_COLUMNS = (
    TableColumn("id", "id", column_types.WIDE_INTEGER),
    TableColumn("collection", "collection", column_types.TEXT),
    TableColumn("item", "item", column_types.WIDE_INTEGER),
    TableColumn("price", "price", column_types.UNSIGNED_FIXED),
    TableColumn("seller", "seller", column_types.ADDRESS),
    TableColumn("buyer", "buyer", column_types.ADDRESS),
    TableColumn("payer", "newpayer", column_types.ADDRESS),
)


def distinct_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct field layouts per event type, with counts and when they were seen."""
    return schemas.count_signatures(read_payload_shapes(spark, data_dir))


def dedupe_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's distinct positions and type tags after deduplicating field names."""
    layouts = schemas.get_distinct_layouts(read_payload_shapes(spark, data_dir))
    deduped_fields = schemas.explode_layout_fields(layouts).withColumnRenamed(
        "position", "field_pos"
    )
    return deduped_fields.select(*schemas.FIELD_KEY, "field_pos", "tag").distinct()


def map_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each observed type tag to its warehouse and Spark types, and count its entries."""
    tags = read_payload_shapes(spark, data_dir).selectExpr(
        "explode(entries.tag) AS tag", "row_count"
    )
    tag_counts = tags.groupBy("tag").agg(F.sum("row_count").alias("entry_count"))
    return tag_counts.withColumns(
        {"sql_type": column_types.sql_type(), "spark_type": column_types.spark_type()}
    )


def resolve_event_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve one ordered, typed schema per event type."""
    return schemas.resolve_schemas(read_payload_shapes(spark, data_dir)).select(
        *schemas.FIELD_KEY,
        "ordinal",
        column_types.sql_type().alias("sql_type"),
        column_types.spark_type().alias("spark_type"),
    )


def assign_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign column names to fields, avoiding collisions with envelope columns and each other."""
    field_name = F.explode("entries.name").alias("field_name")
    distinct_fields = (
        read_payload_shapes(spark, data_dir).select("event_type", field_name).distinct()
    )
    return naming.with_column_names(distinct_fields)


def assign_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unique table, export object and dataset names to each event type."""
    tables = naming.table_names(read_payload_shapes(spark, data_dir))
    return tables.withColumns(
        {
            "object_name": names.object_name("table_name"),
            "dataset_name": names.dataset_name(),
        }
    )


def typed_purchase_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market purchases as a wide table with one typed column per field."""
    return typed.typed_table(read_events(spark, data_dir), PURCHASED, PURCHASE_COLUMNS)


def typed_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payload values that cannot be cast to their column's type."""
    registry = materialize(schemas.infer_fields(read_payload_shapes(spark, data_dir)))
    return typed.cast_rejects(read_valid_events(spark, data_dir), registry).drop(
        "file_date"
    )


def infer_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which payload columns can safely be declared NOT NULL."""
    return fields.infer_column_nullability(read_payload_shapes(spark, data_dir))


def schema_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added fields, removed fields and type tag changes per event type and day."""
    event_date = dates.utc_date().alias("event_date")
    return drift.detect_daily_schema_drift(
        flatten.aggregate_payload_shapes(read_events(spark, data_dir), event_date)
    )


def positional_misalignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events whose values a positional load would map to the wrong columns."""
    return drift.measure_positional_misalignment(read_payload_shapes(spark, data_dir))


def similar_event_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event types from different contracts with nearly identical fields."""
    return drift.find_similar_schemas(read_payload_shapes(spark, data_dir))


def table_names_from_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables created by each date's DDL file, with their dataset names."""
    statements = definitions.statements(read_table(spark, data_dir, "ddl_lines"))
    return statements.select(
        "file_date", "table_name", names.dataset_name().alias("dataset_name")
    )


def parse_ddl_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse DDL files into a column catalog."""
    return definitions.defined_columns(read_table(spark, data_dir, "ddl_lines"))

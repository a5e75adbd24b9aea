"""Detect schema drift and compare schemas across event types. All functions take payload shapes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.column_types import NO_TAG
from chainlake.functions.names import contract
from chainlake.operators.joins import join_summary, tiled_join
from chainlake.operators.overlap import find_similar_sets
from chainlake.operators.schemas import explode_layout_fields, get_distinct_layouts
from chainlake.storage.scratch import materialize


def detect_daily_schema_drift(daily_shapes: DataFrame) -> DataFrame:
    """Find fields ``added``, ``removed`` or ``retagged`` since their type's previous active day."""
    day_key = ["event_type", "event_date"]
    tags = F.array_join(F.sort_array(F.array_remove(F.collect_set("tag"), NO_TAG)), ",")
    observed_fields = explode_layout_fields(get_distinct_layouts(daily_shapes, day_key))
    fields = materialize(
        observed_fields.groupBy(*day_key, "field_name").agg(tags.alias("tags"))
    )
    previous_date = F.lag("event_date").over(
        Window.partitionBy("event_type").orderBy("event_date")
    )
    date_pairs = (
        fields.select(*day_key)
        .distinct()
        .withColumn("previous_date", previous_date)
        .dropna()
    )
    new_fields = fields.withColumnRenamed("tags", "new_tags").join(date_pairs, day_key)
    old_fields = fields.withColumnsRenamed(
        {"event_date": "previous_date", "tags": "old_tags"}
    ).join(date_pairs, ["event_type", "previous_date"])
    drift = F.expr(
        """
        CASE WHEN old_tags IS NULL THEN 'added'
             WHEN new_tags IS NULL THEN 'removed'
             WHEN old_tags != new_tags AND old_tags != '' AND new_tags != '' THEN 'retagged' END"""
    )
    join_key = [*day_key, "field_name", "previous_date"]
    return (
        new_fields.join(old_fields, join_key, "full")
        .select(*join_key, drift.alias("drift"), "old_tags", "new_tags")
        .filter("drift IS NOT NULL")
    )


def measure_positional_misalignment(shapes: DataFrame) -> DataFrame:
    """Count aligned and misaligned rows for a positional load into each type's earliest schema."""
    shapes = materialize(
        shapes.selectExpr(
            "event_type", "entries.name AS names", "row_count", "first_time"
        )
    )
    earliest_names = F.min(F.struct("first_time", F.array_join("names", ","), "names"))[
        "names"
    ]
    table_schemas = shapes.groupBy("event_type").agg(
        F.array_distinct(earliest_names).alias("columns")
    )
    alignment = (
        F.when(F.col("names") == F.col("columns"), "aligned_rows")
        .when(F.size("names") != F.size("columns"), "wrong_width_rows")
        .otherwise("shifted_rows")
    )
    counts = (
        F.sum(F.when(alignment == name, F.col("row_count")).otherwise(0)).alias(name)
        for name in ("aligned_rows", "wrong_width_rows", "shifted_rows")
    )
    return (
        join_summary(shapes, table_schemas, ["event_type"])
        .groupBy("event_type", F.array_join("columns", ",").alias("table_fields"))
        .agg(*counts)
    )


def find_similar_schemas(
    shapes: DataFrame, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Pair event types from different contracts by Jaccard similarity of lower-cased field names.

    Contracts that implement the same standard have identical fields, so field sets are
    deduplicated before comparison and the event types are joined back afterwards.
    """
    field_names = shapes.select("event_type", F.explode("entries.name").alias("name"))
    type_fields = materialize(
        field_names.groupBy("event_type")
        .agg(F.sort_array(F.collect_set(F.lower("name"))).alias("fields"))
        .withColumn("owner", F.sha2(F.to_json("fields"), 256))
    )
    field_sets = type_fields.select("owner", "fields").distinct()
    identical_pairs = field_sets.selectExpr(
        "owner AS owner_a",
        "owner AS owner_b",
        "size(fields) AS shared",
        "1D AS jaccard",
    )
    similar_pairs = find_similar_sets(
        field_sets.select("owner", F.explode("fields").alias("member")), threshold
    )
    left_types = type_fields.selectExpr("owner AS owner_a", "event_type AS one")
    right_types = type_fields.selectExpr("owner AS owner_b", "event_type AS other")
    pairs_with_left_type = materialize(
        similar_pairs.unionByName(identical_pairs).join(left_types, "owner_a")
    )
    return (
        tiled_join(pairs_with_left_type, right_types, ["owner_b"])
        .filter("owner_a != owner_b OR one < other")
        .filter(contract("one") != contract("other"))
        .select(
            F.least("one", "other").alias("type_a"),
            F.greatest("one", "other").alias("type_b"),
            F.col("shared").cast("int").alias("shared_fields"),
            "jaccard",
        )
    )

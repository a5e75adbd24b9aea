"""Column profiling and data quality checks for the event tables."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.column_types import TEXT_LIMIT_BYTES, merge_tags, sql_type
from chainlake.operators.flatten import (
    explode_fields,
    get_valid_events,
    aggregate_payload_shapes,
)
from chainlake.operators.schemas import FIELD_KEY
from chainlake.sources.definitions import REQUIRED


def infer_column_nullability(shapes: DataFrame) -> DataFrame:
    """Infer each column's type, adding ``NOT NULL`` if never absent, null or declared optional."""
    field_stats = (
        explode_fields(shapes, "event_type", "row_count")
        .groupBy(*FIELD_KEY)
        .agg(
            F.sum("row_count").alias("present"),
            F.expr("sum(if(field_value IS NULL, 0, row_count))").alias("filled"),
            F.expr("sum(if(field_no = 0, row_count, 0))").alias("leading"),
            F.max("is_optional").alias("ever_optional"),
            merge_tags().alias("tag"),
        )
    )
    # Each event has exactly one field at position 0, so this counts events without a second scan.
    event_count = F.sum("leading").over(Window.partitionBy("event_type"))
    is_required = (F.col("filled") == F.col("event_count")) & ~F.col("ever_optional")
    return field_stats.withColumn("event_count", event_count).select(
        *FIELD_KEY,
        "event_count",
        (F.col("event_count") - F.col("present")).alias("absent_count"),
        (F.col("present") - F.col("filled")).alias("null_count"),
        "ever_optional",
        F.concat(sql_type(), F.when(is_required, REQUIRED).otherwise("")).alias(
            "column_type"
        ),
    )


def _may_have_export_issues() -> Column:
    """Check if payload JSON is oversized or has an escape, asterisk or space next to a quote."""
    conditions = (
        F.col("payload").contains(substring) for substring in ("\\", "*", '" ', ' "')
    )
    return reduce(or_, conditions, F.octet_length("payload") > TEXT_LIMIT_BYTES)


def find_export_issues(events: DataFrame) -> DataFrame:
    """Find columns with values that the legacy export alters or that exceed the text limit.

    Only payloads that match a prefilter are exploded; total value counts come from payload shapes.
    """
    value = F.col("field_value")
    issue_checks = {
        "with_quote": value.contains('"'),
        "with_asterisk": value.contains("*"),
        "with_return": value.contains("\r"),
        "with_outer_space": value.startswith(" ") | value.endswith(" "),
        "too_long": F.octet_length(value) > TEXT_LIMIT_BYTES,
    }
    issue_counts = (
        explode_fields(
            get_valid_events(events.filter(_may_have_export_issues())), "event_type"
        )
        .filter(reduce(or_, issue_checks.values()))
        .groupBy(*FIELD_KEY)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in issue_checks.items()
            ),
            F.count("*").alias("damaged_count"),
        )
    )
    return (
        explode_fields(aggregate_payload_shapes(events), "event_type", "row_count")
        .filter(value.isNotNull())
        .groupBy(*FIELD_KEY)
        .agg(F.sum("row_count").alias("value_count"))
        .join(issue_counts, list(FIELD_KEY))
    )


def profile_fields(valid_events: DataFrame) -> DataFrame:
    """Compute each column's non-null count, exact distinct count, value sizes and mode.

    Pre-aggregating by value mitigates skew: it spreads a hot column across tasks and reduces a
    hot value to one row.
    """
    value_counts = (
        explode_fields(valid_events, "event_type")
        .groupBy(*FIELD_KEY, "field_value")
        .count()
    )
    non_null_count = F.when(F.col("field_value").isNotNull(), F.col("count"))
    mode_sort_key = F.when(
        non_null_count.isNotNull(), F.struct(-non_null_count, "field_value")
    )
    return value_counts.groupBy(*FIELD_KEY).agg(
        F.sum("count").alias("present_count"),
        F.zeroifnull(F.sum(non_null_count)).alias("filled_count"),
        F.count("field_value").alias("distinct_count"),
        F.min(F.octet_length("field_value")).alias("min_bytes"),
        F.max(F.octet_length("field_value")).alias("max_bytes"),
        F.min(mode_sort_key)["field_value"].alias("top_value"),
        F.zeroifnull(F.max(non_null_count)).alias("top_count"),
    )

"""Assign stable, case-insensitively unique names to tables and columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.names import base_column_name, base_table_name
from chainlake.operators.joins import join_summary


def _with_suffixes(claims: DataFrame) -> DataFrame:
    """Assign each requested name the first available ``suffix``, in order within its family.

    The search resumes from the last suffix tried for each name, so a single pass is enough.
    """

    def assign_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_family, suffix_counters = None, {}
        for batch in batches:
            suffixes = []
            for family, name in zip(
                batch["family"].to_pylist(), batch["name"].to_pylist()
            ):
                if family != current_family:
                    current_family, suffix_counters = family, {}
                suffix = ""
                while name + suffix in suffix_counters:
                    suffix_counters[name] += 1
                    suffix = f"_{suffix_counters[name]}"
                suffix_counters[name + suffix] = 1
                suffixes.append(suffix)
            yield batch.select(["claim"]).append_column(
                "suffix", pa.array(suffixes, pa.string())
            )

    sorted_claims = claims.repartition("family").sortWithinPartitions("family", "claim")
    return sorted_claims.mapInArrow(
        assign_suffixes, claims.select("claim").schema.add("suffix", "string")
    )


def _with_unique_name(
    df: DataFrame, scope: Sequence[str], source: str, base_name: Column, target: str
) -> DataFrame:
    """Assign a unique ``target`` name to each distinct row.

    ``scope`` and ``source`` must uniquely identify those rows. Existing names are preserved, and
    the rest are assigned in code-point order.

    A family is a group of names that differ only in case and numeric suffixes. A collision can only
    cascade to longer names in the same family. If there are none, colliding names are numbered
    with a window function. Unaffected names are assigned directly, so only collisions that could
    cascade are resolved sequentially.
    """
    existing_name = (
        F.col(target) if target in df.columns else F.lit(None).cast("string")
    )
    requested_name = F.coalesce(existing_name, base_name)
    row = F.struct(*df.drop(target).columns).alias("row")
    scope_prefix = F.to_json(F.struct(*scope)) if scope else F.lit("")
    name_window = Window.partitionBy("name")
    claims = (
        df.select(
            F.struct(
                existing_name.isNull(), source, requested_name.alias("wanted"), row
            ).alias("claim"),
            F.concat_ws("", scope_prefix, F.lower(requested_name)).alias("name"),
        )
        .repartition("name")
        .distinct()
        .withColumn("clashes", F.count("*").over(name_window) > 1)
        .withColumn("turn", F.row_number().over(name_window.orderBy("claim")))
        .withColumn(
            "family", F.xxhash64(F.regexp_replace("name", r"(?:_[0-9]++)++\z", ""))
        )
        .withColumn("depth", F.regexp_count("name", F.lit("_")))
    )
    min_collision_depth = F.min(F.when(F.col("clashes"), F.col("depth")))
    cascading_families = (
        claims.groupBy("family")
        .agg(min_collision_depth.alias("clash_depth"), F.max("depth").alias("deepest"))
        .filter("deepest > clash_depth")
    )
    annotated_claims = join_summary(claims, cascading_families, ["family"], "left")
    may_cascade = F.expr("clash_depth IS NOT NULL AND (clashes OR depth > clash_depth)")
    rank_suffix = F.expr("if(turn > 1, concat('_', turn), '')")
    direct_assignments = annotated_claims.filter(~may_cascade).select(
        "claim", rank_suffix.alias("suffix")
    )
    sequential_assignments = _with_suffixes(
        annotated_claims.filter(may_cascade).select("family", "name", "claim")
    )
    unique_name = F.concat("claim.wanted", "suffix").alias(target)
    return direct_assignments.union(sequential_assignments).select(
        "claim.row.*", unique_name
    )


def table_names(df: DataFrame) -> DataFrame:
    """Return ``(event_type, table_name)`` for each event type, preserving existing names."""
    existing_name = (
        F.max("table_name")
        if "table_name" in df.columns
        else F.lit(None).cast("string")
    )
    event_types = df.groupBy("event_type").agg(existing_name.alias("table_name"))
    return _with_unique_name(
        event_types, [], "event_type", base_table_name(), "table_name"
    )


def with_column_names(
    fields: DataFrame, keys: Sequence[str] = ("event_type",)
) -> DataFrame:
    """Add a ``column_name`` that is unique within ``keys`` and distinct from envelope columns."""
    base_name = base_column_name(F.col("field_name"))
    return _with_unique_name(fields, keys, "field_name", base_name, "column_name")

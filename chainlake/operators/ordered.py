"""Running totals, lag/lead, quantiles and as-of joins that scale to skewed groups.

A window sends each group to one task, which fails when one token or account holds a third of the
data. Here rows are range-partitioned by group *and* sort key into evenly sized partitions. Windows
run within each partition and are combined with a carryover from the other partitions. Only the
first and last group of a partition can span partitions, so each needs at most two carryover rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chainlake.operators.joins import join_summary
from chainlake.storage.frames import count_input_files
from chainlake.storage.scratch import materialize


@dataclass(frozen=True)
class WindowMeasure:
    """A window computation over ``column`` within an ordered group.

    ``scan`` evaluates it over a window, ``summarize`` aggregates a partition to a single value for
    the cross-partition scan, and ``combine`` merges the results of the two scans.
    """

    column: str
    scan: Callable[[str, WindowSpec], Column]
    summarize: Callable[[str, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_preceding(column: str) -> WindowMeasure:
    """Build a measure that sums ``column`` over preceding rows, giving 0 for the first row."""
    return WindowMeasure(
        column,
        lambda name, window: F.sum(name).over(_preceding_rows(window)),
        lambda name, _: F.sum(name),
        lambda local, carryover: F.zeroifnull(local) + F.zeroifnull(carryover),
    )


def last_preceding(column: str) -> WindowMeasure:
    """Build a measure for the last non-null ``column`` value in the group's preceding rows."""
    return WindowMeasure(
        column,
        lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        lambda name, sort_key: F.max_by(
            name, F.when(F.col(name).isNotNull(), sort_key)
        ),
        F.coalesce,
    )


def next_value(column: str) -> WindowMeasure:
    """Build a lead measure for ``column``, which must have no nulls. The last row gets null."""
    return WindowMeasure(
        column, lambda name, window: F.lead(name).over(window), F.min_by, F.coalesce
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, grouped by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within a group, so aggregate duplicates first. Range partitioning
    reads its input twice, so ``df`` should come from a shuffle or a table, not an expensive parse.
    """
    ranged = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    if not keys:
        ranged = ranged.withColumn("_all", F.lit(True))
        keys = ["_all"]
    materialized = materialize(ranged)
    partitioned = materialized.withColumn("_group", F.struct(*keys))
    local_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    if count_input_files(materialized) > 1:
        carryover = _compute_partition_carryover(partitioned, order_by, measures)
        partitioned = partitioned.join(
            F.broadcast(carryover), ["_slice", "_group"], "left"
        )
        carry_cols = {name: F.col(f"_carried_{name}") for name in measures}
    else:
        carry_cols = dict.fromkeys(measures, F.lit(None))
    measure_cols = (
        measure.combine(
            measure.scan(measure.column, local_window), carry_cols[name]
        ).alias(name)
        for name, measure in measures.items()
    )
    return partitioned.select(*df.columns, *measure_cols)


def _compute_partition_carryover(
    partitioned: DataFrame,
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Compute the carryover from other partitions for each partition's first and last group."""
    bounds = partitioned.groupBy("_slice").agg(
        F.array(F.min("_group"), F.max("_group")).alias("ends")
    )
    bounds = bounds.select("_slice", F.explode("ends").alias("_group"))
    summaries = (
        partitioned.join(F.broadcast(bounds), ["_slice", "_group"], "left_semi")
        .groupBy("_slice", "_group")
        .agg(
            *(
                m.summarize(m.column, F.struct(*order_by)).alias(n)
                for n, m in measures.items()
            )
        )
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    carry_cols = (
        m.scan(name, group_window).alias(f"_carried_{name}")
        for name, m in measures.items()
    )
    return summaries.select("_slice", "_group", *carry_cols)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number per group, sorted by ``order_by``; global if there are no keys."""
    with_ones = df.withColumn("_one", F.lit(1))
    return with_window_measures(
        with_ones, keys, order_by, **{name: sum_preceding("_one")}
    ).drop("_one")


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return, per group, the lowest value whose cumulative fraction reaches each named quantile."""
    value_counts = df.filter(F.col(column).isNotNull()).groupBy(*keys, column).count()
    ranked = with_window_measures(
        value_counts, keys, [column], below=sum_preceding("count")
    )
    group_sizes = ranked.groupBy(*keys).agg(F.sum("count").alias("size"))
    cumulative_count = F.col("below") + F.col("count")

    def build_quantile_expr(quantile: Fraction) -> Column:
        meets_rank = (
            cumulative_count * quantile.denominator
            >= F.col("size") * quantile.numerator
        )
        return F.min(F.when(meets_rank, F.col(column)))

    return (
        join_summary(ranked, group_sizes, keys)
        .groupBy(*keys)
        .agg(
            *(
                build_quantile_expr(quantile).alias(name)
                for name, quantile in quantiles.items()
            )
        )
    )


def join_as_of(
    df: DataFrame, history: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    """Add the latest ``value`` in ``history`` for each row's key, at or before the row's ``time``.

    Timestamp ties resolve to the greatest value, and unmatched rows get null. Only the distinct
    timestamps are sorted; the result is equi-joined back to ``df``, which is read twice.
    """
    timeline = (
        history.select(*keys, time, value)
        .unionByName(df.select(*keys, time), allowMissingColumns=True)
        .groupBy(*keys, time)
        .agg(F.max(value).alias(value))
    )
    with_previous = with_window_measures(
        timeline, keys, [time], _earlier=last_preceding(value)
    )
    forward_filled = with_previous.select(
        *keys, time, F.coalesce(value, "_earlier").alias(value)
    )
    return df.join(forward_filled, [*keys, time], "left")

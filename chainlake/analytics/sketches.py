"""Approximate aggregations that use mergeable, bounded-size sketches to reduce shuffle volume."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.analytics.events import extract_token_credits
from chainlake.analytics.volume import extract_contract_usage
from chainlake.functions.dates import utc_date
from chainlake.functions.payload import field_addresses
from chainlake.operators.joins import join_summary
from chainlake.storage.scratch import materialize

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5_000

# This many counters keep the count error below 0.03% of all mentions.
_TRACKED_ADDRESSES = 10_000
_MERGE_GROUPS = 256


def account_sketches(events: DataFrame) -> DataFrame:
    """Compute the exact event count and a HyperLogLog sketch of proposers per contract and day."""
    return (
        extract_contract_usage(events)
        .groupBy("contract", "event_date")
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg(F.xxhash64("proposer"), _HLL_BITS).alias("sketch"),
        )
    )


def active_account_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative users per contract from daily sketches."""
    window = Window.partitionBy("contract").orderBy(F.unix_date("event_date"))
    merged_sketches = sketches.withColumns(
        {
            "daily_accounts": F.col("sketch"),
            "weekly_accounts": F.hll_union_agg("sketch").over(
                window.rangeBetween(-6, 0)
            ),
            "total_accounts": F.hll_union_agg("sketch").over(window),
        }
    )

    def estimate_cardinality(name: str) -> Column:
        # Union the sketch with itself so the estimate depends on its registers, not input order.
        return F.hll_sketch_estimate(F.hll_union(name, name)).alias(name)

    estimates = map(
        estimate_cardinality, ("daily_accounts", "weekly_accounts", "total_accounts")
    )
    return merged_sketches.select("contract", "event_date", "event_count", *estimates)


def amount_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 credit amounts per token and day, returning observed values.

    The sketch uses doubles, so several large amounts can round to the same value. Each estimate
    is mapped back to the exact amount with the closest rank among those that round to it.
    """
    keys = ["token", "event_date"]
    credits = materialize(
        extract_token_credits(events).select(
            "token", utc_date().alias("event_date"), "amount"
        )
    )
    rounded = F.col("amount").cast("double")
    probabilities = list(_QUANTILES.values())
    estimates = F.percentile_approx(rounded, probabilities, _RANK_ACCURACY).alias(
        "estimates"
    )
    summary = credits.groupBy(*keys).agg(F.count("*").alias("credit_count"), estimates)
    quantile_keys = [*keys, "credit_count", "quantile"]
    rank = F.sum("count").over(Window.partitionBy(*quantile_keys).orderBy("candidate"))
    reaches_target_rank = rank >= F.col("credit_count") * F.get(
        F.lit(probabilities), "quantile"
    )

    def resolve_amount(index: int) -> Column:
        candidate = F.when(F.col("quantile") == index, F.col("candidate"))
        return F.coalesce(
            F.min(F.when(F.col("is_reached"), candidate)), F.max(candidate)
        )

    return (
        join_summary(credits, summary, keys)
        .select("*", F.posexplode("estimates").alias("quantile", "estimate"))
        .filter(rounded <= F.col("estimate"))
        .groupBy(
            *quantile_keys,
            F.when(rounded == F.col("estimate"), F.col("amount")).alias("candidate"),
        )
        .count()
        .withColumn("is_reached", reaches_target_rank)
        .groupBy(*keys, "credit_count")
        .agg(
            *(
                resolve_amount(index).alias(name)
                for index, name in enumerate(_QUANTILES)
            )
        )
    )


def frequent_addresses(
    events: DataFrame, min_share: Fraction = Fraction(3, 2000)
) -> DataFrame:
    """Find addresses whose estimated share of all payload mentions is at least ``min_share``.

    Each task builds one frequent-items sketch, and the sketches are merged in two stages. The error
    is below 0.03% of all mentions, so by default every address with at least 0.2% is reported and
    none with under 0.1%.
    """
    if min_share < Fraction(1, 1000):
        raise ValueError("shares below 0.1% are within the error of the sketch")
    mentions = events.select(F.explode(field_addresses()).alias("address"))
    # Spark cannot merge zero sketches, so add a null row to guarantee at least one.
    mentions = mentions.union(events.sparkSession.sql("SELECT CAST(NULL AS string)"))
    # Upper bound on the number of addresses whose estimated share can reach min_share.
    k = 2 * int(1 / min_share)
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_ADDRESSES}), {k})"
    return (
        mentions.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(address, {_TRACKED_ADDRESSES})").alias(
                "sketch"
            ),
            F.count("address").alias("mentions"),
        )
        .agg(F.expr(top_k_sql).alias("top"), F.sum("mentions").alias("total_mentions"))
        .select(F.inline("top").alias("address", "mention_estimate"), "total_mentions")
        .filter(F.col("address").isNotNull())
        .filter(F.col("mention_estimate") >= F.col("total_mentions") * float(min_share))
    )

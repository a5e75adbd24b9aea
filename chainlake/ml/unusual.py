"""Rank transactions by anomaly score.

The model is a set of histograms (Goldstein and Dengel, "Histogram-based outlier score", 2012): one
for the event mix, and one each for size, amount and signers conditional on that mix. The score is
the sum of the four surprisals in bits, so it can be attributed to individual features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.analytics.events import extract_token_movements, get_signers
from chainlake.functions.names import event_name
from chainlake.ml.artifacts import save_table
from chainlake.operators.ordered import with_window_measures, sum_preceding
from chainlake.storage.scratch import materialize

_CONDITIONAL_FEATURES = ("size", "amount", "signers")
_PROFILE_COLUMNS = ["event_mix", *_CONDITIONAL_FEATURES]


def build_transaction_profiles(events: DataFrame) -> DataFrame:
    """Build per-transaction features: event names and binned size, largest amount and signers."""
    payer_is_signer = F.array_contains(get_signers(), F.col("payer"))
    transactions = events.groupBy("tx_id").agg(
        F.min("block_time").alias("block_time"),
        F.min("proposer").alias("proposer"),
        F.count("*").alias("event_count"),
        F.array_join(F.sort_array(F.collect_set(event_name())), ",").alias("event_mix"),
        F.max(2 * F.size(get_signers()) + payer_is_signer.cast("int")).alias("signers"),
    )
    amounts = (
        extract_token_movements(events)
        .groupBy("tx_id")
        .agg(F.max("amount").alias("largest_amount"))
    )
    return transactions.join(amounts, "tx_id", "left").withColumns(
        {
            "size": F.floor(F.log2("event_count")),
            "amount": F.coalesce(
                F.floor(F.log(4.0, F.col("largest_amount") + 1)), F.lit(-1)
            ),
        }
    )


def _score_profiles(profiles: DataFrame) -> DataFrame:
    """Compute the ``score``, top contributor (``reason``) and rank (``place``) of each profile."""

    def count_by(*columns: str) -> Column:
        return F.sum("count").over(Window.partitionBy("event_mix", *columns))

    surprisals = {
        "event_mix": F.log2(F.lit(profiles.count()) / count_by()),
        **{name: F.log2(count_by() / count_by(name)) for name in _CONDITIONAL_FEATURES},
    }
    components = (
        F.struct(bits.alias("bits"), F.lit(name).alias("name"))
        for name, bits in surprisals.items()
    )
    scored = (
        profiles.groupBy(*_PROFILE_COLUMNS)
        .count()
        .withColumn("parts", F.array(*components))
        .select(
            *_PROFILE_COLUMNS,
            "count",
            F.expr("aggregate(parts.bits, 0D, (so_far, bits) -> so_far + bits)").alias(
                "score"
            ),
            F.array_max("parts")["name"].alias("reason"),
        )
        .withColumn("normality", -F.col("score"))
    )
    ranked = with_window_measures(
        scored, [], ["normality", *_PROFILE_COLUMNS], ahead=sum_preceding("count")
    )
    return ranked.select(
        *_PROFILE_COLUMNS,
        "count",
        "score",
        "reason",
        (F.col("ahead") + 1).alias("place"),
    )


def score_transactions(events: DataFrame, folder: str) -> DataFrame:
    """Score and rank transactions. ``place`` 1 is the most anomalous; identical profiles tie."""
    profiles = materialize(build_transaction_profiles(events))
    return profiles.join(
        save_table(_score_profiles(profiles), folder, "model"), _PROFILE_COLUMNS
    ).select(
        "tx_id",
        "block_time",
        "proposer",
        "event_mix",
        "event_count",
        "largest_amount",
        "score",
        "reason",
        "place",
    )

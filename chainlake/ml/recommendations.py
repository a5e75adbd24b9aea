"""Recommend contracts to accounts using item-based collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.analytics.volume import get_contract_audiences, extract_contract_usage
from chainlake.functions.dates import utc_midnight_seconds
from chainlake.ml.artifacts import get_holdout_start, save_table
from chainlake.operators.ordered import number_rows
from chainlake.operators.overlap import compute_set_overlaps
from chainlake.storage.scratch import materialize

# Smoothing prior: shrink a contract's affinities by adding this many users with average usage.
_PRIOR_USERS = 20


def _compute_affinities(audiences: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute the positive affinities from each ``used`` contract to other contracts.

    Affinity is the smoothed excess of the co-usage rate over the other contract's popularity.
    """
    symmetric_pairs = """inline(array(
        named_struct('used', owner_a, 'contract', owner_b),
        named_struct('used', owner_b, 'contract', owner_a)))"""
    affinity = F.expr(f"(shared - used_by * popularity) / (used_by + {_PRIOR_USERS})")
    return (
        compute_set_overlaps(audiences)
        .selectExpr(symmetric_pairs, "shared")
        .join(contracts.selectExpr("contract AS used", "users AS used_by"), "used")
        .join(contracts, "contract")
        .withColumn("affinity", affinity)
        .filter("affinity > 0")
        .select("used", "contract", "popularity", "affinity")
    )


def recommend_contracts(events: DataFrame, folder: str, places: int = 5) -> DataFrame:
    """Recommend the top ``places`` unused contracts per account, holding out the latest week.

    This is a sparse item-to-item model. A contract's score is its popularity (share of all
    accounts) plus its affinity to each contract in the account's history. Contracts with no
    affinity are scored on popularity alone, so adding just enough of the most popular ones as
    candidates gives the exact top N without a cross join of accounts and contracts.
    """
    is_training = F.col("block_time") < utc_midnight_seconds(get_holdout_start(events))
    audiences = get_contract_audiences(
        extract_contract_usage(events.filter(is_training))
    )
    history = audiences.toDF("contract", "account")
    accounts = history.groupBy("account").agg(F.count("*").alias("used_count"))
    user_counts = history.groupBy("contract").agg(F.count("*").alias("users"))
    contracts = materialize(
        number_rows(
            user_counts.withColumn("rarity", -F.col("users")),
            [],
            ["rarity", "contract"],
            "rank",
        ).withColumn("popularity", F.col("users") / accounts.agg(F.count("*")).scalar())
    )
    model = save_table(_compute_affinities(audiences, contracts), folder, "model")
    affinity_candidates = history.withColumnRenamed("contract", "used").join(
        model, "used"
    )
    popular_candidates = accounts.withColumn(
        "rank", F.explode(F.sequence(F.lit(0), F.col("used_count") + places - 1))
    ).join(contracts, "rank")
    rank_window = Window.partitionBy("account").orderBy(F.desc("score"), "contract")
    recommendations = save_table(
        affinity_candidates.unionByName(popular_candidates, allowMissingColumns=True)
        .groupBy("account", "contract")
        .agg((F.max("popularity") + F.zeroifnull(F.sum("affinity"))).alias("score"))
        .join(history, ["account", "contract"], "left_anti")
        .select(
            "account",
            F.row_number().over(rank_window).alias("place"),
            "contract",
            "score",
        )
        .filter(F.col("place") <= places),
        folder,
        "recommendations",
    )
    holdout_usage = extract_contract_usage(events.filter(~is_training)).selectExpr(
        "proposer AS account", "contract", "true AS hit"
    )
    metrics = recommendations.join(
        holdout_usage.distinct(), ["account", "contract"], "left"
    ).agg(
        F.count("*").alias("recommendations"),
        F.count("hit").alias("hits"),
        F.try_divide(F.count("hit"), F.count("*")).alias("hit_rate"),
    )
    save_table(metrics, folder, "metrics")
    return recommendations

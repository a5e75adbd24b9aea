"""Fit a price model for collectibles and predict the latest week's sale prices.

The log price is a sum of market, collection, rarity tier and item effects. Each effect is the mean
residual after the preceding effects, shrunk towards 0 when there are few sales. The model is stored
as tables, so it scales to any number of collections or items. Unseen collections and items get an
effect of 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.analytics.events import (
    PURCHASED,
    extract_item_mints,
    extract_market_events,
)
from chainlake.functions.dates import utc_midnight_seconds
from chainlake.ml.artifacts import get_holdout_start, save_table
from chainlake.operators.joins import join_summary
from chainlake.storage.scratch import materialize

_ITEM_KEYS = ["collection", "item_id"]


@dataclass(frozen=True)
class _Effect:
    """An effect grouped by ``keys``, regularized with ``prior_sales`` pseudo-observations of 0."""

    name: str
    keys: list[str]
    prior_sales: float


_EFFECTS = (
    _Effect("collection", ["collection"], 0.5),
    _Effect("tier", ["tier"], 2),
    _Effect("item", _ITEM_KEYS, 1),
)


def _prepare_sales(events: DataFrame) -> DataFrame:
    tiers = (
        extract_item_mints(events).groupBy(*_ITEM_KEYS).agg(F.min("tier").alias("tier"))
    )
    sales = (
        extract_market_events(events, [PURCHASED], [*_ITEM_KEYS, "price"])
        .filter("price > 0")
        .dropna()
    )
    return join_summary(sales, tiers, _ITEM_KEYS, "left").selectExpr(
        "tx_id",
        *_ITEM_KEYS,
        "price",
        "block_time",
        "nvl(tier, '') AS tier",
        "ln(price) AS log_price",
    )


def _add_effect(sales: DataFrame, effect: _Effect, estimates: DataFrame) -> DataFrame:
    joined = sales.join(estimates, effect.keys, "left")
    return joined.withColumn("fitted", F.col("fitted") + F.zeroifnull("effect")).drop(
        "effect"
    )


def appraise_sales(events: DataFrame, folder: str) -> DataFrame:
    """Predict the price of each sale in the holdout (latest) week, training on earlier sales.

    The effects are saved under ``model`` and reloaded for prediction. ``metrics`` reports the
    log-price RMSE of the model and of a baseline that always predicts the training mean.
    """
    sales = materialize(_prepare_sales(events))
    is_training = F.col("block_time") < utc_midnight_seconds(get_holdout_start(events))
    market_effect = sales.filter(is_training).agg(F.avg("log_price").alias("effect"))
    (mean_log_price,) = save_table(market_effect, folder, "model/market").first()
    baseline = F.lit(mean_log_price).cast("double")
    sales = sales.withColumn("fitted", baseline)
    for effect in _EFFECTS:
        shrunk_mean = F.sum(F.col("log_price") - F.col("fitted")) / (
            F.count("*") + effect.prior_sales
        )
        estimates = (
            sales.filter(is_training)
            .groupBy(*effect.keys)
            .agg(shrunk_mean.alias("effect"))
        )
        sales = _add_effect(
            sales, effect, save_table(estimates, folder, f"model/{effect.name}")
        )
    predictions = sales.filter(~is_training).withColumn(
        "predicted_price", F.exp("fitted")
    )
    predictions = save_table(predictions, folder, "appraisals")
    metrics = predictions.agg(
        F.count("*").alias("test_sales"),
        F.sqrt(F.avg((F.col("log_price") - F.col("fitted")) ** 2)).alias("log_rmse"),
        F.sqrt(F.avg((F.col("log_price") - baseline) ** 2)).alias("baseline_log_rmse"),
    )
    save_table(metrics, folder, "metrics")
    return predictions.select("tx_id", *_ITEM_KEYS, "price", "predicted_price")

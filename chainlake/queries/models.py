"""Queries that train a model in the shared scratch space and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlake.ml import (
    automation,
    forecast,
    prices,
    recommendations,
    segments,
    unusual,
)
from chainlake.queries.inputs import read_events
from chainlake.sources.tables import read_table
from chainlake.storage.scratch import ScratchDir


def classify_automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account by how likely it is to be automated."""
    events = read_events(spark, data_dir)
    labels = read_table(spark, data_dir, "account_labels")
    return automation.classify_accounts(events, labels, ScratchDir(spark).path)


def segment_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five activity segments."""
    events = read_events(spark, data_dir)
    return segments.segment_accounts(events, ScratchDir(spark).path)


def predict_purchase_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's sales with prices predicted from earlier sales."""
    events = read_events(spark, data_dir)
    return prices.appraise_sales(events, ScratchDir(spark).path)


def recommend_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five contracts to each account, excluding those it has already used."""
    events = read_events(spark, data_dir)
    return recommendations.recommend_contracts(events, ScratchDir(spark).path)


def forecast_contract_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's actual and forecast daily volume for the latest week."""
    events = read_events(spark, data_dir)
    return forecast.forecast_volume(events, ScratchDir(spark).path)


def score_unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transactions by an anomaly score based on their events, amounts and signers."""
    events = read_events(spark, data_dir)
    return unusual.score_transactions(events, ScratchDir(spark).path)

"""Cluster accounts into activity segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions.dates import utc_date
from chainlake.functions.names import contract
from chainlake.ml.artifacts import save_table
from chainlake.storage.scratch import materialize

COUNT_COLUMNS = ("event_count", "tx_count", "day_count", "contract_count")


def count_account_activity(events: DataFrame) -> DataFrame:
    """Count events and distinct transactions, days and contracts per proposer."""
    return events.groupBy(F.col("proposer").alias("account")).agg(
        F.count("*").alias("event_count"),
        F.countDistinct("tx_id").alias("tx_count"),
        F.countDistinct(utc_date()).alias("day_count"),
        F.countDistinct(contract()).alias("contract_count"),
    )


def segment_accounts(
    events: DataFrame, folder: str, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster accounts with k-means on their log-transformed activity counts.

    Most accounts share a few feature vectors, so the model is fitted to the distinct points,
    weighted by account count. This optimizes the same objective on far fewer rows. Each segment's
    size and centroid are saved as ``segments``.
    """
    accounts = materialize(count_account_activity(events))
    features = array_to_vector(F.array(*map(F.log, COUNT_COLUMNS)))
    distinct_points = materialize(accounts.groupBy(*COUNT_COLUMNS).count()).withColumn(
        "features", features
    )
    k = min(segments, distinct_points.count())
    if k < 2:
        assignments = accounts.withColumn("segment", F.lit(0))
    else:
        k_means = KMeans(
            k=k, seed=seed, maxIter=100, weightCol="count", predictionCol="segment"
        )
        assignments = k_means.fit(distinct_points).transform(
            accounts.withColumn("features", features)
        )
    centroid_columns = (
        F.avg(F.log(name)).alias(f"log_{name}") for name in COUNT_COLUMNS
    )
    summary = assignments.groupBy("segment").agg(
        F.count("*").alias("size"), *centroid_columns
    )
    save_table(summary, folder, "segments")
    return assignments.drop("features")

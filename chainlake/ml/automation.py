"""Train a classifier on labelled accounts to detect automated accounts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.analytics import events as typed
from chainlake.functions.dates import DAY, utc_date
from chainlake.functions.names import has_event_name
from chainlake.ml.artifacts import save_table
from chainlake.operators.ordered import with_window_measures, sum_preceding
from chainlake.storage.scratch import materialize


def build_behaviour_features(events: DataFrame) -> DataFrame:
    """Build a ``features`` array per proposer from volume, event types, time of day and payer."""
    time_angle = F.pmod("block_time", F.lit(DAY)) * (2 * F.pi() / DAY)
    tx_features = {
        "self_paid": F.col("payer") == F.col("proposer"),
        "swaps": has_event_name(typed.SWAPPED),
        "moves": has_event_name(typed.DEBITED, typed.CREDITED),
        "collects": has_event_name(typed.ITEM_MINTED, typed.ITEM_RECEIVED),
        "trades": F.col("event_type").isin(
            typed.LISTED, typed.PURCHASED, typed.DELISTED
        ),
        "clock_x": F.cos(time_angle),
        "clock_y": F.sin(time_angle),
    }
    transactions = events.groupBy(
        "proposer", utc_date().alias("event_date"), "tx_id"
    ).agg(
        F.count("*").alias("events"),
        *(
            F.max(feature.cast("double")).alias(name)
            for name, feature in tx_features.items()
        ),
    )
    features = F.array(
        F.log(F.count("*")),
        F.log(F.countDistinct("event_date")),
        F.log(F.avg("events")),
        F.hypot(F.avg("clock_x"), F.avg("clock_y")),
        *(F.avg(name) for name in tx_features),
    )
    return transactions.groupBy(F.col("proposer").alias("account")).agg(
        features.alias("features")
    )


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per labelled account, or null if its labels conflict."""
    consistent_label = F.when(
        F.min("automated") == F.max("automated"), F.min("automated")
    )
    return labels.groupBy(F.col("address").alias("account")).agg(
        consistent_label.alias("label")
    )


def compute_roc_auc(scores: DataFrame) -> DataFrame:
    """Return one row with the class counts and exact ROC AUC. Tied pairs count as 0.5."""
    counts_by_score = scores.groupBy("score").agg(
        F.count_if("label").alias("positives"),
        F.count_if(~F.col("label")).alias("negatives"),
    )
    concordant_pairs = F.expr("sum(positives * (lower + negatives / 2))")
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return with_window_measures(
        counts_by_score, [], ["score"], lower=sum_preceding("negatives")
    ).agg(
        F.zeroifnull(F.sum("positives")).alias("positives"),
        F.zeroifnull(F.sum("negatives")).alias("negatives"),
        F.try_divide(concordant_pairs, total_pairs).alias("area_under_roc"),
    )


def classify_accounts(events: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Predict the probability that each proposer is automated, using logistic regression.

    Labelled accounts whose address ends in 0 to 3 form the test set and only affect ``metrics``.
    The model is saved as ``model`` and reloaded for scoring. If the training set does not contain
    both classes, no model is trained and every account scores 0.5.
    """
    subset = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("account").rlike(r"[0-3]\z"), "test")
        .otherwise("train")
    )
    accounts = materialize(
        build_behaviour_features(events).join(
            get_consistent_labels(labels), "account", "left"
        )
    )
    features = array_to_vector(F.col("features"))
    accounts = accounts.withColumns({"subset": subset, "features": features})
    train = accounts.filter("subset = 'train'").select(
        "features", F.col("label").cast("double")
    )
    if train.select("label").distinct().count() == 2:
        LogisticRegression(regParam=0.02, maxIter=25, tol=1e-4).fit(train).save(
            f"{folder}/model"
        )
        model = LogisticRegressionModel.load(f"{folder}/model")
        scored = model.transform(accounts).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        scored = accounts.withColumn("score", F.lit(0.5))
    scores = save_table(
        scored.select("account", "subset", "label", "score"), folder, "scores"
    )
    save_table(compute_roc_auc(scores.filter("subset = 'test'")), folder, "metrics")
    return scores

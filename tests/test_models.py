"""Tests for model accuracy on holdout data and for data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlake.analytics.events import PURCHASED
from chainlake.analytics.volume import extract_contract_usage
from chainlake.functions.dates import DAY
from chainlake.ml import (
    automation,
    forecast,
    prices,
    recommendations,
    segments,
    unusual,
)
from chainlake.ml.artifacts import get_holdout_start
from chainlake.sources.tables import read_table
from tests.builders import NOON, make_event, create_df, make_text_payload
from tests.support import data_dir, rows


@pytest.fixture
def events(spark):
    return read_table(spark, data_dir("sf0.1"), "raw_events")


def read_metrics(spark, model_dir):
    return spark.read.parquet(f"{model_dir}/metrics").first()


def test_account_classifier_meets_auc_threshold_without_label_leakage(
    spark, events, tmp_path
):
    labels = read_table(spark, data_dir("sf0.1"), "account_labels")
    scores = automation.classify_accounts(events, labels, f"{tmp_path}/a")
    test_pdf = scores.where("subset = 'test'").toPandas()
    is_positive = test_pdf.label.astype(bool)
    margins = np.subtract.outer(
        test_pdf.score[is_positive].to_numpy(), test_pdf.score[~is_positive].to_numpy()
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc >= 0.8
    assert read_metrics(spark, f"{tmp_path}/a").area_under_roc == pytest.approx(auc)
    flipped_labels = labels.withColumn(
        "automated", F.expr("automated != (address RLIKE '[0-3]$')")
    )
    retrained_scores = automation.classify_accounts(
        events, flipped_labels, f"{tmp_path}/b"
    )
    original_scores = dict(rows(scores, "account", "score"))
    assert dict(rows(retrained_scores, "account", "score")) == pytest.approx(
        original_scores
    )


def test_single_class_gives_equal_scores_and_conflicting_labels_are_ignored(
    spark, tmp_path
):
    events = create_df(
        spark, [make_event(proposer=a) for a in ("a0", "a4", "a5", "a6")], "raw_events"
    )
    label_rows = [
        ("a0", False),
        ("a4", True),
        ("a4", None),
        ("a5", True),
        ("a5", False),
    ]
    labels = create_df(spark, [*label_rows, ("z", False)], "account_labels")
    assert rows(automation.classify_accounts(events, labels, str(tmp_path))) == [
        ("a0", "test", False, 0.5),
        ("a4", "train", True, 0.5),
        ("a5", "unlabelled", None, 0.5),
        ("a6", "unlabelled", None, 0.5),
    ]


def test_segments_are_non_empty_with_low_within_cluster_variance(
    spark, events, tmp_path
):
    result = segments.segment_accounts(events, str(tmp_path)).toPandas()
    points = np.log(result[list(segments.COUNT_COLUMNS)].to_numpy())
    centroids = np.array([points[result.segment == n].mean(axis=0) for n in range(5)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), result.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.99
    assert (
        assigned_sq_distances.sum() <= 0.2 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert result.event_count.sum() == events.count()
    saved_segments = spark.read.parquet(f"{tmp_path}/segments")
    assert (
        dict(rows(saved_segments, "segment", "size"))
        == result.segment.value_counts().to_dict()
    )


def test_segmentation_handles_fewer_points_than_segments(spark, tmp_path):
    events = create_df(
        spark, [make_event(proposer=name) for name in "abcc"], "raw_events"
    )
    segment_by_account = dict(
        rows(segments.segment_accounts(events, str(tmp_path)), "account", "segment")
    )
    assert segment_by_account["a"] == segment_by_account["b"] != segment_by_account["c"]


def test_price_model_beats_market_mean_baseline(spark, events, tmp_path):
    predictions = prices.appraise_sales(events, str(tmp_path)).toPandas()
    log_rmse = np.sqrt(
        (
            np.log(predictions.price.astype(float) / predictions.predicted_price) ** 2
        ).mean()
    )
    assert read_metrics(spark, tmp_path).log_rmse == pytest.approx(log_rmse)
    assert log_rmse <= 0.6 * read_metrics(spark, tmp_path).baseline_log_rmse


def test_price_model_does_not_train_on_holdout_week(spark, tmp_path):
    def make_sale(collection, price, day):
        payload = make_text_payload(collection=collection, item="1", price=price)
        return make_event(PURCHASED, payload, block_time=NOON + day * DAY)

    holdout_sales = [
        make_sale("old", "900", 1),
        make_sale("unseen", "0.1", 7),
        make_sale("old", "0", 7),
    ]
    sales = create_df(spark, [make_sale("old", "4", 0), *holdout_sales], "raw_events")
    predictions = prices.appraise_sales(sales, f"{tmp_path}/a")
    assert rows(predictions, "predicted_price") == [(pytest.approx(4),)] * 2
    untrained_predictions = prices.appraise_sales(
        create_df(spark, holdout_sales, "raw_events"), f"{tmp_path}/b"
    )
    assert rows(untrained_predictions, "predicted_price") == [(None,)] * 2


def test_recommendations_are_unseen_ranked_and_beat_random_baseline(
    spark, events, tmp_path
):
    result = recommendations.recommend_contracts(events, str(tmp_path)).toPandas()
    usage = extract_contract_usage(events).distinct().toPandas()
    is_train = usage.event_date < get_holdout_start(events)
    train_contracts = usage[is_train].groupby("proposer").contract.agg(set)
    holdout_contracts = usage[~is_train].groupby("proposer").contract.agg(set)
    catalog = set(usage[is_train].contract)
    hits = 0
    baseline_hits = 0
    recs_by_account = (
        result.sort_values("place").groupby("account").agg(list).to_dict("index")
    )
    for account, seen in train_contracts.items():
        candidates = catalog - seen
        recs = recs_by_account.get(account, dict.fromkeys(result.columns, []))
        assert recs["place"] == list(range(1, min(5, len(candidates)) + 1))
        assert len(set(recs["contract"]) & candidates) == len(recs["place"])
        assert recs["score"] == sorted(recs["score"], reverse=True)
        adopted = holdout_contracts.get(account, set()) & candidates
        hits += len(adopted & set(recs["contract"]))
        baseline_hits += len(adopted) * len(recs["place"]) / max(len(candidates), 1)
    assert read_metrics(spark, tmp_path).hits == hits >= 2 * baseline_hits


def test_recommendations_are_limited_to_available_candidates(spark, tmp_path):
    usage = [("all", name, 0) for name in "ABC"] + [("one", "A", 0), ("new", "D", 7)]
    events = [
        make_event(f"{c}.E", proposer=a, block_time=NOON + day * DAY)
        for a, c, day in usage
    ]
    result = recommendations.recommend_contracts(
        create_df(spark, events, "raw_events"), str(tmp_path)
    )
    assert rows(result, "account", "place", "contract") == [
        ("one", 1, "B"),
        ("one", 2, "C"),
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, events, tmp_path):
    predictions = forecast.forecast_volume(events, str(tmp_path)).toPandas()
    absolute_error = (predictions.actual_count - predictions.forecast).abs().sum()
    assert read_metrics(spark, tmp_path).absolute_error == pytest.approx(absolute_error)
    assert absolute_error <= 0.9 * read_metrics(spark, tmp_path).baseline_absolute_error
    assert set(predictions.groupby("contract").size()) == {7}


def test_forecast_does_not_train_on_holdout_week(spark, tmp_path):
    contract_days = (
        [("Old", 0)] * 2 + [("Old", 1)] * 2 + [("Old", 8)] * 50 + [("New", 5)]
    )
    events = [
        make_event(f"{name}.E", block_time=NOON + day * DAY)
        for name, day in contract_days
    ]
    predictions = forecast.forecast_volume(
        create_df(spark, events, "raw_events"), str(tmp_path)
    )
    holdout_rows = rows(predictions, "contract", "actual_count", "forecast")
    assert holdout_rows == [("Old", 0, 2)] * 6 + [("Old", 50, 2)]


def test_forecast_uses_early_days_of_long_history(spark, tmp_path):
    contract_days = [("Even", day) for day in range(100)]
    contract_days += [
        ("Once busy", day) for day in range(100) for _ in range(30 if day < 65 else 1)
    ]
    events = [
        make_event(f"{name}.E", block_time=NOON + day * DAY)
        for name, day in contract_days
    ]
    predictions = forecast.forecast_volume(
        create_df(spark, events, "raw_events"), str(tmp_path)
    )
    weekly_totals = dict(rows(predictions.groupBy("contract").sum("forecast")))
    assert weekly_totals["Once busy"] > 2 * weekly_totals["Even"] > 0


def test_injected_anomalies_rank_first_with_expected_reasons(spark, tmp_path):
    def make_payment(tx_id, amount="5", **overrides):
        return make_event(
            "Coin.Debited", make_text_payload(amount=amount), tx_id=tx_id, **overrides
        )

    events = [make_payment(str(n), str(4 + n % 9)) for n in range(200)]
    events += [make_event("Game.Played", tx_id=f"game{n}") for n in range(100)]
    events += [
        make_payment("huge", "90000000"),
        make_payment("crowd", authorizers="a,b,c,d"),
    ]
    events += [make_payment("long")] * 40 + [
        make_payment("mixed"),
        make_event("Game.Played", tx_id="mixed"),
    ]
    scores = unusual.score_transactions(
        create_df(spark, events, "raw_events"), str(tmp_path)
    )
    assert scores.count() == 304
    assert rows(scores.where("place <= 4"), "tx_id", "reason") == [
        ("crowd", "signers"),
        ("huge", "amount"),
        ("long", "size"),
        ("mixed", "event_mix"),
    ]

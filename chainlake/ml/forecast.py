"""Forecast each contract's daily event volume a week ahead."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.analytics.volume import compute_daily_volume, fill_missing_dates
from chainlake.ml.artifacts import HOLDOUT_DAYS, get_holdout_start, save_table
from chainlake.storage.scratch import materialize


def _compute_weighted_medians(daily_counts: DataFrame) -> DataFrame:
    """Compute each contract's ``level`` as the median of ``adjusted``, weighted by ``weight``."""
    contract_window = Window.partitionBy("contract")
    half_weight = F.sum("weight").over(contract_window) / 2

    def get_median_candidate(order: Column) -> Column:
        return F.when(
            F.sum("weight").over(contract_window.orderBy(order)) >= half_weight,
            F.col("adjusted"),
        )

    candidates = {
        "upper": get_median_candidate(F.asc("adjusted")),
        "lower": get_median_candidate(F.desc("adjusted")),
    }
    level = F.zeroifnull((F.min("upper") + F.max("lower")) / 2).alias("level")
    return daily_counts.withColumns(candidates).groupBy("contract").agg(level)


def forecast_volume(
    events: DataFrame, folder: str, half_life_days: float = 90
) -> DataFrame:
    """Forecast the holdout (latest) week for each contract seen in the training period.

    The forecast is the contract's level times a weekday factor. Factors are pooled across contracts
    because most have too little volume to estimate their own weekly seasonality. The level is the
    weighted median of the seasonally adjusted counts of all training days, so it is robust to
    one-day spikes. Weights halve every ``half_life_days``, and days before a contract's first event
    are excluded. ``metrics`` reports the absolute error of the forecast and of a seasonal naive
    baseline that repeats the previous week.
    """
    holdout_start = get_holdout_start(events)
    is_training = F.col("event_date") < holdout_start
    volume = compute_daily_volume(events)
    eligible_volume = volume.join(
        volume.filter(is_training).select("contract"), "contract", "left_semi"
    )
    first_date = volume.agg(F.min("event_date")).scalar()
    date_window = Window.partitionBy("contract").orderBy("event_date")
    daily_counts = materialize(
        fill_missing_dates(
            eligible_volume,
            first_date,
            F.lit(holdout_start + timedelta(days=HOLDOUT_DAYS - 1)),
        ).withColumns(
            {
                "weekday": F.weekday("event_date"),
                "week_before": F.lag("event_count", 7, 0).over(date_window),
                "has_begun": F.max("event_count").over(date_window) > 0,
            }
        )
    )
    training = daily_counts.filter(is_training)
    factor = F.try_divide(
        F.avg("event_count"), training.agg(F.avg("event_count")).scalar()
    )
    weekday_factors = save_table(
        training.groupBy("weekday").agg(factor.alias("factor")),
        folder,
        "model/weekdays",
    )
    weight = F.pow(0.5, F.datediff(F.lit(holdout_start), "event_date") / half_life_days)
    weighted_counts = training.join(weekday_factors, "weekday").select(
        "contract",
        F.try_divide("event_count", "factor").alias("adjusted"),
        F.when(F.col("has_begun") & (F.col("factor") > 0), weight).alias("weight"),
    )
    levels = save_table(
        _compute_weighted_medians(weighted_counts), folder, "model/levels"
    )
    forecasts = (
        daily_counts.filter(~is_training)
        .join(levels, "contract")
        .join(weekday_factors, "weekday", "left")
        .withColumn("forecast", F.col("level") * F.coalesce("factor", F.lit(1.0)))
        .withColumnRenamed("event_count", "actual_count")
    )
    metrics = forecasts.agg(
        F.expr("sum(abs(actual_count - forecast))").alias("absolute_error"),
        F.expr("sum(abs(actual_count - week_before))").alias("baseline_absolute_error"),
    )
    save_table(metrics, folder, "metrics")
    return forecasts.select("contract", "event_date", "actual_count", "forecast")

"""Account reports: activity, retention, fees, onboarding and address mentions.

Rows are deduplicated per account and day (or week) before window functions are applied, so
high-volume accounts such as bots do not skew the window partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.analytics import events as typed
from chainlake.analytics.volume import extract_contract_usage
from chainlake.functions.dates import utc_date, week_start
from chainlake.functions.payload import field_addresses
from chainlake.functions.text import split_authorizers
from chainlake.operators.joins import aggregate_joined
from chainlake.storage.scratch import materialize


def daily_active(events: DataFrame) -> DataFrame:
    """Compute exact daily counts of active, new, trailing 7-day and cumulative signers.

    Each active day contributes to the weekly count for seven days, or until the account's next
    active day. These intervals never overlap, so a sum can replace a distinct count.
    """
    activity = events.select(
        utc_date().alias("active_date"), F.explode(typed.get_signers()).alias("account")
    ).distinct()
    window = Window.partitionBy("account").orderBy("active_date")
    span_days = F.least(
        F.datediff(F.lead("active_date").over(window), "active_date"), F.lit(7)
    )
    is_new = F.lag("active_date").over(window).isNull()
    daily_counts = (
        activity.select("active_date", span_days.alias("span"), is_new.alias("is_new"))
        .groupBy("active_date", "span", "is_new")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .groupBy(F.date_add("active_date", F.col("age")).alias("event_date"))
        .agg(
            F.expr("sum(if(age = 0, count, 0))").alias("active_accounts"),
            F.expr("sum(if(age = 0 AND is_new, count, 0))").alias("new_accounts"),
            F.sum("count").alias("weekly_accounts"),
        )
        .filter("active_accounts > 0")
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    running_window = Window.orderBy("event_date")
    return daily_counts.withColumn(
        "total_accounts", F.sum("new_accounts").over(running_window)
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly cohort retention per contract, grouping proposers by first active week."""
    weekly_usage = extract_contract_usage(events).select(
        "contract", "proposer", week_start("event_date").alias("week")
    )
    cohort_week = F.min("week").over(Window.partitionBy("contract", "proposer"))
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohort_size = F.max("active_accounts").over(
        Window.partitionBy("contract", "cohort_week")
    )
    return (
        weekly_usage.distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("contract", "cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_accounts"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_accounts") / F.col("cohort_size"))
    )


def fee_payers(events: DataFrame) -> DataFrame:
    """Aggregate transactions and fees per payer, in total and sponsored (payer is not a signer)."""
    payer = F.col("payer")
    is_sponsored = (payer != F.col("proposer")) & ~F.array_contains(
        split_authorizers(), payer
    )
    members = F.explode(F.create_map(F.lit(True), "tx_id", F.lit(False), "proposer"))
    counts = (
        events.select(
            "payer", is_sponsored.alias("sponsored"), members.alias("is_tx", "member")
        )
        .groupBy("payer", "is_tx", "member")
        .agg(F.max("sponsored").alias("sponsored"))
        .groupBy("payer")
        .agg(
            F.expr("count_if(is_tx)").alias("tx_count"),
            F.expr("count_if(sponsored AND is_tx)").alias("sponsored_txs"),
            F.expr("count_if(sponsored AND NOT is_tx)").alias("sponsored_accounts"),
        )
    )
    fees = (
        typed.extract_fee_charges(events)
        .groupBy("payer")
        .agg(
            typed.sum_amounts("fee").alias("fees"),
            typed.sum_amounts(F.when(is_sponsored, F.col("fee"))).alias(
                "sponsored_fees"
            ),
        )
    )
    zero_filled_fees = {name: F.zeroifnull(name) for name in ("fees", "sponsored_fees")}
    return counts.join(fees, "payer", "left").withColumns(zero_filled_fees)


def onboarding_funnel(events: DataFrame) -> DataFrame:
    """Count each day's new accounts by funnel stage: opened, funded, transacted and purchased.

    An account reaches a stage only through an event at or after it reached the previous stage.
    """
    purchases = typed.extract_market_events(events, [typed.PURCHASED], ["buyer"])
    events_by_stage = {
        "funded_accounts": typed.extract_token_credits(events).filter("amount > 0"),
        "active_accounts": events.withColumnRenamed("proposer", "account"),
        "buying_accounts": purchases.withColumnRenamed("buyer", "account"),
    }
    stage_accounts = materialize(
        typed.extract_account_openings(events)
        .groupBy("account")
        .agg(F.min("block_time").alias("since"))
        .withColumn("opened_date", utc_date("since"))
    )
    funnel = stage_accounts.select(
        "opened_date", F.lit("opened_accounts").alias("stage")
    )
    for stage, stage_events in events_by_stage.items():
        joined = stage_events.select("account", "block_time").join(
            stage_accounts, "account"
        )
        first_time = F.min("block_time").alias("since")
        stage_accounts = materialize(
            aggregate_joined(
                joined.filter("block_time >= since"),
                ["account", "opened_date"],
                first_time,
            )
        )
        funnel = funnel.union(stage_accounts.select("opened_date", F.lit(stage)))
    stage_names = ("opened_accounts", *events_by_stage)
    stage_counts = (
        F.count_if(F.col("stage") == name).alias(name) for name in stage_names
    )
    return funnel.groupBy("opened_date").agg(*stage_counts)


def address_mentions(events: DataFrame) -> DataFrame:
    """Return the event count and first and last block time per account, event type and role."""

    def normalize_address(address: Column | str) -> Column:
        return typed.account(F.lower(address))

    roles = {
        "proposer": F.array(normalize_address("proposer")),
        "payer": F.array(normalize_address("payer")),
        "authorizer": F.array_distinct(
            F.transform(split_authorizers(), normalize_address)
        ),
        "field": F.array_distinct(F.transform(field_addresses(), normalize_address)),
    }
    return (
        events.select(
            "event_type", "block_time", *(roles[name].alias(name) for name in roles)
        )
        .unpivot(["event_type", "block_time"], list(roles), "mentioned_as", "accounts")
        .withColumn("account", F.explode_outer("accounts"))
        .filter("account IS NOT NULL")
        .groupBy("account", "event_type", "mentioned_as")
        .agg(
            F.count("*").alias("event_count"),
            F.min("block_time").alias("first_time"),
            F.max("block_time").alias("last_time"),
        )
    )


def write_address_index(events: DataFrame, path: str) -> DataFrame:
    """Write address mentions as Parquet to the new directory ``path`` and read them back.

    Rows are range-partitioned and sorted by account, so account filters skip most row groups.
    """
    index = address_mentions(events)
    sort_columns = ("account", "event_type")
    index.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    ).write.parquet(path)
    return events.sparkSession.read.schema(index.schema).parquet(path)

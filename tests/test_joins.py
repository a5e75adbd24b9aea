"""Tests for skewed joins: a hot key with a third of the rows must be split across tasks."""

import pytest
from pyspark.sql import functions as F

from chainlake.operators.joins import (
    aggregate_joined,
    broadcast_if_small,
    prune_files_by_key,
    join_summary,
    tiled_join,
)
from chainlake.operators.records import with_transactions
from chainlake.session import overridden
from tests.support import data_files, rows

NUM_ROWS = 60_000

# Scale Spark's broadcast and skew thresholds down to the size of the test data.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark):
    with overridden(spark, SMALL_CLUSTER_CONF):
        ids_df = spark.range(0, NUM_ROWS, numPartitions=4)
        yield ids_df.selectExpr("id", "string(if(id % 3 = 0, 0, id % 1000)) AS tx_id")


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_join_summary_uses_skew_join(skewed, capsys):
    joined_df = join_summary(skewed, skewed.groupBy("tx_id").count(), ["tx_id"])
    assert "skew=true" in get_final_plan(joined_df, capsys)


def test_aggregation_on_join_key_uses_skew_join(spark, skewed, capsys):
    joined_df = skewed.join(
        spark.range(1000).selectExpr("string(id) AS tx_id"), "tx_id"
    )
    totals_df = aggregate_joined(joined_df, ["tx_id"], F.sum("id").alias("total"))
    assert "skew=true" in get_final_plan(totals_df, capsys)
    assert sum(total for _, total in totals_df.collect()) == sum(range(NUM_ROWS))


def test_hot_transaction_lookup_uses_skew_join(spark, skewed, capsys):
    transactions_df = spark.range(1000).selectExpr(
        "string(id) AS tx_id",
        "hex(id) AS proposer",
        "bin(id) AS payer",
        "array('') AS authorizers",
    )
    assert "skew=true" in get_final_plan(
        with_transactions(skewed, transactions_df), capsys
    )


@pytest.mark.parametrize(("max_rows", "broadcast"), [(1000, True), (999, False)])
def test_broadcasts_only_within_row_limit(spark, skewed, capsys, max_rows, broadcast):
    joined_df = skewed.join(broadcast_if_small(spark.range(1000), max_rows), "id")
    assert ("BroadcastHashJoin" in get_final_plan(joined_df, capsys)) == broadcast


def test_tiled_join_returns_all_pairs_and_splits_hot_key_across_tasks(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr("chainlake.operators.joins.TILE_SIDE", 10)
    left_df = skewed.filter("id < 300")
    right_df = skewed.filter("id < 450").selectExpr("tx_id", "id DIV 6 AS copied")
    joined_df = tiled_join(left_df, right_df, ["tx_id"])
    assert rows(joined_df) == rows(left_df.join(right_df, "tx_id"))
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 10


def test_file_pruning_reads_only_files_with_matching_keys(spark, tmp_path):
    spark.range(0, 40, numPartitions=4).write.parquet(f"{tmp_path}/with space")
    source_df = spark.read.parquet(f"{tmp_path}/with space")
    keys_df = spark.range(12, 14)
    assert prune_files_by_key(source_df.union(source_df), keys_df, "id").count() == 80
    assert prune_files_by_key(source_df, keys_df.filter("false"), "id").isEmpty()
    pruned_df = prune_files_by_key(source_df.selectExpr("id + 1 AS id"), keys_df, "id")
    # Corrupt a file on purpose to verify that the pruned scan never opens it.
    data_files(tmp_path)[0].write_bytes(b"damaged")
    assert rows(pruned_df) == [(number,) for number in range(11, 21)]

"""Test large-corpus execution: shuffle joins instead of broadcasts, data skew and executor loss."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from chainlake.llm import joins, queries
from chainlake.llm.html_extraction import extract_main_text
from chainlake.llm.secret_scan import SecretLedger
from chainlake.session import overridden
from tests.llm.corpus import get_physical_plan
from tests.support import (
    MULTI_PARTITION_CONF,
    assert_tables_equal,
    data_dir,
    losing_the_executor,
    rows,
)

# Lower the AQE thresholds so that a few kilobytes under one key count as a skewed partition.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@contextmanager
def without_broadcasts(spark):
    conf = {**MULTI_PARTITION_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with patch.object(joins, "MAX_BROADCAST_ROWS", -1), overridden(spark, conf):
        yield


@pytest.mark.parametrize(
    "query",
    [
        queries.boilerplate_free_documents,
        queries.document_secrets,
        queries.embedding_neighbours,
        queries.page_texts,
        queries.packed_documents,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
    ],
)
def test_results_are_unchanged_by_shuffle_joins_and_executor_loss(spark, query):
    expected = query(spark, data_dir("sf0.001")).toArrow()
    with without_broadcasts(spark), losing_the_executor(spark):
        assert_tables_equal(query(spark, data_dir("sf0.001")).toArrow(), expected)


def test_tagger_training_is_unchanged_by_shuffle_joins_and_executor_loss(spark):
    columns = ("doc_id", "predicted", "spans", "score")
    expected = rows(queries.document_toxicity(spark, data_dir("sf0.001")), *columns)
    with without_broadcasts(spark), losing_the_executor(spark):
        actual = rows(queries.document_toxicity(spark, data_dir("sf0.001")), *columns)
    assert actual == [(*row[:-1], pytest.approx(row[-1], abs=1e-4)) for row in expected]


def skewed_df(spark):
    """Return rows of which a third share one ``name``, padded with an incompressible ``filler``."""
    name = F.when(F.col("id") % 3 == 0, "common").otherwise(
        F.concat(F.lit("number"), "id")
    )
    filler = F.sha2(F.col("id").cast("string"), 512)
    return spark.range(1_500, numPartitions=5).withColumns(
        {"name": name, "filler": filler}
    )


def test_secret_scan_uses_skew_join_for_duplicate_blobs(spark):
    # These are fake tokens for testing.
    versions_df = skewed_df(spark).withColumn("text", F.concat(F.lit("token="), "name"))
    with without_broadcasts(spark), overridden(spark, LOW_SKEW_THRESHOLD_CONF):
        scanned_df = SecretLedger.temporary(spark).scan(versions_df)
        assert [len(row.findings) for row in scanned_df.collect()] == [1] * 1_500
    assert "skew=true" in get_physical_plan(scanned_df)


def test_text_extraction_uses_skew_join_for_skewed_hosts(spark):
    pages_df = skewed_df(spark).selectExpr(
        "id AS page_id",
        "concat('https://', name, '.example/') AS url",
        "concat('<nav>menu</nav><article><p>', filler, '</p></article>') AS html",
    )
    with without_broadcasts(spark), overridden(spark, LOW_SKEW_THRESHOLD_CONF):
        extracted_df = extract_main_text(pages_df)
        assert [row.n_chars for row in extracted_df.collect()] == [128] * 1_500
    assert "skew=true" in get_physical_plan(extracted_df)

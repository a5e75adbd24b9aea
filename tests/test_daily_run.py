"""End-to-end tests for the daily pipeline."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from chainlake.plans import daily
from chainlake.plans.archive import VerificationError
from chainlake.plans.audit import build_completeness_report, reconcile_line_counts
from chainlake.plans.rejects import read_all_rejects
from chainlake.queries import jobs
from chainlake.sources.tables import read_table
from chainlake.storage.daily import DailyTable
from tests.builders import DAY_1, DAY_2
from tests.support import data_files, rows, stopped_at

DATES = [str(DAY_1), str(DAY_2)]

EXPECTED_REPORT = [
    (DAY_1, "A.Shop.Sold", "a_shop_sold", 3, 9, 6, True),
    (DAY_1, "B.Up", "b_up", 1, 9, 1, False),
    (DAY_2, "A.Shop.Sold", "a_shop_sold", 1, 9, 2, True),
]


def test_report_counts_published_events(spark, chain_dir):
    assert rows(jobs.run_days_end_to_end(spark, chain_dir)) == EXPECTED_REPORT


def test_interrupted_run_resumes_and_rerun_is_idempotent(spark, lake, chain, chain_dir):
    catalog_df = read_table(spark, chain_dir, "dataset_entries")
    lake.datasets.replace(catalog_df)
    with stopped_at(daily, "store_events"):
        daily.run_days(lake, chain, DATES)
    completed_files = data_files(lake.raw_logs.path) + data_files(lake.exports.path)

    def assert_published():
        assert rows(daily.build_publication_report(lake, catalog_df)) == EXPECTED_REPORT
        sales_df = spark.sql(
            "SELECT Date, sum(price), max(newpayer) FROM a_shop_sold GROUP BY 1"
        )
        assert rows(sales_df) == [(DAY_1, 7.5, "0x01"), (DAY_2, 2.5, "0x01")]
        assert rows(lake.datasets.read(), "dataset_id", "table_name")[2:] == [
            (9, "a_shop_sold")
        ]
        assert rows(lake.archive.read()) == rows(lake.raw_logs.read())
        assert lake.definitions.read().count() == 3
        reject_counts_df = read_all_rejects(lake).groupBy("stage").count()
        assert rows(reject_counts_df) == [
            ("extract", 5),
            ("load", 1),
            ("quarantine", 2),
        ]

    daily.run_days(lake, chain, DATES)
    assert all(path.exists() for path in completed_files)
    assert_published()
    daily.run_days(lake, chain, DATES[:1], run_id="again")
    assert not all(path.exists() for path in completed_files)
    assert_published()


def test_rejected_records_combines_extraction_and_log_rejects(spark, chain_dir):
    reason_counts_df = jobs.rejected_records(spark, chain_dir).groupBy("reason").count()
    assert dict(rows(reason_counts_df)) == {
        "missing_object": 2,
        "missing_transaction": 1,
        "undecodable_record": 1,
        "unreadable_object": 1,
        "unreadable_payload": 2,
    }


def test_date_is_reprocessed_when_more_blocks_are_sealed(spark, lake, chain):
    partially_sealed_chain = replace(
        chain, headers=chain.headers.withColumn("sealed", F.col("height") == 0)
    )
    daily.run_days(lake, partially_sealed_chain, DATES[:1])
    assert rows(reconcile_line_counts(lake, [DAY_1])) == [
        (DAY_1, 2, 0, 0, 2, 2, 2, True)
    ]
    daily.run_days(lake, chain, DATES[:1])
    assert rows(reconcile_line_counts(lake, [DAY_1])) == [
        (DAY_1, 6, 2, 0, 4, 4, 6, True)
    ]

    published_files = data_files(lake.root)
    spark.catalog.dropTempView("b_up")
    daily.run_days(lake, chain, DATES[:1])
    assert data_files(lake.root) == published_files
    assert spark.table("b_up").count() == 1


def test_rerun_ingests_late_data_and_deletes_log_only_after_verification(
    spark, lake, chain
):
    class DeduplicatingTable(DailyTable):
        def replace(self, df, days=None):
            super().replace(df.distinct(), days)

    def run_and_report(source_chain):
        daily.run_days(lake, source_chain, DATES[:1], release_log=True)
        return rows(build_completeness_report(lake, [DAY_1]))[0][1:]

    chain_with_all_objects = replace(
        chain, transactions=chain.transactions.filter("proposer = 'alice'")
    )
    initial_chain = replace(
        chain_with_all_objects,
        objects=chain.objects.filter("object_name != 'midnight.cbor'"),
    )
    assert run_and_report(initial_chain) == (1, 1, 1, 3, 3, 0)

    original_archive, lake.archive = lake.archive, DeduplicatingTable(
        **vars(lake.archive)
    )
    with pytest.raises(VerificationError):
        run_and_report(chain_with_all_objects)
    assert [log.read().count() for log in lake.working_logs()] == [3]

    lake.archive = original_archive
    assert run_and_report(chain) == (6, 4, 4, 2, 1, 3)
    assert spark.table("b_up").count() == 1
    assert rows(reconcile_line_counts(lake, [DAY_1]), "balanced") == [(True,)]

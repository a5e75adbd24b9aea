"""Tests for the command-line interface."""

import os
from pathlib import Path

import pytest

from chainlake import cli
from chainlake.functions.dates import DAY
from chainlake.plans.extract import read_logged_events
from chainlake.queries.chain import project_raw_envelope
from chainlake.streaming.monitors import TokenBalances
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    NOON,
    make_event,
    create_df,
    to_utc_datetime,
    make_text_payload,
    write_tables,
)
from tests.small_chain import EXPECTED_EVENTS
from tests.support import rows

DATES = [str(DAY_1), str(DAY_2)]


def run(spark, *argv):
    args = cli.build_parser().parse_args(map(str, argv))
    args.handler(spark, args)


def test_stages_run_individually(spark, lake, chain_dir, tmp_path):
    run(spark, "extract", *DATES, "--tables", chain_dir, "--lake", lake.root)
    assert rows(read_logged_events(lake)) == EXPECTED_EVENTS
    run(spark, "stage", "flatten", DAY_1, "--lake", lake.root)
    assert lake.flat_events.read().count() == 4
    run(spark, "rejects", DAY_1, "--lake", lake.root, "--output", tmp_path / "rejects")
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 7


def test_imports_existing_log_files(spark, lake, tmp_path: Path):
    (tmp_path / f"{DAY_2}.tsv").write_text('a\t"b\n\nc\n')
    (tmp_path / "notes.txt").write_text("not a log\n")
    run(spark, "import-logs", tmp_path, "--lake", lake.root)
    assert rows(lake.raw_logs.read()) == [(DAY_2, ""), (DAY_2, 'a\t"b'), (DAY_2, "c")]


def test_queries_are_listed_and_run_by_name(spark, chain_dir, capsys):
    cli.main(["queries"])
    run(spark, "query", "latest_sealed_block", "--tables", chain_dir)
    stdout = capsys.readouterr().out
    assert "height_gaps: " in stdout and "|sealed_head|" in stdout


def test_rejects_malformed_date_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "01/03/2024", "--tables", "in", "--lake", "out"])
    assert "YYYY-MM-DD" in capsys.readouterr().err


def test_run_from_bucket_passes_audit(spark, lake, chain, chain_dir, tmp_path):
    bucket = tmp_path / "bucket"
    bucket.mkdir()
    for name, content, _ in chain.objects.filter("content IS NOT NULL").collect():
        (bucket / name).write_bytes(content)
    path_args = ("--tables", chain_dir, "--lake", lake.root, "--bucket", bucket)
    run(spark, "run", *DATES, *path_args, "--schema", "events", "--database-no", 6)
    assert rows(read_logged_events(lake)) == EXPECTED_EVENTS
    assert rows(lake.datasets.read(), "database_no", "schema_name", "table_name") == [
        (6, "events", "a_shop_sold"),
        (6, "events", "b_up"),
    ]
    run(spark, "audit", *DATES, "--lake", lake.root)
    with pytest.raises(SystemExit, match="not fully published"):
        run(spark, "audit", DAY_3, "--lake", lake.root)
    run(
        spark,
        "views",
        "--lake",
        os.path.relpath(lake.root),
        "--database",
        "from_bucket",
    )
    assert spark.table("from_bucket.a_shop_sold").count() == 4


def test_audit_fails_for_unpublished_log(spark, lake, chain_dir, capsys):
    run(spark, "merge-late", *DATES, "--tables", chain_dir, "--lake", lake.root)
    assert capsys.readouterr().out.split() == DATES
    assert rows(read_logged_events(lake)) == EXPECTED_EVENTS
    with pytest.raises(SystemExit, match="not fully published"):
        run(spark, "audit", *DATES, "--lake", lake.root)


def test_follow_head_updates_raw_log_incrementally(spark, lake, tmp_path, capsys):
    tables_dir = write_tables(
        tmp_path / "tables",
        block_headers=[
            (n, f"b{n}", to_utc_datetime(NOON + n), 1, True) for n in range(3)
        ],
        block_records=[
            (f"b{n}", NOON + n, [("t", "T", b"{}\n")], None) for n in range(3)
        ],
        chain_transactions=[("t", "alice", "bank", None)],
    )
    for _ in range(3):
        run(
            spark,
            "follow-head",
            "--tables",
            tables_dir,
            "--lake",
            lake.root,
            "--max-heights",
            2,
        )
    assert capsys.readouterr().out.splitlines() == [str(DAY_1), str(DAY_1), ""]
    assert rows(read_logged_events(lake).drop("file_date")) == rows(
        project_raw_envelope(spark, tables_dir)
    )


def test_stream_processes_available_data_and_terminates(spark, tmp_path):
    credit_event = make_event(
        "Coin.Credited", make_text_payload(amount="5", to="0xbob")
    )
    create_df(spark, [credit_event], "raw_events").write.parquet(str(tmp_path / "in"))
    run(
        spark,
        "stream-events",
        "token-balances",
        tmp_path / "in",
        "--root",
        tmp_path / "job",
    )
    assert rows(TokenBalances(spark, str(tmp_path / "job")).read()) == [
        ("Coin", "bob", 5, 1, NOON)
    ]


def test_copy_requires_warehouse_config(spark, lake):
    with pytest.raises(SystemExit, match="spark.chainlake.warehouse.url"):
        run(spark, "copy", DAY_1, "--lake", lake.root)


def test_stage_rejects_date_without_raw_log(spark, lake):
    with pytest.raises(SystemExit, match=f"no raw log for {DAY_1}"):
        run(spark, "stage", "export", DAY_1, "--lake", lake.root)


def test_sketches_are_merged_across_runs(spark, lake, tmp_path):
    account_days = [("alice", 0), ("bob", 0), ("alice", 1), ("carol", 1)]
    events = [
        make_event("C.E", proposer=account, block_time=NOON + day * DAY)
        for account, day in account_days
    ]
    path_args = (
        "--tables",
        write_tables(tmp_path / "tables", raw_events=events),
        "--lake",
        lake.root,
    )
    for day in DATES:
        run(spark, "estimate-accounts", day, *path_args, "--output", tmp_path / day)
    estimates_df = spark.read.parquet(str(tmp_path / DATES[-1]))
    assert rows(estimates_df) == [("C", DAY_1, 2, 2, 2, 2), ("C", DAY_2, 2, 2, 3, 3)]


def test_train_saves_model_metrics_and_predictions(spark, awkward_dir, tmp_path):
    run(spark, "train", "forecast", tmp_path, "--tables", awkward_dir)
    assert {path.name for path in tmp_path.iterdir()} == {
        "metrics",
        "model",
        "predictions",
    }

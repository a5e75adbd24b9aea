"""Tests that reruns and failed writes preserve data integrity."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from chainlake.session import overridden
from chainlake.storage import files, scratch
from chainlake.storage.batches import BatchTable
from chainlake.storage.daily import DailyTable
from chainlake.storage.versioned import VersionedTable
from tests.builders import DAY_1, DAY_2, DAY_3, create_df
from tests.support import data_files, rows, stopped_at

LINE_SCHEMA = "file_date date, name string, line string"
KEY_VALUE_SCHEMA = "k string, v int"


def failing_df(spark):
    return spark.range(2).select(
        F.lit("x").alias("k"), F.raise_error(F.lit("stop")).alias("v")
    )


def test_text_lines_and_special_partition_values_round_trip(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), LINE_SCHEMA, "text", split_by="name")
    names = ["007", "a/b=c%41", "É *?[x]", "_x", "x", "X"]
    lines = [
        (DAY_1, name, line) for name in names for line in ("", "", ' "a"\r\t', "😀")
    ]
    table.replace(create_df(spark, lines, LINE_SCHEMA))
    assert rows(table.read()) == sorted(lines)


def test_replace_fully_overwrites_only_target_date_partitions(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), LINE_SCHEMA, split_by="name")
    table.replace(
        create_df(
            spark,
            [(d, n, "old") for d in (DAY_1, DAY_2, DAY_3) for n in "ab"],
            LINE_SCHEMA,
        )
    )
    original_files = data_files(tmp_path / f"file_date={DAY_1}")
    table.replace(
        create_df(spark, [(DAY_2, "a", "new"), (DAY_1, "a", "no")], LINE_SCHEMA),
        [DAY_2, DAY_3],
    )
    assert rows(table.read()) == [
        (DAY_1, "a", "old"),
        (DAY_1, "b", "old"),
        (DAY_2, "a", "new"),
    ]
    assert data_files(tmp_path / f"file_date={DAY_1}") == original_files


def test_failed_rerun_leaves_partition_unchanged(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), LINE_SCHEMA, split_by="name")
    table.replace(create_df(spark, [(DAY_1, "a", "old")], LINE_SCHEMA))
    failing_input = (
        failing_df(spark).toDF("name", "line").withColumn("file_date", F.lit(DAY_1))
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_input, [DAY_1])
    assert rows(table.read()) == [(DAY_1, "a", "old")]


@pytest.mark.parametrize("moves", range(6))
def test_partition_swap_is_atomic_when_interrupted(spark, tmp_path, moves):
    table = DailyTable(spark, str(tmp_path), LINE_SCHEMA, split_by="name")
    old_rows = [(day, name, "old") for day in (DAY_1, DAY_2) for name in "ab"]
    new_rows = [(DAY_1, "a", "new"), (DAY_2, "c", "new")]
    table.replace(create_df(spark, old_rows, LINE_SCHEMA))
    with stopped_at(files, "move", after_calls=moves):
        table.replace(create_df(spark, new_rows, LINE_SCHEMA))
    assert rows(table.read()) == (new_rows if moves else old_rows)
    table.replace(create_df(spark, [(DAY_3, "a", "next")], LINE_SCHEMA))
    assert rows(table.read()) == [
        *(new_rows if moves else old_rows),
        (DAY_3, "a", "next"),
    ]


def test_rerun_that_drops_subpartition_writes_once(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), LINE_SCHEMA, split_by="name")
    table.replace(
        create_df(spark, [(DAY_1, name, "old") for name in "ab"], LINE_SCHEMA)
    )
    original_save = DataFrameWriter.save
    with patch.object(
        DataFrameWriter, "save", autospec=True, side_effect=original_save
    ) as mock_save:
        table.replace(create_df(spark, [(DAY_1, "a", "new")], LINE_SCHEMA))
    assert (mock_save.call_count, table.folder_keys(DAY_1)) == (1, ["a"])
    assert sum(len(data_files(folder)) for folder in table.replaced_folders()) == 2


def test_small_upserts_are_merged_without_full_table_rewrite(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, key=("k",), max_changes=2
    )
    key_expr = "if(id < 2, string(id), md5(string(id))) AS k"
    table.replace(spark.range(5_000).selectExpr(key_expr, "0 AS v"))
    table.upsert(
        create_df(spark, [("0", 1)], KEY_VALUE_SCHEMA),
        create_df(spark, [("1",)], "k string"),
    )
    for row in [("new", 2), ("0", 3)]:
        table.upsert(create_df(spark, [row], KEY_VALUE_SCHEMA))
    assert rows(table.read().filter("length(k) < 9")) == [("0", 3), ("new", 2)]
    assert table.read().count() == 5_000
    assert [path.name[:12] for path in tmp_path.glob("????????????-whole-*")] == [
        "0" * 12
    ]


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), LINE_SCHEMA, split_by="name")
    skewed_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        f"DATE '{DAY_1}' AS file_date",
        "if(id > 9, 'hot', 'cold') AS name",
        "md5(string(id)) AS line",
    )
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        table.replace(skewed_df)
    assert len(data_files(tmp_path / f"file_date={DAY_1}" / "name=hot")) > 3
    assert table.read().count() == 20_000


def test_replayed_batch_is_overwritten_and_failed_batch_is_not_visible(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_id, row in [(0, ("a", 1)), (1, ("b", 1)), (1, ("b", 2))]:
        table.append(create_df(spark, [row], KEY_VALUE_SCHEMA), batch_id)
    with pytest.raises(Exception, match="stop"):
        table.append(failing_df(spark), 2)
    assert table.batches() == [0, 1]
    assert rows(table.read()) == [("a", 1), ("b", 2)]
    assert rows(table.read(before=1)) == [("a", 1)]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("chainlake.storage.versioned._VERSIONS_PER_PAGE", 2)
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, key=("k",), max_changes=3
    )
    table.replace(create_df(spark, [("a", 0), ("b", 0), ("c", 0)], KEY_VALUE_SCHEMA))
    initial_snapshot = table.read()
    table.upsert(
        create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA),
        create_df(spark, [("a",), ("b",)], "k string"),
    )
    assert rows(table.read()) == [("a", 1), ("c", 0)]
    for row in [("d", 2), ("a", None), ("b", 4)]:
        table.upsert(create_df(spark, [row], KEY_VALUE_SCHEMA))
    assert rows(table.read()) == [("a", None), ("b", 4), ("c", 0), ("d", 2)]
    assert (table.version(), len(table.superseded_folders())) == (4, 4)
    assert rows(initial_snapshot) == [("a", 0), ("b", 0), ("c", 0)]


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.replace(create_df(spark, [("a", 0)], KEY_VALUE_SCHEMA))
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df(spark))
    assert (table.version(), rows(table.read())) == (0, [("a", 0)])


def test_conflicting_concurrent_write_is_not_committed(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)

    def write_after_concurrent_commit(writer, path):
        monkeypatch.undo()
        table.replace(create_df(spark, [("fast", 0)], KEY_VALUE_SCHEMA))
        writer.parquet(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="another job"):
        table.replace(create_df(spark, [("slow", 0)], KEY_VALUE_SCHEMA))
    assert rows(table.read()) == [("fast", 0)]


def test_scratch_dir_is_under_checkpoint_dir_and_deletes_only_its_own_files(spark):
    unrelated_df = scratch.materialize(spark.range(3))
    with scratch.ScratchDir(spark) as scratch_dir:
        assert scratch_dir.hold(spark.range(2)).count() == 2
    assert Path(scratch_dir.path).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(scratch_dir.path).exists()
    assert unrelated_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))

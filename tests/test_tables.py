import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from morrowatt.sources import files, scratch, tables
from morrowatt.sources.layouts import BY_AREA
from morrowatt.sources.tables import Table
from tests.support import HOUR, list_data_files, make_df, count_stored_rows, utc

SCHEMA = "load_area string, ts timestamp, mw double"
KEY_COLUMNS = ["load_area", "ts"]


@pytest.fixture
def rows(spark):
    def build_df(*entries):
        start = utc("2025-01-01 00:00")
        return make_df(
            spark,
            SCHEMA,
            [(area, start + hour * HOUR, mw) for area, hour, mw in entries],
        )

    return build_df


@pytest.fixture
def table(spark, tmp_path, rows):
    seeded_table = Table(spark, str(tmp_path / "table"), SCHEMA, BY_AREA, KEY_COLUMNS)
    seeded_table.overwrite(rows(("A", 0, 1.0), ("A", 1, 2.0), ("B", 0, 3.0)))
    return seeded_table


def read_sorted_rows(table):
    return sorted((row.load_area, row.mw) for row in table.read().collect())


def test_missing_table_reads_as_empty(spark, tmp_path):
    assert (
        read_sorted_rows(Table(spark, str(tmp_path / "absent"), SCHEMA, BY_AREA)) == []
    )


@pytest.mark.parametrize("named_folders", [1, 100])
def test_upsert_writes_deltas_and_compaction_rewrites_only_affected_partitions(
    spark, table, rows, monkeypatch, named_folders
):
    monkeypatch.setattr(tables, "MAX_NAMED_FOLDERS", named_folders)
    files_before = list_data_files(table.path)
    area_b_files = list_data_files(table.path, "area=@B")
    for updates_df in (rows(("A", 1, 8.0), ("C", 0, 4.0)), rows(("A", 1, 9.0))):
        table.replace_keys(updates_df, updates_df)
    expected = [("A", 1), ("A", 9), ("B", 3), ("C", 4)]
    assert read_sorted_rows(table) == expected
    assert (
        list_data_files(table.path) == files_before
        and count_stored_rows(table.path) == 3 + 3
    )

    table.compact()
    assert read_sorted_rows(table) == expected and count_stored_rows(table.path) == 4
    assert (
        sorted(spark.read.parquet(table.path).select("load_area", "mw").collect())
        == expected
    )
    assert area_b_files and list_data_files(table.path, "area=@B") == area_b_files


def test_deleting_last_row_of_partition_leaves_no_stale_rows(table, rows):
    table.append(rows(("a/b*%", 0, 5.0)))
    table.replace_keys(rows(("B", 0, None), ("a/b*%", 0, None)), rows())
    assert read_sorted_rows(table) == [("A", 1), ("A", 2)]
    table.compact()
    assert (
        read_sorted_rows(table) == [("A", 1), ("A", 2)]
        and count_stored_rows(table.path) == 2
    )


def test_uncommitted_change_is_ignored(table, rows, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(files, "add_mark", lambda *args: None)
        table.replace_keys(rows(("A", 0, None)), rows())
    assert read_sorted_rows(table) == [("A", 1), ("A", 2), ("B", 3)]
    table.update(rows(("B", 0, None)), lambda df: df.withColumn("mw", df["mw"] + 1))
    assert read_sorted_rows(table) == [("A", 1), ("A", 2), ("B", 4)]


def test_replacing_partitions_supersedes_their_deltas(table, rows):
    updates_df = rows(("A", 5, 8.0), ("C", 0, 4.0))
    table.replace_keys(updates_df, updates_df)
    table.replace_folders(rows(("A", 0, None), ("B", 0, None)), rows(("A", 7, 7.0)))
    assert read_sorted_rows(table) == [("A", 7), ("C", 4)]


def interrupt_compaction_swap(table, updates_df, monkeypatch):
    """Simulate a compaction failing between deleting a partition and moving in its replacement."""
    table.replace_keys(updates_df, updates_df)
    with monkeypatch.context() as patch:
        patch.setattr(Table, "finish_pending", lambda self: None)
        table.compact()
    shutil.rmtree(Path(table.path) / "area=@A")


def test_next_update_completes_interrupted_compaction(table, rows, monkeypatch):
    interrupt_compaction_swap(table, rows(("A", 1, 9.0)), monkeypatch)
    updates_df = rows(("B", 1, 5.0))
    table.replace_keys(updates_df, updates_df)
    assert read_sorted_rows(table) == [("A", 1), ("A", 9), ("B", 3), ("B", 5)]


def test_overwrite_discards_interrupted_compaction(table, rows, monkeypatch):
    interrupt_compaction_swap(table, rows(("A", 1, 9.0)), monkeypatch)
    table.overwrite(rows(("C", 0, 4.0)))
    table.finish_pending()
    assert read_sorted_rows(table) == [("C", 4)]


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        path = (
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert Path(path).exists()
    assert not Path(path).exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))

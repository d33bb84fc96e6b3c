"""Tests for stored tables, views and feeds under retries, failures and compaction."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from rowtide.store import keyed
from rowtide.store.feed import Feed
from rowtide.store.keyed import KeyedTable, IncrementalView
from rowtide.store.scratch import ScratchSpace, materialize, new_scratch_path
from rowtide.store.versions import ConcurrentWriteError, VersionedTable
from tests.shop_data import make_message, make_message_df

SCHEMA = "key int, value int"


def records(spark, *pairs):
    return spark.sql(f"VALUES {', '.join(map(str, pairs))} AS pairs(key, value)")


def content(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


def test_new_table_is_empty(table):
    assert (table.version, table.origin, content(table.read())) == (0, 0, [])


def test_replace_supersedes_old_parts_without_affecting_existing_readers(spark, table):
    table.merge(records(spark, (1, 9)))
    snapshot_df = table.read()
    table.replace(records(spark, (2, 1)))
    table.merge(records(spark, (2, 3), (2, 2)))
    assert content(table.read()) == [(2, 3)]
    assert content(snapshot_df) == [(1, 9)]


@pytest.mark.parametrize("write", [KeyedTable.merge, KeyedTable.replace])
def test_failed_write_is_not_visible(spark, table, write):
    table.merge(records(spark, (1, 1)))
    keys_df = spark.range(8, numPartitions=8).selectExpr("int(id) AS key")
    failing_df = keys_df.selectExpr(
        "key", "IF(key = 7, raise_error('lost'), 5) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        write(table, failing_df)
    assert (table.version, content(table.read())) == (1, [(1, 1)])
    table.merge(records(spark, (2, 2)))
    assert content(table.read()) == [(1, 1), (2, 2)]


def test_concurrent_write_is_rejected_without_losing_committed_data(spark, table):
    second_writer = KeyedTable(spark, table.path, SCHEMA, ["key"])
    table.merge(records(spark, (1, 1)))
    with pytest.raises(ConcurrentWriteError):
        second_writer.merge(records(spark, (9, 9)), version=1)

    def commit_during_rewrite(stored_df):
        table.merge(records(spark, (2, 2)))
        return stored_df

    with pytest.raises(ConcurrentWriteError):
        second_writer.rewrite(commit_during_rewrite)
    assert content(second_writer.read()) == [(1, 1), (2, 2)]
    assert second_writer.superseded() == []


def test_changes_since_excludes_no_op_writes(spark, table):
    table.replace(records(spark, (1, 5), (2, 5), (3, 5)))
    table.merge(records(spark, (1, 6), (2, 4)))
    table.merge(records(spark, (1, 7), (3, 5), (4, 1)))
    assert content(table.changes_since(1)) == [(1, 5, -1), (1, 7, 1), (4, 1, 1)]
    assert content(table.changes_since(3)) == []
    table.compact()
    with pytest.raises(ValueError, match="compacted"):
        table.changes_since(1)


def test_written_since_does_not_merge_with_earlier_versions(spark, table):
    table.replace(records(spark, (1, 5), (2, 5), (3, 1)))
    table.merge(records(spark, (2, 4), (3, 5)))
    table.merge(records(spark, (3, 6)))
    assert content(table.written_since(1)) == [(2, 4), (3, 6)]


def test_compaction_limits_part_count_without_rewriting_large_base(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_PARTS", 3)
    table.replace(spark.range(100_000).selectExpr("int(id) AS key", "0 AS value"))
    base_part = table.parts()[0]
    for version in range(1, 8):
        table.merge(records(spark, (version % 3, version)))
        table.tidy(retention=timedelta(0))
        assert len(table.parts()) <= 3
    assert table.parts()[0] == base_part
    assert content(table.read().filter("value > 0")) == [(0, 6), (1, 7), (2, 5)]
    assert len(table.superseded()) <= 3


def test_snapshot_files_stay_readable_until_retention_expires(spark, table):
    table.merge(records(spark, (0, 0)))
    snapshot_df = table.read()
    for version in range(1, 41):
        table.merge(records(spark, (version, version)))
        table.tidy()
    assert content(snapshot_df) == [(0, 0)] and len(table.superseded()) > 30
    table.release(timedelta(microseconds=1))
    assert table.superseded() == [] and table.read().count() == 41


def test_release_deletes_only_directories_from_current_run(spark, table):
    table.replace(records(spark, (1, 1)))
    (previous_run_part,) = table.parts()
    next_run = VersionedTable(spark, table.path, SCHEMA)
    next_run.replace(records(spark, (2, 2)))
    next_run.replace(records(spark, (3, 3)))
    next_run.release(timedelta(0))
    assert [Path(folder).name for folder in next_run.superseded()] == [
        previous_run_part.name
    ]
    assert content(next_run.read()) == [(3, 3)]


def test_view_recovers_from_crash_without_double_counting(spark, table, tmp_path):
    view = IncrementalView(spark, str(tmp_path / "view"), "value int")

    def compute_count_deltas(changes_df, _):
        return changes_df.selectExpr("value", "sign AS weight")

    table.merge(records(spark, (1, 5), (2, 5), (3, 4)))
    view.follow(table, compute_count_deltas)
    # Simulate a crash between the table write and the view update, then redeliver the batch twice.
    batch = records(spark, (2, 6), (3, 6))
    table.merge(batch)
    for _ in range(2):
        table.merge(batch)
        view.follow(table, compute_count_deltas)
        assert content(view.read()) == [(5, 1), (6, 2)]


def make_feed_batch(spark, *offsets):
    return make_message_df(spark, [make_message(offset, b"x") for offset in offsets])


@pytest.mark.parametrize("segment_files", [1, 3, 500])
def test_feed_deduplicates_messages(spark, tmp_path, monkeypatch, segment_files):
    monkeypatch.setattr("rowtide.store.feed.SEGMENT_FILES", segment_files)
    monkeypatch.setattr(keyed, "MAX_PARTS", 2)
    feed = Feed(spark, str(tmp_path), make_feed_batch(spark).schema)
    assert feed.read().count() == 0
    for offsets in [(), (2, 2, 3), (2, 2, 3), (20,), (1, 3, 21), (1,), (20, 4)]:
        feed.append(make_feed_batch(spark, *offsets))
    for df in (feed.read(), spark.read.parquet(str(tmp_path))):
        assert content(df.select("log_offset")) == [
            (1,),
            (2,),
            (3,),
            (4,),
            (20,),
            (21,),
        ]
    assert (len(list(tmp_path.glob("segment=*"))) > 1) == (segment_files < 500)


def test_feed_does_not_publish_uncommitted_files_from_killed_writer(spark, tmp_path):
    batch = make_feed_batch(spark, 1, 2)
    orphaned_task_dir = (
        tmp_path / "segment=1" / "_temporary" / "0" / "task_202504020000_0001_m_000000"
    )
    batch.write.parquet(str(orphaned_task_dir))
    feed = Feed(spark, str(tmp_path), batch.schema)
    feed.append(batch)
    assert content(feed.read().select("log_offset")) == [(1,), (2,)]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        file = Path(scratch.write(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))

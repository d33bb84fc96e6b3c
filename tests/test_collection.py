"""Test `Collection` against a sequential replay of the change log."""

from random import Random

import pytest
from pyspark.sql.functions import lit, timestamp_millis, unix_millis

from rowtide import ORDERS
from rowtide.operators.envelopes import changes, decode
from rowtide.operators.repair import build_snapshot_corrections, recover_missing_deletes
from rowtide.store.collection import Collection
from tests.shop_data import envelope, make_message, make_message_df

SPEC = ORDERS.only("status")
LABELS = {"c": "inserted", "u": "updated", "d": "deleted"}


@pytest.fixture
def collection(spark, tmp_path):
    return Collection(spark, str(tmp_path), SPEC)


def apply(spark, collection, log):
    """Apply (offset, op, key) entries, using each offset as the change's status (a string) and timestamp (in ms)."""
    messages = [
        make_message(
            pos, envelope(op, {"order_id": key, "status": str(pos)}, ts_ms=pos)
        )
        for pos, op, key in log
    ]
    collection.apply(changes(decode(make_message_df(spark, messages), SPEC)))


def state(collection) -> dict:
    rows = (
        collection.rows()
        .select("_id", "status", "cdc_changed", unix_millis("cdc_time"))
        .collect()
    )
    return {row[0]: row[1:] for row in rows}


def replay_sequentially(snapshot_keys, log) -> dict:
    rows = {key: ("loaded", None, None) for key in snapshot_keys}
    for pos, op, key in sorted(log):
        if op != "d":
            rows[key] = (str(pos), LABELS[op], pos)
        elif key in rows:
            rows[key] = (rows[key][0], "deleted", pos)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_state_is_independent_of_batch_order_duplicates_and_compaction(
    spark, collection, seed
):
    rng = Random(seed)
    log = [(pos, rng.choice("cudd"), rng.randrange(120)) for pos in range(300)]
    deliveries = rng.sample(log + log[::4], k=375)
    collection.load(
        spark.range(0, 120, 2).selectExpr("id AS order_id", "'loaded' AS status")
    )
    for end in range(75, 376, 75):
        apply(spark, collection, deliveries[end - 75 : end])
        if end % 2 == seed % 2:
            collection.records.compact()
            assert len(collection.records.parts()) == 1
        assert state(collection) == replay_sequentially(
            range(0, 120, 2), deliveries[:end]
        )


def test_compacted_delete_takes_precedence_over_older_upsert(spark, collection):
    apply(spark, collection, [(1, "c", 1), (9, "d", 1)])
    apply(spark, collection, [(8, "d", 2)])
    collection.records.compact()
    assert state(collection) == {1: ("1", "deleted", 9)}
    apply(spark, collection, [(5, "u", 1), (6, "c", 2)])
    assert state(collection) == {1: ("5", "deleted", 9), 2: ("6", "deleted", 8)}


def test_purge_removes_expired_soft_deleted_rows_and_late_upserts_do_not_restore_them(
    spark, collection
):
    expired_delete_log = [(1, "c", 1), (5, "d", 1)]
    recent_delete_log = [(2, "c", 2), (10, "d", 2)]
    reinsert_log = [(3, "c", 3), (6, "d", 3), (7, "c", 3)]
    apply(spark, collection, expired_delete_log + recent_delete_log + reinsert_log)
    for _ in range(2):
        collection.purge(timestamp_millis(lit(10)))
        assert state(collection) == {2: ("2", "deleted", 10), 3: ("7", "inserted", 7)}
    apply(spark, collection, [*expired_delete_log, (4, "u", 1), (8, "d", 1)])
    assert 1 not in state(collection)
    apply(spark, collection, [(11, "c", 1)])
    assert state(collection)[1] == ("11", "inserted", 11)


def resync(spark, collection, keys, read_at):
    snapshot = spark.createDataFrame(
        [(key, f"0 at {read_at}") for key in keys], SPEC.schema
    )
    collection.apply(
        build_snapshot_corrections(
            collection.records.read(), snapshot, SPEC, timestamp_millis(lit(read_at))
        )
    )


def test_snapshot_corrections_override_older_changes_but_not_newer_ones(
    spark, collection
):
    log = [(1, "c", 1), (2, "c", 2), (3, "c", 3), (4, "d", 3), (12, "u", 5)]
    apply(spark, collection, log)
    resync(spark, collection, [1, 3, 4, 5], read_at=10)
    apply(spark, collection, log)
    assert state(collection) == {
        1: ("0 at 10", "updated", 10),
        2: ("2", "deleted", 10),
        3: ("0 at 10", "inserted", 10),
        4: ("0 at 10", "inserted", 10),
        5: ("12", "updated", 12),
    }
    apply(spark, collection, [(101, "u", 4)])
    resync(spark, collection, [1, 4], read_at=100)
    assert [state(collection)[key] for key in (1, 4)] == [
        ("0 at 100", "updated", 100),
        ("101", "updated", 101),
    ]


def test_tombstone_deletes_only_live_rows_with_no_later_change(spark, collection):
    apply(spark, collection, [(1, "c", 1), (2, "c", 2), (3, "d", 2), (9, "c", 3)])
    tombstones = make_message_df(
        spark,
        [make_message(3 + key, None, key={"order_id": key}) for key in (1, 2, 3, 4)],
    )
    before = state(collection)
    collection.apply(
        recover_missing_deletes(collection.records.read(), tombstones, SPEC)
    )
    assert {
        key: row[:2] for key, row in state(collection).items() if row != before.get(key)
    } == {1: ("1", "deleted")}


def test_checkpoint_changes_only_on_load(spark, collection):
    def run_updates_and_maintenance():
        checkpoint = collection.checkpoint
        apply(spark, collection, [(1, "c", 1)])
        apply(spark, collection, [(2, "d", 1)])
        collection.records.compact()
        collection.purge(timestamp_millis(lit(10)))
        assert collection.checkpoint == checkpoint
        return checkpoint

    checkpoint_before_load = run_updates_and_maintenance()
    assert not collection.is_loaded()
    collection.load(spark.sql("SELECT 7L AS order_id, 'loaded' AS status"))
    assert run_updates_and_maintenance() != checkpoint_before_load
    assert collection.is_loaded()

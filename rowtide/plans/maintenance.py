"""Store maintenance: compaction, retention, and recovery of rejected messages and lost changes.

A collection supports only one writer at a time, so stop its stream before running any of these jobs on it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit
from pyspark.sql.types import StructType

from rowtide.functions.money import coalesce_zero
from rowtide.functions.times import timestamp_literal
from rowtide.operators.envelopes import MESSAGE_ID_COLUMNS, changes, decode
from rowtide.operators.joins import union_all
from rowtide.operators.repair import (
    build_snapshot_corrections,
    recover_missing_deletes,
    repair_messages,
)
from rowtide.operators.replay import is_deleted, last_in_log
from rowtide.settings import Setup
from rowtide.shop import Shop, union_collection_rows
from rowtide.sources.snapshots import JdbcSnapshots, ParquetSnapshots, conform_to_schema
from rowtide.store import files
from rowtide.store.collection import Collection
from rowtide.store.scratch import ScratchSpace, materialize
from rowtide.store.versions import SUCCESS_MARKER_GLOB, VersionedTable
from rowtide.tables import PRODUCTS, TableSpec

# Directory depths of the versioned tables, relative to the store root.
_TABLE_DEPTHS = (2, 3, 4)

# Numeric fields that some producers serialize as strings.
_QUOTED_NUMERIC_FIELDS = ("price", "stock_quantity")


def compact_collections(spark: SparkSession, setup: Setup) -> DataFrame:
    """Compact each collection's changes into a base with one record per key, which can be read without a shuffle.

    The base retains log positions, so late-arriving changes are still ordered correctly. A new store is first
    bootstrapped from the snapshot and the topic, equivalent to an initial load followed by a merge.
    """
    shop = Shop(spark, setup)

    def compact_collection(spec: TableSpec) -> Collection:
        collection = shop.collection(spec)
        if not collection.records.version:
            shop.load(collection)
            collection.apply(changes(collection.decode(shop.messages(spec))))
        collection.records.compact()
        return collection

    return union_collection_rows(shop.side_by_side(compact_collection, shop.tables))


def purge_soft_deleted(
    spark: SparkSession, setup: Setup, deleted_before: str
) -> DataFrame:
    """Purge rows soft-deleted before `deleted_before`, and report whether each deleted row was purged.

    Redelivering old changes does not restore a purged row. Files from earlier runs that still contain purged
    rows are no longer read, and are listed by `superseded_folders`.
    """
    shop = Shop(spark, setup)

    def purge_collection(spec: TableSpec) -> DataFrame:
        collection = shop.built(spec)
        soft_deleted = materialize(
            collection.rows()
            .filter(is_deleted())
            .selectExpr("_id", "cdc_time AS deleted_at")
        )
        collection.purge(timestamp_literal(deleted_before))
        collection.records.release(timedelta(0))
        retained = (
            collection.rows()
            .filter(is_deleted())
            .select("_id", lit(True).alias("kept"))
        )
        return soft_deleted.join(retained, "_id", "left").select(
            lit(spec.name).alias("collection"),
            "_id",
            "deleted_at",
            isnull("kept").alias("purged"),
        )

    return union_all(shop.side_by_side(purge_collection, shop.tables))


def redrive_dead_letters(
    spark: SparkSession,
    setup: Setup,
    table: str = PRODUCTS.name,
    unquote: Sequence[str] = _QUOTED_NUMERIC_FIELDS,
) -> DataFrame:
    """Repair a topic's rejected messages where it is safe to, and apply them at their original log positions.

    Wrapped envelopes are unwrapped and quoted digits in the `unquote` fields are converted to numbers. Messages
    that are still invalid remain quarantined. Returns each row with its count of repaired changes.
    """
    shop = Shop(spark, setup)
    collection = shop.built(shop.table(table))
    _redrive(shop, collection, unquote)
    repair_counts = (
        shop.quarantine(collection.spec)
        .released()
        .groupBy("_id")
        .agg(count("*").alias("repaired_changes"))
    )
    return (
        collection.rows()
        .join(repair_counts, "_id", "left")
        .withColumn("repaired_changes", coalesce_zero("repaired_changes"))
    )


def maintain_store(
    spark: SparkSession,
    setup: Setup,
    deleted_before: str,
    redrive: Sequence[str] = (PRODUCTS.name,),
    unquote: Sequence[str] = _QUOTED_NUMERIC_FIELDS,
) -> DataFrame:
    """Run routine maintenance: redrive dead letters for the given tables, then purge and compact every table.

    In-flight reads still complete, and streams resume from their checkpoints. Returns the stored rows.
    """
    shop = Shop(spark, setup)
    redrive_specs = [shop.table(name) for name in redrive]

    def maintain_collection(spec: TableSpec) -> Collection:
        collection = shop.built(spec)
        if spec in redrive_specs:
            _redrive(shop, collection, unquote)
        # Purging writes a new base with one record per key, so it also compacts the collection.
        collection.purge(timestamp_literal(deleted_before))
        return collection

    return union_collection_rows(shop.side_by_side(maintain_collection, shop.tables))


def resync_from_snapshot(
    spark: SparkSession,
    setup: Setup,
    read_at: Mapping[str, str],
    snapshots: ParquetSnapshots | JdbcSnapshots | None = None,
) -> DataFrame:
    """Correct drift caused by lost changes using snapshots taken at the `read_at` times, without a full rebuild.

    Only rows that differ are written. Rows that changed after the snapshot was read, or at an unknown time, are
    skipped. Stream checkpoints are preserved. `snapshots` defaults to the configured source; for a live database,
    use the job's start time in `read_at`. Returns each corrected key with its `cdc_changed` label.
    """
    shop = Shop(spark, setup)
    source = snapshots or shop.settings.snapshots

    def find_corrections(collection: Collection) -> DataFrame:
        spec = collection.spec
        snapshot = conform_to_schema(source.read(spark, spec), spec)
        return build_snapshot_corrections(
            collection.records.read(),
            snapshot,
            spec,
            timestamp_literal(read_at[spec.name]),
        )

    return _apply_missed_changes(
        shop, [shop.table(name) for name in read_at], find_corrections
    ).select("collection", "_id", "cdc_changed")


def repair_lost_deletes(spark: SparkSession, setup: Setup) -> DataFrame:
    """Soft-delete rows whose tombstone arrived but whose delete event was lost or rejected.

    Returns each affected key with the log position and arrival time of its tombstone, which replaces the delete.
    """
    shop = Shop(spark, setup)

    def find_missing_deletes(collection: Collection) -> DataFrame:
        return recover_missing_deletes(
            collection.records.read(), shop.topic(collection.spec), collection.spec
        )

    return _apply_missed_changes(shop, shop.tables, find_missing_deletes).selectExpr(
        "collection", "_id", *MESSAGE_ID_COLUMNS, "cdc_time AS deleted_at"
    )


def compact_topic_archive(
    spark: SparkSession, setup: Setup, table: str = PRODUCTS.name
) -> DataFrame:
    """Publish the minimal set of raw messages needed to rebuild a table's collection.

    Keeps each key's latest upsert, plus its latest delete if that follows the upsert or the key has no upsert.
    """
    shop = Shop(spark, setup)
    spec = shop.table(table)
    raw_columns = ("msg_key", "msg_value", "topic", "log_ts")
    compacted = (
        changes(decode(shop.messages(spec), spec.only()))
        .groupBy("_id")
        .agg(
            last_in_log(*raw_columns, where=~is_deleted()).alias("upsert"),
            last_in_log(*raw_columns, where=is_deleted()).alias("removal"),
        )
        .selectExpr(
            "inline(array_compact(array(upsert, IF(removal < upsert, NULL, removal))))"
        )
    )
    return shop.publish(
        f"{table}_topic_compacted", compacted.select(*shop.topic(spec).columns)
    )


def superseded_folders(spark: SparkSession, setup: Setup) -> DataFrame:
    """List the store folders that new readers no longer use, for the operator to delete.

    Jobs never delete the output of earlier runs, since only the operator knows when all its readers have finished.
    """
    store = Shop(spark, setup).store
    patterns = [store + "/*" * depth + SUCCESS_MARKER_GLOB for depth in _TABLE_DEPTHS]
    markers = [
        marker for pattern in patterns for marker in files.glob_paths(spark, pattern)
    ]
    table_paths = sorted({marker.rsplit("/", 2)[0] for marker in markers})
    folders = [
        (folder,)
        for path in table_paths
        for folder in VersionedTable(spark, path, StructType()).superseded()
    ]
    return spark.createDataFrame(folders, "folder string")


def _apply_missed_changes(
    shop: Shop,
    tables: Sequence[TableSpec],
    find_missed_changes: Callable[[Collection], DataFrame],
) -> DataFrame:
    """Apply the changes from `find_missed_changes` to each table's collection, and return them without row images."""

    def repair_collection(spec: TableSpec) -> DataFrame:
        collection = shop.built(spec)
        missed_changes = materialize(find_missed_changes(collection))
        collection.apply(missed_changes)
        return missed_changes.drop("image").withColumn("collection", lit(spec.name))

    return union_all(shop.side_by_side(repair_collection, tables))


def _redrive(shop: Shop, collection: Collection, unquote: Sequence[str]) -> None:
    quarantine = shop.quarantine(collection.spec)
    # Backfill the quarantine, since replication may have run without it for some or all of the time.
    quarantine.admit(collection.decode(shop.messages(collection.spec)))
    dead_letters = quarantine.held().filter(col("reason") != "keyless")
    repaired_changes = changes(
        collection.decode(repair_messages(dead_letters, collection.spec, unquote))
    )
    with ScratchSpace(shop.spark) as scratch:
        staged_changes = scratch.write(
            repaired_changes.select(*collection.change_columns)
        )
        # Apply before releasing: after a crash in between, the messages are reapplied, which is idempotent.
        collection.apply(staged_changes)
        quarantine.release(staged_changes)

"""Delivery audits that detect lost, out-of-order, duplicate and incorrectly keyed change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from rowtide.operators.envelopes import LOG_ORDER, MESSAGE_ID_COLUMNS, message_key
from rowtide.operators.replay import LSN_ORDER, is_deleted, last_in_log
from rowtide.operators.sequences import KeyedWindow
from rowtide.settings import Setup
from rowtide.shop import Shop
from rowtide.tables import TableSpec

_SEQUENCE_ANOMALY_SQL = """
    CASE WHEN op = 'c' AND previous IN ('r', 'c', 'u') THEN 'insert_over_row'
         WHEN op = 'u' AND previous IS NULL THEN 'update_without_row'
         WHEN op = 'u' AND previous = 'd' THEN 'update_after_delete'
         WHEN op = 'd' AND previous IS NULL THEN 'delete_without_row'
         WHEN op = 'd' AND previous = 'd' THEN 'double_delete'
    END
"""
_UNPAIRED_MESSAGE_SQL = """
    CASE WHEN message_class = 'tombstone' AND (previous IS NULL OR previous IN ('read', 'upsert')) THEN 'lost_delete'
         WHEN message_class = 'delete' AND NOT following <=> 'tombstone' AND NOT following <=> 'delete'
         THEN 'lost_tombstone'
    END
"""


def change_sequence_anomalies(spark: SparkSession, setup: Setup) -> DataFrame:
    """Find invalid operation sequences per key, which indicate lost, out-of-order or redelivered changes."""
    shop = Shop(spark, setup)
    changes = shop.per_table(
        lambda spec: shop.changes(spec.only(), with_reads=True).select(
            *MESSAGE_ID_COLUMNS, "_id", "op"
        )
    )
    return (
        KeyedWindow(["_id", "collection"])
        .with_previous(changes.distinct(), "op")
        .selectExpr(
            "collection",
            *MESSAGE_ID_COLUMNS,
            "_id",
            "previous AS previous_op",
            f"{_SEQUENCE_ANOMALY_SQL} AS anomaly",
        )
        .filter(isnotnull("anomaly"))
    )


def delete_race_exposure(spark: SparkSession, setup: Setup) -> DataFrame:
    """List the keys to repair in a read model whose upserts and deletes were applied by two unordered streams.

    Each key with both is returned with its correct change type and timestamp, and how the race may have affected it.
    """
    shop = Shop(spark, setup)
    return (
        shop.per_table(
            lambda spec: shop.changes(spec.only()).select(
                *MESSAGE_ID_COLUMNS, "_id", "cdc_changed", "cdc_time"
            )
        )
        .distinct()
        .groupBy("_id", "collection")
        .agg(
            count_if(~is_deleted()).alias("upserts"),
            count_if(is_deleted()).alias("deletes"),
            last_in_log("cdc_changed", "cdc_time").alias("last"),
        )
        .filter("upserts > 0 AND deletes > 0")
        .select(
            "collection",
            "_id",
            "upserts",
            "deletes",
            "last.cdc_changed",
            "last.cdc_time",
        )
        .withColumn(
            "exposure",
            when(is_deleted(), "may_stay_live").otherwise("may_stay_deleted"),
        )
    )


def overtaken_rows(spark: SparkSession, setup: Setup) -> DataFrame:
    """Find rows that log-order replication leaves stale because an older change reached the topic last.

    Each row includes the last applied change and the newest change by LSN. If many rows are affected, replicate
    with the `by_lsn` option.
    """
    shop = Shop(spark, setup)
    columns = ["_id", *LSN_ORDER, "cdc_changed"]
    return (
        shop.per_table(
            lambda spec: shop.changes(spec.only(), with_source=True).select(*columns)
        )
        .groupBy("_id", "collection")
        .agg(
            last_in_log("lsn", "cdc_changed").alias("applied"),
            F.max(struct(*LSN_ORDER, "cdc_changed")).alias("newest"),
        )
        .filter("applied.lsn < newest.lsn")
        .selectExpr(
            "collection",
            "_id",
            "applied.lsn AS applied_lsn",
            "applied.cdc_changed AS applied_change",
            "newest.lsn AS newest_lsn",
            "newest.cdc_changed AS newest_change",
        )
    )


def tombstone_audit(spark: SparkSession, setup: Setup) -> DataFrame:
    """Find unpaired deletes and tombstones anywhere in a key's history.

    `lost_delete`: a tombstone has no preceding delete, so the read model may show a row deleted at the source.
    `lost_tombstone`: a delete has no following tombstone, so log compaction may never remove the key. The reported
    position is that of the unpaired message. Consecutive deletes or tombstones count as redeliveries of one message.
    """
    shop = Shop(spark, setup)
    is_tombstone = col("message_class") == "tombstone"

    def get_keyed_messages(spec: TableSpec) -> DataFrame:
        key = when(is_tombstone, message_key(spec)).otherwise(col("_id"))
        valid_messages = shop.decoded(spec.only()).filter(
            "message_class IN ('tombstone', 'read', 'upsert', 'delete')"
        )
        return valid_messages.select(key.alias("_id"), *LOG_ORDER, "message_class")

    return (
        KeyedWindow(["_id", "collection"])
        .with_neighbours(
            shop.per_table(get_keyed_messages).filter(isnotnull("_id")).distinct(),
            "message_class",
        )
        .selectExpr(
            "collection",
            "_id",
            f"{_UNPAIRED_MESSAGE_SQL} AS problem",
            *MESSAGE_ID_COLUMNS,
        )
        .filter(isnotnull("problem"))
    )


def message_key_audit(spark: SparkSession, setup: Setup) -> DataFrame:
    """Check per table that all changes to a row land in one partition, as log-order replay requires.

    The broker partitions by `msg_key`. The report counts changes with a missing, invalid or mismatched message key,
    and rows whose changes span multiple partitions. `example_id` is the smallest affected key.
    """
    shop = Shop(spark, setup)

    def get_keyed_changes(spec: TableSpec) -> DataFrame:
        return shop.changes(spec.only()).select(
            *MESSAGE_ID_COLUMNS, "_id", message_key(spec).alias("named")
        )

    return (
        shop.per_table(get_keyed_changes)
        .distinct()
        .groupBy("_id", "collection")
        .agg(
            count("*").alias("changes"),
            count_if(isnull("named")).alias("without_key"),
            count_if(col("named") != col("_id")).alias("with_other_key"),
            (F.min("log_partition") != F.max("log_partition")).alias("split"),
        )
        .groupBy("collection")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("changes", "without_key", "with_other_key")
            ],
            count("*").alias("changed_rows"),
            count_if("split").alias("split_rows"),
            F.min(
                when(expr("split OR without_key + with_other_key > 0"), col("_id"))
            ).alias("example_id"),
        )
    )

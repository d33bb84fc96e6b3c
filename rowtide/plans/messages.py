"""Message-level views of the CDC topics: encoding, decoding, classification, and grouping by batch or transaction."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)

from rowtide.functions.times import (
    MILLISECOND,
    MINUTE,
    elapsed,
    floor_div,
    timestamp_literal,
    period_start,
)
from rowtide.operators.envelopes import HAS_KEY, MESSAGE_ID_COLUMNS, decode, encode
from rowtide.operators.joins import union_all
from rowtide.operators.replay import first_in_log, last_in_log
from rowtide.settings import Setup
from rowtide.shop import Shop, union_per_collection
from rowtide.sources.snapshots import SNAPSHOT_TIMES
from rowtide.sources.topics import TOPIC_PREFIX
from rowtide.tables import LINES, ORDERS, PRODUCTS, TABLES, TableSpec


def decode_envelopes(spark: SparkSession, setup: Setup, table: str) -> DataFrame:
    """Decode a table's messages into typed envelopes. Tombstones and corrupt messages keep only their log position."""
    shop = Shop(spark, setup)
    spec = shop.table(table)
    decoded = decode(shop.messages(spec), spec, with_source=True)
    envelope = struct(
        "before", "after", "op", "cdc_time", "commit_time", "lsn", "tx_id"
    )
    envelope_or_null = when(
        ~col("message_class").isin("tombstone", "corrupt"), envelope
    )
    return (
        decoded.select(*MESSAGE_ID_COLUMNS, envelope_or_null.alias("envelope"))
        .distinct()
        .select(*MESSAGE_ID_COLUMNS, "envelope.*")
    )


def decode_order_envelopes(spark: SparkSession, setup: Setup) -> DataFrame:
    """Decode order messages into typed envelopes for inspection and downstream consumers."""
    return decode_envelopes(spark, setup, ORDERS.name)


def snapshots_as_messages(
    spark: SparkSession,
    setup: Setup,
    op: str = "r",
    partitions: int = 12,
    read_at: Mapping[str, str] = SNAPSHOT_TIMES,
) -> DataFrame:
    """Encode the snapshots as topic messages, to seed a new topic or a staging system without the database.

    Each row becomes a read event, or an insert if `op` is "c". Partition and offset are derived from the key
    alone, so the job is deterministic and needs no shuffle.
    """
    shop = Shop(spark, setup)

    def encode_snapshot(spec: TableSpec) -> DataFrame:
        snapshot_time = timestamp_literal(read_at[spec.name])
        return shop.snapshot(spec).select(
            *encode(spec, op, snapshot_time),
            lit(f"{TOPIC_PREFIX}.{spec.name}").alias("topic"),
            pmod(spec.key, lit(partitions)).cast("int").alias("log_partition"),
            floor_div(col(spec.key), partitions).alias("log_offset"),
            snapshot_time.alias("log_ts"),
        )

    return union_all(encode_snapshot(shop.table(name)) for name in read_at)


def classify_messages(spark: SparkSession, setup: Setup) -> DataFrame:
    """Return each message's row key, if any, and its class, which shows whether it can be applied or why not."""
    shop = Shop(spark, setup)
    key = when(expr(HAS_KEY), col("_id")).alias("_id")
    return shop.per_table(
        lambda spec: shop.decoded(spec.only()).select(
            *MESSAGE_ID_COLUMNS, "message_class", key
        )
    ).distinct()


def compact_product_batches(
    spark: SparkSession, setup: Setup, minutes: int = 60
) -> DataFrame:
    """Compact each `minutes`-long batch to one write per product, so that hot keys cannot overload the sink.

    Each write contains the batch's latest row image, if any, and the label and timestamp of the latest change.
    """
    changes = Shop(spark, setup).changes(PRODUCTS)
    batch_start = period_start("log_ts", minutes * MINUTE).alias("batch_start")
    return (
        changes.select(
            *MESSAGE_ID_COLUMNS, batch_start, "_id", "image", "cdc_changed", "cdc_time"
        )
        .distinct()
        .groupBy("_id", "batch_start")
        .agg(
            last_in_log("image", where=isnotnull("image")).alias("upsert"),
            last_in_log("cdc_changed", "cdc_time").alias("last"),
            count("*").alias("changes"),
        )
        .select(
            "batch_start",
            col("_id").alias("product_id"),
            *[f"upsert.image.{name}" for name in PRODUCTS.attributes],
            isnotnull("upsert").alias("has_image"),
            "last.cdc_changed",
            "last.cdc_time",
            "changes",
        )
    )


def source_transactions(spark: SparkSession, setup: Setup) -> DataFrame:
    """Reconstruct the source database's transactions from the three topics.

    Resent changes are deduplicated. `spread_ms` is the time between the arrival of a transaction's first and last
    change in the topics, during which readers could see it partially applied.
    """
    shop = Shop(spark, setup)
    dedup_keys = ["_id", "op", "tx_id", "lsn"]
    columns = [*dedup_keys, *MESSAGE_ID_COLUMNS, "commit_time", "log_ts"]
    changes = union_per_collection(
        lambda spec: shop.changes(spec.only(), with_source=True).select(*columns),
        TABLES,
    )
    spec_by_count_column = {
        "order_changes": ORDERS,
        "product_changes": PRODUCTS,
        "line_changes": LINES,
    }
    return (
        changes.dropna(subset=["tx_id", "lsn"])
        .groupBy(*dedup_keys, "collection")
        .agg(first_in_log("commit_time", "log_ts").alias("first"))
        .groupBy("tx_id")
        .agg(
            F.min("first.commit_time").alias("commit_time"),
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("last_lsn"),
            *[
                count_if(col("collection") == spec.name).alias(name)
                for name, spec in spec_by_count_column.items()
            ],
            elapsed(F.min("first.log_ts"), F.max("first.log_ts"), MILLISECOND).alias(
                "spread_ms"
            ),
        )
    )

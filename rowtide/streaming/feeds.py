"""Streaming jobs that publish row-level changes or rejected messages for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from rowtide.functions.money import line_amount
from rowtide.operators.envelopes import (
    LOG_ORDER,
    MESSAGE_ID_COLUMNS,
    changes,
    decode,
    decode_operation,
    get_rejected_messages,
    upserts,
)
from rowtide.operators.joins import salted_join
from rowtide.operators.lookups import filter_by_keys
from rowtide.settings import Setup
from rowtide.shop import Shop
from rowtide.store.feed import Feed
from rowtide.store.keyed import KeyedTable
from rowtide.store.scratch import cached
from rowtide.streaming.runner import StreamFlow, keep, run_flows
from rowtide.tables import LINES, ORDERS, PRODUCTS, TableSpec

_CDC_COLUMNS = ("cdc_changed", "cdc_time")
_CATALOGUE_SCHEMA = "product_id bigint, product_name string, list_price decimal(10,2)"


def upsert_feed(spark: SparkSession, setup: Setup, table: str) -> DataFrame:
    """Publish a table's inserts and updates to an append-only feed as flattened rows with CDC metadata."""
    shop = Shop(spark, setup)
    upserts_df = _stream_flattened_upserts(shop, shop.table(table))
    feed = Feed(spark, f"{shop.store}/feeds/{table}_upserts", upserts_df.schema)
    run_flows(shop, _build_publish_flow(upserts_df, feed))
    return feed.read()


def order_upsert_feed(spark: SparkSession, setup: Setup) -> DataFrame:
    """Publish order inserts and updates to an append-only feed as flattened rows with CDC metadata."""
    return upsert_feed(spark, setup, ORDERS.name)


def stream_enrich_lines(spark: SparkSession, setup: Setup) -> DataFrame:
    """Publish order line upserts enriched with the line amount and the catalogue's product name and list price.

    The catalogue snapshot is copied to the store on the first run and never refreshed. Each micro-batch looks up
    only the products it references, to avoid broadcasting or shuffling the whole catalogue for a few lines.
    """
    shop = Shop(spark, setup)
    base_path = f"{shop.store}/feeds/enriched_lines"
    catalogue_table = KeyedTable(
        spark,
        f"{base_path}/_catalogue",
        _CATALOGUE_SCHEMA,
        ["product_id"],
        clustered=True,
    )
    if not (catalogue_table.version or shop.settings.peek):
        catalogue_table.replace(
            shop.snapshot(PRODUCTS.only("name", "price")).toDF(
                *catalogue_table.schema.names
            )
        )
    catalogue_df = catalogue_table.read()
    upserts_df = _stream_flattened_upserts(shop, LINES)
    amount_col = line_amount().alias("amount")
    columns = [
        *MESSAGE_ID_COLUMNS,
        *LINES.columns,
        "product_name",
        "list_price",
        amount_col,
        *_CDC_COLUMNS,
    ]
    feed = Feed(
        spark,
        base_path,
        upserts_df.join(catalogue_df, "product_id").select(columns).schema,
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            product_counts_df = batch_df.groupBy("product_id").count()
            products_df = filter_by_keys(
                catalogue_df, product_counts_df.select("product_id")
            )
            feed.append(
                batch_df,
                lambda lines_df: salted_join(
                    lines_df,
                    products_df,
                    ["product_id"],
                    MESSAGE_ID_COLUMNS,
                    counts=product_counts_df,
                ).select(columns),
            )

    run_flows(shop, StreamFlow(upserts_df, process_batch, feed.checkpoint))
    return feed.read()


def delete_marker_feed(spark: SparkSession, setup: Setup) -> DataFrame:
    """Publish the deleted keys of all tables to an append-only feed partitioned by table."""
    shop = Shop(spark, setup)
    feeds, flows = {}, []
    for spec in shop.tables:
        markers_df = decode_operation(shop.stream(spec), spec.only(), "d").select(
            *MESSAGE_ID_COLUMNS, "_id", *_CDC_COLUMNS
        )
        feeds[spec] = Feed(
            spark,
            f"{shop.store}/feeds/delete_markers/collection={spec.name}",
            markers_df.schema,
        )
        flows.append(_build_publish_flow(markers_df, feeds[spec]))
    run_flows(shop, *flows)
    return shop.per_table(lambda spec: feeds[spec].read())


def dead_letter_messages(spark: SparkSession, setup: Setup) -> DataFrame:
    """Quarantine messages that cannot be applied, storing the raw message and the rejection reason."""
    shop = Shop(spark, setup)

    def build_quarantine_flow(spec: TableSpec) -> StreamFlow:
        quarantine = shop.quarantine(spec)
        rejected_df = get_rejected_messages(decode(shop.stream(spec), spec.only()))
        return StreamFlow(
            rejected_df,
            lambda batch_df, _: quarantine.admit(batch_df),
            quarantine.checkpoint,
        )

    run_flows(shop, *map(build_quarantine_flow, shop.tables))
    return shop.per_table(lambda spec: shop.quarantine(spec).held())


def decode_topics(spark: SparkSession, setup: Setup) -> DataFrame:
    """Parse each message once, on arrival, into a typed log that batch jobs can read instead of the topics.

    Return the union of all tables' logs, restricted to their common columns.
    """
    shop = Shop(spark, setup)

    def build_decode_flow(spec: TableSpec) -> StreamFlow:
        decoded_log = shop.decoded_log(spec)
        decoded_df = decode(shop.stream(spec), spec, with_source=True)
        return StreamFlow(
            decoded_df,
            lambda batch_df, _: decoded_log.admit(batch_df),
            decoded_log.checkpoint,
        )

    run_flows(
        shop, *[build_decode_flow(shop.with_extra_fields(spec)) for spec in shop.tables]
    )
    return shop.per_table(
        lambda spec: shop.decoded_log(spec).read().drop("msg_key", "image")
    )


def stream_dedup_changes(spark: SparkSession, setup: Setup) -> DataFrame:
    """Deduplicate the at-least-once orders topic into a stored feed with one row per source change.

    Duplicates have the same key, operation and LSN, however far apart they arrive. The earliest in log order is
    kept, even if it arrives last. Changes without an LSN are duplicates only if their log position also matches.
    """
    shop = Shop(spark, setup)
    changes_df = changes(
        decode(shop.stream(ORDERS), ORDERS.only(), with_source=True)
    ).select(
        "lsn",
        col("_id").alias("order_id"),
        "cdc_changed",
        when(isnull("lsn"), struct(*LOG_ORDER)).alias("own_position"),
        struct(*LOG_ORDER, "cdc_time").alias("first"),
    )
    dedup_keys = ["lsn", "order_id", "cdc_changed", "own_position"]
    feed = KeyedTable(
        spark,
        f"{shop.store}/feeds/distinct_order_changes",
        changes_df.schema,
        dedup_keys,
        F.min,
    )
    return keep(shop, changes_df, feed).select(
        "first.log_partition",
        "first.log_offset",
        "order_id",
        "lsn",
        "cdc_changed",
        "first.cdc_time",
    )


def _stream_flattened_upserts(shop: Shop, spec: TableSpec) -> DataFrame:
    return upserts(decode(shop.stream(spec), spec)).select(
        *MESSAGE_ID_COLUMNS, "image.*", *_CDC_COLUMNS
    )


def _build_publish_flow(stream_df: DataFrame, feed: Feed) -> StreamFlow:
    return StreamFlow(
        stream_df, lambda batch_df, _: feed.append(batch_df), feed.checkpoint
    )

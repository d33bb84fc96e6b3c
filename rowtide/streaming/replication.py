"""CDC replication: one stream per table applies upserts and soft deletes to that table's collection."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.envelopes import IS_REJECTED, changes
from rowtide.settings import Setup
from rowtide.shop import Shop, union_collection_rows
from rowtide.store.collection import Collection
from rowtide.store.scratch import cached
from rowtide.streaming.batch_log import BatchLog, log_batch
from rowtide.streaming.runner import StreamFlow, run_flows
from rowtide.tables import LINES, ORDERS, PRODUCTS, TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReplicationOptions:
    """Optional behaviour of a replication stream.

    * `apply_reads`: apply the topic's snapshot read events as upserts, so that no initial load is needed.
    * `quarantine`: store rejected messages instead of skipping them.
    * `report`: write one row per micro-batch to the table's `BatchLog`.
    """

    apply_reads: bool = False
    quarantine: bool = False
    report: bool = False


def build_replication_flow(
    shop: Shop,
    collection: Collection,
    messages_df: DataFrame,
    options: ReplicationOptions = ReplicationOptions(),
) -> StreamFlow:
    """Build a flow that applies raw messages to a collection, resuming from the collection's checkpoint.

    Upserts and deletes share one stream and one write, so a delete cannot be applied ahead of its insert.
    """
    spec = collection.spec
    batch_log = _get_batch_log(shop, collection) if options.report else None
    select_exprs = [*collection.change_columns, "message_class"]
    if options.quarantine:
        # Keep the raw bytes only for rejected messages, to reduce the size of the cached batch.
        select_exprs += [
            "log_ts",
            *[
                f"IF({IS_REJECTED}, {column}, NULL) AS {column}"
                for column in ("msg_key", "msg_value")
            ],
        ]
    decoded_df = collection.decode(messages_df).selectExpr(*select_exprs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        started_at = datetime.now(timezone.utc)
        previous_version = collection.records.version
        with (
            cached(batch_df) if options.quarantine or options.report else nullcontext()
        ):
            collection.apply(
                changes(batch_df, with_reads=options.apply_reads), from_stream=True
            )
            if options.quarantine:
                shop.quarantine(spec).admit(batch_df)
            duration = datetime.now(timezone.utc) - started_at
            if batch_log:
                batch_log.record(batch_id, batch_df, started_at, duration)
        if log.isEnabledFor(logging.INFO):
            log_batch(
                spec.name,
                batch_id,
                collection.records.written_since(previous_version),
                duration,
            )
        collection.records.tidy(shop.retention)

    return StreamFlow(decoded_df, process_batch, collection.checkpoint)


def replicate(
    shop: Shop,
    collections: Sequence[Collection],
    options: ReplicationOptions = ReplicationOptions(),
) -> None:
    """Replicate each collection's topic in a separate stream. If one stream fails, all are stopped."""
    flows = [
        build_replication_flow(shop, collection, shop.stream(collection.spec), options)
        for collection in collections
    ]
    run_flows(shop, *flows)


def replicate_tables(
    spark: SparkSession,
    setup: Setup,
    tables: Sequence[str] = (),
    load: str = "once",
    apply_reads: bool = False,
    quarantine: bool = False,
    report: bool = False,
    **rules: bool,
) -> DataFrame:
    """Replicate the named tables (all by default) in one application, with any `ReplicationOptions` and `Rules`.

    `load` controls the initial snapshot load: `never` skips it; `once` loads only on the first run, so a restart
    resumes the streams; `again` rebuilds each collection and replays its topic from the earliest offset.
    """
    shop = Shop(spark, setup)
    loaders = {"never": None, "once": shop.load_once, "again": shop.load}
    if load not in loaders:
        raise ValueError(f"load must be one of {', '.join(loaders)}, not {load!r}")
    specs = [shop.table(name) for name in tables] or shop.tables
    collections = [shop.collection(spec, **rules) for spec in specs]
    if loaders[load] and not shop.settings.peek:
        shop.side_by_side(loaders[load], collections)
    replicate(shop, collections, ReplicationOptions(apply_reads, quarantine, report))
    return union_collection_rows(collections)


def load_then_replicate_all(spark: SparkSession, setup: Setup) -> DataFrame:
    """Run the initial load, then all three replication streams. A restart resumes the streams without reloading."""
    return replicate_tables(spark, setup)


def replicate_orders(spark: SparkSession, setup: Setup) -> DataFrame:
    """Replicate the orders topic into its collection."""
    return _replicate_single_table(spark, setup, ORDERS)


def replicate_products(spark: SparkSession, setup: Setup) -> DataFrame:
    """Replicate the products topic into its collection. Even a hot key writes only one record per micro-batch."""
    return _replicate_single_table(spark, setup, PRODUCTS)


def replicate_order_details(spark: SparkSession, setup: Setup) -> DataFrame:
    """Replicate the order lines topic, which also carries cascaded deletes, into its collection."""
    return _replicate_single_table(spark, setup, LINES)


def replicate_products_lenient(spark: SparkSession, setup: Setup) -> DataFrame:
    """Replicate products in compatibility mode: fields of the wrong type become null, and prices are 32-bit floats."""
    return _replicate_single_table(spark, setup, PRODUCTS, lenient=True)


def replicate_products_keeping_unsent(spark: SparkSession, setup: Setup) -> DataFrame:
    """Load products once, then replicate them. Unavailable-value placeholders never overwrite a long description."""
    return _replicate_single_table(
        spark, setup, PRODUCTS, load="once", keep_unsent=True
    )


def bootstrap_orders_from_topic(spark: SparkSession, setup: Setup) -> DataFrame:
    """Build the orders collection from the topic's snapshot read events and changes, without the source database."""
    return _replicate_single_table(spark, setup, ORDERS, apply_reads=True)


def replicate_orders_by_lsn(spark: SparkSession, setup: Setup) -> DataFrame:
    """Load orders once, then apply changes in source LSN order, regardless of their order in the topic."""
    return _replicate_single_table(spark, setup, ORDERS, load="once", by_lsn=True)


def stream_batch_report(spark: SparkSession, setup: Setup) -> DataFrame:
    """Replicate all tables and log each micro-batch's offsets, row counts, duration and first changes."""
    shop = Shop(spark, setup)
    collections = {spec: shop.collection(spec) for spec in shop.tables}
    replicate(shop, list(collections.values()), ReplicationOptions(report=True))
    return shop.per_table(lambda spec: _get_batch_log(shop, collections[spec]).read())


def _replicate_single_table(
    spark: SparkSession,
    setup: Setup,
    spec: TableSpec,
    load: str = "never",
    **options: bool,
) -> DataFrame:
    return replicate_tables(spark, setup, [spec.name], load, **options).drop(
        "collection"
    )


def _get_batch_log(shop: Shop, collection: Collection) -> BatchLog:
    """Return the collection's batch log, stored next to the checkpoint because batch IDs are per checkpoint."""
    return BatchLog(shop.spark, f"{collection.checkpoint}-batches", shop.retention)

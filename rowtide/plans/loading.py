"""Batch ingestion jobs: the initial load, scheduled merges and the change archive."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.functions.money import line_amount
from rowtide.functions.times import timestamp_literal, utc_date, utc_month
from rowtide.operators.envelopes import MESSAGE_ID_COLUMNS, changes
from rowtide.operators.joins import salted_join
from rowtide.operators.totals import join_order_lines
from rowtide.settings import Setup
from rowtide.shop import Shop, union_collection_rows
from rowtide.store.collection import Collection
from rowtide.tables import LINES, ORDERS, PRODUCTS


def first_load(spark: SparkSession, setup: Setup) -> DataFrame:
    """Load the source tables into their collections, overwriting any existing data.

    Rows are keyed by `_id`, their primary key, so that later changes can be merged in. Returns the stored rows.
    """
    shop = Shop(spark, setup)
    collections = [shop.collection(spec) for spec in shop.tables]
    shop.side_by_side(shop.load, collections)
    return union_collection_rows(collections)


def first_load_denormalized(spark: SparkSession, setup: Setup) -> DataFrame:
    """Publish the snapshots as a denormalized reporting table: one row per order line, or per order without lines."""
    shop = Shop(spark, setup)
    orders, products, lines = shop.side_by_side(
        shop.snapshot, [ORDERS, PRODUCTS, LINES]
    )
    product_lookup = products.selectExpr(
        "product_id", "name AS product_name", "price AS list_price"
    )
    line_counts = lines.groupBy("product_id").count()
    with_lines = salted_join(
        join_order_lines(orders, lines),
        product_lookup,
        ["product_id"],
        ["order_detail_id"],
        counts=line_counts,
    )
    without_lines = orders.join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    denormalized = with_lines.unionByName(
        without_lines, allowMissingColumns=True
    ).select(
        *ORDERS.columns,
        utc_month("order_date").alias("order_month"),
        *[name for name in LINES.columns if name != "order_id"],
        "product_name",
        "list_price",
        line_amount().alias("amount"),
    )
    return shop.publish("orders_wide", denormalized)


def merge_changes(
    spark: SparkSession,
    setup: Setup,
    table: str,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Merge the changes that arrived in a table's topic during [since, until) into its collection.

    Runs may overlap, repeat or execute out of order. A failed run leaves the collection unchanged.
    """
    shop = Shop(spark, setup)
    collection = shop.collection(shop.table(table))
    _merge_period(shop, collection, since, until)
    return collection.rows()


def merge_order_details_batches(
    spark: SparkSession,
    setup: Setup,
    cutoffs: Sequence[str] = ("2025-04-01", "2025-05-01"),
) -> DataFrame:
    """Update the stored order lines in batch mode, with one merge per period delimited by `cutoffs`.

    Returns each row with the partition and offset of its latest change.
    """
    shop = Shop(spark, setup)
    collection = shop.collection(LINES)
    shop.load_once(collection)
    for since, until in pairwise([None, *cutoffs, None]):
        _merge_period(shop, collection, since, until)
    return collection.rows("last_change.log_partition", "last_change.log_offset")


def archive_line_changes(
    spark: SparkSession,
    setup: Setup,
    first_day: str = "0001-01-01",
    last_day: str = "9999-12-31",
) -> DataFrame:
    """Write decoded order line changes to a typed archive partitioned by day, and return the full archive.

    Partitions from `first_day` to `last_day` inclusive are overwritten dynamically; the rest are left unchanged.
    """
    shop = Shop(spark, setup)
    log_date = utc_date("log_ts")
    line_changes = (
        shop.changes(LINES, with_source=True)
        .filter(log_date.between(first_day, last_day))
        .select(
            *MESSAGE_ID_COLUMNS,
            log_date.alias("log_date"),
            col("_id").alias(LINES.key),
            *[f"image.{name}" for name in LINES.attributes],
            "cdc_changed",
            "cdc_time",
            "lsn",
            "tx_id",
        )
        .distinct()
    )
    path = f"{shop.store}/archive/{LINES.name}"
    # Rebalance so that a low-volume day gets one file and a high-volume day is split across tasks.
    writer = line_changes.hint("rebalance", "log_date").write.partitionBy("log_date")
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    return (
        spark.read.schema(line_changes.schema)
        .parquet(path)
        .select(*line_changes.columns)
    )


def _merge_period(
    shop: Shop, collection: Collection, since: str | None, until: str | None
) -> None:
    messages = shop.messages(collection.spec)
    if since:
        messages = messages.filter(col("log_ts") >= timestamp_literal(since))
    if until:
        messages = messages.filter(col("log_ts") < timestamp_literal(until))
    collection.apply(changes(collection.decode(messages)))
    collection.records.tidy(shop.retention)

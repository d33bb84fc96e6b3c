"""Streaming alerts for out-of-stock products and stalled orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from rowtide.functions.times import HOUR, floor_div
from rowtide.operators.envelopes import LOG_ORDER, MESSAGE_ID_COLUMNS, decode, upserts
from rowtide.operators.joins import salted_join, union_all
from rowtide.operators.sequences import KeyedWindow
from rowtide.settings import Setup
from rowtide.shop import Shop
from rowtide.store.keyed import (
    KeyedTable,
    IncrementalView,
    build_replacement_adjustments,
)
from rowtide.store.scratch import ScratchSpace
from rowtide.streaming.runner import keep, maintain_view
from rowtide.tables import ORDERS, PRODUCTS

_MESSAGE_TYPE = "struct<log_offset bigint, log_partition int, log_ts timestamp>"
# `last_offset` is the offset of `closed`, or `_MAX_OFFSET` while open. It is never null, so it supports data skipping.
_ALERT_SCHEMA = f"product_id bigint, last_offset bigint, opened {_MESSAGE_TYPE}, closed {_MESSAGE_TYPE}, lowest_stock int"
_MAX_OFFSET = 2**63 - 1

# Block size in offsets. A product's new readings in adjacent blocks are grouped into one range.
_BLOCK_OFFSETS = 4096
_READING_POSITION_SQL = f"struct({', '.join(LOG_ORDER)}, log_ts)"
_IN_RANGE_CONDITION = f"{_READING_POSITION_SQL} >= since AND (until IS NULL OR {_READING_POSITION_SQL} <= until)"
_OVERLAP_CONDITION = (
    "(until IS NULL OR opened <= until) AND (closed IS NULL OR closed > since)"
)


def stream_stockout_alerts(spark: SparkSession, setup: Setup) -> DataFrame:
    """Open an alert when a product's stock falls to 0 or below, and close it when the product is restocked.

    A late reading can split, shift or close stored alerts, but only those it falls within or directly precedes.
    Each batch recomputes just those alerts, without scanning the rest of the history, even for a high-volume product.
    """
    shop = Shop(spark, setup)
    view_path = f"{shop.store}/views/stockouts"
    product_upserts = upserts(
        decode(shop.stream(PRODUCTS), PRODUCTS.only("stock_quantity"))
    )
    records = product_upserts.select(*MESSAGE_ID_COLUMNS, "image.*", "log_ts").filter(
        isnotnull("stock_quantity")
    )
    readings = KeyedTable(
        spark,
        f"{view_path}/readings",
        records.schema,
        ["product_id", *LOG_ORDER],
        clustered=True,
    )
    alerts = IncrementalView(
        spark, f"{view_path}/alerts", _ALERT_SCHEMA, clustered=True
    )

    def compute_adjustments(changes_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        if not alerts.version:
            return _detect_stockouts(changes_df).withColumn("weight", lit(1))
        ranges = _find_affected_ranges(changes_df, readings, scratch)
        bounds = {
            "last_offset": ("since.log_offset", "NULL"),
            "opened.log_offset": ("NULL", "until.log_offset"),
        }
        stale_alerts = scratch.write(
            alerts.lookup(ranges, expr(_OVERLAP_CONDITION), bounds)
        )
        bounds = {"log_offset": ("since.log_offset", "until.log_offset")}
        affected_df = readings.lookup(
            scratch.write(_expand_ranges(ranges, stale_alerts)),
            expr(_IN_RANGE_CONDITION),
            bounds,
        )
        return build_replacement_adjustments(
            stale_alerts, _detect_stockouts(affected_df)
        )

    return maintain_view(
        shop, records, readings, alerts, compute_adjustments
    ).selectExpr(
        "product_id",
        "opened.log_partition",
        "opened.log_offset",
        "opened.log_ts AS opened_at",
        "closed.log_ts AS closed_at",
        "lowest_stock",
    )


def stream_stalled_orders(
    spark: SparkSession, setup: Setup, idle_hours: int = 72
) -> DataFrame:
    """Flag pending orders that have not changed for more than `idle_hours`.

    Idle time is measured against the topic's latest message timestamp, so a replay matches the live run. The state
    holds each order's latest change. Non-change messages also advance the clock, so they share one null-key record.
    """
    shop = Shop(spark, setup)
    is_change = col("message_class").isin("upsert", "delete")
    is_pending = col("image.status").eqNullSafe("pending").alias("pending")
    records = decode(shop.stream(ORDERS), ORDERS.only("status")).select(
        when(is_change, col("_id")).alias("order_id"),
        when(is_change, struct(*LOG_ORDER, "log_ts", is_pending)).alias("last"),
        unix_micros("log_ts").alias("clock"),
    )
    activity = KeyedTable(
        spark, f"{shop.store}/views/order_activity", records.schema, ["order_id"]
    )
    orders = keep(shop, records, activity)
    idle_micros = lit(orders.agg(F.max("clock")).first()[0]).cast(
        "bigint"
    ) - unix_micros("last.log_ts")
    return orders.filter(
        col("last.pending") & (idle_micros > idle_hours * HOUR)
    ).select(
        "order_id",
        col("last.log_ts").alias("last_change_at"),
        floor_div(idle_micros, HOUR).alias("idle_hours"),
    )


def _find_affected_ranges(
    changes_df: DataFrame, readings: KeyedTable, scratch: ScratchSpace
) -> DataFrame:
    """Return the log ranges that contain the new readings, as (product_id, since, until, has_out).

    A range that ends out of stock is extended to the product's next reading; `until` is null if there is none. The
    lookup tries nearby offsets first, which covers high-volume products, then falls back to the rest of the log.
    """
    agg_exprs = [
        F.min("since").alias("since"),
        F.max("end").alias("end"),
        F.max("has_out").alias("has_out"),
    ]
    range_id = col("block") - row_number().over(
        Window.partitionBy("product_id").orderBy("block")
    )
    ranges = scratch.write(
        changes_df.selectExpr(
            "product_id",
            "log_offset",
            f"{_READING_POSITION_SQL} AS since",
            "stock_quantity <= 0 AS has_out",
        )
        .withColumn("end", expr("struct(since AS last, has_out AS out)"))
        .groupBy(
            "product_id", floor_div(col("log_offset"), _BLOCK_OFFSETS).alias("block")
        )
        .agg(*agg_exprs)
        .withColumn("span", range_id)
        .groupBy("product_id", "span")
        .agg(*agg_exprs)
        .selectExpr(
            "product_id",
            "since",
            "end.last",
            "IF(end.out, NULL, end.last) AS until",
            "has_out",
        )
    )
    for upper_bound in (f"try_add(last.log_offset, {_BLOCK_OFFSETS})", "NULL"):
        open_ranges = ranges.filter("until IS NULL").select(
            "product_id", "last", expr(f"bigint({upper_bound}) AS reach")
        )
        is_candidate = expr(
            f"{_READING_POSITION_SQL} > last AND (reach IS NULL OR log_offset <= reach)"
        )
        later_readings = readings.lookup(
            open_ranges, is_candidate, {"log_offset": ("last.log_offset", "reach")}
        )
        joined_df = salted_join(
            later_readings,
            open_ranges,
            ["product_id"],
            LOG_ORDER,
            "inner",
            condition=is_candidate,
        )
        next_readings = joined_df.groupBy("last").agg(
            expr(f"min({_READING_POSITION_SQL}) AS next")
        )
        ranges = ranges.join(next_readings, "last", "left").withColumn(
            "until", coalesce("until", "next")
        )
        ranges = scratch.write(
            ranges.select("product_id", "since", "last", "until", "has_out")
        )
    return ranges.drop("last")


def _expand_ranges(ranges: DataFrame, stale_alerts: DataFrame) -> DataFrame:
    """Return the (product_id, since, until) ranges to re-read, expanded to fully cover the alerts they overlap."""
    overlaps = salted_join(
        stale_alerts,
        ranges,
        ["product_id"],
        ["opened"],
        "inner",
        condition=expr(_OVERLAP_CONDITION),
    )
    range_dfs = [
        ranges.filter("has_out").selectExpr(
            "product_id", "since AS span", "since", "until"
        ),
        overlaps.selectExpr(
            "product_id", "since AS span", "opened AS since", "closed AS until"
        ),
    ]
    until = expr("IF(every(until IS NOT NULL), max(until), NULL) AS until")
    return (
        union_all(range_dfs)
        .groupBy("product_id", "span")
        .agg(F.min("since").alias("since"), until)
        .drop("span")
    )


def _detect_stockouts(readings: DataFrame) -> DataFrame:
    """Return one alert for each maximal run of consecutive out-of-stock readings."""
    flagged_df = readings.selectExpr(
        "product_id",
        *LOG_ORDER,
        "log_ts",
        "stock_quantity",
        "stock_quantity <= 0 AS out",
    )
    runs = KeyedWindow(["product_id"]).runs(
        flagged_df, "out", keep=["log_ts"], least=["stock_quantity"]
    )
    return runs.filter("out").select(
        "product_id",
        coalesce("following.log_offset", lit(_MAX_OFFSET)).alias("last_offset"),
        col("first").dropFields("out").alias("opened"),
        col("following").dropFields("out").alias("closed"),
        col("stock_quantity").alias("lowest_stock"),
    )

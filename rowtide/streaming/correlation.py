"""Streams that correlate messages by arrival time: sessionization within a topic and interval joins between two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    unix_micros,
)

from rowtide.functions.times import MINUTE, period_number
from rowtide.operators.envelopes import (
    MESSAGE_ID_COLUMNS,
    changes,
    decode,
    decode_operation,
)
from rowtide.operators.joins import salted_join, union_all
from rowtide.settings import Setup
from rowtide.shop import Shop, union_per_collection
from rowtide.store.keyed import (
    KeyedTable,
    IncrementalView,
    build_replacement_adjustments,
)
from rowtide.store.scratch import ScratchSpace
from rowtide.streaming.runner import maintain_view
from rowtide.tables import LINES, ORDERS, TableSpec

_BURST_SCHEMA = """
    order_id bigint, burst_start timestamp, burst_end timestamp, changes bigint,
    last struct<log_offset bigint, log_partition int, cdc_changed string, status string>
"""
_MATCH_SCHEMA = """
    order_id bigint, period bigint, log_partition int, log_offset bigint, order_detail_id bigint,
    order_partition int, order_offset bigint, customer_name string
"""


def stream_order_change_bursts(
    spark: SparkSession, setup: Setup, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each order's changes into bursts more than `gap_minutes` apart, to notify consumers once per burst.

    Each new change starts as a single-change burst and is merged with the order's stored bursts. A late change can
    therefore extend a burst or merge two without re-reading earlier changes.
    """
    shop = Shop(spark, setup)
    view_path = f"{shop.store}/views/order_bursts"
    events = changes(decode(shop.stream(ORDERS), ORDERS.only("status")))
    records = events.select(
        *MESSAGE_ID_COLUMNS,
        struct("_id", "log_ts", "cdc_changed", "image.status").alias("change"),
    )
    state = KeyedTable(
        spark,
        f"{view_path}/changes",
        records.schema,
        MESSAGE_ID_COLUMNS,
        clustered=True,
    )
    bursts = IncrementalView(
        spark, f"{view_path}/bursts", _BURST_SCHEMA, clustered=True
    )
    max_gap = gap_minutes * MINUTE

    def compute_adjustments(changes_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        new_bursts = changes_df.selectExpr(
            "change._id AS order_id",
            "change.log_ts AS burst_start",
            "change.log_ts AS burst_end",
            "1L AS changes",
            "struct(log_offset, log_partition, change.cdc_changed, change.status) AS last",
        )
        if not bursts.version:
            return _merge_bursts(new_bursts, max_gap).withColumn("weight", lit(1))
        new_bursts = scratch.write(new_bursts)
        old_bursts = bursts.lookup(new_bursts.select("order_id"))
        return build_replacement_adjustments(
            old_bursts,
            _merge_bursts(new_bursts.unionByName(old_bursts.drop("weight")), max_gap),
        )

    return maintain_view(shop, records, state, bursts, compute_adjustments).select(
        "order_id",
        "burst_start",
        "burst_end",
        "changes",
        "last.cdc_changed",
        "last.status",
    )


def stream_match_lines_to_orders(
    spark: SparkSession, setup: Setup, within_minutes: int = 60
) -> DataFrame:
    """Join each line insert to the inserts of its order that arrived up to `within_minutes` before or after it.

    An unmatched line is emitted immediately with null order columns, and that row is retracted if a matching order
    arrives, however late. Each batch joins its own lines plus the stored lines close in time to its orders.
    """
    shop = Shop(spark, setup)
    view_path = f"{shop.store}/views/line_matches"
    tolerance = within_minutes * MINUTE

    def read_inserts(spec: TableSpec) -> DataFrame:
        inserts = decode_operation(shop.stream(spec), spec, "c")
        return inserts.select(
            "image.*",
            period_number("log_ts", tolerance).alias("period"),
            *MESSAGE_ID_COLUMNS,
            "log_ts",
        )

    records = union_per_collection(
        read_inserts, [ORDERS.only("customer_name"), LINES.only("order_id")]
    )
    keys = ["order_id", "period", "collection", *MESSAGE_ID_COLUMNS]
    state = KeyedTable(
        spark, f"{view_path}/inserts", records.schema, keys, clustered=True
    )
    matches = IncrementalView(
        spark, f"{view_path}/matches", _MATCH_SCHEMA, clustered=True
    )
    is_order = col("collection") == ORDERS.name

    def compute_adjustments(changes_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        if not matches.version:
            return _range_join_orders(
                changes_df.filter(~is_order), changes_df.filter(is_order), tolerance
            ).withColumn("weight", lit(1))
        changes_df = scratch.write(changes_df.drop("sign"))
        affected_keys = changes_df.filter(is_order).select(
            "order_id", _explode_adjacent_periods()
        )
        lines = scratch.write(
            union_all([changes_df, state.lookup(affected_keys)])
            .filter(~is_order)
            .distinct()
        )
        orders = state.lookup(
            lines.select("order_id", _explode_adjacent_periods())
        ).filter(is_order)
        return build_replacement_adjustments(
            matches.lookup(affected_keys), _range_join_orders(lines, orders, tolerance)
        )

    return maintain_view(shop, records, state, matches, compute_adjustments).select(
        *MESSAGE_ID_COLUMNS,
        "order_partition",
        "order_offset",
        "order_detail_id",
        "order_id",
        "customer_name",
    )


def _merge_bursts(bursts: DataFrame, max_gap: int) -> DataFrame:
    """Merge each order's bursts that overlap or are at most `max_gap` microseconds apart.

    Bursts that start in the same period of that length always merge, so they are pre-aggregated. The window then
    processes at most one row per order and period, even for hot keys.
    """
    agg_exprs = [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("changes").alias("changes"),
        F.max("last").alias("last"),
    ]
    order_window = Window.partitionBy("order_id").orderBy("burst_start")
    previous_end = F.max(unix_micros("burst_end")).over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.groupBy("order_id", period_number("burst_start", max_gap))
        .agg(*agg_exprs)
        .withColumn("apart", unix_micros("burst_start") - previous_end > max_gap)
        .withColumn("burst", count_if("apart").over(order_window))
        .groupBy("order_id", "burst")
        .agg(*agg_exprs)
        .drop("burst")
    )


def _explode_adjacent_periods() -> Column:
    return explode(sequence(col("period") - 1, col("period") + 1)).alias("period")


def _range_join_orders(
    lines: DataFrame, orders: DataFrame, tolerance: int
) -> DataFrame:
    """Left join lines to orders on order ID, with timestamps at most `tolerance` microseconds apart.

    Each order is exploded into three adjacent periods of that length, which turns the range join into an equi-join.
    """
    exploded_orders = orders.select(
        "order_id",
        _explode_adjacent_periods(),
        col("log_partition").alias("order_partition"),
        col("log_offset").alias("order_offset"),
        col("log_ts").alias("order_ts"),
        "customer_name",
    )
    within_tolerance = (
        F.abs(unix_micros("log_ts") - unix_micros("order_ts")) <= tolerance
    )
    projected_lines = lines.select(
        "order_id", "period", *MESSAGE_ID_COLUMNS, "order_detail_id", "log_ts"
    )
    return salted_join(
        projected_lines,
        exploded_orders,
        ["order_id", "period"],
        MESSAGE_ID_COLUMNS,
        condition=within_tolerance,
    ).drop("log_ts", "order_ts")

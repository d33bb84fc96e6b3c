"""Replay-based states of the read model: current, point-in-time, and under alternative change orderings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from rowtide.functions.money import rounded_total
from rowtide.functions.times import timestamp_literal, parse_instant, utc_date
from rowtide.operators.envelopes import LOG_ORDER
from rowtide.operators.joins import union_all
from rowtide.operators.replay import (
    LSN_ORDER,
    UNAVAILABLE_VALUE,
    union_with_snapshot,
    to_change_records,
    get_current_rows,
    last_in_log,
    live,
    get_live_rows,
    merge_records,
    replay,
    get_states_before,
)
from rowtide.operators.totals import with_line_totals
from rowtide.settings import Setup
from rowtide.shop import Shop
from rowtide.store.scratch import materialize_with_metrics
from rowtide.tables import LINES, ORDERS, PRODUCTS, TableSpec


def live_orders(spark: SparkSession, setup: Setup) -> DataFrame:
    """Return the current orders in any status, excluding soft-deleted rows."""
    return live(Shop(spark, setup).current(ORDERS))


def apply_orders_by_lsn(spark: SparkSession, setup: Setup) -> DataFrame:
    """Replay orders by source LSN, so that out-of-order or redelivered changes never overwrite newer ones."""
    return replay(Shop(spark, setup).history(ORDERS, with_source=True), LSN_ORDER).drop(
        *LOG_ORDER
    )


def fill_unsent_descriptions(spark: SparkSession, setup: Setup) -> DataFrame:
    """Return the current products, forward-filling descriptions where an update contained only a placeholder."""
    sticky_columns = ["description"]
    records = merge_records(
        to_change_records(Shop(spark, setup).history(PRODUCTS), sticky=sticky_columns)
    )
    from_upsert = isnotnull("last_image.log_offset")
    carried_over = from_upsert & col("last_image.image.description").eqNullSafe(
        UNAVAILABLE_VALUE
    )
    return get_current_rows(
        records, carried_over.alias("carried_over"), sticky=sticky_columns
    )


def rows_as_of(
    spark: SparkSession, setup: Setup, table: str, moments: Sequence[str]
) -> DataFrame:
    """Reconstruct a table's live rows just before each timestamp in `moments`, based on CDC capture time."""
    shop = Shop(spark, setup)
    times = [timestamp_literal(moment) for moment in sorted(moments, key=parse_instant)]
    states = get_states_before(shop.history(shop.table(table)), "cdc_time", times)
    return (
        states.select(posexplode("states").alias("index", "state"))
        .filter(isnotnull("state"))
        .select(
            array(*times)[col("index")].alias("as_of"),
            "state.image.*",
            "state.cdc_changed",
            "state.cdc_time",
        )
    )


def products_as_of(
    spark: SparkSession,
    setup: Setup,
    moments: Sequence[str] = ("2025-04-01", "2025-04-15", "2025-05-01", "2025-05-15"),
) -> DataFrame:
    """Reconstruct the live products just before each timestamp in `moments`."""
    return rows_as_of(spark, setup, PRODUCTS.name, moments)


def order_net_changes(
    spark: SparkSession,
    setup: Setup,
    since: str = "2025-04-01",
    until: str = "2025-05-01",
) -> DataFrame:
    """Return the net changes to live orders between two timestamps, for consumers that sync periodically.

    Added and changed orders have their new values; removed orders have their old values. Changes reverted within
    the interval produce no row.
    """
    if parse_instant(since) > parse_instant(until):
        raise ValueError(f"since ({since}) lies after until ({until})")
    states = get_states_before(
        Shop(spark, setup).history(ORDERS),
        "log_ts",
        [timestamp_literal(since), timestamp_literal(until)],
    )
    old_image, new_image = (col("states")[index]["image"] for index in (0, 1))
    net_change = (
        when(old_image.isNull(), "added")
        .when(new_image.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        states.filter(~old_image.eqNullSafe(new_image))
        .select(
            coalesce(new_image, old_image).alias("image"),
            net_change.alias("net_change"),
        )
        .select("image.*", "net_change")
    )


def daily_order_backlog(
    spark: SparkSession,
    setup: Setup,
    first_day: str = "2025-03-16",
    last_day: str = "2025-05-31",
) -> DataFrame:
    """Count the live orders in each status at the end of each day.

    To avoid one row per order per day, each order emits +1 on the day it enters a status and -1 on the day it
    leaves. Only the running totals of these deltas are exploded over the date range.
    """
    history = Shop(spark, setup).history(ORDERS.only("status"))
    start = lit(first_day).cast("date")
    end = lit(last_day).cast("date")
    key_window = Window.partitionBy("_id").orderBy("day")
    status_intervals = (
        history.withColumn("day", greatest(utc_date("log_ts"), start))
        .filter(col("day") <= end)
        .groupBy("_id", "day")
        .agg(last_in_log("op", "image.status").alias("last"))
        .select(
            "day",
            F.max("last").over(key_window).alias("state"),
            lead("day").over(key_window).alias("next_day"),
        )
        .filter(col("state.op") != "d")
    )
    daily_deltas = (
        status_intervals.selectExpr(
            "state.status", "stack(2, day, 1, next_day, -1) AS (day, step)"
        )
        .filter(isnotnull("day"))
        .groupBy("status", "day")
        .agg(F.sum("step").alias("step"))
    )
    status_window = Window.partitionBy("status").orderBy("day")
    return (
        daily_deltas.withColumn("order_count", F.sum("step").over(status_window))
        .withColumn(
            "through", coalesce(date_sub(lead("day").over(status_window), 1), end)
        )
        .filter(col("order_count") > 0)
        .select(
            explode(sequence("day", "through")).alias("report_day"),
            "status",
            "order_count",
        )
    )


def consistent_order_totals(
    spark: SparkSession, setup: Setup, until: str = "2025-05-01"
) -> DataFrame:
    """Return transactionally consistent order totals at an LSN that both topics had reached by `until`.

    The cutoff excludes the latest transaction in the lagging topic, since more of its changes may still be in flight.
    As a result, no total reflects a partially applied transaction.
    """
    shop = Shop(spark, setup)
    specs = [ORDERS.only("status"), LINES]

    def materialize_changes(spec: TableSpec) -> tuple[DataFrame, dict]:
        changes = (
            shop.changes(spec, with_source=True)
            .filter(isnotnull("lsn") & (col("log_ts") < timestamp_literal(until)))
            .select("_id", *LSN_ORDER, "tx_id", "image")
        )
        latest_position = F.max(struct(*LSN_ORDER, "tx_id"))
        return materialize_with_metrics(
            changes, lsn=latest_position["lsn"], tx_id=latest_position["tx_id"]
        )

    change_dfs, latest_positions = zip(*shop.side_by_side(materialize_changes, specs))
    cutoff_lsn = lit(_find_consistent_cutoff_lsn(change_dfs, latest_positions)).cast(
        "bigint"
    )
    orders, lines = (
        get_live_rows(
            union_with_snapshot(
                changes.filter(col("lsn") < cutoff_lsn), shop.snapshot(spec), spec
            ),
            spec,
        )
        for changes, spec in zip(change_dfs, specs)
    )
    return with_line_totals(orders, lines).select(
        "order_id",
        "status",
        "line_count",
        rounded_total("amount").alias("total"),
        cutoff_lsn.alias("cut_lsn"),
    )


def _find_consistent_cutoff_lsn(
    change_dfs: Sequence[DataFrame], latest_positions: Sequence[dict]
) -> int | None:
    """Return the first LSN of the slowest topic's latest transaction, or None if any topic has no changes yet."""
    if any(position["lsn"] is None for position in latest_positions):
        return None
    slowest = min(latest_positions, key=lambda position: position["lsn"])
    if slowest["tx_id"] is None:
        return slowest["lsn"]
    transaction_lsns = union_all(
        df.filter(col("tx_id") == slowest["tx_id"]).select("lsn") for df in change_dfs
    )
    return transaction_lsns.agg(F.min("lsn")).first()[0]

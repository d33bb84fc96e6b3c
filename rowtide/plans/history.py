"""Change history derived from the CDC topics: row versions, prices, stock levels and order status over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from rowtide.functions.money import line_amount, coalesce_zero, rounded_total, to_cents
from rowtide.functions.times import MILLISECOND, elapsed, utc_date
from rowtide.operators.envelopes import (
    LOG_ORDER,
    MESSAGE_ID_COLUMNS,
    get_row_images,
    upserts,
)
from rowtide.operators.joins import salted_join, union_all
from rowtide.operators.replay import first_in_log, last_in_log
from rowtide.operators.sequences import KeyedWindow, value_at_rank, compute_value_ranks
from rowtide.settings import Setup
from rowtide.shop import Shop
from rowtide.store.scratch import materialize
from rowtide.tables import LINES, ORDERS, PRODUCTS


def version_history(spark: SparkSession, setup: Setup, table: str) -> DataFrame:
    """Publish a table's SCD Type 2 history: every row version with its validity interval.

    Each snapshot read, upsert and delete creates a version. A delete carries over the previous version's fields.
    """
    shop = Shop(spark, setup)
    spec = shop.table(table)
    messages = shop.changes(spec, with_reads=True).select(
        *MESSAGE_ID_COLUMNS, "_id", "image", "cdc_changed", "cdc_time"
    )
    versions = KeyedWindow(["_id"]).versions(
        messages.distinct(), state="image", time="cdc_time"
    )
    history = versions.select(
        f"image.{spec.key}",
        col("version").cast("int"),
        *[f"image.{name}" for name in spec.attributes],
        "cdc_changed",
        col("cdc_time").alias("valid_from"),
        col("next_time").alias("valid_to"),
        "is_latest",
    )
    return shop.publish(f"{table}_versions", history)


def order_version_history(spark: SparkSession, setup: Setup) -> DataFrame:
    """Publish the SCD Type 2 history of orders, for which the read model keeps only the latest state."""
    return version_history(spark, setup, ORDERS.name)


def order_field_changes(spark: SparkSession, setup: Setup) -> DataFrame:
    """Build a field-level audit trail of orders. Updates lack old values, so these come from the previous image."""
    row_images = (
        get_row_images(Shop(spark, setup).decoded(ORDERS))
        .select(*MESSAGE_ID_COLUMNS, "_id", "op", "image", "cdc_time")
        .distinct()
    )

    def field_as_string(struct_name: str, field_name: str) -> Column:
        value = col(f"{struct_name}.{field_name}")
        return (
            unix_micros(value)
            if ORDERS.field(field_name).type == "timestamp"
            else value
        ).cast("string")

    fields = [
        struct(
            lit(name).alias("field_name"),
            field_as_string("previous", name).alias("old_value"),
            field_as_string("image", name).alias("new_value"),
        )
        for name in ORDERS.attributes
    ]
    return (
        KeyedWindow(["_id"])
        .with_previous(row_images, "image")
        .filter("op != 'r' AND previous IS NOT NULL")
        .select(
            *MESSAGE_ID_COLUMNS,
            col("_id").alias("order_id"),
            "cdc_time",
            inline(array(*fields)),
        )
        .filter("NOT old_value <=> new_value")
        .select(
            *MESSAGE_ID_COLUMNS,
            "field_name",
            "order_id",
            "old_value",
            "new_value",
            "cdc_time",
        )
    )


def product_price_periods(spark: SparkSession, setup: Setup) -> DataFrame:
    """Collapse product updates into one row per product and period of constant price."""
    prices = _get_field_observations(Shop(spark, setup), "price", col("cdc_time"))
    product_window = KeyedWindow(["product_id"])
    periods = product_window.runs(prices, "price", keep=["cdc_time"]).select(
        "product_id", "first.*", "length"
    )
    return product_window.versions(periods, state="price", time="cdc_time").selectExpr(
        "product_id",
        "CAST(version AS int) AS period_no",
        "price",
        "previous AS previous_price",
        "cdc_time AS valid_from",
        "next_time AS valid_to",
        "length AS messages",
    )


def daily_stock_movements(spark: SparkSession, setup: Setup) -> DataFrame:
    """Compute inbound and outbound units per product and day from consecutive stock levels."""
    stock_levels = _get_field_observations(
        Shop(spark, setup), "stock_quantity", utc_date("log_ts").alias("log_date")
    )
    stock_delta = coalesce_zero(col("stock_quantity").cast("bigint") - col("previous"))
    return (
        KeyedWindow(["product_id"])
        .with_previous(stock_levels, "stock_quantity")
        .groupBy("product_id", "log_date")
        .agg(
            F.sum(greatest(stock_delta, lit(0))).alias("units_in"),
            F.sum(greatest(-stock_delta, lit(0))).alias("units_out"),
            last_in_log("stock_quantity")["stock_quantity"].alias("closing_stock"),
            F.min("stock_quantity").alias("lowest_stock"),
        )
    )


def daily_revenue_bridge(spark: SparkSession, setup: Setup) -> DataFrame:
    """Break down the daily change in the total value of live order lines since the snapshot.

    Each change contributes its line's new amount minus the previous one. The delta counts as `added` if the line
    becomes live, `removed` if it is deleted, and `amended` otherwise. Each total is summed exactly, then rounded
    independently.
    """
    history = (
        Shop(spark, setup)
        .history(LINES.only("unit_price", "quantity", "discount"))
        .select("*", "image.*")
    )
    line_value = when(isnotnull("image"), coalesce_zero(line_amount())).alias("worth")
    states = history.select(
        "_id", *LOG_ORDER, utc_date("log_ts").alias("log_date"), line_value
    ).distinct()
    # Snapshot rows have no offset and must sort before every message.
    states = states.withColumn("log_offset", coalesce("log_offset", lit(-(2**63))))
    value_delta = coalesce_zero("worth") - coalesce_zero("previous")
    change_type = (
        when(isnull("worth"), "removed")
        .when(isnull("previous"), "added")
        .otherwise("amended")
    )
    totals_by_type = {
        name: F.sum(when(change_type == name, value_delta))
        for name in ("added", "amended", "removed")
    }
    return (
        KeyedWindow(["_id"])
        .with_previous(states, "worth")
        .filter(isnotnull("log_date"))
        .groupBy("log_date")
        .agg(
            *[
                rounded_total(total).alias(name)
                for name, total in (
                    totals_by_type | {"net": F.sum(value_delta)}
                ).items()
            ]
        )
    )


def line_price_at_sale(spark: SparkSession, setup: Setup) -> DataFrame:
    """Compare the price charged on each new order line with the list price in effect at commit time.

    This as-of join avoids a range join. Distinct sale and price timestamps are unioned into one timeline per
    product, the price is forward-filled, and each line is then equi-joined on product and timestamp.
    """
    shop = Shop(spark, setup)
    commit_ms = unix_millis("commit_time").alias("moment")
    sales = materialize(
        shop.inserts(LINES, with_source=True)
        .groupBy(col("_id").alias("order_detail_id"))
        .agg(
            first_in_log("image.product_id", "commit_time", "image.unit_price").alias(
                "first"
            )
        )
        .select("order_detail_id", "first.*")
        .select(
            "order_detail_id",
            "product_id",
            "commit_time",
            to_cents("unit_price").alias("charged"),
            commit_ms,
        )
    )
    prices = (
        get_row_images(shop.decoded(PRODUCTS.only("price"), with_source=True))
        .select("image.*", commit_ms, *MESSAGE_ID_COLUMNS)
        .filter(isnotnull("price"))
    )
    join_keys = ["product_id", "moment"]
    timeline = (
        union_all([prices, sales.select(*join_keys)])
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            last_in_log("price")["price"].alias("list_price"),
            count_if(isnull("price")).alias("count"),
        )
    )
    # A block of 2 ** 22 milliseconds is about 70 minutes.
    effective_prices = KeyedWindow(
        ["product_id"], ["moment"], block_bits=22
    ).filled_forward(timeline, "list_price")
    priced_sales = salted_join(
        sales, effective_prices.filter(col("count") > 0), join_keys, ["order_detail_id"]
    )
    return priced_sales.select(
        "order_detail_id",
        "product_id",
        "commit_time",
        "charged",
        "list_price",
        (col("charged") - col("list_price")).alias("price_gap"),
    )


def order_status_transitions(spark: SparkSession, setup: Setup) -> DataFrame:
    """Count order status transitions, with the mean and median time spent in the previous status."""
    decoded = Shop(spark, setup).decoded(ORDERS.only("status"), with_source=True)
    statuses = (
        upserts(decoded)
        .select(*MESSAGE_ID_COLUMNS, "image.*", "commit_time")
        .distinct()
    )
    transitions = materialize(
        KeyedWindow(["order_id"])
        .runs(statuses, "status", keep=["commit_time"])
        .filter(isnotnull("following"))
        .select(
            struct(
                col("status").alias("from_status"),
                col("following.status").alias("to_status"),
            ).alias("move"),
            "order_id",
            elapsed("first.commit_time", "following.commit_time", MILLISECOND).alias(
                "duration"
            ),
        )
    )
    transition_stats = transitions.groupBy("move").agg(
        count("*").alias("transitions"),
        count_distinct("order_id").alias("order_count"),
        expr(
            "try_divide(CAST(sum(CAST(duration AS decimal(28,0))) AS double), count(duration))"
        ).alias("mean_ms"),
    )
    median_duration = (
        value_at_rank("duration", "(total + 1) div 2")
        + value_at_rank("duration", "total div 2 + 1")
    ) / 2
    medians = (
        compute_value_ranks(transitions, ["move"], "duration")
        .groupBy("move")
        .agg(median_duration.alias("median_ms"))
    )
    return transition_stats.join(medians, "move", "left").select(
        "move.*", "transitions", "order_count", "mean_ms", "median_ms"
    )


def _get_field_observations(shop: Shop, field_name: str, time_col: Column) -> DataFrame:
    """Return deduplicated product snapshot reads and upserts in which the given field is not null."""
    row_images = get_row_images(shop.decoded(PRODUCTS.only(field_name)))
    return (
        row_images.select(*MESSAGE_ID_COLUMNS, "image.*", time_col)
        .filter(isnotnull(field_name))
        .distinct()
    )

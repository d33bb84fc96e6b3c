"""Read-side documents and sales reports over the current rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    months_between,
    row_number,
    struct,
    transform,
)

from rowtide.functions.contacts import valid_phone
from rowtide.functions.money import line_amount, coalesce_zero, rounded_total
from rowtide.functions.times import calendar_levels, utc_date, utc_month
from rowtide.operators.documents import paginate_items, with_items
from rowtide.operators.joins import union_all
from rowtide.operators.totals import join_order_lines, with_line_totals
from rowtide.settings import Setup
from rowtide.shop import Shop
from rowtide.tables import LINES, ORDERS, PRODUCTS


def order_documents(spark: SparkSession, setup: Setup) -> DataFrame:
    """Publish one nested document per live order, with its lines, product names and total."""
    shop = Shop(spark, setup)
    amount = F.sum(line_amount()).alias("amount")
    orders_with_items = with_items(
        shop.live(ORDERS), shop.live(LINES), shop.current(PRODUCTS.only("name")), amount
    )
    documents = orders_with_items.select(
        *ORDERS.columns, "items", rounded_total("amount").alias("total")
    )
    return shop.publish("order_documents", documents)


def order_item_pages(
    spark: SparkSession, setup: Setup, items_per_page: int = 20
) -> DataFrame:
    """Publish each live order's lines in pages, for orders too large for a single document or screen.

    Concatenating an order's pages in sequence yields the items in its document. Orders without lines have no pages.
    """
    if items_per_page < 1:
        raise ValueError(f"a page holds at least one item, not {items_per_page}")
    shop = Shop(spark, setup)
    pages = paginate_items(
        shop.live(LINES), shop.current(PRODUCTS.only("name")), items_per_page
    )
    return shop.publish(
        "order_item_pages",
        pages.join(shop.live(ORDERS.only()), "order_id", "left_semi"),
    )


def order_totals(spark: SparkSession, setup: Setup) -> DataFrame:
    """Compute each live order's total before and after discounts."""
    shop = Shop(spark, setup)
    gross = rounded_total("gross")
    total = rounded_total("amount")
    return with_line_totals(shop.live(ORDERS.only()), shop.live(LINES)).select(
        "order_id",
        "line_count",
        "units",
        gross.alias("gross"),
        (gross - total).alias("discount_total"),
        total.alias("total"),
    )


def order_item_text(spark: SparkSession, setup: Setup) -> DataFrame:
    """Format each live order's items as one string for lists and receipts, such as `Kettle x 1, Mug x 4`."""
    shop = Shop(spark, setup)

    def format_item(item: Column) -> Column:
        return concat_ws(
            " x ",
            coalesce(item["product_name"], lit("unknown")),
            item["quantity"].cast("string"),
        )

    lines = shop.live(LINES.only("order_id", "product_id", "quantity"))
    orders_with_items = with_items(
        shop.live(ORDERS.only()), lines, shop.current(PRODUCTS.only("name"))
    )
    return orders_with_items.select(
        "order_id", array_join(transform("items", format_item), ", ").alias("item_text")
    )


def product_sales(spark: SparkSession, setup: Setup) -> DataFrame:
    """Compute order count, units and revenue per live product, sold or not, from the live lines of live orders."""
    shop = Shop(spark, setup)
    sales_by_product = (
        join_order_lines(shop.live(ORDERS.only()), shop.live(LINES))
        .groupBy("product_id")
        .agg(
            count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).alias("amount"),
        )
    )
    return (
        shop.live(PRODUCTS.only("name"))
        .join(sales_by_product, "product_id", "left")
        .select(
            "product_id",
            "name",
            coalesce_zero("orders").alias("order_count"),
            coalesce_zero("units").alias("units"),
            rounded_total("amount").alias("revenue"),
        )
    )


def orders_by_status_day(spark: SparkSession, setup: Setup) -> DataFrame:
    """Count live orders by order day and current status."""
    orders = Shop(spark, setup).live(ORDERS.only("order_date", "status"))
    return orders.groupBy(utc_date("order_date").alias("order_day"), "status").agg(
        count("*").alias("order_count")
    )


def revenue_rollup(spark: SparkSession, setup: Setup) -> DataFrame:
    """Roll up order count, distinct buyers and revenue by day, by month and overall."""
    shop = Shop(spark, setup)
    orders = with_line_totals(
        shop.live(ORDERS.only("phone", "order_date")), shop.live(LINES)
    )
    orders_with_day = orders.select(
        "order_id",
        valid_phone().alias("buyer"),
        "amount",
        utc_date("order_date").alias("day"),
    )
    # Add a placeholder row so that the grand total is present even when there are no orders.
    total_placeholder = spark.range(1, numPartitions=1).select(
        lit("total").alias("level")
    )
    return (
        union_all(
            [orders_with_day.select("*", calendar_levels("day")), total_placeholder]
        )
        .groupBy("level", "period_start")
        .agg(
            count("order_id").alias("order_count"),
            count_distinct("buyer").alias("buyers"),
            rounded_total(F.sum("amount")).alias("revenue"),
        )
    )


def top_products_per_month(
    spark: SparkSession, setup: Setup, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` live products by revenue for each month.

    Spark keeps only the `top_n` rows per month in each task before shuffling for the final ranking.
    """
    shop = Shop(spark, setup)
    dated_orders = shop.live(ORDERS.only("order_date")).filter(isnotnull("order_date"))
    rank_window = Window.partitionBy("order_month").orderBy(
        desc("revenue"), "product_id"
    )
    return (
        join_order_lines(dated_orders, shop.live(LINES))
        .groupBy(utc_month("order_date").alias("order_month"), "product_id")
        .agg(
            coalesce_zero(F.sum("quantity")).alias("units"),
            rounded_total(F.sum(line_amount())).alias("revenue"),
        )
        .join(shop.live(PRODUCTS.only("name")), "product_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("order_month", "place", "product_id", "name", "units", "revenue")
    )


def customer_cohort_retention(spark: SparkSession, setup: Setup) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month.

    Orders are pre-aggregated by customer and month, so high-volume customers do not skew the window partitions.
    """
    shop = Shop(spark, setup)
    orders = shop.live(ORDERS.only("phone", "order_date")).filter(
        valid_phone().isNotNull() & isnotnull("order_date")
    )
    active_customers = count("*").alias("active_customers")
    return (
        with_line_totals(orders, shop.live(LINES))
        .groupBy("phone", utc_month("order_date").alias("month"))
        .agg(count("*").alias("orders"), F.sum("amount").alias("amount"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("phone")))
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            active_customers,
            F.sum("orders").alias("order_count"),
            rounded_total(F.sum("amount")).alias("revenue"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "order_count",
            "revenue",
        )
    )


def customer_summary(spark: SparkSession, setup: Setup) -> DataFrame:
    """Summarize orders per customer, identified by phone number, with the name and address from their latest order."""
    shop = Shop(spark, setup)
    orders = shop.live(
        ORDERS.only("customer_name", "address", "phone", "order_date")
    ).filter(valid_phone().isNotNull())
    latest_order = F.max(struct("order_date", "order_id", "customer_name", "address"))
    return (
        with_line_totals(orders, shop.live(LINES))
        .groupBy("phone")
        .agg(
            latest_order["customer_name"].alias("customer_name"),
            latest_order["address"].alias("address"),
            count("*").alias("order_count"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            rounded_total(F.sum("amount")).alias("spent"),
        )
    )

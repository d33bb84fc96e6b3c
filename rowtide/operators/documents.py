"""Denormalization of order lines into nested order documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from rowtide.operators.joins import salted_join
from rowtide.operators.sequences import KeyedWindow

ITEM_FIELDS = (
    "order_detail_id",
    "product_id",
    "product_name",
    "unit_price",
    "quantity",
    "discount",
)


def with_items(
    orders: DataFrame, lines: DataFrame, products: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add an `items` array of each order's lines with product names, sorted by line ID and empty if there are none.

    `aggregates` are additional aggregations over each order's lines. Lines are filtered to the given orders first,
    so only arrays that appear in the result are built.
    """
    enriched_lines = _with_product_names(lines, products)
    items = (
        # Partial aggregation does not shrink collect_list data, so shuffle the raw rows instead.
        enriched_lines.repartition("order_id")
        .join(orders, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(_items(enriched_lines), *aggregates)
    )
    return orders.join(items, "order_id", "left").withColumn(
        "items", coalesce("items", array())
    )


def paginate_items(lines: DataFrame, products: DataFrame, page_size: int) -> DataFrame:
    """Split each order's items into 1-based pages of `page_size`, returning (order_id, page, pages, items).

    No task has to hold an entire order, so orders can have any number of lines.
    """
    enriched_lines = _with_product_names(lines, products)
    numbered = KeyedWindow(["order_id"], ["order_detail_id"]).with_running_sum(
        enriched_lines.withColumn("one", lit(1)), "one"
    )
    page_cols = {
        "page": expr(f"(running - 1) div {page_size} + 1"),
        "pages": expr(f"(total - 1) div {page_size} + 1"),
    }
    return (
        numbered.withColumns(page_cols)
        .groupBy("order_id", *page_cols)
        .agg(_items(enriched_lines))
    )


def _with_product_names(lines: DataFrame, products: DataFrame) -> DataFrame:
    product_names = products.selectExpr("product_id", "name AS product_name")
    return salted_join(
        lines.filter(isnotnull("order_id")),
        product_names,
        ["product_id"],
        ["order_detail_id"],
    )


def _items(lines: DataFrame) -> Column:
    """Collect lines into an array sorted by line ID, using the `ITEM_FIELDS` present in `lines`."""
    item = struct(*[name for name in ITEM_FIELDS if name in lines.columns])
    return sort_array(collect_list(item)).alias("items")

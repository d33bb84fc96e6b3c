"""Joins and aggregations for orders and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rowtide.functions.money import line_amount, line_gross, coalesce_zero
from rowtide.operators.joins import salted_join


def with_line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `line_count`, `units` and the exact sums `gross` and `amount` (both null if there is nothing to sum).

    Lines are aggregated first, so the join is one-to-one regardless of order size.
    """
    totals = lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_gross()).alias("gross"),
        F.sum(line_amount()).alias("amount"),
    )
    counts = {name: coalesce_zero(name) for name in ("line_count", "units")}
    return orders.join(totals, "order_id", "left").withColumns(counts)


def join_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner-join order lines to their orders, using salting to handle skew."""
    return salted_join(lines, orders, ["order_id"], ["order_detail_id"], "inner")

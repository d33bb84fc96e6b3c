"""Incremental aggregates that stay correct when source rows are updated, deleted, reinserted or superseded.

Each job stores one record per source row or message. A micro-batch retracts the contributions of its keys'
previous records and adds those of the new ones, avoiding a full recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, struct, when, window

from rowtide.functions.money import line_amount, coalesce_zero, rounded_total
from rowtide.functions.times import SECOND, period_start
from rowtide.operators.envelopes import (
    LOG_ORDER,
    MESSAGE_ID_COLUMNS,
    OUTCOMES,
    changes,
    decode,
    decode_operation,
    message_outcome,
)
from rowtide.operators.replay import get_current_rows, is_deleted, live
from rowtide.settings import Setup
from rowtide.shop import Shop
from rowtide.store.keyed import KeyedTable, IncrementalView
from rowtide.store.scratch import ScratchSpace
from rowtide.streaming.runner import ViewPipeline, maintain_view, maintain_views
from rowtide.tables import LINES, ORDERS, TableSpec

_SALES_SCHEMA = "units bigint, amount decimal(38,4)"


def stream_product_sales(spark: SparkSession, setup: Setup) -> DataFrame:
    """Maintain the count, units and revenue of non-deleted order lines per product, starting from the snapshot."""
    shop = Shop(spark, setup)
    base_path = shop.view_folder("product_sales")
    sales_view = IncrementalView(
        spark, f"{base_path}/totals", "product_id bigint", _SALES_SCHEMA
    )
    records_df, lines_table = _build_replica(
        shop, LINES.only("product_id", "unit_price", "quantity", "discount"), base_path
    )

    def compute_adjustments(changes_df: DataFrame, _: ScratchSpace) -> DataFrame:
        return live(get_current_rows(changes_df, "sign")).select(
            "product_id", *_signed_sales_columns()
        )

    return maintain_view(
        shop, records_df, lines_table, sales_view, compute_adjustments
    ).select("product_id", *_sales_report_columns())


def stream_status_counts(spark: SparkSession, setup: Setup) -> DataFrame:
    """Maintain counts of live and deleted orders per status, starting from the snapshot."""
    shop = Shop(spark, setup)
    base_path = shop.view_folder("status_counts")
    counts_view = IncrementalView(
        spark,
        f"{base_path}/totals",
        "status string",
        "live_count bigint, deleted_count bigint",
    )
    records_df, orders_table = _build_replica(shop, ORDERS.only("status"), base_path)

    def compute_adjustments(changes_df: DataFrame, _: ScratchSpace) -> DataFrame:
        return get_current_rows(changes_df, "sign").select(
            "status",
            col("sign").alias("weight"),
            _signed_count(~is_deleted()).alias("live_count"),
            _signed_count(is_deleted()).alias("deleted_count"),
        )

    return maintain_view(
        shop, records_df, orders_table, counts_view, compute_adjustments
    ).drop("weight")


def stream_sliding_order_intake(
    spark: SparkSession, setup: Setup, length: str = "1 hour", every: str = "15 minutes"
) -> DataFrame:
    """Maintain sales totals for newly inserted order lines over sliding windows of commit time.

    Each line is counted once, using its first insert in log order. If an earlier insert arrives late, the line is
    reassigned to that insert's windows.
    """
    shop = Shop(spark, setup)
    base_path = f"{shop.store}/views/order_intake"
    spec = LINES.only("unit_price", "quantity", "discount")
    inserts_df = decode_operation(shop.stream(spec), spec, "c", with_source=True)
    records_df = inserts_df.select(
        "_id", struct(*LOG_ORDER, "commit_time", "image").alias("first")
    )
    first_inserts_table = KeyedTable(
        spark,
        f"{base_path}/first_inserts",
        records_df.schema,
        ["_id"],
        F.min,
        clustered=True,
    )
    intake_view = IncrementalView(
        spark, f"{base_path}/totals", "window_start timestamp", _SALES_SCHEMA
    )

    def compute_adjustments(changes_df: DataFrame, _: ScratchSpace) -> DataFrame:
        lines_df = changes_df.select("first.commit_time", "first.image.*", "sign")
        return lines_df.select(
            window("commit_time", length, every)["start"].alias("window_start"),
            *_signed_sales_columns(),
        )

    return maintain_view(
        shop, records_df, first_inserts_table, intake_view, compute_adjustments
    ).select("window_start", *_sales_report_columns())


def batch_op_counts(spark: SparkSession, setup: Setup, seconds: int = 10) -> DataFrame:
    """Maintain counts of inserts, updates, deletes and skipped messages per table and tumbling arrival-time window."""
    shop = Shop(spark, setup)
    outcomes = list(OUTCOMES)
    # Store the outcome as a fixed-width index so that Spark can use hash aggregation instead of sort aggregation.
    outcome_col = (
        array_position(lit(outcomes), message_outcome())
        .cast("tinyint")
        .alias("outcome")
    )
    counts_schema = ", ".join(f"{name} bigint" for name in outcomes)

    def compute_adjustments(changes_df: DataFrame, _: ScratchSpace) -> DataFrame:
        return changes_df.select(
            period_start("log_ts", seconds * SECOND).alias("window_start"),
            col("sign").alias("weight"),
            *[
                _signed_count(col("outcome") == index).alias(name)
                for index, name in enumerate(outcomes, start=1)
            ],
        )

    # Each table has its own stream and checkpoint so that tables can be added between runs.
    pipelines = {}
    for spec in shop.tables:
        base_path = f"{shop.store}/views/{spec.name}_operation_counts"
        records_df = decode(shop.stream(spec), spec.only()).select(
            *MESSAGE_ID_COLUMNS, "log_ts", outcome_col
        )
        messages_table = KeyedTable(
            spark,
            f"{base_path}/messages",
            records_df.schema,
            MESSAGE_ID_COLUMNS,
            clustered=True,
        )
        counts_view = IncrementalView(
            spark, f"{base_path}/totals", "window_start timestamp", counts_schema
        )
        pipelines[spec] = ViewPipeline(
            records_df, messages_table, counts_view, compute_adjustments
        )
    maintain_views(shop, pipelines.values())
    return shop.per_table(lambda spec: pipelines[spec].view.read().drop("weight"))


def _build_replica(
    shop: Shop, spec: TableSpec, base_path: str
) -> tuple[DataFrame, KeyedTable]:
    """Return a table's stream of change records and the view's own column-pruned replica to merge them into."""
    replica = shop.replica(spec, base_path)
    shop.load_once(replica)
    return (
        replica.as_records(changes(replica.decode(shop.stream(spec)))),
        replica.records,
    )


def _signed_count(condition: Column) -> Column:
    return when(condition, col("sign")).otherwise(0)


def _signed_sales_columns() -> list[Column]:
    amount_col = coalesce_zero(line_amount())
    return [
        col("sign").alias("weight"),
        (col("sign") * coalesce_zero("quantity").cast("bigint")).alias("units"),
        when(col("sign") > 0, amount_col).otherwise(-amount_col).alias("amount"),
    ]


def _sales_report_columns() -> list[Column]:
    return [
        col("weight").alias("line_count"),
        col("units"),
        rounded_total("amount").alias("revenue"),
    ]

"""Replication health and load metrics: lag, progress, churn and hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lead,
    lit,
    octet_length,
    percentile_approx,
    posexplode,
    unix_micros,
    when,
)

from rowtide.functions.money import coalesce_zero
from rowtide.functions.times import (
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    calendar_levels,
    elapsed,
    period_start,
    utc_date,
)
from rowtide.operators.envelopes import MESSAGE_ID_COLUMNS
from rowtide.operators.sequences import value_at_rank, compute_value_ranks
from rowtide.settings import Setup
from rowtide.shop import Shop
from rowtide.store.scratch import materialize

# 2 ** 14 registers give a distinct count with a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def replication_lag_hourly(
    spark: SparkSession, setup: Setup, slow_ms: int = 10_000
) -> DataFrame:
    """Compute exact quantiles of the lag from source commit to topic arrival, per table and hour."""
    lags = _get_replication_lags(
        Shop(spark, setup), period_start("commit_time", HOUR).alias("commit_hour")
    )
    return (
        compute_value_ranks(lags, ["commit_hour", "collection"], "lag")
        .groupBy("collection", "commit_hour")
        .agg(
            F.sum("count").alias("changes"),
            F.sum(when(col("lag") > slow_ms, col("count")).otherwise(0)).alias(
                "slow_changes"
            ),
            value_at_rank("lag", "(50 * total + 99) div 100").alias("p50_ms"),
            value_at_rank("lag", "(95 * total + 99) div 100").alias("p95_ms"),
            F.max("lag").alias("max_ms"),
        )
    )


def topic_partition_progress(spark: SparkSession, setup: Setup) -> DataFrame:
    """Report each topic partition's offset range, resume offset, redeliveries and share of the topic's messages."""
    shop = Shop(spark, setup)
    value_bytes = coalesce_zero(octet_length("msg_value")).alias("size")
    return (
        shop.per_table(
            lambda spec: shop.topic(spec).select(
                *MESSAGE_ID_COLUMNS, "log_ts", value_bytes
            )
        )
        .groupBy("collection", *MESSAGE_ID_COLUMNS, "log_ts", "size")
        .count()
        .groupBy("collection", "log_partition")
        .agg(
            F.sum("count").alias("deliveries"),
            count("*").alias("messages"),
            F.min("log_offset").alias("first_offset"),
            (F.max("log_offset") + 1).alias("next_offset"),
            F.max("log_ts").alias("last_log_ts"),
            F.sum("size").alias("value_bytes"),
        )
        .withColumn(
            "share",
            col("messages") / F.sum("messages").over(Window.partitionBy("collection")),
        )
    )


def topic_silences(spark: SparkSession, setup: Setup, minutes: int = 30) -> DataFrame:
    """Find gaps longer than `minutes` in which a topic received no messages, such as CDC outages.

    An ongoing gap is measured up to the latest message across all topics and has a null `resumed_at`.
    No such gap fits within a `minutes`-long time bucket, so only each bucket's first and last arrivals are compared.
    """
    shop = Shop(spark, setup)
    threshold_micros = minutes * MINUTE
    buckets = materialize(
        shop.per_table(lambda spec: shop.topic(spec).select("log_ts"))
        .groupBy("collection", period_start("log_ts", threshold_micros))
        .agg(F.min("log_ts").alias("first_at"), F.max("log_ts").alias("silent_since"))
        .select("collection", "first_at", "silent_since")
    )
    resumed_at = lead("first_at").over(
        Window.partitionBy("collection").orderBy("first_at")
    )
    gap_end = coalesce("resumed_at", buckets.agg(F.max("silent_since")).scalar())
    return (
        buckets.select("collection", "silent_since", resumed_at.alias("resumed_at"))
        .filter(unix_micros(gap_end) - unix_micros("silent_since") > threshold_micros)
        .withColumn("seconds", elapsed("silent_since", gap_end, SECOND))
    )


def approx_changed_keys(spark: SparkSession, setup: Setup) -> DataFrame:
    """Estimate the number of distinct keys changed per day, per month and overall, to size merges and compaction.

    Daily HyperLogLog sketches are merged into monthly and overall estimates. Changes are counted exactly using
    offset bitmaps. Neither is affected by duplicates, so only sketches and bitmaps are shuffled.
    """
    shop = Shop(spark, setup)
    offset_bitmap = bitmap_construct_agg(bitmap_bit_position("log_offset"))
    key_sketch = hll_sketch_agg(col("_id").cast("bigint"), _HLL_BITS)
    return (
        shop.per_table(
            lambda spec: shop.changes(spec.only()).select(
                *MESSAGE_ID_COLUMNS, "_id", "log_ts"
            )
        )
        .groupBy(
            "collection",
            utc_date("log_ts").alias("day"),
            "log_partition",
            bitmap_bucket_number("log_offset"),
        )
        .agg(bitmap_count(offset_bitmap).alias("changes"), key_sketch.alias("keys"))
        .groupBy("collection", "day")
        .agg(F.sum("changes").alias("changes"), hll_union_agg("keys").alias("keys"))
        .select("*", calendar_levels("day"))
        .groupBy("collection", "level", "period_start")
        .agg(
            F.sum("changes").alias("changes"),
            hll_sketch_estimate(hll_union_agg("keys")).alias("approx_keys"),
        )
    )


def approx_lag_quantiles(
    spark: SparkSession, setup: Setup, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate replication lag quantiles over each table's full history, using a mergeable sketch."""
    quantiles = percentile_approx(
        "lag", [permille / 1000 for permille in permilles], _QUANTILE_ACCURACY
    )
    return (
        _get_replication_lags(Shop(spark, setup))
        .groupBy("collection")
        .agg(count("*").alias("changes"), quantiles.alias("quantiles"))
        .select("*", posexplode("quantiles").alias("index", "lag_ms"))
        .select(
            "collection",
            lit(list(permilles))[col("index")].alias("permille"),
            "changes",
            "lag_ms",
        )
    )


def approx_hot_keys(
    spark: SparkSession, setup: Setup, share: float = 0.005
) -> DataFrame:
    """Find all keys with at least `share` of their topic's changes. Keys below half of `share` are never returned.

    Uses a fixed-size frequent-items sketch instead of per-key counts. Its error is below one tenth of `share`.
    """
    candidates = expr(f"approx_top_k(_id, {ceil(2 / share)}, {ceil(40 / share)})")
    return (
        _get_distinct_changes(Shop(spark, setup), "_id")
        .groupBy("collection")
        .agg(count("*").alias("total_changes"), candidates.alias("candidates"))
        .select(
            "collection",
            inline("candidates").alias("_id", "approx_changes"),
            "total_changes",
        )
        .filter(col("approx_changes") >= col("total_changes") * 0.75 * share)
    )


def _get_distinct_changes(
    shop: Shop, *columns: Column | str, with_source: bool = False
) -> DataFrame:
    return shop.per_table(
        lambda spec: shop.changes(spec.only(), with_source=with_source).select(
            *MESSAGE_ID_COLUMNS, *columns
        )
    ).distinct()


def _get_replication_lags(shop: Shop, *columns: Column) -> DataFrame:
    """Return each change that has a commit time, with its `lag` in milliseconds."""
    lag = elapsed("commit_time", "log_ts", MILLISECOND).alias("lag")
    return _get_distinct_changes(shop, lag, *columns, with_source=True).filter(
        isnotnull("lag")
    )

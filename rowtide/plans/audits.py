"""Data quality audits for constraints that are not enforced downstream of the source database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from rowtide.functions.json_text import evaluate_once, object_shape, shape_members
from rowtide.functions.money import coalesce_zero
from rowtide.functions.times import MILLISECOND, elapsed, timestamp_literal
from rowtide.operators.envelopes import MESSAGE_ID_COLUMNS, upserts
from rowtide.operators.joins import salted_join
from rowtide.operators.replay import is_deleted, get_live_rows
from rowtide.settings import Setup
from rowtide.shop import Shop, union_per_collection
from rowtide.sources.snapshots import SNAPSHOT_TIMES
from rowtide.tables import LINES, ORDERS, PRODUCTS, Field, TableSpec

_MISMATCH_TYPE_SQL = """
    CASE WHEN topic IS NULL THEN 'only_in_snapshot' WHEN source IS NULL THEN 'only_in_topic' ELSE 'different' END
"""


def reconcile_snapshots_with_topics(
    spark: SparkSession, setup: Setup, read_at: Mapping[str, str] = SNAPSHOT_TIMES
) -> DataFrame:
    """Find rows that differ between each snapshot and its topic replayed up to the snapshot time."""
    shop = Shop(spark, setup)

    def find_mismatches(spec: TableSpec) -> DataFrame:
        changes = shop.changes(spec, with_source=True, with_reads=True)
        replayed = get_live_rows(
            changes.filter(col("commit_time") < timestamp_literal(read_at[spec.name])),
            spec,
        )
        key = col(spec.key).alias("_id")
        row = struct(*spec.columns)
        snapshot = shop.snapshot(spec).select(key, row.alias("source"))
        mismatched_fields = [
            when(expr(f"NOT topic.{name} <=> source.{name}"), name)
            for name in spec.attributes
        ]
        return (
            replayed.select(key, row.alias("topic"))
            .join(snapshot, "_id", "full")
            .filter("NOT topic <=> source")
            .withColumn("problem", expr(_MISMATCH_TYPE_SQL))
            .withColumn(
                "fields",
                when(col("problem") == "different", concat_ws(",", *mismatched_fields)),
            )
            .select("_id", "problem", "fields")
        )

    return union_per_collection(find_mismatches, [shop.table(name) for name in read_at])


def orphan_order_details(spark: SparkSession, setup: Setup) -> DataFrame:
    """Find live order lines whose order or product is missing or deleted, violating the source's foreign keys."""
    shop = Shop(spark, setup)
    lines = joined = shop.live(LINES.only("order_id", "product_id"))
    for parent, state_col in ((ORDERS, "order_state"), (PRODUCTS, "product_state")):
        matched_state = when(is_deleted(), "deleted").otherwise("live")
        unmatched_state = when(isnull(parent.key), "no_key").otherwise("missing")
        parent_df = shop.current(parent.only()).select(
            parent.key, matched_state.alias(state_col)
        )
        joined = salted_join(
            joined,
            parent_df,
            [parent.key],
            [LINES.key],
            counts=lines.groupBy(parent.key).count(),
        )
        joined = joined.withColumn(state_col, coalesce(state_col, unmatched_state))
    return joined.filter("order_state != 'live' OR product_state != 'live'").select(
        *lines.columns, "order_state", "product_state"
    )


def cascade_delete_audit(spark: SparkSession, setup: Setup) -> DataFrame:
    """Report whether each order delete cascaded to the order lines topic, and with what lag."""
    shop = Shop(spark, setup)
    line_stats = (
        shop.current(LINES.only("order_id"))
        .groupBy("order_id")
        .agg(
            count_if(is_deleted()).alias("deleted"),
            count_if(~is_deleted()).alias("live"),
            F.max(when(is_deleted(), col("cdc_time"))).alias("last_deleted_at"),
        )
    )
    return (
        shop.current(ORDERS.only())
        .filter(is_deleted())
        .join(line_stats, "order_id", "left")
        .select(
            "order_id",
            col("cdc_time").alias("deleted_at"),
            coalesce_zero("deleted").alias("deleted_lines"),
            coalesce_zero("live").alias("live_lines"),
            (coalesce_zero("live") == 0).alias("complete"),
            elapsed("cdc_time", "last_deleted_at", MILLISECOND).alias("cascade_lag_ms"),
        )
    )


def validate_change_constraints(spark: SparkSession, setup: Setup) -> DataFrame:
    """Find fields in well-formed upserts that violate the source tables' NOT NULL and length constraints."""
    shop = Shop(spark, setup)

    def validate_field(field: Field) -> Column:
        value = col(f"image.{field.name}")
        violation = when(value.isNull() & field.required, "null_value")
        if field.max_length:
            violation = violation.when(length(value) > field.max_length, "too_long")
        return struct(lit(field.name).alias("field_name"), violation.alias("violation"))

    def find_violations(spec: TableSpec) -> DataFrame:
        constrained_fields = [
            field
            for field in spec.fields
            if field.name != spec.key and (field.required or field.max_length)
        ]
        return (
            upserts(
                shop.decoded(spec.only(*[field.name for field in constrained_fields]))
            )
            .select(
                *MESSAGE_ID_COLUMNS,
                "_id",
                inline(array(*map(validate_field, constrained_fields))),
            )
            .filter(isnotnull("violation"))
            .select(*MESSAGE_ID_COLUMNS, "field_name", "_id", "violation")
        )

    return shop.per_table(find_violations).distinct()


def schema_drift_report(spark: SparkSession, setup: Setup) -> DataFrame:
    """Report the fields and JSON types in raw messages, including those that the declared schemas drop or reject.

    Messages are aggregated by JSON shape first, so only the few distinct shapes are exploded into fields.
    """
    shop = Shop(spark, setup)
    shape_sql = evaluate_once(object_shape("CAST(msg_value AS string)", "after"))

    def profile_fields(spec: TableSpec) -> DataFrame:
        shape_stats = (
            shop.messages(spec)
            .selectExpr(*MESSAGE_ID_COLUMNS, "log_ts", f"{shape_sql} AS shape")
            .filter(isnotnull("shape"))
            .distinct()
            .groupBy("shape")
            .agg(
                count("*").alias("count"),
                F.min("log_ts").alias("first"),
                F.max("log_ts").alias("last"),
            )
        )
        name = col("member.name")
        return (
            shape_stats.withColumn("member", explode(expr(shape_members("shape"))))
            .groupBy(
                name.alias("field_name"),
                "member.json_type",
                name.isin(spec.columns).alias("declared"),
            )
            .agg(
                F.sum("count").alias("messages"),
                F.min("first").alias("first_seen"),
                F.max("last").alias("last_seen"),
            )
        )

    return shop.per_table(profile_fields)

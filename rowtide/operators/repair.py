"""Repair of rejected messages that have an unambiguous fix, and reconciliation of rows with missing change events."""

from __future__ import annotations

from collections.abc import Container

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from rowtide.functions.json_text import (
    evaluate_once,
    is_valid_object,
    let,
    parse_object,
)
from rowtide.operators.envelopes import (
    OP_LABEL_EXPR,
    LOG_ORDER,
    SOURCE_SCHEMA,
    envelope_schema,
    message_key,
)
from rowtide.operators.replay import is_deleted, last_in_log, snapshot_as_reads
from rowtide.tables import Field, TableSpec

_NUMERIC_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def repair_messages(
    messages: DataFrame, spec: TableSpec, coerce_fields: Container[str]
) -> DataFrame:
    """Rewrite `msg_value` where possible so the standard decoder accepts it, preserving the log position.

    Envelopes nested in the `payload` of an object with no op are unwrapped. Numeric strings in `coerce_fields` are
    then cast to numbers. Messages with any other invalid value are left unchanged.
    """
    # `_sent` holds every value as a string; `_typed` holds only the values that parse as their field's type.
    parse_exprs = {
        "_text": _unwrap_payload("CAST(msg_value AS string)"),
        "_sent": parse_object("_text", envelope_schema(spec, lambda _: "string")),
        "_typed": parse_object("_text", f"{envelope_schema(spec)}, {SOURCE_SCHEMA}"),
    }
    parsed = messages
    for name, expr in parse_exprs.items():
        parsed = parsed.withColumn(name, F.expr(evaluate_once(expr)))

    def repair_field(row_col: str, field: Field) -> str:
        typed = f"_typed.{row_col}.{field.name}"
        raw = f"_sent.{row_col}.{field.name}"
        coerced = f"IF({raw} RLIKE r'{_NUMERIC_PATTERN}', try_cast({raw} AS {field.wire_type}), NULL)"
        return f"coalesce({typed}, {coerced})" if field.name in coerce_fields else typed

    envelope_fields = ["_typed.source", "_sent.op", "_sent.ts_ms"]
    validity_checks = [is_valid_object("_sent")]
    for row_col in ("before", "after"):
        values = {
            field.name: repair_field(row_col, field) for field in spec.wire_fields
        }
        row_fields = ", ".join(f"{value} AS {name}" for name, value in values.items())
        envelope_fields.append(
            f"IF(_sent.{row_col} IS NULL, NULL, struct({row_fields})) AS {row_col}"
        )
        validity_checks += [
            f"({value} IS NOT NULL OR _sent.{row_col}.{name} IS NULL)"
            for name, value in values.items()
        ]
    repaired = f"CAST(to_json(struct({', '.join(envelope_fields)})) AS binary)"
    value = F.expr(f"IF({' AND '.join(validity_checks)}, {repaired}, msg_value)")
    return parsed.withColumn("msg_value", value).select(*messages.columns)


def build_snapshot_corrections(
    records: DataFrame, snapshot: DataFrame, spec: TableSpec, snapshot_time: Column
) -> DataFrame:
    """Build change events that reconcile merged records with a snapshot, skipping keys changed since it was taken.

    Each correction sorts immediately after its key's last change, using the same offset and the next partition number.
    It therefore supersedes that change even on redelivery, while any message with a later offset takes precedence.
    """
    snapshot_images = snapshot_as_reads(snapshot, spec).select("_id", "image")
    current_image = when(~is_deleted(), col("last_image.image"))
    older_than_snapshot = isnull("cdc_changed") | (col("cdc_time") < snapshot_time)
    return (
        records.select("_id", "last_image", "last_change.*")
        .join(snapshot_images, "_id", "full")
        .filter(older_than_snapshot & ~current_image.eqNullSafe(col("image")))
        .withColumn(
            "op",
            when(isnull("image"), "d").when(current_image.isNull(), "c").otherwise("u"),
        )
        .withColumn("log_partition", F.expr("coalesce(log_partition + 1, 0)"))
        .withColumns({"cdc_changed": F.expr(OP_LABEL_EXPR), "cdc_time": snapshot_time})
        .drop("last_image")
    )


def recover_missing_deletes(
    records: DataFrame, messages: DataFrame, spec: TableSpec
) -> DataFrame:
    """Build a delete event for each non-deleted merged record that has a tombstone after its last change.

    The delete uses the log position and arrival time of the key's latest tombstone, and the last change's LSN, if any.
    """
    tombstones = (
        messages.filter(isnull("msg_value"))
        .groupBy(message_key(spec).alias("_id"))
        .agg(last_in_log("log_ts").alias("tombstone"))
    )
    tombstone_position, change_position = (
        struct(*[f"{event}.{name}" for name in LOG_ORDER])
        for event in ("tombstone", "last_change")
    )
    return (
        records.filter(~is_deleted("last_change.cdc_changed"))
        .join(tombstones, "_id")
        .filter(tombstone_position > change_position)
        .selectExpr(
            "_id",
            "'d' AS op",
            f"CAST(NULL AS struct<{spec.schema}>) AS image",
            "last_change.*",
            "tombstone",
        )
        .withColumns({name: col(f"tombstone.{name}") for name in LOG_ORDER})
        .withColumns(
            {"cdc_changed": F.expr(OP_LABEL_EXPR), "cdc_time": col("tombstone.log_ts")}
        )
        .drop("tombstone")
    )


def _unwrap_payload(text: str) -> str:
    is_wrapped = let(
        "wrapper",
        parse_object(text, "op string, payload struct<op: string>"),
        f"{is_valid_object('wrapper')} AND wrapper.op IS NULL AND wrapper.payload IS NOT NULL",
    )
    return f"IF({is_wrapped}, {parse_object(text, 'payload string')}.payload, {text})"

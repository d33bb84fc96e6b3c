"""Replay CDC changes into current rows with a single aggregation.

A key's state is a *record* of two structs that both begin with a log position: `last_image`, the latest full row,
and `last_change`, the latest upsert or delete. Merging records takes the maximum of each. The merge is idempotent,
commutative and associative, so duplicate deliveries, late messages and batch boundaries do not affect the result,
and hot keys are partially aggregated in each task before the shuffle.

Two positions are needed because a late upsert may be newer than the stored row but older than the stored delete.
A *sticky* field (a long text field that updates may omit) has a third: `sent_<field>`, its latest supplied value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, expr, struct, transform, when

from rowtide.operators.envelopes import LOG_ORDER
from rowtide.tables import TableSpec

# Source database log order. Nulls sort first, so changes without an LSN precede all others.
LSN_ORDER = ("lsn", *LOG_ORDER)

# Columns of a decoded change required for replay.
CHANGE_COLUMNS = ("_id", "op", *LOG_ORDER, "image", "cdc_changed", "cdc_time")

# Placeholder that an update sends for an unchanged long value.
UNAVAILABLE_VALUE = "__unavailable_value"

_POSITION_TYPES = {"lsn": "bigint", "log_offset": "bigint", "log_partition": "int"}


def record_schema(
    spec: TableSpec, order_cols: Sequence[str] = LOG_ORDER, sticky: Sequence[str] = ()
) -> str:
    position_ddl = ", ".join(f"{name} {_POSITION_TYPES[name]}" for name in order_cols)
    columns = [
        f"_id {spec.field(spec.key).type}",
        f"last_image struct<{position_ddl}, image struct<{spec.schema}>>",
        f"last_change struct<{position_ddl}, cdc_changed string, cdc_time timestamp>",
        *[f"sent_{name} struct<{position_ddl}, {name} string>" for name in sticky],
    ]
    return ", ".join(columns)


def to_change_records(
    changes: DataFrame,
    order_cols: Sequence[str] = LOG_ORDER,
    sticky: Sequence[str] = (),
) -> DataFrame:
    """Convert each decoded change to a record. Like snapshot rows, read events have no change type or timestamp."""
    position_sql = ", ".join(order_cols)

    def build_sticky_field_sql(name: str) -> str:
        is_omitted = f"op = 'd' OR op != 'r' AND image.{name} <=> '{UNAVAILABLE_VALUE}'"
        return f"IF({is_omitted}, NULL, struct({position_sql}, image.{name})) AS sent_{name}"

    return changes.selectExpr(
        "_id",
        f"IF(op = 'd', NULL, struct({position_sql}, image)) AS last_image",
        f"struct({position_sql}, cdc_changed, IF(op = 'r', NULL, cdc_time) AS cdc_time) AS last_change",
        *map(build_sticky_field_sql, sticky),
    )


def snapshot_as_reads(snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert snapshot rows to decoded read events. Their null log position sorts before any message."""
    return snapshot.selectExpr(
        f"{spec.key} AS _id",
        "'r' AS op",
        f"struct({', '.join(spec.columns)}) AS image",
        "CAST(NULL AS string) AS cdc_changed",
        "CAST(NULL AS timestamp) AS cdc_time",
        *[
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in _POSITION_TYPES.items()
        ],
    )


def union_with_snapshot(
    changes: DataFrame, snapshot: DataFrame, spec: TableSpec
) -> DataFrame:
    """Union the changes with the snapshot rows, which sort first in any replay order."""
    history = changes.unionByName(
        snapshot_as_reads(snapshot, spec), allowMissingColumns=True
    )
    # Keys are never null. The explicit filter stops downstream joins from inferring their own, which would make
    # their plans differ and parse the topic once per join.
    return history.filter("_id IS NOT NULL")


def merge_records(records: DataFrame) -> DataFrame:
    """Merge records into one per key, keeping the latest value of each struct."""
    return records.groupBy("_id").agg(
        *[F.max(name).alias(name) for name in records.columns if name != "_id"]
    )


def get_current_rows(
    records: DataFrame, *extra_cols: Column | str, sticky: Sequence[str] = ()
) -> DataFrame:
    """Flatten merged records into current rows, omitting keys that were purged or only have deletes."""
    field_names = records.schema["last_image"].dataType["image"].dataType.names
    fields = [
        f"sent_{name}.{name}" if name in sticky else f"last_image.image.{name}"
        for name in field_names
    ]
    cdc_cols = ["last_change.cdc_changed", "last_change.cdc_time"]
    return records.filter("last_image.image IS NOT NULL").select(
        "_id", *fields, *cdc_cols, *extra_cols
    )


def replay(changes: DataFrame, order_cols: Sequence[str] = LOG_ORDER) -> DataFrame:
    """Return the current rows, including soft-deleted ones, each with the log position of its last change."""
    return get_current_rows(
        merge_records(to_change_records(changes, order_cols)),
        *[f"last_change.{name}" for name in order_cols],
    )


def get_live_rows(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the table's columns for non-deleted keys. Uses only each key's last change to reduce shuffle size."""
    latest = changes.groupBy("_id").agg(last_in_log("image").alias("last"))
    return select_table_columns(
        latest.filter("last.image IS NOT NULL").select("_id", "last.image.*"), spec
    )


def select_table_columns(df: DataFrame, spec: TableSpec, *extra_cols: str) -> DataFrame:
    """Select the table's columns from replayed rows. The key aliases `_id`, so joining on it avoids another shuffle."""
    return df.selectExpr(
        *[f"_id AS {name}" if name == spec.key else name for name in spec.columns],
        *extra_cols,
    )


def is_deleted(change_type_col: str = "cdc_changed") -> Column:
    return expr(f"{change_type_col} <=> 'deleted'")


def live(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows."""
    return df.filter(~is_deleted())


def first_in_log(*columns: Column | str) -> Column:
    """Aggregate to a struct of the log position and the given columns of the group's first message."""
    return F.min(struct(*LOG_ORDER, *columns))


def last_in_log(*columns: Column | str, where: Column | None = None) -> Column:
    """Aggregate to a struct of the log position and the given columns of the last message matching `where`."""
    message = struct(*LOG_ORDER, *columns)
    return F.max(message if where is None else when(where, message))


def get_states_before(
    history: DataFrame, time_col: str, cutoffs: Sequence[Column]
) -> DataFrame:
    """Return each key's live state before each cutoff, in one pass over the output of `union_with_snapshot`.

    `cutoffs` must be ascending. `states` holds one (image, cdc_changed, cdc_time) per cutoff, or null where the key
    was not live. A change applies from the first cutoff later than its `time_col`, and never if that is null. It
    is shuffled only in that first cutoff's slot.
    """
    cutoffs_passed = sum((col(time_col) >= cutoff).cast("int") for cutoff in cutoffs)
    slot = when(col("op") == "r", 0).otherwise(cutoffs_passed)
    slot_cols = [f"slot_{index}" for index in range(len(cutoffs))]
    latest_per_slot = [
        last_in_log(
            "image", "cdc_changed", "cdc_time", where=col("slot") == index
        ).alias(name)
        for index, name in enumerate(slot_cols)
    ]
    latest_per_cutoff = array(
        *[array_max(array(*slot_cols[: index + 1])) for index in range(len(slot_cols))]
    )
    states = transform(
        latest_per_cutoff, lambda state: when(state["image"].isNotNull(), state)
    )
    return (
        history.filter((col("op") == "r") | (col(time_col) < cutoffs[-1]))
        .withColumn("slot", slot)
        .groupBy("_id")
        .agg(*latest_per_slot)
        .select("_id", states.alias("states"))
    )

"""Micro-batch metrics for table replication, written to the application log and to a batch log table."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    to_json,
)

from rowtide.functions.money import coalesce_zero
from rowtide.operators.envelopes import (
    OP_LABELS,
    LOG_ORDER,
    MESSAGE_ID_COLUMNS,
    OUTCOMES,
    changes,
    message_outcome,
)
from rowtide.operators.replay import get_current_rows, is_deleted, live
from rowtide.store.keyed import KeyedTable

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

_PREVIEW_CHARS = 300
_COUNT_COLUMNS = ("deliveries", "messages", *OUTCOMES)
_SCHEMA = f"""
    batch_id bigint,
    entry struct<
        started_at timestamp, duration_ms bigint,
        offsets array<struct<log_partition int, first_offset bigint, last_offset bigint>>,
        {", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)}, preview array<string>, deleted_keys array<bigint>>
"""


def log_batch(
    collection: str, batch_id: int, written_df: DataFrame, duration: timedelta
) -> None:
    """Log key counts per operation and a sample of rows and deleted keys from the records a batch wrote."""
    op_counts = dict(written_df.groupBy("last_change.cdc_changed").count().collect())
    preview = (
        live(get_current_rows(written_df))
        .select(to_json(struct("*"), {"timeZone": "UTC"}))
        .take(PREVIEW_ROWS)
    )
    deleted_keys = (
        written_df.filter(is_deleted("last_change.cdc_changed"))
        .select("_id")
        .take(PREVIEW_ROWS)
    )
    log.info(
        "%s: batch %d applied in %.1f s: %s; deleted keys such as %s; rows such as%s",
        collection,
        batch_id,
        duration.total_seconds(),
        ", ".join(f"{op_counts.get(label, 0)} {label}" for label in OP_LABELS.values()),
        [key for (key,) in deleted_keys],
        "".join(f"\n  {text[:_PREVIEW_CHARS]}" for (text,) in preview),
    )


class BatchLog:
    """A table of each batch's partition offset ranges, counts, duration, and first few changes and deleted keys.

    `deliveries` is the batch's row count and `messages` is its deduplicated count. The outcome counts sum to
    `messages`. For a retried batch, only the latest attempt is returned.
    """

    def __init__(self, spark: SparkSession, path: str, retention: timedelta):
        self._entries = KeyedTable(spark, path, _SCHEMA, ["batch_id"])
        self._retention = retention

    def record(
        self,
        batch_id: int,
        decoded_df: DataFrame,
        started_at: datetime,
        duration: timedelta,
    ) -> None:
        as_json = to_json(
            struct("_id", "cdc_changed", "cdc_time", "image"), {"timeZone": "UTC"}
        )
        preview = [
            text
            for (text,) in changes(decoded_df)
            .orderBy(*LOG_ORDER)
            .select(as_json)
            .take(PREVIEW_ROWS)
        ]
        deleted_keys = (
            changes(decoded_df)
            .filter(is_deleted())
            .select("_id")
            .distinct()
            .orderBy("_id")
            .take(PREVIEW_ROWS)
        )
        partition_stats = (
            decoded_df.groupBy(*MESSAGE_ID_COLUMNS, message_outcome().alias("outcome"))
            .count()
            .groupBy("log_partition")
            .agg(
                F.min("log_offset").alias("first_offset"),
                F.max("log_offset").alias("last_offset"),
                F.sum("count").alias("deliveries"),
                count("*").alias("messages"),
                *[count_if(col("outcome") == name).alias(name) for name in OUTCOMES],
            )
        )
        entry = struct(
            lit(started_at).alias("started_at"),
            lit(duration // timedelta(milliseconds=1))
            .cast("bigint")
            .alias("duration_ms"),
            sort_array(
                collect_list(struct("log_partition", "first_offset", "last_offset"))
            ).alias("offsets"),
            *[coalesce_zero(F.sum(name)).alias(name) for name in _COUNT_COLUMNS],
            lit(preview).cast("array<string>").alias("preview"),
            lit([key for (key,) in deleted_keys])
            .cast("array<bigint>")
            .alias("deleted_keys"),
        )
        self._entries.merge(
            partition_stats.agg(
                lit(batch_id).cast("bigint").alias("batch_id"), entry.alias("entry")
            )
        )
        self._entries.tidy(self._retention)

    def read(self) -> DataFrame:
        return self._entries.read().select("batch_id", "entry.*")

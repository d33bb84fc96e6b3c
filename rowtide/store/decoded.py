"""Decoded topic messages, materialized once and shared by all jobs that scan the topic's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.envelopes import HAS_KEY
from rowtide.store.feed import Feed
from rowtide.tables import TableSpec

_COMMON_COLUMN_TYPES = {
    "log_partition": "int",
    "log_offset": "bigint",
    "log_ts": "timestamp",
    "msg_key": "binary",
    "message_class": "string",
}


class DecodedLog(Feed):
    """A deduplicated log of messages with the typed columns produced by `decode`, excluding the raw value.

    JSON parsing dominates the cost of processing a topic. Jobs that use this log read only the columns they need,
    and only the image fields in their `spec`.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self._of_keyed_messages = {
            "op": "string",
            "_id": spec.field(spec.key).type,
            "image": f"struct<{spec.schema}>",
            "cdc_changed": "string",
            "cdc_time": "timestamp",
            "commit_time": "timestamp",
            "lsn": "bigint",
            "tx_id": "bigint",
        }
        column_types = _COMMON_COLUMN_TYPES | self._of_keyed_messages
        super().__init__(
            spark,
            path,
            ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items()),
        )

    def admit(self, decoded_df: DataFrame) -> None:
        """Append messages decoded with source metadata. Tombstones and rejected messages get null payload columns."""
        payload_exprs = [
            f"IF({HAS_KEY}, {name}, NULL) AS {name}" for name in self._of_keyed_messages
        ]
        self.append(decoded_df.selectExpr(*_COMMON_COLUMN_TYPES, *payload_exprs))

"""Dead-letter storage for a topic's messages that could not be applied, preserved byte for byte."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.operators.envelopes import MESSAGE_ID_COLUMNS, get_rejected_messages
from rowtide.store.feed import Feed
from rowtide.store.raw import RawMessageStore
from rowtide.store.versions import RETENTION

_POSITION_SCHEMA = "log_partition int, log_offset bigint"
_CONTENT_SCHEMA = "log_ts timestamp, reason string, msg_key binary, msg_value binary"


class Quarantine:
    """A store of rejected messages that tracks which have since been repaired and applied."""

    def __init__(
        self, spark: SparkSession, path: str, retention: timedelta = RETENTION
    ):
        self.messages = RawMessageStore(
            spark, f"{path}/messages", f"{_POSITION_SCHEMA}, {_CONTENT_SCHEMA}"
        )
        self._released = Feed(
            spark, f"{path}/released", f"{_POSITION_SCHEMA}, _id bigint"
        )
        self.checkpoint = f"{path}/checkpoint"
        self._retention = retention

    def admit(self, decoded_df: DataFrame) -> None:
        """Quarantine the rejected messages in `decoded_df`."""
        columns = [
            *MESSAGE_ID_COLUMNS,
            "log_ts",
            "message_class AS reason",
            "msg_key",
            "msg_value",
        ]
        self.messages.admit(get_rejected_messages(decoded_df).selectExpr(*columns))
        self.messages.table.tidy(self._retention)

    def release(self, repaired_df: DataFrame) -> None:
        """Mark the given decoded messages as repaired and applied."""
        self._released.append(
            repaired_df.select(*MESSAGE_ID_COLUMNS, col("_id").cast("bigint"))
        )

    def released(self) -> DataFrame:
        return self._released.read()

    def held(self) -> DataFrame:
        """Return the messages that are still quarantined."""
        return (
            self.messages.read()
            .drop("erased")
            .join(self.released(), list(MESSAGE_ID_COLUMNS), "left_anti")
        )

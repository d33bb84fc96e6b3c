"""Raw message storage. Messages are preserved byte for byte unless subject to a right-to-erasure request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from rowtide.operators.envelopes import MESSAGE_ID_COLUMNS
from rowtide.operators.lookups import filter_by_keys
from rowtide.store.keyed import BulkTable, KeyedTable
from rowtide.store.scratch import cached


class RawMessageStore:
    """A deduplicated store of a topic's messages, with the columns of `schema` plus an `erased` flag.

    Messages are clustered by log position so that a micro-batch reads only a few pages to find duplicates. Set
    `in_bulk` when loading a whole topic at a time, where clustering is not worth the cost.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, *, in_bulk: bool = False
    ):
        schema = f"{schema}, erased boolean"
        if in_bulk:
            self.table = BulkTable(spark, path, schema, MESSAGE_ID_COLUMNS)
        else:
            self.table = KeyedTable(
                spark, path, schema, MESSAGE_ID_COLUMNS, clustered=True
            )

    def admit(self, messages: DataFrame) -> None:
        """Insert only new messages, so that retries are idempotent and erased values are never restored."""
        messages = messages.withColumn("erased", lit(False))
        if not self.table.version:
            self.table.merge(messages)
            return
        with cached(messages):
            existing_ids = filter_by_keys(
                self.read().select(*MESSAGE_ID_COLUMNS),
                messages.select(*MESSAGE_ID_COLUMNS),
            )
            self.table.merge(
                messages.join(existing_ids, list(MESSAGE_ID_COLUMNS), "left_anti")
            )

    def read(self) -> DataFrame:
        return self.table.unmerged()

    def erase(self, positions: DataFrame) -> None:
        """Rewrite the table, nulling out the message values at `positions`, which must be distinct."""

        def erase_values(messages: DataFrame) -> DataFrame:
            flagged_df = messages.join(
                positions.select(*MESSAGE_ID_COLUMNS, lit(True).alias("due")),
                list(MESSAGE_ID_COLUMNS),
                "left",
            )
            column_updates = {
                "msg_value": expr("IF(due, NULL, msg_value)"),
                "erased": coalesce("due", "erased"),
            }
            return flagged_df.withColumns(column_updates).drop("due")

        self.table.rewrite(erase_values)

"""Append-only feeds that deduplicate messages, no matter how late they are redelivered."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from secrets import randbelow

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rowtide.operators.envelopes import MESSAGE_ID_COLUMNS
from rowtide.operators.joins import union_all
from rowtide.operators.lookups import filter_by_keys
from rowtide.store import files
from rowtide.store.keyed import KeyedTable
from rowtide.store.scratch import cached
from rowtide.store.versions import LOOKUP_OPTIONS

# A segment is closed once it has this many files.
SEGMENT_FILES = 64

_POSITION_SCHEMA = "log_partition int, log_offset bigint, segment bigint"


class Feed:
    """Rows derived from one topic, stored in a plain Parquet folder that consumers can read or tail directly.

    The stored data serves as the deduplication state, so there is no watermark to drop late rows. Rows are written
    to subfolders `segment=1`, `segment=2` and so on. Each batch is deduplicated against the open segment and an index
    of the log positions in all closed segments, so the number of files it opens does not grow with the feed.
    Files are sorted by position, so a batch reads only the Parquet pages that overlap its own messages.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = schema
        # Parquet readers ignore names that start with an underscore.
        self.checkpoint = f"{path}/_checkpoint"
        self._closed = KeyedTable(
            spark,
            f"{path}/_positions",
            _POSITION_SCHEMA,
            MESSAGE_ID_COLUMNS,
            clustered=True,
        )

    def append(
        self, df: DataFrame, enrich: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Apply `enrich` to the rows not yet in the feed and append them. Retries are idempotent."""
        if not self.exists():
            self._write(enrich(df.distinct()), 1)
            return
        segment = self._open_segment()
        with cached(df):
            stored_positions = union_all(
                [self._closed.unmerged(), self._positions(segment)]
            )
            seen_positions = filter_by_keys(
                stored_positions, df.select(*MESSAGE_ID_COLUMNS)
            )
            new_df = (
                df.distinct()
                .join(seen_positions, list(MESSAGE_ID_COLUMNS), "left_anti")
                .select(*df.columns)
            )
            self._write(enrich(new_df), segment)

    def exists(self) -> bool:
        return files.exists(self.spark, self._folder(1))

    def read(self) -> DataFrame:
        return self._scan("*")

    def _open_segment(self) -> int:
        """Return the segment to write to, rolling over to a new one if the current segment is full."""
        segment = self._closed.version + 1
        if (
            len(files.glob_paths(self.spark, f"{self._folder(segment)}/*.parquet"))
            < SEGMENT_FILES
        ):
            return segment
        self._closed.merge(self._positions(segment), version=segment)
        self._closed.tidy(retention=timedelta(0))
        return segment + 1

    def _positions(self, segment: int) -> DataFrame:
        return self._scan(segment).select(
            *MESSAGE_ID_COLUMNS, lit(segment).cast("bigint").alias("segment")
        )

    def _write(self, df: DataFrame, segment: int) -> None:
        # Hadoop commits all finished tasks of an attempt. A new attempt ID excludes output left by a crashed writer.
        options = {
            **LOOKUP_OPTIONS,
            "mapreduce.job.application.attempt.id": 1 + randbelow(2**31 - 1),
        }
        sorted_df = df.repartitionByRange(*MESSAGE_ID_COLUMNS).sortWithinPartitions(
            *MESSAGE_ID_COLUMNS
        )
        sorted_df.write.options(**options).mode("append").parquet(self._folder(segment))

    def _scan(self, segment: int | str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *files.glob_paths(self.spark, self._folder(segment))
        )

    def _folder(self, segment: int | str) -> str:
        return f"{self.path}/segment={segment}"

"""Batch and streaming readers for change topics. Every reader returns the columns of `MESSAGE_SCHEMA`."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rowtide.tables import TableSpec

MESSAGE_SCHEMA = "msg_key binary, msg_value binary, topic string, log_partition int, log_offset bigint, log_ts timestamp"
# A table's topic is named `<prefix>.<table>`.
TOPIC_PREFIX = "ecommerce.public"


@dataclass(frozen=True)
class ParquetTopics:
    """Archived topics: `<path>/<table>_topic.parquet`, each a file or a folder that new files may arrive in.

    A micro-batch takes `files_per_batch` files if that is set, and else about `bytes_per_batch`. Messages are
    parsed where they are read, unless `parse_tasks` asks for a shuffle to that many tasks first. That pays for an
    archive with fewer row groups than there are cores.
    """

    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int = 256 * 1024**3
    parse_tasks: int | None = None

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            f"{self.path}/{spec.source_name}_topic.parquet"
        )

    def stream(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        # A backfilled file may have an old modification time, and by default Spark would skip it.
        reader = reader.option("maxFileAge", "36500d")
        # The braces make the path a glob pattern; a plain path would have to be a folder.
        return reader.parquet(f"{self.path}/{{{spec.source_name}_topic.parquet}}")

    def spread(self, messages: DataFrame) -> DataFrame:
        """Repartition if `parse_tasks` is set, using the file row index to avoid skew from duplicate messages."""
        return (
            messages.repartition(self.parse_tasks, "_metadata.row_index")
            if self.parse_tasks
            else messages
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Reader for Kafka topics named `<prefix>.<table>`, starting from a checkpoint or else the earliest offset.

    `options` are passed to Spark's Kafka source and override the defaults below.
    """

    servers: str
    prefix: str = TOPIC_PREFIX
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        return self._load(
            spark.read.option("minPartitions", spark.sparkContext.defaultParallelism),
            spec,
        )

    def stream(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        return self._load(
            spark.readStream.option("maxOffsetsPerTrigger", 500_000_000), spec
        )

    def spread(self, messages: DataFrame) -> DataFrame:
        """Return the messages unchanged, since the Kafka source already splits offset ranges across tasks."""
        return messages

    def _load(
        self, reader: DataFrameReader | DataStreamReader, spec: TableSpec
    ) -> DataFrame:
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": f"{self.prefix}.{spec.source_name}",
            "startingOffsets": "earliest",
            # A hot key skews one topic partition, so split its offset range across multiple tasks.
            "maxRecordsPerPartition": 500_000,
        }
        records = reader.format("kafka").options(**{**defaults, **self.options}).load()
        return records.selectExpr(
            "key AS msg_key",
            "value AS msg_value",
            "topic",
            "partition AS log_partition",
            "offset AS log_offset",
            "timestamp AS log_ts",
        )

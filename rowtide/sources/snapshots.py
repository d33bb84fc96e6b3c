"""Full-table snapshots of the source database, read over JDBC or from a Parquet export."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowtide.functions.times import ntz_to_utc_timestamp
from rowtide.tables import Field, TableSpec

# When the shop's snapshots were taken, in UTC. Jobs that use these defaults accept a parameter to override them.
SNAPSHOT_TIMES = MappingProxyType(
    {
        "orders": "2025-03-15T09:00",
        "products": "2025-03-15T12:00",
        "order_details": "2025-03-15T15:00",
    }
)


@dataclass(frozen=True)
class ParquetSnapshots:
    """Reader for tables exported to `<path>/<table>_<suffix>.parquet`, each a file or a folder of files."""

    path: str
    suffix: str = "snapshot"

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        return spark.read.parquet(
            f"{self.path}/{spec.source_name}_{self.suffix}.parquet"
        )


@dataclass(frozen=True)
class JdbcSnapshots:
    """Reader for the source database. Each table is split into `partitions` primary key ranges, read in parallel.

    `options` are passed to Spark's JDBC reader and include the credentials.
    """

    url: str = field(repr=False)
    schema: str = "public"
    partitions: int = 32
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        table = f"{self.schema}.{spec.source_name}"
        bounds_query = (
            f"SELECT MIN({spec.key}) AS lowest, MAX({spec.key}) AS highest FROM {table}"
        )
        lower_bound, upper_bound = self._load(spark, query=bounds_query).first()
        if lower_bound is None:
            return self._load(spark, dbtable=table)
        return self._load(
            spark,
            dbtable=table,
            partitionColumn=spec.key,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.partitions,
        )

    def _load(self, spark: SparkSession, **read_options: str | int) -> DataFrame:
        # Without a fetch size, some databases return a whole range at once. Naive timestamps must not be localised.
        defaults = {"url": self.url, "fetchsize": 10_000, "preferTimestampNTZ": True}
        return (
            spark.read.format("jdbc")
            .options(**{**defaults, **self.options, **read_options})
            .load()
        )


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast a snapshot from its source schema to the types used for the table's decoded changes.

    Missing optional fields are filled with null, since a snapshot may predate the column.
    """
    source_types = dict(df.dtypes)

    def cast_field(target: Field) -> Column:
        value = (
            col(target.name)
            if target.name in source_types or target.required
            else lit(None)
        )
        if source_types.get(target.name) == "timestamp_ntz":
            value = ntz_to_utc_timestamp(value)
        return value.cast(target.type).alias(target.name)

    return df.select(
        *[
            f.name if source_types.get(f.name) == f.type else cast_field(f)
            for f in spec.fields
        ]
    )

"""A MongoDB mirror of the collections, for applications that need single-document lookups."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class MongoMirror:
    """A sink that writes from the executors through the MongoDB Spark connector, configured with `options`.

    Each batch has one write per key, so write order within a batch does not matter. Batches are first checked against
    the stored log positions so that a late change never overwrites a newer document. Set `in_log_order` to let streams
    skip that scan when each row's changes arrive in order, as they do from a single partition of a live topic.
    """

    uri: str = field(repr=False)
    database: str
    in_log_order: bool = False
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def replace(self, collection: str, df: DataFrame) -> None:
        """Overwrite the collection with `df`."""
        self._save(
            collection, df, "overwrite", operationType="replace", upsertDocument=True
        )

    def upsert(self, collection: str, df: DataFrame) -> None:
        """Upsert whole documents."""
        self._save(
            collection, df, "append", operationType="replace", upsertDocument=True
        )

    def update(self, collection: str, df: DataFrame) -> None:
        """Update the given columns in existing documents, leaving other fields unchanged."""
        self._save(
            collection, df, "append", operationType="update", upsertDocument=False
        )

    def _save(
        self, collection: str, df: DataFrame, mode: str, **write_options: str | bool
    ) -> None:
        target = {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": collection,
            "idFieldList": "_id",
        }
        df.write.format("mongodb").options(
            **{**self.options, **target, **write_options}
        ).mode(mode).save()

"""Access to the tables, topics and stored results used by jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowtide.operators.envelopes import changes, decode, decode_operation
from rowtide.operators.joins import union_all
from rowtide.operators.replay import (
    union_with_snapshot,
    live,
    get_live_rows,
    replay,
    select_table_columns,
)
from rowtide.settings import Settings, Setup
from rowtide.sources.snapshots import conform_to_schema
from rowtide.sources.topics import MESSAGE_SCHEMA
from rowtide.store.collection import Collection
from rowtide.store.decoded import DecodedLog
from rowtide.store.quarantine import Quarantine
from rowtide.store.raw import RawMessageStore
from rowtide.store.scratch import new_scratch_path
from rowtide.store.versions import VersionedTable
from rowtide.tables import Field, TableSpec


class Shop:
    """Entry point to a shop's sources and store, bound to a Spark session.

    Methods take a `TableSpec`. Pass `spec.only(...)` to prune unused columns from the query plan.
    """

    def __init__(self, spark: SparkSession, setup: Setup):
        self.spark = spark
        self.settings = (
            setup if isinstance(setup, Settings) else Settings.for_folder(setup)
        )
        self.tables = self.settings.tables
        self.retention = timedelta(hours=self.settings.retention_hours)

    def table(self, name: str) -> TableSpec:
        specs_by_name = {spec.name: spec for spec in self.tables}
        if name not in specs_by_name:
            raise ValueError(
                f"unknown table {name!r}; the settings declare {', '.join(specs_by_name)}"
            )
        return specs_by_name[name]

    def per_table(self, build_df: Callable[[TableSpec], DataFrame]) -> DataFrame:
        """Apply `union_per_collection` to all captured tables."""
        return union_per_collection(build_df, self.tables)

    def snapshot(self, spec: TableSpec) -> DataFrame:
        return conform_to_schema(self.settings.snapshots.read(self.spark, spec), spec)

    def topic(self, spec: TableSpec) -> DataFrame:
        """Read all raw messages in the topic, including duplicate deliveries."""
        return self.settings.topics.read(self.spark, spec)

    def messages(self, spec: TableSpec) -> DataFrame:
        """Read the topic and, if configured, repartition it for the expensive parsing step."""
        return self.settings.topics.spread(self.topic(spec))

    def stream(self, spec: TableSpec) -> DataFrame:
        """Read the topic as a stream, starting from its earliest message."""
        return self.settings.topics.spread(
            self.settings.topics.stream(self.spark, spec)
        )

    def decoded(self, spec: TableSpec, *, with_source: bool = False) -> DataFrame:
        """Return messages with `DecodedLog` columns, read from the log or parsed on the fly. May contain duplicates."""
        if not self.settings.read_decoded:
            return decode(self.messages(spec), spec, with_source=with_source)
        log = self.decoded_log(spec)
        if not log.exists():
            raise FileNotFoundError(f"no decoded log is stored at {log.path}")
        return log.read()

    def inserts(self, spec: TableSpec, *, with_source: bool = False) -> DataFrame:
        if self.settings.read_decoded:
            return self.changes(spec).filter("op = 'c'")
        return decode_operation(self.messages(spec), spec, "c", with_source=with_source)

    def changes(
        self, spec: TableSpec, *, with_source: bool = False, with_reads: bool = False
    ) -> DataFrame:
        return changes(
            self.decoded(spec, with_source=with_source), with_reads=with_reads
        )

    def history(self, spec: TableSpec, *, with_source: bool = False) -> DataFrame:
        """Return the snapshot rows as read events, followed by all changes."""
        return union_with_snapshot(
            self.changes(spec, with_source=with_source), self.snapshot(spec), spec
        )

    def current(self, spec: TableSpec) -> DataFrame:
        """Return the table's current rows with `cdc_changed` and `cdc_time`, including soft-deleted rows."""
        spec = self._as_reported(spec)
        current_df = (
            self._stored_rows(spec)
            if self.settings.read_from_store
            else replay(self.history(spec))
        )
        return select_table_columns(current_df, spec, "cdc_changed", "cdc_time")

    def live(self, spec: TableSpec) -> DataFrame:
        """Return the table's current, non-deleted rows without CDC metadata columns."""
        spec = self._as_reported(spec)
        if self.settings.read_from_store:
            return select_table_columns(live(self._stored_rows(spec)), spec)
        return get_live_rows(self.history(spec), spec)

    @cached_property
    def store(self) -> str:
        if not self.settings.store and (self.settings.peek or not self.settings.drain):
            raise ValueError(
                "a service needs a store, where restarts and readers find what it has written"
            )
        return self.settings.store or new_scratch_path(self.spark)

    def collection(self, spec: TableSpec, **rule_overrides: bool) -> Collection:
        """Return the table's stored collection, using the configured extra fields and rules plus any overrides."""
        rules = replace(self.settings.rules, **rule_overrides)
        path = f"{self.store}/{rules.folder('collections')}/{spec.name}"
        return Collection(
            self.spark, path, self.with_extra_fields(spec), self.settings.mirror, rules
        )

    def built(self, spec: TableSpec) -> Collection:
        """Return the table's stored collection, bootstrapping it from the snapshot and topic if it does not exist."""
        collection = self.collection(spec)
        if not collection.records.version:
            collection.load(
                self.snapshot(collection.spec),
                changes(collection.decode(self.messages(spec))),
            )
        return collection

    def view_folder(self, name: str) -> str:
        """Return the path of a current-state view. Like collection paths, it depends on the configured rules."""
        return f"{self.store}/{self.settings.rules.folder('views')}/{name}"

    def replica(self, spec: TableSpec, view_folder: str) -> Collection:
        """Return a view's own column-pruned replica of a table, clustered for key lookups."""
        return Collection(
            self.spark,
            f"{view_folder}/{spec.name}",
            spec,
            rules=self.settings.rules,
            clustered=True,
        )

    def with_extra_fields(self, spec: TableSpec) -> TableSpec:
        return spec.widened(
            *[
                Field(*field_def)
                for field_def in self.settings.extra_fields.get(spec.name, {}).items()
            ]
        )

    def decoded_log(self, spec: TableSpec) -> DecodedLog:
        return DecodedLog(self.spark, f"{self.store}/decoded/{spec.name}", spec)

    def quarantine(self, spec: TableSpec) -> Quarantine:
        return Quarantine(
            self.spark, f"{self.store}/quarantine/{spec.name}", self.retention
        )

    def archive(self, spec: TableSpec) -> RawMessageStore:
        return RawMessageStore(
            self.spark, f"{self.store}/raw/{spec.name}", MESSAGE_SCHEMA, in_bulk=True
        )

    def load(self, collection: Collection) -> None:
        collection.load(self.snapshot(collection.spec))

    def load_once(self, collection: Collection) -> None:
        """Run a collection's initial load before its stream starts, unless an earlier run already did."""
        if self.settings.peek:
            return
        if collection.is_loaded():
            collection.finish_load()
        else:
            self.load(collection)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically overwrite the stored table `name` with `df` and read it back."""
        table = VersionedTable(self.spark, f"{self.store}/tables/{name}", df.schema)
        table.replace(df)
        return table.read()

    def side_by_side(self, func: Callable, items: Iterable) -> list:
        """Run independent Spark jobs for all items concurrently, so that a small table does not leave cores idle."""
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(func), item)
                for item in items
            ]
            return [future.result() for future in futures]

    def _as_reported(self, spec: TableSpec) -> TableSpec:
        """Add the configured extra fields if `spec` is a full table rather than a projection."""
        return self.with_extra_fields(spec) if spec in self.tables else spec

    def _stored_rows(self, spec: TableSpec) -> DataFrame:
        rules = self.settings.rules
        collection = Collection(
            self.spark,
            self.collection(self.table(spec.name)).records.path,
            spec,
            rules=rules,
        )
        if not collection.records.version:
            raise FileNotFoundError(
                f"no collection is stored at {collection.records.path}"
            )
        return collection.rows()


def union_per_collection(
    build_df: Callable[[TableSpec], DataFrame], tables: Sequence[TableSpec]
) -> DataFrame:
    """Union the results of `build_df` for all tables, with the table name in a leading `collection` column."""
    return union_all(
        build_df(spec).select(lit(spec.name).alias("collection"), "*")
        for spec in tables
    )


def union_collection_rows(collections: Sequence[Collection]) -> DataFrame:
    """Union the rows of several collections, filling missing columns with null."""
    collections_by_spec = {collection.spec: collection for collection in collections}
    combined_df = union_per_collection(
        lambda spec: collections_by_spec[spec].rows(), list(collections_by_spec)
    )
    cdc_columns = ["cdc_changed", "cdc_time"]
    return combined_df.select(
        *[name for name in combined_df.columns if name not in cdc_columns], *cdc_columns
    )

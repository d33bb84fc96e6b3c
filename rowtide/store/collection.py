"""The read model's replica of a single source table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from rowtide.operators.envelopes import LOG_ORDER, decode
from rowtide.operators.lookups import filter_by_keys
from rowtide.operators.replay import (
    CHANGE_COLUMNS,
    LSN_ORDER,
    to_change_records,
    get_current_rows,
    is_deleted,
    merge_records,
    record_schema,
    snapshot_as_reads,
)
from rowtide.store import files
from rowtide.store.keyed import KeyedTable
from rowtide.store.mirror import MongoMirror
from rowtide.tables import TableSpec


@dataclass(frozen=True)
class Rules:
    """Options that override the default replay behaviour. Each affects what a collection stores.

    * `lenient`: set a field with a type mismatch to null instead of rejecting the message, and store decimals as
      32-bit floats.
    * `by_lsn`: apply changes in source LSN order instead of topic order, so that out-of-order or redelivered
      changes never overwrite newer ones.
    * `keep_unsent`: keep the last known value of a long text column when an update contains only a placeholder.
    """

    lenient: bool = False
    by_lsn: bool = False
    keep_unsent: bool = False

    def folder(self, prefix: str) -> str:
        """Return the store folder name for these rules. Records written under different rules must never be mixed."""
        return "_".join(
            [prefix, *[name for name, enabled in asdict(self).items() if enabled]]
        )


class Collection:
    """Current rows keyed by the primary key `_id` and maintained through upserts and soft deletes.

    Applying changes is idempotent and order-independent: conflicts are resolved by the position columns in `order`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        mirror: MongoMirror | None = None,
        rules: Rules = Rules(),
        *,
        clustered: bool = False,
    ):
        self.rules = rules
        self.spec = spec.with_float_decimals() if rules.lenient else spec
        self.order = LSN_ORDER if rules.by_lsn else LOG_ORDER
        self.sticky = spec.long_texts if rules.keep_unsent else []
        self.change_columns = (
            (*CHANGE_COLUMNS, "lsn") if rules.by_lsn else CHANGE_COLUMNS
        )
        schema = record_schema(self.spec, self.order, self.sticky)
        self.records = KeyedTable(
            spark, path, schema, ["_id"], clustered=clustered or mirror is not None
        )
        self.mirror = mirror
        self._removal_marker = f"{path}/_ROWS_REMOVED"

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for a stream that writes to this collection.

        Each load has its own checkpoint, so after a reload the stream restarts from the earliest message
        instead of skipping the changes that the reload overwrote.
        """
        return f"{self.records.path}/checkpoint-{self.records.origin}"

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode raw messages using this collection's rules, so that the changes include its `change_columns`."""
        return decode(
            messages,
            self.spec,
            lenient=self.rules.lenient,
            with_source=self.rules.by_lsn,
        )

    def as_records(self, changes: DataFrame) -> DataFrame:
        return to_change_records(changes, self.order, self.sticky)

    def load(self, snapshot: DataFrame, changes: DataFrame | None = None) -> None:
        """Overwrite the collection with the snapshot (no shuffle), or with the result of applying `changes` to it."""
        records = self.as_records(snapshot_as_reads(snapshot, self.spec))
        if changes is not None:
            records = merge_records(records.unionByName(self.as_records(changes)))
        self.records.replace(records)
        self._mirror_all()

    def apply(
        self,
        changes: DataFrame,
        version: int | None = None,
        *,
        from_stream: bool = False,
    ) -> None:
        """Apply decoded changes as upserts and soft deletes. Log order is only assumed for `from_stream` batches."""
        previous_version = self.records.version
        self.records.merge(self.as_records(changes), version or previous_version + 1)
        if self.mirror:
            self._mirror_batch(
                self.records.written_since(previous_version), from_stream
            )

    def rows(self, *extra_columns: Column | str) -> DataFrame:
        """Return `_id`, the table's columns, `cdc_changed` and `cdc_time`, including soft-deleted rows."""
        return get_current_rows(self.records.read(), *extra_columns, sticky=self.sticky)

    def is_loaded(self) -> bool:
        return self.records.origin > 0

    def finish_load(self) -> None:
        """Resync the mirror if no stream has started since the load, as the load may have failed partway through."""
        if self.mirror and not files.exists(self.records.spark, self.checkpoint):
            self._mirror_all()

    def purge(self, deleted_before: Column) -> None:
        """Hard-delete rows soft-deleted before `deleted_before`. Only an upsert after the delete restores a row."""
        expired = is_deleted("last_change.cdc_changed") & (
            col("last_change.cdc_time") < deleted_before
        )
        self._remove(
            lambda records: records.withColumn(
                "due", expired & isnotnull("last_image.image")
            )
        )

    def erase(self, keys: DataFrame) -> None:
        """Hard-delete rows with the given distinct `_id` values, even live ones. Only a newer upsert restores a row."""
        self._remove(
            lambda records: records.join(
                keys.withColumn("due", lit(True)), "_id", "left"
            )
        )

    def _remove(self, flag_records: Callable[[DataFrame], DataFrame]) -> None:
        """Null out the payload of the records that `flag_records` marks as `due`.

        The null payload is positioned just after the record's last change, so it supersedes any redelivered change.
        """
        next_position = {name: col(f"last_change.{name}") for name in self.order}
        next_position["log_partition"] = coalesce(
            next_position["log_partition"] + 1, lit(0)
        )

        def clear_payload(column: str, field: str) -> Column:
            cleared = struct(
                *[value.alias(name) for name, value in next_position.items()],
                lit(None).alias(field),
            )
            return when(col("due"), cleared).otherwise(col(column))

        payload_fields = {"last_image": "image"} | {
            f"sent_{name}": name for name in self.sticky
        }
        updated_columns = {
            column: clear_payload(column, field)
            for column, field in payload_fields.items()
        }
        files.touch(self.records.spark, self._removal_marker)
        self.records.rewrite(
            lambda records: flag_records(records)
            .withColumns(updated_columns)
            .drop("due")
        )
        self._mirror_all()

    def _mirror_all(self) -> None:
        if self.mirror:
            self.mirror.replace(self.spec.name, self.rows())

    def _mirror_batch(self, batch_df: DataFrame, from_stream: bool) -> None:
        """Upsert full documents for keys with a new image. For other keys, update only `cdc_changed` and `cdc_time`."""
        if self.sticky:
            resolved = self.records.lookup(batch_df.select("_id"))
        elif from_stream and self._stream_outranks_stored():
            resolved = batch_df
        else:
            resolved = self._held_against_stored(batch_df)
        self.mirror.upsert(
            self.spec.name, get_current_rows(resolved, sticky=self.sticky)
        )
        metadata = resolved.filter("last_image IS NULL").select(
            "_id", "last_change.cdc_changed", "last_change.cdc_time"
        )
        self.mirror.update(self.spec.name, metadata)

    def _stream_outranks_stored(self) -> bool:
        """Return whether a micro-batch can be mirrored as is. After a hard delete, a replayed batch would undo it."""
        in_order = self.mirror.in_log_order and not self.rules.by_lsn
        return in_order and not files.exists(self.records.spark, self._removal_marker)

    def _held_against_stored(self, batch_df: DataFrame) -> DataFrame:
        """Reconcile a newly written batch with the store: null out stale images and use each key's latest change.

        The stored images account for most of the data, so only their positions are read.
        """
        position = struct(*[f"last_image.{name}" for name in self.order])
        stored = self.records.unmerged().select(
            "_id", position.alias("newest_image"), "last_change"
        )
        latest = merge_records(filter_by_keys(stored, batch_df.select("_id")))
        image = when(position.eqNullSafe(col("newest_image")), col("last_image"))
        return (
            batch_df.drop("last_change")
            .join(latest, "_id")
            .select("_id", image.alias("last_image"), "last_change")
        )

"""Keyed state tables with one record per key, updated by micro-batches.

Writes are append-only, so their cost scales with the batch size rather than the table size. Records that share a
key are merged with an aggregate function on read or during compaction.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when
from pyspark.sql.types import StructType

from rowtide.operators.lookups import Bounds, filter_by_keys
from rowtide.store import files
from rowtide.store.scratch import ScratchSpace
from rowtide.store.versions import LOOKUP_OPTIONS, RETENTION, Part, VersionedTable

# `tidy` compacts the newest parts once the part count exceeds this threshold.
MAX_PARTS = 16

# Maps a table's `changes_since` output to view records. May materialize reused DataFrames in the scratch space.
Adjustments = Callable[[DataFrame, ScratchSpace], DataFrame]


class KeyedTable(VersionedTable):
    """A merge-on-read table that aggregates non-key columns with `combine`, which must be commutative and associative.

    Files are sorted by the leading keys so that lookups can skip pages outside their key ranges. A `clustered` table
    is also range-partitioned within each part, so a key lookup reads one page per part regardless of table size.
    This costs an extra shuffle per write, which is worthwhile for any table that serves per-batch lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        combine: Callable[[Column], Column] = F.max,
        *,
        clustered: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.values = [name for name in self.schema.names if name not in keys]
        self.combine = combine
        self.clustered = clustered
        if clustered:
            self._options = LOOKUP_OPTIONS

    def merge(self, df: DataFrame, version: int | None = None) -> None:
        """Append records as the next version, or as `version` to stay in sync with another table."""
        version = version or self.version + 1
        self._advance(self._combined(df), "delta", version, version)

    def read(self) -> DataFrame:
        return self._read(self.parts())

    def unmerged(self) -> DataFrame:
        """Return the records as written, without a shuffle. A key may appear once per part."""
        return self._scan(self.parts())

    def lookup(
        self,
        keys_df: DataFrame,
        condition: Column | None = None,
        bounds: Mapping[str, Bounds] | None = None,
    ) -> DataFrame:
        """Return records matching `keys_df` (see `filter_by_keys`). Match only on columns that are constant per key."""
        return self._combined(
            filter_by_keys(self.unmerged(), keys_df, condition, bounds)
        )

    def written_since(self, version: int, *, merged: bool = True) -> DataFrame:
        """Return records from only the writes after `version`. If `merged` is false, a key appears once per write."""
        newer_parts = self._split(version)[1]
        return self._read(newer_parts) if merged else self._scan(newer_parts)

    def changes_since(self, version: int) -> DataFrame:
        """Return the records changed since `version`, with `sign` -1 for before images and +1 for after images.

        Writes that leave a record unchanged, such as duplicate or stale messages, produce no rows.
        """
        older_parts, newer_parts = self._split(version)
        if not older_parts:
            return self._read(newer_parts).withColumn("sign", lit(1))
        new_df = self._scan(newer_parts)
        stored_df = filter_by_keys(self._scan(older_parts), new_df.select(*self.keys))
        union_df = stored_df.withColumn("_stored", lit(True)).unionByName(
            new_df.withColumn("_stored", lit(False))
        )
        before_aggs = [
            self.combine(when(col("_stored"), col(name))).alias(name)
            for name in self.values
        ]
        after_aggs = [self.combine(col(name)).alias(name) for name in self.values]
        pairs = union_df.groupBy(*self.keys).agg(
            when(F.max("_stored"), struct(*before_aggs)).alias("was"),
            struct(*after_aggs).alias("now"),
        )
        images = array(
            col("was").withField("sign", lit(-1)), col("now").withField("sign", lit(1))
        )
        return pairs.filter(~col("was").eqNullSafe(col("now"))).select(
            *self.keys, inline(array_compact(images))
        )

    def compact(self) -> None:
        """Compact all parts into a base with one record per key, which can be read without a shuffle."""
        parts = self.parts()
        if len(parts) > 1:
            self._write(self._read(parts), "base", self.origin, parts[-1].last)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply `transform` to the table and write the result as a new base."""
        version = self.version + 1
        self._advance(transform(self.read()), "base", self.origin, version)

    def tidy(self, retention: timedelta = RETENTION) -> None:
        """Run size-tiered compaction to limit the part count. Streams call this after each batch.

        An older part is rewritten only once the newer parts reach half its size, so write amplification is
        logarithmic. Superseded parts are kept for `retention` so that in-flight readers can finish.
        """
        parts = self.parts()
        if len(parts) <= MAX_PARTS:
            return
        sizes = [files.size_in_bytes(self.spark, self._folder(part)) for part in parts]
        start = len(parts) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if start == 0:
            self.compact()
        else:
            self._write(
                self._read(parts[start:]), "delta", parts[start].first, parts[-1].last
            )
        self.release(retention)

    def _combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *[self.combine(col(name)).alias(name) for name in self.values]
        )

    def _read(self, parts: list[Part]) -> DataFrame:
        return (
            self._combined(self._scan(parts)) if len(parts) > 1 else self._scan(parts)
        )

    def _split(self, version: int) -> tuple[list[Part], list[Part]]:
        parts = self.parts()
        older_parts = [part for part in parts if part.last <= version]
        newer_parts = parts[len(older_parts) :]
        if (
            version
            and newer_parts
            and (newer_parts[0].kind == "base" or newer_parts[0].first <= version)
        ):
            raise ValueError(
                f"version {version} of {self.path} has been compacted or replaced"
            )
        return older_parts, newer_parts

    def _write(self, df: DataFrame, kind: str, first: int, last: int) -> Part:
        if self.clustered:
            df = df.repartitionByRange(*self.keys)
        return super()._write(
            df.sortWithinPartitions(*self.keys[:2]), kind, first, last
        )


class BulkTable(KeyedTable):
    """A table that is only read and rewritten in full. It serves no point lookups, so rows are written unsorted."""

    def _write(self, df: DataFrame, kind: str, first: int, last: int) -> Part:
        return VersionedTable._write(self, df, kind, first, last)


class IncrementalView(KeyedTable):
    """A materialized view maintained incrementally through insertions and retractions.

    Each record has a `weight`, +1 for an insertion and -1 for a retraction, and optional totals with the same sign
    convention. These are summed per key, and a key is dropped when all of its sums are zero.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        totals: str | None = None,
        *,
        clustered: bool = False,
    ):
        schema = ", ".join(filter(None, [keys, "weight bigint", totals]))
        super().__init__(
            spark,
            path,
            schema,
            StructType.fromDDL(keys).names,
            F.sum,
            clustered=clustered,
        )

    def follow(
        self,
        state: KeyedTable,
        compute_adjustments: Adjustments,
        retention: timedelta = RETENTION,
    ) -> None:
        """Refresh the view by merging the adjustments computed from the changes to `state`.

        The view's version is the version of `state` that it reflects. After a crash between the two writes, the
        next call therefore catches up without double counting.
        """
        view_version = self.version
        state_version = state.version
        if view_version < state_version:
            with ScratchSpace(self.spark) as scratch:
                self.merge(
                    compute_adjustments(state.changes_since(view_version), scratch),
                    version=state_version,
                )
            state.tidy(retention)
            self.tidy(retention)

    def _combined(self, df: DataFrame) -> DataFrame:
        return (
            super()
            ._combined(df)
            .filter(reduce(or_, [col(name) != 0 for name in self.values]))
        )


def build_replacement_adjustments(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the adjustments that retract the stored rows `old_df` from a view and insert `new_df`."""
    return new_df.withColumn("weight", lit(1)).unionByName(
        old_df.withColumn("weight", lit(-1))
    )

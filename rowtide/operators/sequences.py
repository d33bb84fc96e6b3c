"""Skew-resistant window operations that avoid sending a key's entire history to one task.

A window partitioned by key alone would process a hot key on a single core. Instead, each key's rows are split
into *blocks* of adjacent positions, and every operation follows the same steps:

1. Apply a window within each block.
2. Apply a window over only the *boundary rows* (the first and last of each block) to carry values across blocks.
3. For running values, apply a second window within each block to propagate the carried value to its other rows.

Interior rows stay partitioned by block during step 2, so the plan is linear, needs no joins and computes the
input once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    shiftright,
    struct,
    when,
)

from rowtide.operators.envelopes import LOG_ORDER

_HELPER_COLUMNS = ("_block", "_opens", "_closes", "_lane")


class KeyedWindow:
    """A per-key window sorted by `order_cols`, which must be unique within a key and begin with a non-null integer.

    A block spans 2 ** `block_bits` values of that integer.
    """

    def __init__(
        self,
        keys: Sequence[str],
        order_cols: Sequence[str] = LOG_ORDER,
        block_bits: int = 12,
    ):
        self.keys = list(keys)
        self.order = list(order_cols)
        self.block_bits = block_bits
        self._inside = Window.partitionBy(*keys, "_block").orderBy(*order_cols)
        self._edges = Window.partitionBy(*keys, "_lane").orderBy(*order_cols)
        self._so_far = self._inside.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def with_previous(self, df: DataFrame, value: str) -> DataFrame:
        """Add `previous`, the lag of `value` within each key (null for the key's first row)."""
        return (
            self._in_blocks(df, previous=lag(value).over(self._inside))
            .withColumn("previous", self._across("_opens", lag(value), "previous"))
            .drop(*_HELPER_COLUMNS)
        )

    def with_neighbours(self, df: DataFrame, value: str) -> DataFrame:
        """Add `previous` and `following`, the lag and lead of `value` within each key (null if there is no such row)."""
        offsets = {
            "previous": ("_opens", lag(value)),
            "following": ("_closes", lead(value)),
        }
        return (
            self._in_blocks(
                df,
                **{
                    name: expr.over(self._inside) for name, (_, expr) in offsets.items()
                },
            )
            .withColumns(
                {name: self._across(*offset, name) for name, offset in offsets.items()}
            )
            .drop(*_HELPER_COLUMNS)
        )

    def with_running_sum(self, df: DataFrame, value: str) -> DataFrame:
        """Add `running`, the cumulative sum of `value` including the current row, and `total`, its sum per key."""
        full_window = self._edges.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        total = F.sum(when(col("_closes"), col("running"))).over(full_window)
        running_sum = col("running") + self._handed("_carried", 0)
        return (
            self._in_blocks(df, running=F.sum(value).over(self._so_far))
            .withColumns(
                {"_carried": self._carried(F.sum, col("running")), "total": total}
            )
            .withColumns({"running": running_sum, "total": self._handed("total")})
            .drop("_carried", *_HELPER_COLUMNS)
        )

    def filled_forward(self, df: DataFrame, value: str) -> DataFrame:
        """Forward-fill nulls in `value` with the key's most recent non-null value."""
        return (
            self._in_blocks(
                df, **{value: _last_non_null(col(value)).over(self._so_far)}
            )
            .withColumn("_carried", self._carried(_last_non_null, col(value)))
            .withColumn(value, coalesce(value, self._handed("_carried")))
            .drop("_carried", *_HELPER_COLUMNS)
        )

    def versions(self, df: DataFrame, state: str, time: str) -> DataFrame:
        """Number each key's rows as versions of `state`, forward-filling null states.

        Rows before the key's first non-null state are dropped. Adds `version` (1-based), `previous` (the previous
        row's state before filling), `is_latest`, and `next_time` (the `time` of the next version).
        """
        time_struct = struct(time)
        blocks_df = self._in_blocks(
            df,
            _filled=_last_non_null(col(state)).over(self._so_far),
            _seen=row_number().over(self._inside),
            _next=lead(time_struct).over(self._inside),
            previous=lag(state).over(self._inside),
        ).withColumn("_with_state", count("_filled").over(self._so_far))

        def count_block_versions(inherited_state: Column) -> Column:
            return when(inherited_state.isNull(), col("_with_state")).otherwise(
                col("_seen")
            )

        linked_df = blocks_df.withColumns(
            {
                "_inherited": self._carried(_last_non_null, col("_filled")),
                "_next": self._across("_closes", lead(time_struct), "_next"),
                "previous": self._across("_opens", lag(state), "previous"),
            }
        ).withColumn(
            "_earlier", self._carried(F.sum, count_block_versions(col("_inherited")))
        )
        versioned_df = linked_df.withColumns(
            {
                state: coalesce("_filled", self._handed("_inherited")),
                "version": count_block_versions(self._handed("_inherited"))
                + self._handed("_earlier", 0),
                "is_latest": isnull("_next"),
                "next_time": col("_next")[time],
            }
        )
        version_cols = ["version", "previous", "is_latest", "next_time"]
        return versioned_df.filter(isnotnull(state)).select(*df.columns, *version_cols)

    def runs(
        self,
        df: DataFrame,
        value: str,
        keep: Sequence[str] = (),
        least: Sequence[str] = (),
    ) -> DataFrame:
        """Collapse each key's consecutive rows with equal `value` (null-safe) into one row per run.

        `first` is the run's first row and `following` is the row after its last, or null for the key's final run.
        Both are structs of the order columns, `value` and `keep`. `length` is the run's row count, and each column
        in `least` holds its minimum over the run.
        """
        row = struct(*self.order, value, *keep)
        segments = self._marked(
            self._pieces(df, value, least),
            first=row,
            following=lead(row).over(self._inside),
        )
        continues_run = col("_opens") & col(value).eqNullSafe(
            lag(value).over(self._edges)
        )
        following = self._across("_closes", lead("first"), "following")
        return (
            segments.withColumns({"following": following, "_starts": ~continues_run})
            .withColumn("_run", count_if("_starts").over(self._edges))
            .groupBy(*self.keys, "_lane", "_run", value)
            .agg(
                F.min("first").alias("first"),
                max_by("following", "first").alias("following"),
                F.sum("length").alias("length"),
                *[F.min(f"_least_{name}").alias(name) for name in least],
            )
            .drop("_lane", "_run")
        )

    def _pieces(self, df: DataFrame, value: str, least: Sequence[str]) -> DataFrame:
        """Return the first row of each run segment within a block, with the segment's `length` and minimums."""
        block_window = self._inside.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        numbered = self._blocked(df).withColumns(
            {
                "_seen": row_number().over(self._inside),
                "_size": count("*").over(block_window),
                "_differs": ~col(value).eqNullSafe(lag(value).over(self._inside)),
            }
        )
        if least:
            segment_window = Window.partitionBy(*self.keys, "_block", "_piece")
            numbered = numbered.withColumn(
                "_piece", count_if("_differs").over(self._so_far)
            )
            numbered = numbered.withColumns(
                {f"_least_{name}": F.min(name).over(segment_window) for name in least}
            )
        next_start = coalesce(lead("_seen").over(self._inside), col("_size") + 1)
        return numbered.filter("_seen = 1 OR _differs").withColumn(
            "length", next_start - col("_seen")
        )

    def _in_blocks(self, df: DataFrame, **block_cols: Column) -> DataFrame:
        """Step 1: assign rows to blocks, flag boundary rows and add the within-block window columns."""
        return self._marked(self._blocked(df), **block_cols)

    def _blocked(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_block", shiftright(self.order[0], self.block_bits))

    def _marked(self, blocks_df: DataFrame, **block_cols: Column) -> DataFrame:
        boundary_flags = {
            "_opens": row_number().over(self._inside) == 1,
            "_closes": lead("_block").over(self._inside).isNull(),
        }
        # A null `_lane` puts a key's boundary rows in one window partition; interior rows stay partitioned by block.
        partition_key = F.expr("IF(_opens OR _closes, NULL, _block)")
        return blocks_df.withColumns({**boundary_flags, **block_cols}).withColumn(
            "_lane", partition_key
        )

    def _across(
        self, boundary_col: str, offset_expr: Column, fallback_col: str
    ) -> Column:
        """Step 2 for lag/lead: look across blocks for rows flagged by `boundary_col`, otherwise use `fallback_col`."""
        return when(col(boundary_col), offset_expr.over(self._edges)).otherwise(
            col(fallback_col)
        )

    def _carried(
        self, agg_func: Callable[[Column], Column], running_value: Column
    ) -> Column:
        """Step 2 for running values: aggregate the final values of the preceding blocks for each boundary row."""
        preceding_window = self._edges.rowsBetween(Window.unboundedPreceding, -1)
        return agg_func(when(col("_closes"), running_value)).over(preceding_window)

    def _handed(self, carry_col: str, default: int | None = None) -> Column:
        """Step 3: propagate `carry_col` from the first row of each block to its other rows."""
        return coalesce(first(carry_col).over(self._so_far), lit(default))


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def compute_value_ranks(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute per-key counts and cumulative counts of each non-null integer `value`, for `value_at_rank`.

    This allows exact quantiles without holding all of a group's values in one task.
    """
    counts = df.filter(isnotnull(value)).groupBy(*keys, value).count()
    # Measured values are much sparser than offsets, so use wider blocks.
    return KeyedWindow(keys, [value], block_bits=20).with_running_sum(counts, "count")


def value_at_rank(value: str, rank_sql: str) -> Column:
    """Aggregate `compute_value_ranks` output to the value at a 1-based rank, given as SQL over `total`."""
    return F.min(when(col("running") >= F.expr(rank_sql), col(value)))

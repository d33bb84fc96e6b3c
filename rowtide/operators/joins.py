"""Join utilities that handle data skew by salting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr

# A skewed key gets one salt bucket (slice) per ROWS_PER_SLICE rows, up to MAX_SLICES.
ROWS_PER_SLICE = 5_000
MAX_SLICES = 10_000

# The list of salted keys is broadcast, so its size is capped. Any key beyond the cap has less than
# 1 / MAX_SLICED_KEYS of the rows and is joined without salting.
MAX_SLICED_KEYS = 10_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    counts: DataFrame | None = None,
    busiest: int | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Run an inner, left or left_semi join, salting the skewed keys of `left` to distribute them across tasks.

    The salt is a hash of `salt_cols`, so it is deterministic across task retries. Rows of `right` are replicated
    once per salt bucket, for skewed keys only. Null keys never match, but are also salted.

    Detecting skewed keys takes an extra scan of `left`. To avoid it, pass a per-key `count` column in `counts`, or
    the maximum row count of any key (including null) in `busiest`. If that fits in one bucket, salting is skipped.
    """
    keys = list(keys)
    if busiest is None or busiest > rows_per_slice:
        skewed_keys = _find_skewed_keys(
            left.groupBy(*keys).count() if counts is None else counts,
            keys,
            rows_per_slice,
        )
        has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
        salt = f"pmod(xxhash64({', '.join(salt_cols)}), IF({has_null_key}, {MAX_SLICES}, COALESCE(_slices, 1)))"
        all_salts = "explode(sequence(0L, COALESCE(_slices, 1) - 1L))"
        left = (
            left.join(skewed_keys, keys, "left")
            .withColumn("_slice", expr(salt))
            .drop("_slices")
        )
        right = (
            right.join(skewed_keys, keys, "left")
            .withColumn("_slice", expr(all_salts))
            .drop("_slices")
        )
        keys.append("_slice")
    key_aliases = {name: f"_other_{name}" for name in keys}
    join_condition = expr(
        " AND ".join(f"{name} = {alias}" for name, alias in key_aliases.items())
    )
    if condition is not None:
        join_condition &= condition
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        "_slice", *key_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _find_skewed_keys(
    counts: DataFrame, keys: list[str], rows_per_slice: int
) -> DataFrame:
    """Return the keys that need multiple salt buckets and their bucket count (`_slices`), with a broadcast hint."""
    return broadcast(
        counts.filter(f"count > {rows_per_slice}")
        .orderBy(desc("count"), *keys)
        .limit(MAX_SLICED_KEYS)
        .selectExpr(
            *keys,
            f"CAST(LEAST(CEIL(count / {rows_per_slice}), {MAX_SLICES}) AS int) AS _slices",
        )
    )

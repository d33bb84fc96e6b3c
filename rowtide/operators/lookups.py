"""Key lookups on large tables, using predicate pushdown so that cost scales with batch size.

Parquet stores min/max statistics for each page. If the table's files are sorted by the lookup columns, a filter
on the batch's keys lets the scan skip all pages between those keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import IntegralType

# Lookup keys are inlined in the filter and broadcast only if their actual row count is within this limit.
MAX_BROADCAST_KEYS = 1_000_000

# Planning time grows with each IN-list key, and a range costs about as much as _KEYS_PER_RANGE keys. A batch that
# exceeds these limits falls back to wider ranges, which scan more pages but give the same result.
MAX_LISTED_KEYS = 4000
MAX_RANGES = 48
_KEYS_PER_RANGE = 16
_MAX_GROUPS = 24
# Keys that differ by less than this are on the same page or adjacent pages.
_PAGE_GAP = 128

# For an IN list longer than this threshold, Spark pushes only the min and max down to Parquet.
_LIST_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_LIST_LENGTH = 100
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# Inclusive lower and upper bounds on the values of an integer table column that a lookup row can match, as SQL
# expressions over that row. NULL means unbounded.
Bounds = tuple[str, str]


def filter_by_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    condition: Column | None = None,
    bounds: Mapping[str, Bounds] | None = None,
) -> DataFrame:
    """Semi-join `df` to `lookup_df` on their shared columns, using null-safe equality.

    The shared columns must start with one or more integer columns, whose values are pushed down to the scan.
    `condition` further restricts the join and may use other columns of `lookup_df`; pass any `bounds` it implies to
    push those down too. A batch too large to broadcast pushes down only its min/max ranges and uses a shuffle join.
    """
    key_aliases = {
        name: f"_wanted_{name}" for name in lookup_df.columns if name in df.columns
    }
    integer_keys = list(
        takewhile(
            lambda name: isinstance(df.schema[name].dataType, IntegralType), key_aliases
        )
    )
    bounds = {name: (name, name) for name in integer_keys} | dict(bounds or {})
    endpoints = [
        f"bigint({endpoint}) AS edge_{index}"
        for index, endpoint in enumerate(sum(bounds.values(), ()))
    ]
    endpoints = lookup_df.selectExpr(*endpoints)
    bounds_table = endpoints.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if not bounds_table.num_rows:
        return df.limit(0)
    distinct_keys = lookup_df.distinct().withColumnsRenamed(key_aliases)
    if bounds_table.num_rows <= MAX_BROADCAST_KEYS:
        if int(df.sparkSession.conf.get(_LIST_SETTING)) < _LIST_LENGTH:
            df.sparkSession.conf.set(_LIST_SETTING, _LIST_LENGTH)
        df, distinct_keys = df.filter(
            _build_covering_filter(bounds_table, list(bounds), len(integer_keys))
        ), broadcast(distinct_keys)
    else:
        df = df.filter(
            " OR ".join(
                [
                    *_build_range_filters(endpoints, list(bounds)),
                    *(f"{name} IS NULL" for name in integer_keys),
                ]
            )
        )
    keys_match = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return df.join(
        distinct_keys,
        keys_match if condition is None else keys_match & condition,
        "left_semi",
    )


def _build_range_filters(edges: DataFrame, columns: list[str]) -> list[str]:
    """Build min/max range filters from the lower and upper bounds in `edges`.

    Returns one filter per value of the first key if it has low cardinality (e.g. topic partitions), otherwise a
    single global filter.
    """
    min_max_exprs = [
        (
            f"max(coalesce({name}, {_HIGHEST}))"
            if index % 2
            else f"min(coalesce({name}, {_LOWEST}))"
        )
        for index, name in enumerate(edges.columns)
    ]
    extent = expr(f"array({', '.join(min_max_exprs)}) AS extent")
    ranges = edges.groupBy(edges.columns[0]).agg(extent).take(MAX_RANGES + 1)
    ranges = ranges if len(ranges) <= MAX_RANGES else edges.agg(extent).collect()
    return [
        " AND ".join(
            map(_build_between_filter, columns, np.reshape(row.extent, (-1, 2)))
        )
        for row in ranges
    ]


def _build_covering_filter(
    bounds_table: pa.Table, columns: list[str], key_count: int
) -> str:
    """Build a filter that covers every row of `bounds_table`.

    Each row has a lower and upper bound per column, which are equal for the leading key columns. Rows are grouped
    by proximity in all but the highest-cardinality key column, which is then filtered by value within each group.
    """
    disjuncts = []
    for index in range(key_count):
        if bounds_table.column(2 * index).null_count:
            disjuncts.append(f"{columns[index]} IS NULL")
            bounds_table = bounds_table.filter(
                bounds_table.column(2 * index).is_valid()
            )
    if bounds_table.num_rows:
        bounds = [
            bound.fill_null(_HIGHEST if index % 2 else _LOWEST)
            for index, bound in enumerate(bounds_table.columns)
        ]
        bounds = np.column_stack(bounds).reshape(-1, len(columns), 2)
        key_index = max(
            range(key_count), key=lambda index: len(np.unique(bounds[:, index]))
        )
        for group in _split_at_largest_gaps(
            np.delete(bounds, key_index, axis=1).reshape(len(bounds), -1)
        ):
            predicates = [
                _build_between_filter(name, bounds[group, index])
                for index, name in enumerate(columns)
            ]
            predicates[key_index] = _build_values_filter(
                columns[key_index],
                np.unique(bounds[group, key_index]),
                len(group) / len(bounds),
            )
            disjuncts.append(" AND ".join(predicates))
    return " OR ".join(disjuncts)


def _split_at_largest_gaps(points: np.ndarray) -> list[np.ndarray]:
    """Sort the points and return groups of row indices, split at the largest gaps in any coordinate."""
    is_unbounded = np.isin(points, (_LOWEST, _HIGHEST))
    order = np.lexsort([np.arange(len(points)), *points.T[::-1], *is_unbounded.T])
    gaps = np.abs(np.diff(points[order].astype(float), axis=0)).max(axis=1, initial=0)
    top_gap_indices = np.argsort(-gaps, kind="stable")[: _MAX_GROUPS - 1]
    return np.split(order, np.sort(top_gap_indices[gaps[top_gap_indices] > 0]) + 1)


def _build_values_filter(column: str, values: np.ndarray, share: float) -> str:
    """Build a filter with ranges for dense runs of the sorted `values` and IN lists for the rest.

    `share` is the fraction of `MAX_RANGES` and `MAX_LISTED_KEYS` allocated to this filter.
    """
    gaps = np.diff(values.astype(float))
    max_gap = float(_PAGE_GAP)
    while True:
        run_ids = np.concatenate(([0], np.cumsum(gaps > max_gap)))
        is_dense = np.bincount(run_ids) >= _KEYS_PER_RANGE
        sparse_values = values[~is_dense[run_ids]].tolist()
        if is_dense.sum() <= max(2, share * MAX_RANGES) and len(sparse_values) <= max(
            _LIST_LENGTH, share * MAX_LISTED_KEYS
        ):
            break
        max_gap *= 2
    ranges = [
        _build_between_filter(column, values[run_ids == run_id])
        for run_id in np.flatnonzero(is_dense)
    ]
    in_lists = [
        ", ".join(map(str, sparse_values[start : start + _LIST_LENGTH]))
        for start in range(0, len(sparse_values), _LIST_LENGTH)
    ]
    return (
        "("
        + " OR ".join([*ranges, *(f"{column} IN ({in_list})" for in_list in in_lists)])
        + ")"
    )


def _build_between_filter(column: str, values: np.ndarray) -> str:
    return f"{column} >= {values.min()} AND {column} <= {values.max()}"

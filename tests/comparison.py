"""Helpers for comparing a job's output with its reference SQL definition."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide import TABLES


def run_sql(folder: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the snapshots and topics in a folder and return the result."""
    with duckdb.connect() as connection:
        for name in (
            f"{spec.name}_{suffix}"
            for spec in TABLES
            for suffix in ("snapshot", "later_snapshot", "topic")
        ):
            path = Path(folder) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, column order, types and rows all match, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _type_name(pa.struct(actual.schema)) == _type_name(
        pa.struct(expected.schema)
    )
    actual_counts, expected_counts = (
        Counter(_normalise_value(row) for row in table.to_pylist())
        for table in (actual, expected)
    )
    extra_rows = list((actual_counts - expected_counts).elements())
    missing_rows = list((expected_counts - actual_counts).elements())
    assert not (extra_rows or missing_rows), (
        f"{len(extra_rows)} rows too many, such as {sorted(extra_rows, key=repr)[:3]}; "
        f"{len(missing_rows)} missing, such as {sorted(missing_rows, key=repr)[:3]}"
    )


def assert_same_on_all(
    folders: list[Path], job: Callable[[Path], DataFrame], query: str
) -> None:
    """Assert that the job matches the query on every folder. Small jobs leave cores idle, so they run concurrently."""

    def compare(folder: Path) -> None:
        try:
            assert_same(job(folder), run_sql(folder, query))
        except Exception as exc:
            exc.add_note(f"on {folder}")
            raise

    with ThreadPoolExecutor() as pool:
        list(pool.map(compare, folders))


def _type_name(data_type: pa.DataType):
    if pa.types.is_struct(data_type):
        return [(field.name, _type_name(field.type)) for field in data_type]
    if pa.types.is_list(data_type):
        return ["list", _type_name(data_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _normalise_value(value):
    if isinstance(value, dict | list):
        return tuple(
            _normalise_value(item)
            for item in (value.values() if isinstance(value, dict) else value)
        )
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        # Twelve significant digits distinguish all 32-bit floats but tolerate rounding error from double division.
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return value

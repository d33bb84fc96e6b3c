"""Runs array code in Spark's Python workers, on portions of text whose size is bounded."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterable
from itertools import islice
from pathlib import Path
from typing import Iterator, Tuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.llm.arrays import batch_slices, to_utf8

# Array code needs some twenty times the memory of its input, so an Arrow batch is worked off in portions.
BATCH_BYTES = 2 << 20
_ROWS_PER_BATCH = 1024

# A batch on its way to a worker is held several times outside the JVM's heap. Spark's default is 64 MiB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20


def configure_workers(spark: SparkSession) -> None:
    """Asks for small batches unless the session has chosen a size, and tells workers where this package lies.

    The latter serves those on the same machine. On a cluster, the package must be installed or sent.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    environment = spark.sparkContext.environment
    known = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in known:
        environment["PYTHONPATH"] = os.pathsep.join([*known, root])


def make_arrow_udf(
    compute: Callable[..., Iterable[pa.Array]], result_type: str
) -> Callable[..., Column]:
    """A column function. `compute` gets a batch of each argument and yields the results in one or more parts."""
    configure_workers(SparkSession.active())

    # Spark tells the kind of function from these hints, and knows them only in their spelling from `typing`.
    def over_batches(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from compute(*batch) if isinstance(batch, tuple) else compute(batch)
        _release_memory()

    over_batches.__name__ = compute.__name__
    return arrow_udf(over_batches, result_type)


def make_text_udf(
    compute: Callable[[pa.LargeBinaryArray], pa.Array],
    result_type: str,
    portion_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function of whole texts. `compute` gets a portion of them as UTF-8 bytes, with null as empty."""

    def by_portion(texts: pa.Array) -> Iterator[pa.Array]:
        return (
            compute(portion) for _, portion in iter_text_batches(texts, portion_bytes)
        )

    by_portion.__name__ = compute.__name__
    return make_arrow_udf(by_portion, result_type)


def iter_text_batches(
    texts: pa.Array, portion_bytes: int = BATCH_BYTES
) -> Iterator[tuple[slice, pa.LargeBinaryArray]]:
    """Slices of a batch's rows, each with its texts as UTF-8 bytes."""
    texts = to_utf8(texts)
    return (
        (rows, texts[rows])
        for rows in batch_slices(pc.binary_length(texts).to_numpy(), portion_bytes)
    )


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """`mapInArrow` for functions of this package."""
    configure_workers(rows.sparkSession)

    def over_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from compute(batches)
        _release_memory()

    return rows.mapInArrow(over_partition, schema)


def map_to_rows(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], Iterator[tuple]], schema: str
) -> DataFrame:
    """`map_partitions` for a function that takes one batch and yields tuples."""
    return map_partitions_to_rows(
        rows,
        lambda batches: (row for batch in batches for row in compute(batch)),
        schema,
    )


def map_partitions_to_rows(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """`map_partitions` for a function that yields tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = compute(batches)
        while some := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*some)), schema=arrow_schema)

    return map_partitions(rows, in_batches, schema)


def _release_memory() -> None:
    """Hands freed memory back to the system. Spark keeps idle workers, and each would stay at its peak."""
    pa.default_memory_pool().release_unused()
    if os.name == "posix" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)
